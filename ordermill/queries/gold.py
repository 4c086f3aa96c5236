"""Queries that build and refresh the gold table."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.bronze import merge_orders
from ordermill.plans.refresh import refresh_gold
from ordermill.plans.transform import backfill_gold, month_ends_before, transform
from ordermill.plans.versions import read_with_actions
from ordermill.queries.inputs import AS_OF, FIRST_RUN, NEXT_RUN, Inputs


def gold_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after the first run: spend, recency, band and ranks per customer and city."""
    warehouse = Inputs(spark, data_dir).warehouse_with_bronze()
    return warehouse.gold.read(transform(warehouse, AS_OF, FIRST_RUN))


def gold_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold with each row's merge action after a second run processes the incoming orders."""
    return _build_second_run_gold(Inputs(spark, data_dir), null_safe=False)


def transform_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after a second run with null-safe joins, so null-key rows are not duplicated."""
    return _build_second_run_gold(Inputs(spark, data_dir), null_safe=True)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh gold for new and updated orders and return the changed customers."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_gold()
    bronze_version = merge_orders(
        warehouse.bronze, inputs.merge_source(), ["row_id"], NEXT_RUN
    )
    return refresh_gold(warehouse, bronze_version, AS_OF, NEXT_RUN)


def gold_month_end_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return gold snapshots for the last twelve month ends."""
    inputs = Inputs(spark, data_dir)
    history = inputs.empty_warehouse().gold_history
    backfill_gold(history, inputs.silver(), month_ends_before(AS_OF, 12), FIRST_RUN)
    return history.read()


def _build_second_run_gold(inputs: Inputs, null_safe: bool) -> DataFrame:
    warehouse = inputs.warehouse_with_bronze()
    transform(warehouse, AS_OF, FIRST_RUN, null_safe)
    merge_orders(warehouse.bronze, inputs.merge_source(), ["row_id"], NEXT_RUN)
    return read_with_actions(
        warehouse.gold, transform(warehouse, AS_OF, NEXT_RUN, null_safe)
    )
