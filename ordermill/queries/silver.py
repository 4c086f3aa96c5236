"""Queries for bronze-to-silver deduplication."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.bronze import merge_orders
from ordermill.plans.transform import update_silver
from ordermill.plans.versions import read_with_actions
from ordermill.queries.inputs import FIRST_RUN, NEXT_RUN, Inputs
from ordermill.reports.reconciliation import (
    find_duplicate_purchases,
    find_stale_purchases,
)


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders by customer, date and amount, and add the order month and year."""
    return Inputs(spark, data_dir).silver()


def silver_merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after a second run inserts the new purchases from the incoming orders."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_bronze()
    update_silver(warehouse, FIRST_RUN)
    merge_orders(warehouse.bronze, inputs.merge_source(), ["row_id"], NEXT_RUN)
    return read_with_actions(warehouse.silver, update_silver(warehouse, NEXT_RUN))


def silver_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate purchases in bronze and the amount removed by deduplication."""
    return find_duplicate_purchases(Inputs(spark, data_dir).bronze())


def silver_stale_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the silver rows that gold will overcount once the incoming orders are merged."""
    inputs = Inputs(spark, data_dir)
    return find_stale_purchases(inputs.silver(), inputs.merged_bronze())
