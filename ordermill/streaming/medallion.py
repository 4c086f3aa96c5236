"""Incrementally update the bronze, silver and gold layers from a stream of deliveries."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.bands import DEFAULT_SPEND_THRESHOLDS, SpendThresholds
from ordermill.operators.dedup import dedup_sort_order, with_calendar_columns
from ordermill.operators.gold import (
    aggregate_customer_totals,
    rank_customers,
    compute_spend_metrics,
)
from ordermill.plans.bronze import get_table_totals
from ordermill.plans.deliveries import merge_deliveries
from ordermill.plans.transform import find_missing_purchases, write_customer_table
from ordermill.sources.order_table import MERGE_NO
from ordermill.sources.schemas import ORDER_COLUMNS
from ordermill.sources.scratch import SizedDataFrame, measure_size, scratch_scope
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import runner
from ordermill.streaming.inbox import Inbox, trigger_cycles
from ordermill.streaming.state import (
    CUSTOMER_TOTALS_AGG,
    merge_aggregates,
    append_purchases,
    find_new_purchases,
)

JOB_NAME = "medallion"
TOTALS_TABLE = "customer_totals"


def stream_layers(
    incoming: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
    every: str | None = None,
    hold_last: bool = False,
    thresholds: SpendThresholds = DEFAULT_SPEND_THRESHOLDS,
) -> None:
    """Merge each delivery into bronze, append its new purchases to silver, and refresh gold.

    Each delivery creates its own bronze version. Silver and the customer totals process only the
    rows those merges changed, and gold is ranked once per trigger cycle. Without `as_of`, gold is
    also refreshed when the date changes, even if no data arrives. A repeated delivery is a no-op.

    With `hold_last`, the latest delivery is deferred until the next one starts, so readers never
    see a partial delivery. Otherwise it is merged immediately, and re-merged if more files arrive.
    """
    table_names = ["bronze_orders", "silver_orders", TOTALS_TABLE]
    inbox = Inbox(warehouse, JOB_NAME, table_names, key="delivery_no")
    for _ in trigger_cycles(warehouse.spark, every):
        with scratch_scope(warehouse.spark):
            _reconcile_with_bronze(warehouse)
            inbox.catch_up(incoming, partial(_apply_deliveries, warehouse), hold_last)
            _refresh_gold(warehouse, as_of or runner.today(), thresholds)


def _reconcile_with_bronze(warehouse: Warehouse) -> None:
    """Sync silver and the customer totals with a bronze version written by another job."""
    bronze_version = warehouse.bronze.latest()
    totals = warehouse.table(TOTALS_TABLE)
    if bronze_version is None or bronze_version.commit_id.startswith(JOB_NAME):
        return
    commit_id = f"{JOB_NAME}-from-{bronze_version.number}"
    if not totals.find(commit_id):
        missing_purchases = find_missing_purchases(
            warehouse, bronze_version, null_safe=True
        )
        lineage = {"bronze_version": F.lit(bronze_version.number)}
        silver_version = append_purchases(
            warehouse.silver, missing_purchases, commit_id, lineage
        )
        metrics = {"settled_rows": F.count("*"), "pending_rows": F.lit(0)}
        totals.overwrite(
            aggregate_customer_totals(warehouse.silver.read(silver_version)),
            commit_id,
            metrics,
        )


def _apply_deliveries(
    warehouse: Warehouse, deliveries: SizedDataFrame, commit_id: str
) -> None:
    """Merge deliveries into bronze and propagate new purchases to silver and the customer totals.

    Silver already has every earlier purchase, so only the changed orders need to be checked.
    """
    bronze = warehouse.bronze
    silver = warehouse.silver
    merge_versions = merge_deliveries(bronze, deliveries.frame, commit_id)
    if not merge_versions:
        return
    silver_version = silver.find(commit_id)
    if silver_version is None:
        changes = measure_size(
            bronze.changes(merge_versions).select(*ORDER_COLUMNS, MERGE_NO)
        )
        new_purchases = with_calendar_columns(
            find_new_purchases(changes, silver, [MERGE_NO, *dedup_sort_order()])
        )
        lineage = {"bronze_version": F.lit(merge_versions[-1].number)}
        silver_version = append_purchases(silver, new_purchases, commit_id, lineage)
    batch_totals = aggregate_customer_totals(silver.read_written(silver_version))
    merge_aggregates(
        warehouse.table(TOTALS_TABLE), batch_totals, CUSTOMER_TOTALS_AGG, commit_id
    )


def _refresh_gold(
    warehouse: Warehouse, as_of: date, thresholds: SpendThresholds
) -> None:
    totals = warehouse.table(TOTALS_TABLE)
    if (totals_version := totals.latest()) is None:
        return
    commit_id = f"{JOB_NAME}-{totals_version.number}-{as_of}"
    if warehouse.metrics.values(commit_id, JOB_NAME):
        return
    gold_version = warehouse.gold.find(commit_id)
    if gold_version is None:
        ranked = rank_customers(
            compute_spend_metrics(totals.read(totals_version)), as_of, bands=thresholds
        )
        gold_version = write_customer_table(warehouse.gold, ranked, commit_id)
    bronze_rows = get_table_totals(warehouse.bronze, warehouse.bronze.latest())[
        "table_rows"
    ]
    warehouse.metrics.record(
        commit_id,
        JOB_NAME,
        bronze_row_count=bronze_rows,
        gold_row_count=gold_version.counts["written_rows"],
    )
