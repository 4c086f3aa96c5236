"""The transform task: update silver from bronze, then gold from silver.

By default, keys match as in SQL MERGE, where nulls never match, so every run reinserts rows with
a null in their key. Set `null_safe` to use null-safe equality and avoid these duplicates.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.functions.bands import DEFAULT_SPEND_THRESHOLDS, SpendThresholds
from ordermill.operators import dedup
from ordermill.operators.gold import gold_history, to_gold
from ordermill.operators.joins import prefilter_by_keys
from ordermill.operators.merge import upsert
from ordermill.plans.versions import require_not_superseded, resolve_run_version
from ordermill.sources.schemas import CUSTOMER_KEY, ORDER_COLUMNS, PURCHASE_KEY
from ordermill.sources.scratch import scratch_scope
from ordermill.sources.tables import Table, Version
from ordermill.sources.warehouse import Warehouse

TASK = "transform"

# Metadata key for gold's source bronze version. Set only when no order is double-counted.
REBUILD_VERSION_KEY = "bronze_version"


def transform(
    warehouse: Warehouse,
    as_of: date,
    run_id: str,
    null_safe: bool = False,
    thresholds: SpendThresholds = DEFAULT_SPEND_THRESHOLDS,
) -> Version:
    """Update silver and then gold from the run's bronze version, and return the gold version."""
    update_silver(warehouse, run_id, null_safe)
    existing_version = warehouse.gold.find(run_id)
    version = existing_version or _update_gold(
        warehouse, as_of, run_id, null_safe, thresholds
    )
    warehouse.metrics.record(
        run_id,
        TASK,
        gold_row_count=version.counts["written_rows"],
        total_amount=version.counts["total_amount"],
    )
    return version


def update_silver(
    warehouse: Warehouse, run_id: str, null_safe: bool = False
) -> Version:
    """Append new purchases from the run's bronze version to silver. Existing rows never change."""
    if existing_version := warehouse.silver.find(run_id):
        return existing_version
    bronze_version = resolve_run_version(warehouse.bronze, run_id)
    require_not_superseded(warehouse.silver, "bronze_version", bronze_version)
    purchases = find_missing_purchases(warehouse, bronze_version, null_safe)
    return warehouse.silver.append(
        purchases, run_id, {"bronze_version": F.lit(bronze_version.number)}
    )


def find_missing_purchases(
    warehouse: Warehouse, bronze_version: Version, null_safe: bool
) -> DataFrame:
    """Return the rows an insert-only merge of the deduplicated bronze version would add to silver.

    Silver has every purchase from the last bronze version it processed, so only rows merged since
    then can be missing. These are compared only against silver rows from the same months.
    """
    bronze = warehouse.bronze
    silver_version = warehouse.silver.latest()
    if silver_version is None:
        return dedup.to_silver(bronze.read(bronze_version))
    is_unmatchable = F.lit(False) if null_safe else dedup.has_null_purchase_key()
    existing = warehouse.silver.read(silver_version).where(~is_unmatchable)

    merges = bronze.merges_between(
        silver_version.counts.get("bronze_version", 0), bronze_version
    )
    if merges is None:
        orders = bronze.read(bronze_version)
    else:
        orders = (
            bronze.lasting_changes(merges).select(*ORDER_COLUMNS).where(~is_unmatchable)
        )
        max_changed_rows = sum(
            m.counts["inserted_rows"] + m.counts["updated_rows"] for m in merges
        )
        existing = existing.where(
            dedup.in_months(dedup.collect_order_months(bronze.changes(merges)))
        )
        existing = prefilter_by_keys(
            existing, PURCHASE_KEY, bronze.changes(merges), max_changed_rows
        )
        if not null_safe:
            orders = orders.unionByName(
                bronze.read(bronze_version).where(is_unmatchable)
            )
    missing = dedup.deduplicate_new_purchases(
        orders, existing, dedup.dedup_sort_order()
    )
    return dedup.with_calendar_columns(missing)


def write_customer_table(
    table: Table, rows: DataFrame, commit_id: str, **lineage: int | None
) -> Version:
    """Overwrite a table of gold rows, recording their total spend and source versions."""
    lineage_exprs = {
        name: F.lit(number).cast("bigint") for name, number in lineage.items()
    }
    metric_exprs = {"total_amount": money.total_or_zero("total_spent")}
    return table.overwrite(rows, commit_id, metric_exprs | lineage_exprs)


def backfill_gold(
    history_table: Table, silver: DataFrame, dates: Sequence[date], run_id: str
) -> Version:
    """Write a gold snapshot for each date, leaving snapshots for other dates unchanged."""
    if existing_version := history_table.find(run_id):
        return existing_version
    with scratch_scope(history_table.spark):
        snapshots = gold_history(silver, dates)
        return history_table.append(
            snapshots, run_id, split_by=F.col("as_of"), replacing=dates
        )


def month_ends_before(day: date, num_months: int) -> list[date]:
    """Return the last `num_months` month-end dates before `day`, oldest first."""
    month_ends = []
    for _ in range(num_months):
        day = day.replace(day=1) - timedelta(days=1)
        month_ends.append(day)
    return month_ends[::-1]


def _update_gold(
    warehouse: Warehouse,
    as_of: date,
    run_id: str,
    null_safe: bool,
    thresholds: SpendThresholds,
) -> Version:
    """Compute gold rows from the run's silver version and upsert them into the gold table."""
    gold = warehouse.gold
    silver_version = warehouse.silver.find(run_id)
    require_not_superseded(gold, "silver_version", silver_version)
    lineage = {"silver_version": silver_version.number}
    with scratch_scope(warehouse.spark):
        customers = to_gold(warehouse.silver.read(silver_version), as_of, thresholds)
        if gold.latest():
            customers = upsert(gold.read(), customers, CUSTOMER_KEY, null_safe)
        elif silver_version.number == 1:
            lineage[REBUILD_VERSION_KEY] = silver_version.counts["bronze_version"]
        return write_customer_table(gold, customers, run_id, **lineage)
