"""Incrementally refresh gold from bronze, with corrections replacing old values.

The transform task only appends to silver, so it double-counts corrected orders. This job produces
the same gold as a full rebuild from bronze, but recomputes only the affected customers.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.bands import DEFAULT_SPEND_THRESHOLDS, SpendThresholds
from ordermill.operators.dedup import to_silver
from ordermill.operators.gold import (
    aggregate_customer_totals,
    rank_customers,
    compute_spend_metrics,
)
from ordermill.operators.joins import lookup_join, full_outer_join_as_structs
from ordermill.operators.merge import REPLACED
from ordermill.plans.transform import REBUILD_VERSION_KEY, write_customer_table
from ordermill.plans.versions import require_not_superseded
from ordermill.sources.schemas import CUSTOMER_KEY
from ordermill.sources.scratch import scratch_scope, stage_dataframe, stage_with_stats
from ordermill.sources.tables import Version
from ordermill.sources.warehouse import Warehouse


def refresh_gold(
    warehouse: Warehouse,
    bronze_version: Version,
    as_of: date,
    run_id: str,
    thresholds: SpendThresholds = DEFAULT_SPEND_THRESHOLDS,
) -> DataFrame:
    """Update gold to match a full rebuild from `bronze_version` and return the changes.

    The changes are also appended to the gold_changes table.
    """
    gold = warehouse.gold
    change_log = warehouse.table("gold_changes")
    new_version = gold.find(run_id)
    if new_version is None:
        require_not_superseded(gold, REBUILD_VERSION_KEY, bronze_version)
        with scratch_scope(warehouse.spark):
            ranked = rank_customers(
                _recompute_customers(warehouse, bronze_version), as_of, bands=thresholds
            )
            new_version = write_customer_table(
                gold, ranked, run_id, **{REBUILD_VERSION_KEY: bronze_version.number}
            )
    changes = compute_gold_changes(
        gold.read(gold.version(new_version.number - 1)), gold.read(new_version)
    )
    return change_log.read_written(change_log.append(changes, run_id))


def compute_gold_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return customer inserts, deletes and updates to orders, spend or date, ignoring ranks."""
    compared_cols = ("total_orders", "total_spent", "last_order_date")
    is_unchanged = " AND ".join(f"old.{name} <=> new.{name}" for name in compared_cols)
    joined = full_outer_join_as_structs(
        CUSTOMER_KEY,
        old=old.select(*CUSTOMER_KEY, *compared_cols, "overall_rank"),
        new=new.select(
            *CUSTOMER_KEY, *compared_cols, "customer_segment", "overall_rank"
        ),
    )
    change_kind = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return joined.where(f"NOT ({is_unchanged})").select(
        *CUSTOMER_KEY,
        change_kind.alias("change_kind"),
        "new.*",
        F.col("old.total_spent").alias("old_total_spent"),
        F.col("old.overall_rank").alias("old_overall_rank"),
    )


def _recompute_customers(warehouse: Warehouse, bronze_version: Version) -> DataFrame:
    """Recompute metrics for customers affected by merges since gold last matched a full rebuild.

    Duplicate purchases share a customer, so customers can be recomputed independently. If gold
    never matched a rebuild, or bronze has changed in other ways, all customers are recomputed.
    """
    bronze = warehouse.bronze
    last_synced_version = warehouse.gold.current().counts.get(REBUILD_VERSION_KEY)
    merges = (
        None
        if last_synced_version is None
        else bronze.merges_between(last_synced_version, bronze_version)
    )
    if merges is None:
        return compute_spend_metrics(
            aggregate_customer_totals(to_silver(bronze.read(bronze_version)))
        )

    customer_id = F.col("customer_id")
    previous_customer_id = F.when(F.isnull(REPLACED), customer_id).otherwise(
        F.col(f"{REPLACED}.customer_id")
    )
    customer_ids = F.explode(F.array(customer_id, previous_customer_id)).alias(
        "customer_id"
    )
    affected_ids = stage_with_stats(
        bronze.changes(merges).select(customer_ids).distinct()
    )

    def join_affected_ids(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, affected_ids, ["customer_id"], how, null_safe=True)

    orders = stage_dataframe(
        join_affected_ids(bronze.read(bronze_version), "left_semi")
    )
    recomputed = compute_spend_metrics(aggregate_customer_totals(to_silver(orders)))
    unaffected = join_affected_ids(
        warehouse.gold.read().select(*recomputed.columns), "left_anti"
    )
    return recomputed.unionByName(unaffected)
