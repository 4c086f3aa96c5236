"""Reconciliation of order counts and amounts across layers and between jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.operators.dedup import (
    has_null_purchase_key,
    purchase_key_hash,
    to_silver,
)
from ordermill.operators.gold import (
    aggregate_customer_totals,
    is_servable,
    compute_spend_metrics,
)
from ordermill.operators.joins import lookup_join, full_outer_join_as_structs
from ordermill.operators.quality import filter_complete_orders
from ordermill.sources.schemas import CUSTOMER_KEY, ORDER_COLUMNS, PURCHASE_KEY


def find_duplicate_purchases(bronze: DataFrame) -> DataFrame:
    """Find duplicate purchases and the amount that deduplication removes for each.

    Distinct counts are expensive, so they are computed only for duplicated purchase keys.
    """
    duplicate_keys = (
        bronze.groupBy(*PURCHASE_KEY).count().where("count > 1").drop("count")
    )
    duplicates = lookup_join(
        bronze, duplicate_keys, PURCHASE_KEY, "left_semi", null_safe=True
    )
    return (
        duplicates.groupBy(*PURCHASE_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_distinct("city").alias("distinct_cities"),
            F.min("id").alias("kept_id"),
        )
        .withColumn("removed_amount", F.expr("amount * (copies - 1)"))
    )


def find_stale_purchases(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Find silver rows that will be stale or duplicated after the next transform run.

    The reason is "superseded" if the purchase is no longer in bronze, or "doubled" if its key
    contains a null, which causes the insert-only merge to insert it again.
    """
    # A struct key makes the join null-safe and lets it reuse the shuffle from `distinct`.
    join_keys = {"digest": purchase_key_hash(), "purchase": F.struct(*PURCHASE_KEY)}
    bronze_keys = (
        bronze.withColumns(join_keys)
        .select(*join_keys)
        .distinct()
        .withColumn("current", F.lit(True))
    )
    joined = silver.withColumns(join_keys).join(bronze_keys, list(join_keys), "left")
    reason = F.when(F.isnull("current"), "superseded").when(
        has_null_purchase_key(), "doubled"
    )
    return joined.select(*ORDER_COLUMNS, reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def reconcile_layers_by_city(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Compare row counts and amounts per city across bronze, silver, gold and servable rows.

    Gold counts each silver row exactly once, so the silver totals are derived from gold.
    """
    bronze_totals = bronze.groupBy("city").agg(
        F.count("*").alias("bronze_rows"), money.total("amount").alias("bronze_amount")
    )
    flagged_gold = gold.withColumn("served", is_servable())
    gold_totals = flagged_gold.groupBy("city").agg(
        F.sum("total_orders").alias("silver_rows"),
        money.total("total_spent").alias("silver_amount"),
        F.count("*").alias("gold_rows"),
        F.expr("sum(if(served, total_orders, 0))").alias("served_orders"),
        money.total("if(served, total_spent, 0)").alias("served_amount"),
    )
    joined = full_outer_join_as_structs(
        ["city"], raw=bronze_totals, refined=gold_totals
    )
    return joined.select("city", "raw.*", "refined.*").fillna(0)


def find_job_mismatches(orders: DataFrame) -> DataFrame:
    """Find customers whose stored orders total differently in the scheduled and declarative jobs.

    The scheduled job drops duplicates and keeps incomplete orders; the declarative job keeps
    duplicates and drops incomplete orders.
    """
    batch, declarative = (
        compute_spend_metrics(aggregate_customer_totals(df)).selectExpr(
            *CUSTOMER_KEY, "total_orders AS orders", "total_spent AS spent"
        )
        for df in (to_silver(orders), filter_complete_orders(orders))
    )
    return (
        full_outer_join_as_structs(CUSTOMER_KEY, batch=batch, declarative=declarative)
        .where("NOT batch <=> declarative")
        .selectExpr(
            *CUSTOMER_KEY,
            "batch.orders AS batch_orders",
            "batch.spent AS batch_spent",
            "declarative.orders AS declarative_orders",
            "declarative.spent AS declarative_spent",
            """CASE WHEN declarative IS NULL THEN 'batch_only'
                    WHEN batch IS NULL THEN 'declarative_only'
                    ELSE 'different' END AS verdict""",
        )
    )
