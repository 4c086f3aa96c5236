"""Customer reports: cross-city rollups, value band transitions and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.functions.bands import value_band
from ordermill.functions.sorting import (
    desc_nulls_last_keys,
    asc_nulls_last_keys,
    sort_key,
)
from ordermill.operators.joins import full_outer_join_as_structs
from ordermill.operators.ordering import with_ranks
from ordermill.sources.schemas import CUSTOMER_KEY


def rollup(gold: DataFrame) -> DataFrame:
    """Aggregate gold into one profile per customer. `main_city` is their highest-spend city."""
    top_city_sort_key = F.min(
        sort_key([*desc_nulls_last_keys("total_spent"), *asc_nulls_last_keys("city")])
    )
    customers = (
        gold.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("city_count"),
            top_city_sort_key["city"].alias("main_city"),
            F.sum("total_orders").alias("total_orders"),
            money.total("total_spent").alias("total_spent"),
            F.max("last_order_date").alias("last_order_date"),
        )
        .withColumn("customer_segment", value_band(F.col("total_spent")))
    )
    return with_ranks(
        customers, desc_nulls_last_keys("total_spent"), {"overall_rank": []}
    )


def compute_band_transitions(old_gold: DataFrame, new_gold: DataFrame) -> DataFrame:
    """Return the customer count and spend change for each pair of old and new value bands."""
    columns = (*CUSTOMER_KEY, "customer_segment", "total_spent")
    joined = full_outer_join_as_structs(
        CUSTOMER_KEY, old=old_gold.select(*columns), new=new_gold.select(*columns)
    )
    spend_change = F.sum(money.delta_cents("new.total_spent", "old.total_spent")) / 100
    return joined.groupBy(
        F.coalesce("old.customer_segment", F.lit("Absent")).alias("old_segment"),
        F.coalesce("new.customer_segment", F.lit("Absent")).alias("new_segment"),
    ).agg(F.count("*").alias("customer_count"), spend_change.alias("spend_change"))


def compute_cohort_retention(silver: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first-order month.

    Orders are pre-aggregated to one row per customer and month, so the size of each window
    partition is bounded by the number of months.
    """
    monthly_spend = (
        silver.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= as_of))
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum(money.cents("amount")).alias("cents"))
    )
    cohorts = (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active_customers"),
            F.expr("coalesce(sum(cents), 0) AS cents"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    cohort_size = F.first("active_customers").over(cohort_window)
    return cohorts.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        money.from_cents("cents").alias("revenue"),
        (F.sum("cents").over(cohort_window) / 100 / cohort_size).alias(
            "spend_per_customer"
        ),
    )
