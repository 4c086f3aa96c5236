"""City-level business reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.functions.bands import VALUE_LABELS, label_column
from ordermill.functions.sorting import desc_nulls_last_keys
from ordermill.functions.spelling import normalise_text
from ordermill.operators.joins import lookup_join
from ordermill.operators.ordering import with_ranks
from ordermill.sources.scratch import stage_with_stats


def build_leaderboards(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each city's `top_n` customers by spend from persisted gold, including ties.

    Ranks are computed on each city's highest distinct totals and then joined back, which avoids
    sorting a large city or a large group of tied rows in a single task.
    """
    spend_window = Window.partitionBy("city").orderBy(F.desc("total_spent"))
    preceding_row_count = F.sum("count").over(spend_window) - F.col("count")
    top_totals = (
        gold.dropna(subset=["city", "total_spent"])
        .groupBy("city", "total_spent")
        .count()
        .withColumn("place", F.row_number().over(spend_window))
        .where(F.col("place") <= top_n)
        .select("city", "total_spent", (preceding_row_count + 1).alias("city_rank"))
        .where(F.col("city_rank") <= top_n)
    )
    return lookup_join(
        gold.drop("city_rank"), top_totals, ["city", "total_spent"], "inner"
    ).select(
        "city",
        "customer_id",
        F.col("city_rank").cast("int"),
        "total_spent",
        "customer_segment",
    )


def build_scorecard(gold: DataFrame) -> DataFrame:
    """Return each city's customer count per value band, order count, revenue and revenue rank."""
    band = F.col("customer_segment")
    city_metrics = gold.groupBy("city").agg(
        *(
            F.count_if(band == label).alias(label_column(label))
            for label in VALUE_LABELS
        ),
        F.sum("total_orders").alias("total_orders"),
        money.total_or_zero("total_spent").alias("revenue"),
    )
    return with_ranks(
        city_metrics, desc_nulls_last_keys("revenue"), {"revenue_rank": []}
    )


def compute_monthly_revenue(silver: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue by month and city, ranking cities in each month."""
    month_columns = ["order_year", "order_month"]
    monthly_metrics = (
        silver.where("order_date IS NOT NULL")
        .groupBy(*month_columns, "city")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_distinct("customer_id").alias("customer_count"),
            money.total_or_zero("amount").alias("revenue"),
        )
    )
    return with_ranks(
        monthly_metrics,
        desc_nulls_last_keys("revenue"),
        {"revenue_rank": month_columns},
    )


def find_spelling_variants(gold: DataFrame) -> DataFrame:
    """Find city names that differ only in case, leading or trailing spaces, or Unicode form.

    Each variant has its own customer count and revenue, plus the totals for its normalised
    `city_key`. `main_city` is the variant with the most customers, and `split_customers` counts
    customers who also appear under another variant.
    """
    city_key_window = Window.partitionBy("city_key")
    variant_sort_key = F.struct(-F.col("customer_count"), "city")
    variants = stage_with_stats(
        gold.where("city IS NOT NULL")
        .groupBy("city")
        .agg(
            F.count("customer_id").alias("customer_count"),
            money.total_or_zero("total_spent").alias("revenue"),
        )
        .withColumn("city_key", normalise_text(F.trim("city")))
        .select(
            "*",
            F.count("*").over(city_key_window).alias("spellings"),
            F.min(variant_sort_key).over(city_key_window)["city"].alias("main_city"),
            (F.sum(money.cents("revenue")).over(city_key_window) / 100).alias(
                "key_revenue"
            ),
        )
        .where("spellings > 1")
    )
    customer_cities = gold.where("customer_id IS NOT NULL").select(
        "customer_id", "city"
    )
    customer_window = Window.partitionBy("city_key", "customer_id")
    customer_counts = (
        lookup_join(customer_cities, variants, ["city"], "inner")
        .select(
            "city",
            (F.count("*").over(customer_window) > 1).alias("split"),
            (F.min("city").over(customer_window) == F.col("city")).alias("first"),
        )
        .groupBy("city")
        .agg(F.count_if("split").alias("split"), F.count_if("first").alias("first"))
    )
    return variants.frame.join(customer_counts, "city", "left").select(
        "city_key",
        "city",
        "main_city",
        "customer_count",
        F.expr("coalesce(split, 0) AS split_customers"),
        "revenue",
        F.coalesce(F.sum("first").over(city_key_window), F.lit(0)).alias(
            "key_customers"
        ),
        "key_revenue",
    )
