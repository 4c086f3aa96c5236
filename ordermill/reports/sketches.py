"""Approximate metrics from mergeable sketches, for tables too large to sort every hour."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.sorting import constant_array, with_insertion_index
from ordermill.sources.schemas import CUSTOMER_KEY

PERCENTILES = (25, 50, 75, 90, 99)
ACTIVITY_WINDOWS = (90, 180, 365)

# A quantile's rank error is at most 1/QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 4000

# Number of quantiles used to approximate ranks.
RANK_STEPS = 2000

# Distinct counts are exact up to 2**THETA_BITS, with a standard error of 0.8% above that.
THETA_BITS = 14

_SCOPE = "if(grouping(city) = 1, 'all', 'city') AS scope"


def estimate_spend_quantiles(
    gold: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate spend percentiles, overall and per city. Each is an actual total from its group."""
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregated = (
        gold.where("total_spent IS NOT NULL")
        .rollup("city")
        .agg(
            F.expr(_SCOPE),
            F.count("*").alias("customer_count"),
            F.percentile_approx("total_spent", probabilities, QUANTILE_ACCURACY).alias(
                "spend"
            ),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
    )
    pairs = F.inline(F.arrays_zip("percentile", "spend"))
    return aggregated.select("scope", "city", "customer_count", pairs).select(
        "scope", "city", "percentile", "customer_count", "spend"
    )


def estimate_ranks(gold: DataFrame) -> DataFrame:
    """Estimate each stored row's spend rank to within 0.1% of the row count, without a shuffle.

    The first pass sketches the distribution; the second locates each total among the quantiles.
    """
    customers = gold.where("total_spent IS NOT NULL").select(
        *CUSTOMER_KEY, "total_spent"
    )
    negated_spend = -F.col("total_spent")
    probabilities = constant_array(
        [(step + 0.5) / RANK_STEPS for step in range(RANK_STEPS)], "double"
    )
    row_count, quantiles = customers.agg(
        F.count("*"),
        F.percentile_approx(negated_spend, probabilities, QUANTILE_ACCURACY),
    ).first()
    rank_sql = f"least(bigint(steps / {RANK_STEPS} * {row_count}) + 1, {row_count}) AS approx_rank"
    binned = with_insertion_index(customers, "steps", quantiles or [], negated_spend)
    return binned.selectExpr(*customers.columns, rank_sql)


def estimate_active_customers(
    orders: DataFrame, as_of: date, windows: Sequence[int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Estimate distinct customers in each lookback window (in days), overall and per city.

    Each order is added to one sketch, keyed by its city and the shortest window containing it.
    Longer windows and overall counts are unions of those sketches. Theta sketches are used because
    their estimate depends only on the set of customers, not on row order or duplicates.
    """
    windows = sorted(windows)
    window_days = constant_array(windows, "int")
    is_recent = F.col("order_date").between(
        F.date_sub(F.lit(as_of), windows[-1]), as_of
    )
    recent_orders = orders.where(is_recent & F.isnotnull("customer_id"))
    return (
        with_insertion_index(
            recent_orders, "shortest", windows, F.datediff(F.lit(as_of), "order_date")
        )
        .groupBy("city", "shortest")
        .agg(F.theta_sketch_agg("customer_id", THETA_BITS).alias("buyers"))
        .withColumn(
            "window_days",
            F.explode(F.slice(window_days, F.col("shortest") + 1, len(windows))),
        )
        .groupingSets([["window_days"], ["window_days", "city"]], "window_days", "city")
        .agg(F.expr(_SCOPE), F.theta_union_agg("buyers", THETA_BITS).alias("buyers"))
        .select(
            "scope",
            "city",
            "window_days",
            F.theta_sketch_estimate("buyers").alias("active_customers"),
        )
    )
