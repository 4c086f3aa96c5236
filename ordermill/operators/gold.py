"""Silver to gold: compute spend, recency, value band and ranks per customer and city."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.functions.bands import (
    DEFAULT_SPEND_THRESHOLDS,
    SpendThresholds,
    value_band,
)
from ordermill.functions.sorting import (
    constant_array,
    desc_nulls_last_keys,
    with_insertion_index,
)
from ordermill.operators.ordering import with_ranks
from ordermill.sources.schemas import CUSTOMER_KEY, GOLD

# The aggregate function used to merge partial totals for each column.
MERGE_AGGREGATES = {
    "total_orders": "sum",
    "priced_orders": "sum",
    "spent_cents": "sum",
    "spent_excess": "sum",
    "last_order_date": "max",
}


def aggregate_customer_totals(orders: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate totals per customer and city, in a form that allows exact incremental updates."""
    cents, excess = money.partial_totals("amount")
    return orders.groupBy(*CUSTOMER_KEY, *extra_keys).agg(
        F.count("*").alias("total_orders"),
        F.count(money.finite_or_null("amount")).alias("priced_orders"),
        cents.alias("spent_cents"),
        excess.alias("spent_excess"),
        F.max("order_date").alias("last_order_date"),
    )


def compute_spend_metrics(totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Derive the published metrics from totals. The average excludes orders without an amount."""
    total_spent = money.from_cents("spent_cents") + F.col("spent_excess")
    return totals.select(
        *extra_keys,
        *CUSTOMER_KEY,
        "total_orders",
        total_spent.alias("total_spent"),
        F.try_divide(total_spent, "priced_orders").alias("avg_order_value"),
        "last_order_date",
    )


def with_recency_and_band(
    metrics: DataFrame,
    as_of: date | Column,
    bands: SpendThresholds = DEFAULT_SPEND_THRESHOLDS,
) -> DataFrame:
    """Add the days from the last order to `as_of`, and the value band."""
    return metrics.withColumns(
        {
            "days_since_last_order": F.datediff(F.lit(as_of), "last_order_date"),
            "customer_segment": value_band(F.col("total_spent"), bands),
        }
    )


def compute_customer_metrics(silver: DataFrame, as_of: date) -> DataFrame:
    """Compute the gold metrics without ranks, which most consumers don't need."""
    return with_recency_and_band(
        compute_spend_metrics(aggregate_customer_totals(silver)), as_of
    )


def rank_customers(
    metrics: DataFrame,
    as_of: date | Column,
    *partition_cols: str,
    bands: SpendThresholds = DEFAULT_SPEND_THRESHOLDS,
) -> DataFrame:
    """Build gold from `compute_spend_metrics` output. Ties share a rank; null spend ranks last.

    Recency and band are added after ranking to keep them out of the shuffle.
    """
    rank_partitions = {
        "city_rank": [*partition_cols, "city"],
        "overall_rank": partition_cols,
    }
    rank_type = GOLD["overall_rank"].dataType.simpleString()
    ranked = with_ranks(
        metrics, desc_nulls_last_keys("total_spent"), rank_partitions, rank_type
    )
    return with_recency_and_band(ranked, as_of, bands).select(
        *partition_cols, *GOLD.names
    )


def to_gold(
    silver: DataFrame, as_of: date, bands: SpendThresholds = DEFAULT_SPEND_THRESHOLDS
) -> DataFrame:
    """Build the gold table from silver purchases."""
    return rank_customers(
        compute_spend_metrics(aggregate_customer_totals(silver)), as_of, bands=bands
    )


def gold_history(silver: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build a point-in-time gold snapshot for each date, from purchases made on or before it.

    Purchases are scanned once, regardless of the number of dates. Each is assigned to the first
    snapshot that includes it. Running totals are then computed per customer and forward-filled
    until the customer's next period with purchases.
    """
    dates = sorted(set(dates))
    date_array = constant_array(dates, "date")
    purchases = silver.where(F.col("order_date") <= dates[-1])
    with_period = with_insertion_index(purchases, "period", dates, F.col("order_date"))
    subtotals = aggregate_customer_totals(with_period, "period")

    window = Window.partitionBy(*CUSTOMER_KEY).orderBy("period")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = subtotals.select(
        *CUSTOMER_KEY,
        "period",
        (F.lead("period", default=len(dates)).over(window) - F.col("period")).alias(
            "lasts"
        ),
        *(
            F.expr(f"{agg_func}({name})").over(running_window).alias(name)
            for name, agg_func in MERGE_AGGREGATES.items()
        ),
    )
    snapshots = running_totals.withColumn(
        "as_of", F.explode(F.slice(date_array, F.col("period") + 1, "lasts"))
    )
    return rank_customers(
        compute_spend_metrics(snapshots, "as_of"), F.col("as_of"), "as_of"
    )


def is_servable() -> Column:
    """Check that a gold row has the fields needed for clustering and serving. City is optional."""
    return F.expr(
        "customer_id IS NOT NULL AND total_spent IS NOT NULL AND last_order_date IS NOT NULL"
    )
