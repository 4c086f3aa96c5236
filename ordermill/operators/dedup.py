"""Bronze to silver: deduplicate orders to one row per purchase."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import is_hot_key
from ordermill.sources.schemas import ORDER_COLUMNS, PURCHASE_KEY


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to `order_by`, treating nulls as equal.

    Spark drops duplicates within each input partition before the shuffle, so even a hot key sends
    at most one row per partition to the final task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def purchase_key_hash() -> Column:
    """Hash the purchase key as a sort prefix: Spark sorts fastest on a high-cardinality prefix."""
    return F.xxhash64(*PURCHASE_KEY)


def deduplicate_purchases(
    orders: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per purchase key, avoiding skew from high-volume customers."""
    hashed = orders.withColumn("_digest", purchase_key_hash())
    return deduplicate_by_key(hashed, ["_digest", *PURCHASE_KEY], order_by).drop(
        "_digest"
    )


def deduplicate_new_purchases(
    orders: DataFrame, existing: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row of each purchase not already in `existing`, using null-safe matching.

    Existing purchases sort before their duplicates, so one shuffle deduplicates and anti-joins.
    """
    existing_keys = existing.select(*PURCHASE_KEY, F.lit(False).alias("_new"))
    combined = orders.withColumn("_new", F.lit(True)).unionByName(
        existing_keys, allowMissingColumns=True
    )
    return (
        deduplicate_purchases(combined, ["_new", *order_by]).where("_new").drop("_new")
    )


def has_null_purchase_key() -> Column:
    """Check for a null customer, date or amount, which never matches in an equi-join."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in PURCHASE_KEY))


def dedup_sort_order() -> list[Column]:
    """Return the tie-breakers that make deduplication independent of input order."""
    return [F.asc_nulls_last("id"), F.asc_nulls_last("city")]


def order_month() -> Column:
    """Return the order month as a string such as 2026-03-01, or 'none' for a null date."""
    return F.expr("coalesce(string(trunc(order_date, 'month')), 'none')")


def collect_order_months(orders: DataFrame) -> list[str]:
    """Collect the distinct `order_month` values. The date is part of the purchase key."""
    return [month for (month,) in orders.select(order_month()).distinct().collect()]


def in_months(months: Sequence[str]) -> Column:
    """Check whether `order_month` is in `months`, without casting every date to a string."""
    month_starts = [F.lit(month).cast("date") for month in months if month != "none"]
    month_matches = F.trunc("order_date", "month").isin(month_starts)
    return F.when(F.isnull("order_date"), "none" in months).otherwise(month_matches)


def with_calendar_columns(orders: DataFrame) -> DataFrame:
    """Project orders to the silver schema: the five order columns plus month and year."""
    return orders.select(
        *ORDER_COLUMNS,
        F.month("order_date").alias("order_month"),
        F.year("order_date").alias("order_year"),
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Deduplicate stored orders on the purchase key and add month and year.

    Non-skewed rows are partitioned by customer. Co-locating their purchases lets gold's totals be
    partially aggregated before the next shuffle, so the orders are shuffled once instead of twice.
    Customers with too many orders for one task are partitioned by the full purchase key instead.
    """
    is_hot_customer = is_hot_key(bronze, ["customer_id"])
    non_skewed = bronze.where(~is_hot_customer).repartition("customer_id")
    purchases = deduplicate_by_key(
        non_skewed, PURCHASE_KEY, dedup_sort_order()
    ).unionByName(
        deduplicate_purchases(bronze.where(is_hot_customer), dedup_sort_order())
    )
    return with_calendar_columns(purchases)
