"""The four single-request queries that applications run against customer_segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.operators.gold import is_servable
from ordermill.serving.ranking import (
    PAGE_SIZE,
    RANKING_COLUMNS,
    RANKING_ORDER,
    build_spend_ranking,
)

DEFAULT_LIMIT = 10
MAX_LIMIT = PAGE_SIZE

# Spark's top-k collects offset + limit rows from every partition onto a single node. Above this
# offset, compute the full ranking and filter by position instead.
DEEP_OFFSET = 1_000


def top_customers(
    customers: DataFrame,
    city: str | None = None,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Return one page of the spend ranking for `city`, or for all cities if it is None or empty."""
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}, not {limit}")
    if offset < 0:
        raise ValueError(f"offset must not be negative, but is {offset}")
    filtered = customers.where(F.col("city") == city) if city else customers
    if offset <= DEEP_OFFSET:
        ordered = filtered.where(is_servable()).orderBy(*map(F.expr, RANKING_ORDER))
        page = ordered.offset(offset).limit(limit)
    else:
        in_page = F.col("position").between(offset + 1, offset + limit)
        page = (
            build_spend_ranking(filtered)
            .where(in_page)
            .orderBy("position")
            .limit(limit)
        )
    return page.select(*RANKING_COLUMNS)


def get_segment_counts(segments: DataFrame, cluster: str | None = None) -> DataFrame:
    """Count rows per cluster, optionally filtered to a single cluster."""
    filtered = (
        segments.where(F.col("customer_cluster") == cluster) if cluster else segments
    )
    return filtered.groupBy("customer_cluster").agg(
        F.count("*").alias("customer_count")
    )


def get_customer_profile(
    segments: DataFrame, customer_id: int, all_cities: bool = False
) -> DataFrame:
    """Return a customer's first row by city, or all rows if `all_cities`. Empty if not found."""
    profiles = segments.where(F.col("customer_id") == customer_id).orderBy(
        F.asc_nulls_last("city")
    )
    return profiles if all_cities else profiles.limit(1)


def revenue_by_city(customers: DataFrame) -> DataFrame:
    """Return the exact total spend of servable rows per city."""
    servable = customers.where(is_servable())
    return servable.groupBy("city").agg(money.total("total_spent").alias("revenue"))
