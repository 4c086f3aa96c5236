"""Dashboard tiles and the report that combines them after each run."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.bands import recency_class
from ordermill.functions.sorting import (
    desc_nulls_last_keys,
    asc_nulls_last_keys,
    sort_key,
)
from ordermill.operators.gold import is_servable
from ordermill.operators.ordering import with_ranks
from ordermill.operators.quality import compute_distribution
from ordermill.serving.lookups import revenue_by_city, get_segment_counts
from ordermill.serving.ranking import RANKING_ORDER
from ordermill.sources.schemas import CUSTOMER_KEY

LEADERBOARD_SIZE = 10


def build_leaderboard(gold: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top servable customers by spend, with 1-based positions."""
    top_spenders = (
        gold.where(is_servable()).orderBy(*map(F.expr, RANKING_ORDER)).limit(size)
    )
    entry = sort_key([*RANKING_ORDER, "total_orders", "total_spent", "last_order_date"])
    return (
        top_spenders.agg(F.sort_array(F.collect_list(entry)).alias("leaders"))
        .selectExpr("posexplode(leaders)")
        .selectExpr("pos + 1 AS position", "col.*")
        .select(
            "position", *CUSTOMER_KEY, "total_orders", "total_spent", "last_order_date"
        )
    )


def compute_recency_distribution(gold: DataFrame) -> DataFrame:
    """Count gold rows by recency class: active, warm, inactive or unknown."""
    return compute_distribution(
        gold, recency_class(F.col("days_since_last_order")), "recency_class"
    )


def build_report_tiles(gold: DataFrame, segments: DataFrame) -> DataFrame:
    """Union all four tiles into one schema: (tile, position, label, customer_id, value)."""
    tiles = [
        _build_tile(
            "top_customers",
            build_leaderboard(gold),
            "city",
            "total_spent",
            "customer_id",
        ),
        _build_tile("revenue_by_city", revenue_by_city(segments), "city", "revenue"),
        _build_tile(
            "recency",
            compute_recency_distribution(gold),
            "recency_class",
            "customer_count",
        ),
        _build_tile(
            "segments",
            get_segment_counts(segments),
            "customer_cluster",
            "customer_count",
        ),
    ]
    order_by = [
        *desc_nulls_last_keys("value"),
        *asc_nulls_last_keys("customer_id"),
        *asc_nulls_last_keys("label"),
    ]
    entries = with_ranks(
        reduce(DataFrame.unionByName, tiles), order_by, {"position": ["tile"]}
    )
    return entries.select("tile", "position", "label", "customer_id", "value")


def _build_tile(
    name: str, df: DataFrame, label_col: str, value_col: str, customer_col: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS tile",
        f"{label_col} AS label",
        f"bigint({customer_col}) AS customer_id",
        f"double({value_col}) AS value",
    )
