"""Answer a request log in batch with a few joins instead of one query per request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.bands import VALUE_LABELS
from ordermill.operators.dedup import deduplicate_by_key
from ordermill.operators.joins import lookup_join
from ordermill.serving.lookups import DEFAULT_LIMIT, MAX_LIMIT, get_segment_counts
from ordermill.serving.ranking import (
    PAGE_SIZE,
    RANKING_COLUMNS,
    page_number_sql,
    build_spend_ranking,
)

_PAGE_KEY = ("scope", "page_no")


def _rejection_reason() -> Column:
    """Return the rejection reason for a page request, or null if it is valid."""
    return F.when(
        ~F.col("page_limit").between(1, MAX_LIMIT), "limit_out_of_range"
    ).when(F.col("page_offset") < 0, "negative_offset")


def find_rejected_requests(requests: DataFrame) -> DataFrame:
    """The top-customers requests with an invalid limit or offset, and the reason."""
    return (
        requests.where("endpoint = 'top-customers'")
        .select(
            "request_id",
            "page_limit",
            "page_offset",
            _rejection_reason().alias("reason"),
        )
        .where("reason IS NOT NULL")
    )


def answer_top_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows of the spend ranking that each valid top-customers request asks for.

    The ranking is numbered once and bundled into fixed pages, overall (scope null) and per city.
    A request touches at most two of them, however deep its offset is.
    """
    valid_requests = requests.where("endpoint = 'top-customers'").where(
        _rejection_reason().isNull()
    )
    request_ranges = valid_requests.selectExpr(
        "request_id",
        "nullif(city, '') AS scope",
        "coalesce(page_offset, 0) + 1L AS first",
        f"coalesce(page_offset, 0) + coalesce(page_limit, {DEFAULT_LIMIT}L) AS last",
    )
    request_pages = request_ranges.selectExpr(
        "*",
        f"explode(sequence({page_number_sql('first')}, {page_number_sql('last')})) AS page_no",
    )

    entries = build_spend_ranking(customers).selectExpr(
        *RANKING_COLUMNS,
        "stack(2, true, string(NULL), page_no, position, false, city, city_page_no, city_position)"
        " AS (overall, scope, page_no, position)",
    )
    entries = entries.where("overall OR scope IS NOT NULL")
    page_keys = request_pages.select(*_PAGE_KEY).distinct()
    pages = (
        lookup_join(entries, page_keys, _PAGE_KEY, "left_semi", null_safe=True)
        .groupBy(*_PAGE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", *RANKING_COLUMNS))).alias(
                "rows"
            )
        )
    )

    rows_before_page = (F.col("page_no") - 1) * PAGE_SIZE
    start = F.greatest(F.col("first") - rows_before_page, F.lit(1))
    length = F.col("last") - rows_before_page - start + 1
    return lookup_join(request_pages, pages, _PAGE_KEY, "inner", null_safe=True).select(
        "request_id", F.inline(F.slice("rows", start.cast("int"), length.cast("int")))
    )


def answer_segment_counts(requests: DataFrame, segments: DataFrame) -> DataFrame:
    """The size of every cluster, or of the one named, for each customer-segments request."""
    label = F.col("cluster_label")
    clusters = F.when(label != "", F.array(label)).otherwise(F.lit(list(VALUE_LABELS)))
    segment_requests = requests.where("endpoint = 'customer-segments'").select(
        "request_id", F.explode(clusters).alias("customer_cluster")
    )
    return lookup_join(
        segment_requests, get_segment_counts(segments), ["customer_cluster"], "inner"
    ).select("request_id", "customer_cluster", "customer_count")


def answer_profiles(requests: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row per customer request, with the customer's first row by city if found."""
    profile_requests = requests.where("endpoint = 'customer'").select(
        "request_id", "customer_id"
    )
    join_key = ["customer_id"]
    matched = lookup_join(
        segments, profile_requests.select(*join_key).distinct(), join_key, "left_semi"
    )
    profiles = deduplicate_by_key(matched, join_key, [F.asc_nulls_last("city")])
    answers = lookup_join(
        profile_requests, profiles.withColumn("found", F.lit(True)), join_key
    )
    return answers.select(
        "request_id", F.isnotnull("found").alias("found"), *segments.columns
    )
