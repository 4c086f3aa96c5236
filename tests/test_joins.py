"""Tests that joins and deduplication on skewed data match naive results and balance partitions."""

import pytest
from pyspark.sql import functions as F

from ordermill.operators import joins
from ordermill.operators.dedup import to_silver
from ordermill.operators.joins import lookup_join, prefilter_by_keys
from tests.compare import assert_rows_equal, get_query_plan, collect_rows
from tests.samples import frame

ROWS = [(key, i) for i, key in enumerate([7] * 40 + [None] * 15 + list(range(30)))]
LOOKUP = {key: f"name {key}" for key in [None, *range(1, 60, 2)]}


def expected_join_rows(how, null_safe):
    def has_match(key):
        return key in LOOKUP and (null_safe or key is not None)

    if how in ("left_semi", "left_anti"):
        return [row for row in ROWS if has_match(row[0]) == (how == "left_semi")]
    joined_rows = [(key, i, LOOKUP[key] if has_match(key) else None) for key, i in ROWS]
    return [row for row in joined_rows if how == "left" or has_match(row[0])]


def join(spark, how, null_safe=False, rare=False):
    df = frame(spark, ROWS, "key bigint, no int")
    lookup_df = frame(spark, LOOKUP.items(), "key bigint, name string")
    return lookup_join(df, lookup_df, ["key"], how, null_safe, rare)


def largest_partition_fraction(df):
    sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_hot_keys_preserves_join_results(
    spark, without_broadcasts, how, null_safe
):
    assert_rows_equal(join(spark, how, null_safe), expected_join_rows(how, null_safe))


def test_small_lookup_is_broadcast_without_shuffle(spark):
    plan = get_query_plan(join(spark, "left"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_is_not_broadcast(spark, without_broadcasts):
    assert "Broadcast" not in get_query_plan(join(spark, "inner"))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_medium_lookup_broadcasts_only_a_bitmap(
    spark, without_broadcasts, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", joins.WORD_BYTES)
    joined_df = join(spark, how, null_safe=True, rare=True)
    plan = get_query_plan(joined_df)
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin" in plan
    assert_rows_equal(joined_df, expected_join_rows(how, null_safe=True))


def test_prefilter_stays_selective_with_more_keys_than_bitmap_words(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100 * joins.WORD_BYTES)
    filtered_df = prefilter_by_keys(spark.range(20_000), ["id"], spark.range(500), 500)
    assert filtered_df.where("id < 500").count() == 500 and filtered_df.count() < 2500


def test_hot_keys_are_detected_by_row_fraction_not_row_count(spark):
    df = spark.range(1_000_000).selectExpr("if(id % 3 = 0, -1, id % 100) AS key")
    bucket_counts_df = df.select(
        "key", joins.salt_bucket_count(df, ["key"]).alias("lanes")
    )
    assert_rows_equal(bucket_counts_df.where("lanes > 1").distinct(), [(-1, 8)])


def test_prefilter_uses_grouping_semantics_for_nan_zero_and_null(spark):
    df = frame(spark, [(float("nan"),), (-0.0,), (None,), (1.0,)], "amount double")
    keys_df = frame(spark, [(-float("nan"),), (0.0,), (None,)], "amount double")
    assert prefilter_by_keys(df, ["amount"], keys_df, 3).count() == 3


def test_prefilter_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        prefilter_by_keys(
            spark.range(3), ["id"], spark.range(3).selectExpr("int(id) AS id"), 3
        )


def test_join_distributes_hot_key_across_partitions(
    spark, without_broadcasts, fixed_partitions
):
    df = spark.range(0, 6000, 1, 8).selectExpr("if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(6000).selectExpr("id AS key")
    assert (
        largest_partition_fraction(lookup_join(df, lookup_df, ["key"], "inner")) < 0.3
    )


def test_deduplication_distributes_hot_customer_across_partitions(
    spark, fixed_partitions
):
    bronze_df = spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 1, id DIV 6 + 2) AS customer_id",
        "DATE '2026-01-15' AS order_date",
        "double(id) AS amount",
        "'Ash' AS city",
    )
    assert largest_partition_fraction(to_silver(bronze_df)) < 0.2
