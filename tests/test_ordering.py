"""Tests for range-partitioned ranks and running totals against brute-force Python results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.functions.sorting import desc_nulls_last_keys, asc_nulls_last_keys
from ordermill.operators import ordering
from ordermill.operators.ordering import with_ranks, with_running_total
from ordermill.sources.scratch import measure_size
from tests.compare import assert_rows_equal, get_query_plan, collect_rows
from tests.samples import frame

SCHEMA = "no bigint, city string, spend double"


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 10)


@pytest.fixture
def rows():
    """Generate skewed rows: about half share one city, and half share one spend value."""
    rng = random.Random(5)
    return [
        (
            row_no,
            rng.choice(["Ash", "Ash", "Ash", "", "😀", None]),
            rng.choice(
                [600.0] * 10 + [None, 0.0, *(rng.uniform(-9, 2000) for _ in range(8))]
            ),
        )
        for row_no in range(900)
    ]


def descending_sort_key(spend):
    return float("inf") if spend is None else -spend


def test_ranks_match_brute_force_and_ties_span_partitions(spark, rows):
    ranks = {"overall": [], "in_city": ["city"]}
    ranked_df = with_ranks(
        frame(spark, rows, SCHEMA), desc_nulls_last_keys("spend"), ranks
    )
    assert "SinglePartition" not in get_query_plan(ranked_df)
    actual = collect_rows(ranked_df.withColumn("task", F.spark_partition_id()))

    def add_expected_ranks(row):
        preceding_cities = [
            city
            for _, city, spend in rows
            if descending_sort_key(spend) < descending_sort_key(row[2])
        ]
        return *row, len(preceding_cities) + 1, preceding_cities.count(row[1]) + 1

    assert_rows_equal((row[:-1] for row in actual), map(add_expected_ranks, rows))
    assert max(Counter(row[-1] for row in actual).values()) < len(rows) / 4


def test_ranks_equal_row_numbers_for_unique_sort_keys(spark, rows, without_broadcasts):
    sort_keys = [*desc_nulls_last_keys("spend"), *asc_nulls_last_keys("city"), "no"]
    ranked_df = with_ranks(
        frame(spark, rows, SCHEMA), sort_keys, {"position": []}, "bigint"
    )
    rows.sort(
        key=lambda row: (
            descending_sort_key(row[2]),
            row[1] is None,
            row[1] or "",
            row[0],
        )
    )
    assert_rows_equal(
        ranked_df, [(*row, position) for position, row in enumerate(rows, start=1)]
    )


def test_running_totals_accumulate_across_slices(spark, rows):
    sized = measure_size(frame(spark, rows, SCHEMA))
    running_totals, expected = Counter(), []
    for row_no, city, spend in rows:
        running_totals[city] += row_no - 400
        expected.append((row_no, city, spend, running_totals[city]))
    assert_rows_equal(
        with_running_total(sized, ["city"], "no", F.col("no") - 400, "sum"), expected
    )
