"""Tests for monetary arithmetic, value and recency bands, and binary search in constant arrays."""

import random
from bisect import bisect_left
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.functions.bands import recency_class, value_band
from ordermill.functions.sorting import with_insertion_index
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import HIGH, LOW, MEDIUM, frame


def column(spark, values, data_type="double"):
    return frame(spark, [(value,) for value in values], f"x {data_type}")


def test_cents_round_half_up_from_decimal_representation(spark):
    rng = random.Random(3)
    amounts = [1.005, -1.005, 2.675, 0.1 + 0.2, 1e-9, -0.0, 123456789012345.6]
    amounts += [round(rng.uniform(-1e6, 1e6), rng.randrange(5)) for _ in range(2000)]
    expected = [
        (x, int((Decimal(repr(x)) * 100).quantize(1, ROUND_HALF_UP))) for x in amounts
    ]
    assert_rows_equal(column(spark, amounts).select("x", money.cents("x")), expected)


def test_totals_are_exact_and_ignore_non_finite_values(spark):
    amounts_df = column(spark, [0.1] * 30 + [nan, inf, -inf, None])
    assert collect_rows(amounts_df.agg(money.total("x"))) == [(3.0,)]


def test_total_handles_large_amounts_without_overflow_or_losing_cents(spark):
    for amounts, total in [([1e17, 16.0], 1e17 + 16), ([1e300, 0.1, -1e300, 0.2], 0.3)]:
        assert collect_rows(column(spark, amounts).agg(money.total("x"))) == [(total,)]


def test_total_without_finite_values_is_null_or_zero(spark):
    totals_df = column(spark, [nan, None]).agg(
        money.total("x"), money.total_or_zero("x")
    )
    assert collect_rows(totals_df) == [(None, 0.0)]


def test_value_band_lower_bounds_are_exclusive(spark):
    bands = {
        600.0: LOW,
        600.01: MEDIUM,
        1200.0: MEDIUM,
        1200.01: HIGH,
        -5.0: LOW,
        None: LOW,
    }
    assert_rows_equal(
        column(spark, bands).select("x", value_band(F.col("x"))), bands.items()
    )


def test_recency_upper_bounds_are_inclusive(spark):
    classes = {-3: "Active", 90: "Active", 91: "Warm", 365: "Warm", 366: "Inactive"}
    classes[None] = "Unknown"
    days_df = column(spark, classes, "int")
    assert_rows_equal(days_df.select("x", recency_class(F.col("x"))), classes.items())


def test_insertion_index_matches_bisect_left(spark):
    for constants in ([], [4], [1, 3, 3, 3, 8, 9, 12, 20]):
        result_df = with_insertion_index(
            column(spark, range(22), "int"), "below", constants, F.col("x")
        )
        assert_rows_equal(
            result_df,
            [(x, bisect_left(constants, x), x in constants) for x in range(22)],
        )
