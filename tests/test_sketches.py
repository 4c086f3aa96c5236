"""Compare sketch-based approximations with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from ordermill.queries import reports
from ordermill.queries.inputs_sql import GOLD
from ordermill.reports.sketches import (
    ACTIVITY_WINDOWS,
    PERCENTILES,
    estimate_active_customers,
)
from tests.compare import assert_rows_equal, connect, collect_rows
from tests.samples import TODAY


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def fetch_customers_by_spend(data_dir):
    sql = f"SELECT customer_id, city, total_spent FROM {GOLD} WHERE total_spent IS NOT NULL"
    return fetch(data_dir, f"{sql} ORDER BY total_spent")


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for _, city, spend in fetch_customers_by_spend(data_dir):
        groups["all", None].append(spend)
        groups["city", city].append(spend)

    actual = collect_rows(reports.approx_spend_quantiles(spark, data_dir))
    assert_rows_equal(
        (row[:3] for row in actual), [(*key, p) for key in groups for p in PERCENTILES]
    )
    for scope, city, percentile, count, spend in actual:
        spends = groups[scope, city]
        min_rank = bisect_left(spends, spend) + 1
        max_rank = bisect_right(spends, spend)
        tolerance = 0.001 * count + 1
        assert count == len(spends) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_ranks_are_monotonic_and_within_tolerance(spark, data_dir):
    rows = fetch_customers_by_spend(data_dir)
    spends = [spend for *_, spend in rows]
    actual = collect_rows(reports.approx_overall_rank(spark, data_dir))
    assert_rows_equal((row[:3] for row in actual), rows)

    ranks = sorted({row[2:] for row in actual}, reverse=True)
    assert len(ranks) == len(set(spends))
    assert [rank for _, rank in ranks] == sorted(rank for _, rank in ranks)
    for spend, rank in ranks:
        exact_rank = len(spends) - bisect_right(spends, spend) + 1
        assert (
            1 <= rank <= len(spends)
            and abs(rank - exact_rank) <= 0.001 * len(spends) + 1
        )


def test_active_customer_counts_are_exact_at_low_cardinality(spark, data_dir):
    active_customers = defaultdict(set)
    sql = "SELECT customer_id, city, order_date FROM bronze_orders WHERE order_date IS NOT NULL"
    for customer_id, city, order_date in fetch(
        data_dir, f"{sql} AND customer_id IS NOT NULL"
    ):
        for window_days in ACTIVITY_WINDOWS:
            if 0 <= (TODAY - order_date).days <= window_days:
                active_customers["all", None, window_days].add(customer_id)
                active_customers["city", city, window_days].add(customer_id)
    expected = [
        (*key, len(customer_ids)) for key, customer_ids in active_customers.items()
    ]
    assert_rows_equal(reports.approx_active_customers(spark, data_dir), expected)


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    orders = spark.range(150_000).selectExpr(
        "id AS customer_id", "DATE '2026-03-15' AS order_date", "string(id % 2) AS city"
    )
    estimates = collect_rows(estimate_active_customers(orders, TODAY, [90]))
    for scope, _, _, estimate in estimates:
        assert estimate == pytest.approx(
            150_000 if scope == "all" else 75_000, rel=0.03
        )
    assert_rows_equal(
        estimate_active_customers(orders.union(orders).repartition(3), TODAY, [90]),
        estimates,
    )
