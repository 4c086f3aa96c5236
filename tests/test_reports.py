"""Test reports on a small set of orders against manually calculated results."""

from datetime import date, datetime

import pytest

from ordermill.queries import gold, ml, reports
from tests.compare import assert_rows_equal
from tests.samples import (
    FEB,
    HIGH,
    JAN,
    LOW,
    MAR,
    MEDIUM,
    make_delivery_rows,
    write_tables,
)

COMPOSED = "Öl"
DECOMPOSED = "O\N{COMBINING DIAERESIS}l"
STORED = [
    (1, 1, JAN, 500.0, COMPOSED),
    (2, 1, JAN, 500.0, COMPOSED),
    (3, 1, MAR, 100.0, DECOMPOSED),
    (4, 2, JAN, 700.0, COMPOSED),
    (5, None, FEB, 30.0, " öL "),
    (6, 3, FEB, 2000.0, "Ol"),
    (7, 3, date(2026, 5, 1), -100.0, "Ol"),
]
INCOMING = [(1, 1, JAN, 800.0, COMPOSED), (4, 4, FEB, 700.0, "Ol")]


def make_spend_model(version, *spends):
    centroids = [[0.0, spend, 0.0, 0.0] for spend in spends]
    return version, datetime(2025, 1, 1), [0.0] * 4, [1e9, 1.0, 1e9, 1e9], centroids


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("handful")
    models = [
        make_spend_model(1, 100.0, 500.0, 700.0),
        make_spend_model(2, 100.0, 600.0, 1900.0),
    ]
    tables = {"bronze_orders": STORED, "incoming_orders": make_delivery_rows(*INCOMING)}
    write_tables(path, tables | {"segment_models": models})
    return str(path)


def test_groups_city_spelling_variants(spark, folder):
    assert_rows_equal(
        reports.city_spelling_variants(spark, folder),
        [
            ("öl", COMPOSED, COMPOSED, 2, 1, 1200.0, 2, 1330.0),
            ("öl", DECOMPOSED, COMPOSED, 1, 1, 100.0, 2, 1330.0),
            ("öl", " öL ", COMPOSED, 0, 0, 30.0, 2, 1330.0),
        ],
    )


def test_computes_cohort_retention(spark, folder):
    assert_rows_equal(
        reports.customer_cohort_retention(spark, folder),
        [
            (date(2026, 1, 1), 0, 2, 2, 1.0, 1200.0, 600.0),
            (date(2026, 1, 1), 2, 2, 1, 0.5, 100.0, 650.0),
            (date(2026, 2, 1), 0, 1, 1, 1.0, 2000.0, 2000.0),
        ],
    )


def test_counts_band_transitions(spark, folder):
    assert_rows_equal(
        reports.band_migration(spark, folder),
        [
            (LOW, HIGH, 1, 800.0),
            (LOW, LOW, 2, 0.0),
            (HIGH, HIGH, 1, 0.0),
            (MEDIUM, "Absent", 1, -700.0),
            ("Absent", MEDIUM, 1, 700.0),
        ],
    )


def test_reconciles_order_counts_and_revenue_across_layers(spark, folder):
    assert_rows_equal(
        reports.layer_reconciliation(spark, folder),
        [
            (COMPOSED, 3, 1700.0, 2, 1200.0, 2, 2, 1200.0),
            (DECOMPOSED, 1, 100.0, 1, 100.0, 1, 1, 100.0),
            (" öL ", 1, 30.0, 1, 30.0, 1, 0, 0.0),
            ("Ol", 2, 1900.0, 2, 1900.0, 1, 2, 1900.0),
        ],
    )


def test_compares_model_versions(spark, folder):
    # Only the first model labels the customer who spent 700 as high value.
    comparison = ml.ml_model_comparison(spark, folder)
    assert_rows_equal(
        comparison.drop("within_ss"), [(1, 2, 1, 1, None), (2, 1, 2, 1, 1)]
    )
    # The second model has one two-customer cluster, whose members differ only in total spend
    # and average order value, each by 200.
    expected_inertia = 2 * 100**2 / 450_000 + 2 * 100**2 / 96_718.75
    assert comparison.where("model_version = 2").first().within_ss == pytest.approx(
        expected_inertia
    )


def test_second_null_safe_run_creates_no_duplicates(spark, folder):
    merged = gold.transform_null_safe(spark, folder)
    assert_rows_equal(
        merged.select(
            "customer_id", "total_orders", "total_spent", "overall_rank", "action"
        ),
        [
            (3, 2, 1900.0, 1, "updated"),
            (1, 2, 1300.0, 2, "updated"),
            (2, 1, 700.0, 3, "updated"),
            (4, 1, 700.0, 3, "inserted"),
            (1, 1, 100.0, 5, "updated"),
            (None, 1, 30.0, 6, "updated"),
        ],
    )
