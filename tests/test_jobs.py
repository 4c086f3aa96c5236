"""Tests for failure handling and reruns in the scheduled and declarative jobs."""

from datetime import date, datetime, timedelta

import pytest
from ordermill.plans import declarative
from ordermill.plans.ingest import ingest
from ordermill.queries.jobs import orders_job_schedule
from ordermill.sources.schemas import INCOMING_ORDERS
from tests.compare import assert_rows_equal
from tests.samples import (
    JAN,
    SHOP_CSV,
    SHOP_GOLD,
    SHOP_SEGMENTS,
    TODAY,
    frame,
    land,
    shop_orders,
    write_tables,
)

# A refund with no matching purchase, which makes gold fail the quality gate.
REFUND_LINE = "519,11,Ashby,2026-03-01,-50\n"


def test_second_refresh_overwrites_declarative_datasets(warehouse, tmp_path):
    incomplete_and_zero_amount_lines = (
        "519,41,,2026-03-01,50\n520,11,Ashby,2026-03-15,0\n"
    )
    landing = land(
        tmp_path / "landing", shop=SHOP_CSV + incomplete_and_zero_amount_lines
    )
    declarative.refresh_datasets(warehouse, landing, "first")
    assert warehouse.metrics.values("first", declarative.VALIDATED) == {
        "written_rows": 19,
        "valid_amount_passed": 18,
        "valid_amount_failed": 1,
        "valid_customer_passed": 19,
        "valid_customer_failed": 0,
    }
    land(tmp_path / "landing", shop=SHOP_CSV)
    metrics_df = declarative.refresh_datasets(warehouse, landing, "second")
    assert_rows_equal(metrics_df, [row[:6] for row in SHOP_GOLD])


def test_ingest_accepts_very_large_amounts(warehouse, tmp_path):
    for run_id, amounts, total in [
        ("a", [1e17, 1e300], 1e300),
        ("b", [1e17, 16.0], 1e17 + 16),
    ]:
        csv_text = "\n".join(
            ["id,amount", *(f"{i},{amount}" for i, amount in enumerate(amounts))]
        )
        ingest(warehouse, land(tmp_path / run_id, orders=csv_text), run_id)
        assert_rows_equal(
            warehouse.bronze.read().select("id", "amount"), enumerate(amounts)
        )
        assert warehouse.metrics.values(run_id, "ingest")["total_amount"] == total


def test_each_delivery_runs_with_its_own_date_and_model_version(spark, tmp_path):
    deliveries = {
        date(2026, 3, 1): [(1, 11, JAN, -50.0, "Ashby")],
        TODAY: shop_orders(),
        TODAY + timedelta(10): [(2, 11, JAN, 50.0, None)],
    }
    incoming = [
        (
            *order,
            100 * delivery_no + i,
            delivery_no,
            datetime(day.year, day.month, day.day, 23),
        )
        for delivery_no, (day, orders) in enumerate(deliveries.items(), start=1)
        for i, order in enumerate(orders)
    ]
    write_tables(tmp_path, {"incoming_orders": incoming})
    later_segments = [(*row[:6], row[6] + 10, *row[7:]) for row in SHOP_SEGMENTS]
    assert_rows_equal(
        orders_job_schedule(spark, str(tmp_path)),
        [(2, TODAY, 1, *row) for row in SHOP_SEGMENTS]
        + [(3, TODAY + timedelta(10), 2, *row) for row in later_segments],
    )


def make_todays_deliveries(spark, *deliveries):
    incoming = [
        (
            *order,
            100 * delivery_no + i,
            delivery_no,
            datetime(TODAY.year, TODAY.month, TODAY.day, 12),
        )
        for delivery_no, orders in enumerate(deliveries, start=1)
        for i, order in enumerate(orders)
    ]
    return frame(spark, incoming, INCOMING_ORDERS)
