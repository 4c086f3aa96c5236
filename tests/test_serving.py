"""Test individual lookups, their query plans, and per-run reports."""

import pytest

from ordermill.ml.features import Scaling
from ordermill.ml.model import SegmentModel
from ordermill.plans.publish import publish_report
from ordermill.plans.segment import publish_segments
from ordermill.serving import lookups
from ordermill.sources.schemas import GOLD
from ordermill.sources.scratch import stage_dataframe
from tests.compare import assert_rows_equal, get_query_plan, collect_rows
from tests.samples import JAN, SHOP_GOLD, frame

RANKING = [
    (9, "Elm", 80.0),
    (1, "", 50.0),
    (1, "Ash", 50.0),
    (1, None, 50.0),
    (2, "Ash", 50.0),
]


@pytest.fixture(scope="module")
def customers(spark):
    rows = [
        (*row, JAN, 1)
        for row in [(None, "Ash", 99.0), (3, "Ash", None), *RANKING[::-1]]
    ]
    metrics_ddl = "total_spent double, last_order_date date, total_orders bigint"
    return stage_dataframe(
        frame(spark, rows, f"customer_id bigint, city string, {metrics_ddl}")
    )


def test_pagination_has_no_duplicates_or_gaps_on_ties(customers, monkeypatch):
    monkeypatch.setattr(lookups, "DEEP_OFFSET", 3)
    pages = [
        collect_rows(lookups.top_customers(customers, "", 2, offset))
        for offset in (0, 2, 4, 2**40)
    ]
    assert pages == [RANKING[:2], RANKING[2:4], RANKING[4:], []]


def test_city_page_uses_top_k_with_predicate_pushdown_and_column_pruning(customers):
    page = lookups.top_customers(customers, "Ash")
    plan = get_query_plan(page)
    assert "TakeOrderedAndProject" in plan and "EqualTo(city,Ash)" in plan
    assert "total_orders" not in plan
    assert collect_rows(page) == [RANKING[2], RANKING[4]]


@pytest.mark.parametrize(("limit", "offset"), [(0, 0), (101, 0), (10, -1)])
def test_rejects_invalid_limit_or_offset(customers, limit, offset):
    with pytest.raises(ValueError):
        lookups.top_customers(customers, None, limit, offset)


def test_profile_defaults_to_first_city_in_sort_order(customers):
    profile = lookups.get_customer_profile(customers, 1)
    assert "EqualTo(customer_id,1)" in get_query_plan(profile)
    assert collect_rows(profile.select("city")) == [("",)]
    all_profiles = lookups.get_customer_profile(customers, 1, all_cities=True)
    assert collect_rows(all_profiles.select("city")) == [("",), ("Ash",), (None,)]


def test_report_uses_run_snapshot_after_later_writes(spark, warehouse):
    centroids = tuple((0.0, spend, 0.0, 0.0) for spend in (3000.0, 1000.0, 0.0))
    model = SegmentModel(Scaling((0.0,) * 4, (1.0,) * 4), centroids)
    warehouse.gold.overwrite(frame(spark, SHOP_GOLD, GOLD), "earlier")
    publish_segments(warehouse, "first", model)
    warehouse.gold.overwrite(frame(spark, SHOP_GOLD[1:], GOLD), "second")
    publish_segments(warehouse, "first", model)

    assert_rows_equal(
        publish_report(warehouse, "first").where("position = 1").drop("position"),
        [
            ("top_customers", "Corwen", 41, 3100.0),
            ("revenue_by_city", "Corwen", None, 4122.0),
            ("recency", "Active", None, 6.0),
            ("segments", "Medium Value", None, 4.0),
        ],
    )
    with pytest.raises(LookupError):
        publish_report(warehouse, "second")
