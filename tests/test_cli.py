"""End-to-end CLI tests, from ingesting the sample shop's CSV file to serving query results."""

import json
from contextlib import redirect_stdout
from io import StringIO

import numpy as np
import pytest

from ordermill.cli import main
from ordermill.reports.catalogue import ANALYSES
from ordermill.sources.schemas import INCOMING_ORDERS, ORDERS
from ordermill.sources.warehouse import Warehouse
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.samples import (
    FEB,
    HIGH,
    JAN,
    SHOP_CSV,
    SHOP_SEGMENTS,
    make_delivery_rows,
    land,
    write_parquet,
)

# Expected row count of each report for the sample shop.
REPORT_ROW_COUNTS = {
    "city-leaderboards": 9,
    "city-scorecard": 3,
    "city-spellings": 0,
    "cohorts": 13,
    "monthly-revenue": 12,
    "customer-rollup": 9,
    "duplicates": 0,
    "stale-orders": 0,
    "layers": 3,
    "spend-quantiles": 20,
    "approximate-ranks": 9,
    "active-customers": 12,
    "clusters": 3,
    "bands-and-clusters": 9,
    "silhouette": 4,
    "border-customers": 9,
    "cluster-counts": 5,
    "refitted-centres": 3,
    "model-comparison": 1,
    "feature-drift": 4,
}


def run_cli(warehouse, *args, status=0):
    with redirect_stdout(StringIO()) as stdout:
        assert main([*map(str, args), "--warehouse", warehouse.location]) == status
    return [json.loads(line) for line in stdout.getvalue().splitlines()]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("shop")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    landing = land(base_dir / "landing", shop=SHOP_CSV)
    tasks = run_cli(
        warehouse,
        "run",
        "--landing",
        landing,
        "--as-of",
        "2026-04-01",
        "--run-id",
        "q1",
    )
    assert [task["status"] for task in tasks] == ["success"] * 4
    return warehouse


def test_run_publishes_gold_with_best_clustering(shop):
    assert_rows_equal(shop.segments.read(), SHOP_SEGMENTS)


def test_run_records_counts_parameters_and_scores(shop):
    metrics = {entry["key"]: entry["value"] for entry in run_cli(shop, "metrics")}
    assert (metrics["bronze_row_count"], metrics["gold_row_count"]) == ("18", "9")
    assert json.loads(metrics["band_distribution"])[HIGH] == 3
    assert (metrics["k"], metrics["seed"], metrics["model_version"]) == ("3", "42", "1")
    points = brute_force.standardise(
        np.array([(*row[2:5], row[6]) for row in SHOP_SEGMENTS])
    )
    labels = np.array([row[-1] for row in SHOP_SEGMENTS])
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in set(labels)]
    )
    silhouette = brute_force.silhouettes(points, labels).mean()
    assert float(metrics["inertia"]) == pytest.approx(
        brute_force.inertia(points, centroids)
    )
    assert float(metrics["silhouette"]) == pytest.approx(silhouette, abs=1e-3)
    assert {f"silhouette_k{k}" for k in range(2, 7)} <= set(metrics)


def test_top_customers(shop):
    page = run_cli(shop, "top-customers", "--offset", 2, "--limit", 3)
    assert [row["customer_id"] for row in page] == [23, 58, 36]
    assert run_cli(shop, "top-customers", "--limit", 101, status=1) == []


def test_segment_sizes_and_revenue(shop):
    sizes = run_cli(shop, "customer-segments", "--cluster", HIGH)
    assert sizes == [{"customer_cluster": HIGH, "customer_count": 2}]
    revenue = {row["city"]: row["revenue"] for row in run_cli(shop, "revenue-by-city")}
    assert revenue == {"Corwen": 4122, "Ashby": 4085.4, "Dunmere": 1935.4}


def test_customer_lookup_handles_known_and_unknown_ids(shop):
    assert [row["overall_rank"] for row in run_cli(shop, "customer", 41)] == [1]
    assert run_cli(shop, "customer", 999, status=1) == []


def test_report_includes_all_tiles(shop):
    tiles = {row["tile"] for row in run_cli(shop, "report")}
    assert tiles == {"top_customers", "revenue_by_city", "recency", "segments"}


def test_sql_resolves_tables_by_name(shop):
    statement = (
        "SELECT count(*) AS n FROM silver_orders JOIN gold_orders USING (customer_id)"
    )
    assert run_cli(shop, "sql", statement) == [{"n": 18}]
    assert (
        run_cli(shop, "sql", "SELECT * FROM silver_orders", "--max-rows", 17, status=1)
        == []
    )


@pytest.mark.parametrize("analysis", ANALYSES)
def test_reports_run_on_stored_tables(shop, analysis):
    assert (
        len(run_cli(shop, "analyse", analysis, "--as-of", "2026-04-01"))
        == REPORT_ROW_COUNTS[analysis]
    )


def test_missing_table_is_reported_without_traceback(warehouse):
    assert run_cli(warehouse, "validate", status=1) == []


def test_merge_into_adopted_table_appears_in_history_and_diff(warehouse, tmp_path):
    existing_path = tmp_path / "stored 100% ü.parquet"
    incoming_path = tmp_path / "incoming.parquet"
    write_parquet(existing_path, [(1, 10, JAN, 5.0, "Ash")], ORDERS)
    write_parquet(
        incoming_path, make_delivery_rows((1, 10, FEB, 5.0, "Ash")), INCOMING_ORDERS
    )
    run_cli(warehouse, "adopt", "bronze_orders", existing_path)
    (delivery,) = run_cli(warehouse, "merge-deliveries", "--incoming", incoming_path)
    assert delivery["updated_rows"] == 1
    assert [
        row["version"] for row in run_cli(warehouse, "history", "bronze_orders")
    ] == [1, 2]
    run_cli(warehouse, "diff", "bronze_orders", "--since", 1, "--into", "changes")
    changes_df = warehouse.table("changes").read().select("order_date", "copies_after")
    assert_rows_equal(changes_df, [(JAN, 0), (FEB, 1)])


def test_individual_tasks_followed_by_correction(warehouse, tmp_path):
    landing = land(tmp_path / "landing", shop=SHOP_CSV)
    incoming_path = tmp_path / "incoming.parquet"
    write_parquet(
        incoming_path,
        make_delivery_rows(*[(511, 72, JAN, 650.0, "Dunmere")] * 2),
        INCOMING_ORDERS,
    )

    def run_and_get_write_counts(*args):
        return [record["written_rows"] for record in run_cli(warehouse, *args)]

    assert run_cli(warehouse, "ingest", "--landing", landing)[0]["table_rows"] == 18
    assert run_and_get_write_counts("transform") == [9]
    assert all(check["passed"] for check in run_cli(warehouse, "quality"))
    assert run_cli(warehouse, "score", status=1) == []
    assert run_and_get_write_counts(
        "backfill", "--as-of", "2026-02-01", "--months", 2
    ) == [13]
    assert run_and_get_write_counts("audit-merge", "--incoming", incoming_path) == [
        1,
        0,
    ]
    changes = run_cli(warehouse, "refresh", "--incoming", incoming_path)
    assert changes == [{"change_kind": "update", "count": 1}]
    assert run_cli(warehouse, "compact", "bronze_orders") == [{"folders": 1}]


def test_standalone_jobs_write_their_own_tables(shop, tmp_path):
    landing = land(tmp_path / "landing", shop=SHOP_CSV)
    incoming_path = tmp_path / "incoming.parquet"
    write_parquet(
        incoming_path,
        make_delivery_rows((519, 72, JAN, 0.01, "Dunmere")),
        INCOMING_ORDERS,
    )
    run_cli(shop, "declarative", "--landing", landing)
    run_cli(shop, "stream-files", "--landing", landing)
    run_cli(shop, "stream", "band-crossings", "--incoming", incoming_path)
    run_cli(shop, "export-ranking")
    tables = (
        "declarative_metrics",
        "landed_orders",
        "band_crossings",
        "ranking_export",
    )
    assert [shop.table(name).read().count() for name in tables] == [9, 18, 1, 9]
