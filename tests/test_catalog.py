"""Tests for registering tables in the catalog and querying them by name with plain SQL."""

import pytest

from ordermill.sources import catalog
from ordermill.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal
from tests.samples import JAN, make_orders_df
from tests.test_merges import merge


def test_view_tracks_every_commit_and_is_visible_to_other_sessions(spark, tmp_path):
    warehouse = Warehouse.in_catalog(
        spark, "spark_catalog", "followed", str(tmp_path / "it's 100%")
    )
    original = (1, 10, JAN, 5.0, "Ash")
    corrected = (1, 10, JAN, 6.0, "Ash")
    other = (2, 20, None, 1.0, None)
    reader_session = spark.newSession()
    warehouse.bronze.append(make_orders_df(spark, original), "stored")
    for i, order in enumerate([corrected, original]):
        merge(warehouse, str(i), order, other)
        assert_rows_equal(
            reader_session.sql("SELECT * FROM followed.bronze_orders"), [order, other]
        )

    warehouse.segments.overwrite(spark.range(2), "first")
    warehouse.segments.overwrite(
        spark.range(1).selectExpr("'new' AS text", "0 AS _note"), "second"
    )
    (row,) = reader_session.sql("SELECT * FROM followed.customer_segments").collect()
    assert row.asDict() == {"text": "new"}


def test_tables_are_isolated_by_schema(spark, tmp_path):
    north, south = (
        Warehouse.in_catalog(spark, "spark_catalog", s, str(tmp_path)) for s in "ns"
    )
    north.gold.overwrite(spark.range(1), "run")
    assert south.gold.latest() is None
    assert [spark.catalog.tableExists(f"{schema}.gold_orders") for schema in "ns"] == [
        True,
        False,
    ]


def test_reopening_warehouse_refreshes_stale_view(spark, tmp_path, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError("catalog went away")

    warehouse = Warehouse.in_catalog(spark, "spark_catalog", "behind", str(tmp_path))
    warehouse.gold.overwrite(spark.range(1), "first")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(catalog, "point_view", raise_connection_error)
        warehouse.gold.overwrite(spark.range(2), "second")
    assert spark.table("behind.gold_orders").count() == 1
    Warehouse.in_catalog(spark, "spark_catalog", "behind")
    assert spark.table("behind.gold_orders").count() == 2
