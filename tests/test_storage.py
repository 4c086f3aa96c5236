"""Test versioned tables, run metrics and staging in the scratch directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordermill.plans.versions import diff_versions
from ordermill.sources.scratch import scratch_scope, stage_dataframe, stage_with_stats
from ordermill.sources.tables import NotCommittedError, Table
from tests.compare import assert_rows_equal
from tests.samples import frame


def test_table_supports_time_travel_and_idempotent_commits(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd [name] 100%"))
    first_version = table.append(spark.range(2), "run/1")
    second_version = table.append(spark.range(1, 3), "run/2")
    assert table.append(spark.range(99), "run/1") == first_version
    table.overwrite(spark.range(1).selectExpr("'other schema' AS text"), "run/3")

    assert [version.commit_id for version in table.history(after=1)] == [
        "run/2",
        "run/3",
    ]
    assert_rows_equal(table.read(table.version(1)), [(0,), (1,)])
    assert_rows_equal(table.read(), [("other schema",)])
    assert_rows_equal(
        diff_versions(table, first_version, second_version), [(1, 1, 2), (2, 0, 1)]
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    first_version = table.overwrite(spark.range(2), "first")
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('task lost'), id) AS id"
    )
    with pytest.raises(PySparkException, match="task lost"):
        table.overwrite(failing_df, "second")
    assert table.history() == [first_version]
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_rejects_commit_with_stale_base_version(spark, warehouse):
    table = warehouse.table("numbers")
    pending_write = table.write(spark.range(1))
    table.append(spark.range(1), "faster")
    with pytest.raises(RuntimeError, match="Another writer"):
        table.publish(pending_write, "slower", base=None)


def test_reading_missing_table_raises_unless_schema_is_provided(warehouse):
    with pytest.raises(NotCommittedError):
        warehouse.gold.read()
    assert warehouse.gold.read_or_empty("id bigint").isEmpty()


def test_metrics_keep_latest_value_per_key(warehouse):
    warehouse.metrics.record("run 1/2", "ingest", status="failed", rows=3)
    warehouse.metrics.record("run 1/2", "ingest", status="success")
    assert warehouse.metrics.values("run 1/2", "ingest") == {
        "status": "success",
        "rows": 3,
    }
    assert_rows_equal(
        warehouse.metrics.read().select("run_id", "key", "value"),
        [("run 1/2", "status", "success"), ("run 1/2", "rows", "3")],
    )


def test_scratch_scope_deletes_only_its_own_staged_files(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_paths = get_input_paths(stage_dataframe(spark.range(1)))
    with scratch_scope(spark):
        scoped_paths = get_input_paths(stage_dataframe(spark.range(1)))
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in outer_paths)


def test_staged_size_uses_uncompressed_string_length(spark):
    df = frame(spark, [("x" * 100_000,), (None,)], "text string")
    staged = stage_with_stats(
        df.select("text", F.array(F.struct("text")).alias("nested"))
    )
    assert staged.rows == 2
    assert 200_000 < staged.size < 201_000
