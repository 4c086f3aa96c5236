"""Helpers for comparing DataFrames with each other and with DuckDB results, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}

# Monetary totals are exact, so they are compared without a tolerance.
_MONEY_COLUMN_KEYWORDS = (
    "spent",
    "revenue",
    "spend_change",
    "table_amount",
    "total_amount",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates. Non-monetary doubles may differ by rounding."""
    columns = actual.columns if isinstance(actual, DataFrame) else []
    exact_indices = {
        i
        for i, name in enumerate(columns)
        if name.endswith(_MONEY_COLUMN_KEYWORDS)
        and not name.startswith(("z_", "mean_", "centre_"))
    }
    actual, expected = (
        sorted(
            map(tuple, collect_rows(rows) if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            cells = enumerate(zip(actual_row, expected_row, strict=True))
            assert all(
                _values_match(a, b, i in exact_indices) for i, (a, b) in cells
            ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match `sql` run on the tables in `data_dir`."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types, strict=True))
        assert_rows_equal(df, relation.fetchall())


def _values_match(a: object, b: object, exact: bool) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return (
            both_nan
            or a == b
            or (not exact and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with doubles rounded and last, so rounding errors don't reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]
