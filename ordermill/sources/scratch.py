"""Intermediate results, written as Parquet below the shared folder `spark.checkpoint.dir`.

A result that several steps read is written once. That cuts its lineage, survives the loss of
executors, lets each reader prune columns, and tells how large the result really is.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ordermill.sources.files import Folder, parquet_writer

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class SizedDataFrame(NamedTuple):
    """A DataFrame that is cheap to re-read, with its row count and in-memory size in bytes."""

    frame: DataFrame
    rows: int
    size: int


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    spark_context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark_context.getCheckpointDir()
    ):
        return checkpoint_dir
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _create_session_folder(spark: SparkSession, shared: str) -> str:
    """Create a scratch folder for this session that is deleted when the application exits."""
    folder = Folder(spark, f"{shared}/ordermill-{uuid4().hex}")
    folder.file_system.mkdirs(folder.path)
    folder.file_system.deleteOnExit(folder.path)
    return folder.location


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up with the active `scratch_scope` or on application exit."""
    parent = _active_scope.get() or _create_session_folder(
        spark, _get_scratch_root(spark)
    )
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in the block on exit, so long-running jobs don't accumulate files."""
    folder = Folder(spark, scratch_path(spark, "scope"))
    token = _active_scope.set(folder.location)
    try:
        yield
    finally:
        _active_scope.reset(token)
        folder.file_system.delete(folder.path, True)


def stage_dataframe(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back."""
    path = path or scratch_path(df.sparkSession, "stage")
    parquet_writer(df).save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_with_stats(df: DataFrame, path: str | None = None) -> SizedDataFrame:
    """Stage a DataFrame, collecting its row count and size during the write."""
    observation = Observation()
    staged = stage_dataframe(df.observe(observation, *size_aggregates(df.schema)), path)
    return SizedDataFrame(staged, **observation.get)


def stage_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> SizedDataFrame:
    """Stage the result of `compute` and delete any intermediate data it staged."""
    path = scratch_path(spark, "stage")
    with scratch_scope(spark):
        return stage_with_stats(compute(), path)


def measure_size(df: DataFrame) -> SizedDataFrame:
    """Compute the row count and size of an already materialized DataFrame without copying it."""
    return SizedDataFrame(df, **df.agg(*size_aggregates(df.schema)).first().asDict())


def size_aggregates(schema: StructType) -> list[Column]:
    """Build aggregate expressions for the `rows` and `size` fields of a `SizedDataFrame`."""
    row_size_sql = " + ".join(
        ["8L", *(_byte_size_sql(f"`{f.name}`", f.dataType) for f in schema)]
    )
    return [
        F.expr("count(*) AS `rows`"),
        F.expr(f"coalesce(sum({row_size_sql}), 0) AS size"),
    ]


def _byte_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes in an in-memory row."""
    match data_type:
        case StringType() | BinaryType():
            return f"16L + coalesce(octet_length({value_sql}), 0)"
        case StructType():
            field_sizes = (
                _byte_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
                for field in data_type
            )
            return " + ".join(["16L", *field_sizes])
        case ArrayType():
            element_size = _byte_size_sql("item", data_type.elementType)
            return f"coalesce(aggregate({value_sql}, 24L, (sum, item) -> sum + {element_size}), 8L)"
        case _:
            return "8L"
