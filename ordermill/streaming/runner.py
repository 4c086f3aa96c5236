"""Run streaming queries against a warehouse with exactly-once semantics.

Spark's checkpoint guarantees that an unfinished micro-batch is replayed with the same rows and
batch ID. Jobs commit each table under an ID built from the batch ID, and derive downstream tables
from committed upstream data, so a retried batch only performs the missing commits.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.files import literal_path
from ordermill.sources.schemas import INCOMING_ORDERS
from ordermill.sources.scratch import scratch_scope
from ordermill.sources.warehouse import Warehouse


def today() -> date:
    """Return the current UTC date, the default as-of date for recency in streaming jobs."""
    return datetime.now(UTC).date()


def read_order_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming orders from a Parquet file or a directory that receives new files.

    Unless `files_per_batch` is set, each micro-batch reads all available files.
    """
    reader = spark.readStream.schema(INCOMING_ORDERS).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts directories and globs; a single-alternative glob matches a file.
    parent, slash, name = literal_path(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    handler: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call `handler(batch, commit_id)` for each micro-batch, resuming from the job's checkpoint.

    If `every` is set (e.g. "1 minute"), the query runs until it is stopped. Otherwise it returns
    once all available data has been processed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            handler(batch, f"{job_name}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option(
            "checkpointLocation", f"{warehouse.location}/stream_checkpoints/{job_name}"
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
