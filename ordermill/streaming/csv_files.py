"""Streaming ingestion of CSV files from the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.operators.csv_orders import (
    select_accepted_orders,
    select_rejected_lines,
    validate_lines,
    parse_lines,
)
from ordermill.sources.landing import number_lines, read_lines_stream
from ordermill.sources.scratch import stage_dataframe
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import run_stream

ORDERS_TABLE = "landed_orders"
QUARANTINE_TABLE = "landed_quarantine"
FILE_AUDIT_TABLE = "landed_files"

_FILE_AUDIT_SCHEMA = (
    "file_name string, accepted_lines bigint, rejected_lines bigint,"
    " accepted_cents bigint, last_order_date date"
)


def stream_files(
    warehouse: Warehouse,
    landing_path: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new file's orders and rejected lines exactly once, and return the file audit."""

    def process_batch(raw_lines: DataFrame, commit_id: str) -> None:
        lines = number_lines(raw_lines, landing_path)
        validated = stage_dataframe(validate_lines(parse_lines(lines)))
        warehouse.table(ORDERS_TABLE).append(
            select_accepted_orders(validated), commit_id
        )
        warehouse.table(QUARANTINE_TABLE).append(
            select_rejected_lines(validated), commit_id
        )
        warehouse.table(FILE_AUDIT_TABLE).append(
            _build_audit_entries(lines, validated), commit_id
        )

    lines_stream = read_lines_stream(warehouse.spark, landing_path, files_per_batch)
    run_stream(lines_stream, warehouse, "csv_files", process_batch, every)
    return read_file_audit(warehouse)


def read_file_audit(warehouse: Warehouse) -> DataFrame:
    """Return line counts, accepted amount and latest order date per file, across all its parts."""
    return (
        warehouse.table(FILE_AUDIT_TABLE)
        .read_or_empty(_FILE_AUDIT_SCHEMA)
        .groupBy("file_name")
        .agg(
            F.sum("accepted_lines").alias("accepted_lines"),
            F.sum("rejected_lines").alias("rejected_lines"),
            money.from_cents("coalesce(sum(accepted_cents), 0)").alias(
                "accepted_amount"
            ),
            F.max("last_order_date").alias("last_order_date"),
        )
    )


def _build_audit_entries(lines: DataFrame, validated: DataFrame) -> DataFrame:
    """Build per-file audit rows. Headers aren't counted, but ensure header-only files get a row."""
    headers = lines.where("line_no = 1").select("file_name")
    is_accepted = F.col("accepted")
    return (
        validated.selectExpr(
            "file_name", "reason IS NULL AS accepted", "amount", "order_date"
        )
        .unionByName(headers, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(is_accepted).alias("accepted_lines"),
            F.count_if(~is_accepted).alias("rejected_lines"),
            F.sum(F.when(is_accepted, money.cents("amount"))).alias("accepted_cents"),
            F.max(F.when(is_accepted, F.col("order_date"))).alias("last_order_date"),
        )
    )
