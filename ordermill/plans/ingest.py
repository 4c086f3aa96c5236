"""The ingest task: load landing CSV files or typed orders into bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.csv_orders import (
    LINE_KEY,
    select_accepted_orders,
    select_rejected_lines,
    validate_lines,
    parse_lines,
)
from ordermill.operators.quality import gate_failure_reason
from ordermill.plans.bronze import merge_orders, table_amount
from ordermill.sources.landing import read_lines
from ordermill.sources.schemas import ORDER_COLUMNS
from ordermill.sources.scratch import (
    SizedDataFrame,
    measure_size,
    scratch_scope,
    stage_with_stats,
)
from ordermill.sources.tables import Version
from ordermill.sources.warehouse import Warehouse

TASK = "ingest"


def ingest(
    warehouse: Warehouse, landing_path: str, run_id: str, strict: bool = False
) -> Version:
    """Upsert the orders from all files in the landing folder into bronze.

    If several lines match an existing order, the last line of the last file is used. Malformed
    lines are quarantined; if `strict`, so are orders that would later fail the quality gate.
    """
    version = warehouse.bronze.find(run_id) or _load(
        warehouse, landing_path, run_id, strict
    )
    rejected_count = warehouse.quarantine.find(run_id).counts["written_rows"]
    return _record_ingest_metrics(
        warehouse, run_id, version, quarantined_lines=rejected_count
    )


def ingest_typed(
    warehouse: Warehouse, orders: DataFrame, run_id: str, strict: bool = False
) -> Version:
    """Upsert materialized, typed orders into bronze. The highest row_id per id takes precedence.

    If `strict`, orders that would later fail the quality gate go to quarantined_orders instead.
    """
    validated = orders.withColumn(
        "reason", gate_failure_reason() if strict else F.expr("string(NULL)")
    )
    rejected = validated.where("reason IS NOT NULL").select(
        *ORDER_COLUMNS, "row_id", "reason"
    )
    rejected_count = warehouse.refused_orders.append(rejected, run_id).counts[
        "written_rows"
    ]
    accepted = measure_size(
        validated.where("reason IS NULL").select(*ORDER_COLUMNS, "row_id")
    )
    version = merge_orders(warehouse.bronze, accepted, ["row_id"], run_id)
    return _record_ingest_metrics(
        warehouse, run_id, version, quarantined_orders=rejected_count
    )


def _record_ingest_metrics(
    warehouse: Warehouse, run_id: str, version: Version, **rejected_counts: int
) -> Version:
    warehouse.metrics.record(
        run_id,
        TASK,
        bronze_row_count=version.counts["table_rows"],
        total_amount=table_amount(version),
        inserted_rows=version.counts["inserted_rows"],
        updated_rows=version.counts["updated_rows"],
        **rejected_counts,
    )
    return version


def _load(
    warehouse: Warehouse, landing_path: str, run_id: str, strict: bool
) -> Version:
    with scratch_scope(warehouse.spark):
        lines = stage_with_stats(
            validate_lines(
                parse_lines(read_lines(warehouse.spark, landing_path)), strict
            )
        )
        quarantine_version = warehouse.quarantine.append(
            select_rejected_lines(lines.frame), run_id
        )
        accepted_count = lines.rows - quarantine_version.counts["written_rows"]
        source = SizedDataFrame(
            select_accepted_orders(lines.frame), accepted_count, lines.size
        )
        return merge_orders(warehouse.bronze, source, LINE_KEY, run_id)
