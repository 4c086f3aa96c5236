"""Publish a run's outputs for downstream consumers: the dashboard report and the ranking export."""

from urllib.parse import quote

from pyspark.sql import DataFrame

from ordermill.serving.dashboard import build_report_tiles
from ordermill.serving.ranking import build_spend_ranking
from ordermill.serving.requests import find_rejected_requests
from ordermill.sources.scratch import scratch_scope
from ordermill.sources.tables import NotCommittedError
from ordermill.sources.warehouse import Warehouse


def publish_report(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Atomically write all report tiles to a per-run folder.

    The report uses the run's customer_segments and the exact gold version they were built from,
    even if later runs have committed since.
    """
    segments_version = warehouse.segments.find(run_id)
    if segments_version is None:
        raise NotCommittedError(f"Run {run_id} has not published customer_segments")
    gold_version = warehouse.gold.version(segments_version.counts["gold_version"])
    report_table = warehouse.table(f"reports/run-{quote(run_id, safe='')}")
    if existing_version := report_table.find(run_id):
        return report_table.read(existing_version)
    with scratch_scope(warehouse.spark):
        tiles = build_report_tiles(
            warehouse.gold.read(gold_version), warehouse.segments.read(segments_version)
        )
        return report_table.read(report_table.overwrite(tiles, run_id))


def export_ranking(
    warehouse: Warehouse, customers: DataFrame, run_id: str
) -> DataFrame:
    """Overwrite the export with the full spend ranking, so any page can be served from it."""
    export_table = warehouse.table("ranking_export")
    with scratch_scope(warehouse.spark):
        return export_table.read(
            export_table.overwrite(build_spend_ranking(customers), run_id)
        )


def report_rejected_requests(
    warehouse: Warehouse, requests: DataFrame, run_id: str
) -> DataFrame:
    """Append a log's rejected requests to the refused_requests table and record their count."""
    table = warehouse.table("refused_requests")
    version = table.append(find_rejected_requests(requests), run_id)
    warehouse.metrics.record(
        run_id, "serving", refused_requests=version.counts["written_rows"]
    )
    return table.read_written(version)
