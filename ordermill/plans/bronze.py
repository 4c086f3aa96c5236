"""Merge orders into the bronze table."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.operators.joins import is_broadcastable
from ordermill.operators.merge import (
    ACTION,
    INSERTED,
    REPLACED,
    UPDATED,
    apply_corrections,
    select_new_orders,
    get_latest_per_id,
    join_incoming_orders,
)
from ordermill.sources.order_table import (
    MERGE_NO,
    OrderTable,
    has_unnumbered_rows_after_corrections,
)
from ordermill.sources.scratch import SizedDataFrame, scratch_scope, stage_dataframe
from ordermill.sources.tables import MERGE, Version, parse_partition_value

# Bronze is compacted before a merge once it has this many folders. Each merge adds two.
MAX_FOLDERS = 200

_TOTALS = (
    "table_rows",
    "table_cents",
    "table_excess",
    "pending_corrections",
    "last_delivery",
)


def merge_orders(
    bronze: OrderTable,
    source: SizedDataFrame,
    sequence_cols: Sequence[str],
    commit_id: str,
    metadata: Mapping[str, int] | None = None,
) -> Version:
    """Upsert `source` into bronze in a single commit, creating the table if it is missing.

    Only inserted and updated rows are written. The version records their counts, the table
    totals and any `metadata`.
    """
    if existing_version := bronze.find(commit_id):
        return existing_version
    base = prepare_merge_base(bronze, commit_id)
    with scratch_scope(bronze.spark):
        changes = (
            _compute_changes(bronze, base, source, sequence_cols)
            if base
            else select_new_orders(source)
        )
        metadata_by_commit = {
            commit_id: {"source_rows": source.rows, **(metadata or {})}
        }
        return commit_merges(
            bronze, base, changes.withColumn(MERGE_NO, F.lit(1)), metadata_by_commit
        )


def prepare_merge_base(bronze: OrderTable, commit_id: str) -> Version | None:
    """Return the version to merge into, compacting the table first if needed."""
    if (base := bronze.latest()) is None:
        return None
    max_folders = 1 if has_unnumbered_rows_after_corrections(base) else MAX_FOLDERS
    return bronze.compact(f"{commit_id}-compaction", max_folders)


def commit_merges(
    bronze: OrderTable,
    base: Version | None,
    changes: DataFrame,
    metadata_by_commit: Mapping[str, Mapping],
) -> Version:
    """Write the changes from consecutive merges in one pass and publish a version for each.

    `metadata_by_commit` has one entry per commit id. `MERGE_NO` in `changes` starts at 1.
    """
    base_number = base.number if base else 0
    version_numbers = range(base_number + 1, base_number + 1 + len(metadata_by_commit))
    draft = bronze.write(
        changes.withColumn(MERGE_NO, F.col(MERGE_NO) + base_number),
        {
            f"effect_{number}": _merge_stats(f"{MERGE_NO} = {number}")
            for number in version_numbers
        },
        split_by=F.concat_ws("_", MERGE_NO, ACTION),
    )
    for number, commit_id in zip(version_numbers, metadata_by_commit, strict=True):
        counts = _compute_post_merge_counts(
            get_table_totals(bronze, base), draft.counts[f"effect_{number}"]
        )
        paths = [
            path
            for path in draft.paths
            if parse_partition_value(path).startswith(f"{number}_")
        ]
        merge_draft = draft._replace(
            paths=paths, counts=counts | metadata_by_commit[commit_id], kind=MERGE
        )
        base = bronze.publish(merge_draft, commit_id, base, base.paths if base else [])
    return base


def get_table_totals(bronze: OrderTable, version: Version | None) -> dict[str, Any]:
    """Return a version's row and amount totals. Merges maintain them, so one scan is enough."""
    if version and "table_rows" in version.counts:
        return {name: version.counts.get(name) for name in _TOTALS}
    if version is None:
        return dict(zip(_TOTALS, (0, 0, 0.0, 0, None), strict=True))
    totals = bronze.read(version).agg(F.count("*"), money.overflow_safe_total("amount"))
    row_count, (cents, excess) = totals.first()
    return dict(zip(_TOTALS, (row_count, int(cents), excess, 0, None), strict=True))


def table_amount(version: Version) -> float:
    """Return the sum of all finite amounts after a merge."""
    return version.counts["table_cents"] / 100 + version.counts["table_excess"]


def _compute_changes(
    bronze: OrderTable,
    base: Version,
    source: SizedDataFrame,
    sequence_cols: Sequence[str],
) -> DataFrame:
    latest_orders = get_latest_per_id(source, sequence_cols)
    target = (
        bronze.read(base)
        if is_broadcastable(latest_orders)
        else bronze.read_ids(base, latest_orders)
    )
    matched = stage_dataframe(
        apply_corrections(join_incoming_orders(target, latest_orders))
    )
    return matched.where(F.col(ACTION) == UPDATED).unionByName(
        select_new_orders(source, matched)
    )


def _merge_stats(merge_filter: str) -> Column:
    """Build an aggregate of the row and amount changes for the merge matching `merge_filter`."""
    return F.struct(
        F.expr(
            f"count_if({merge_filter} AND {ACTION} = '{INSERTED}') AS inserted_rows"
        ),
        F.expr(f"count_if({merge_filter} AND {ACTION} = '{UPDATED}') AS updated_rows"),
        money.overflow_safe_total("amount", merge_filter).alias("gained"),
        money.overflow_safe_total(f"{REPLACED}.amount", merge_filter).alias("lost"),
    )


def _compute_post_merge_counts(totals: Mapping[str, Any], stats: Row) -> dict[str, Any]:
    return {
        "inserted_rows": stats.inserted_rows,
        "updated_rows": stats.updated_rows,
        "table_rows": totals["table_rows"] + stats.inserted_rows,
        "table_cents": totals["table_cents"]
        + int(stats.gained.cents)
        - int(stats.lost.cents),
        "table_excess": totals["table_excess"]
        + stats.gained.excess
        - stats.lost.excess,
        "pending_corrections": totals["pending_corrections"] + stats.updated_rows,
        "last_delivery": totals["last_delivery"],
    }
