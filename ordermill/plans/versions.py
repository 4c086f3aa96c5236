"""Inspect changes between table versions and resolve the version a task should read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.operators.merge import ACTION, INSERTED, KEPT
from ordermill.sources.scratch import stage_with_stats
from ordermill.sources.tables import Table, Version


class SupersededError(RuntimeError):
    """Raised when continuing a run would overwrite the output of a newer run."""


def resolve_run_version(table: Table, run_id: str) -> Version:
    """Return the version committed by the run, falling back to the current version."""
    return table.find(run_id) or table.current()


def require_not_superseded(
    target: Table, source_version_key: str, source_version: Version
) -> None:
    """Raise `SupersededError` if the target was last written from a newer source version."""
    latest = target.latest()
    if latest and latest.counts.get(source_version_key, 0) > source_version.number:
        table_name = target.location.rpartition("/")[2]
        raise SupersededError(
            f"Run {latest.commit_id} has written {table_name} from newer data"
        )


def read_with_actions(table: Table, version: Version) -> DataFrame:
    """Read all rows of a version with their commit `action`: inserted, updated or kept."""
    unchanged_df = table.scan(version.carried, version.columns).withColumn(
        "action", F.lit(KEPT)
    )
    written_df = table.read_written(version)
    action = F.col(ACTION) if ACTION in written_df.columns else F.lit(INSERTED)
    return unchanged_df.unionByName(
        written_df.withColumn("action", action).select(*unchanged_df.columns)
    )


def diff_versions(table: Table, before: Version, after: Version) -> DataFrame:
    """Return the distinct rows whose occurrence count differs between two versions.

    Only data modified by the intervening commits is compared. The later version is then scanned
    to count all occurrences of the few rows that differ.
    """
    removed_df, added_df = table.difference(before, after)
    columns = added_df.columns
    deltas_df = removed_df.withColumn("_gain", F.lit(-1)).union(
        added_df.withColumn("_gain", F.lit(1))
    )
    net_deltas_df = deltas_df.groupBy(*columns).agg(F.sum("_gain").alias("_gain"))
    staged_changes = stage_with_stats(net_deltas_df.where("_gain <> 0"))
    matched_df = lookup_join(
        table.read(after), staged_changes, columns, "left_semi", null_safe=True
    )
    return (
        staged_changes.frame.unionByName(matched_df, allowMissingColumns=True)
        .groupBy(*columns)
        .agg(
            F.expr("count_if(_gain IS NULL) - sum(_gain) AS copies_before"),
            F.expr("count_if(_gain IS NULL) AS copies_after"),
        )
    )
