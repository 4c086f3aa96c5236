"""A merge-on-read orders table, where each merge appends only its inserted and updated rows.

Updates are spread across the entire history, so applying them in place would rewrite the whole
table on every merge. Instead, each updated row records the values it replaces. Readers filter out
superseded rows, and periodic compaction removes them permanently.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ordermill.operators.joins import lookup_join, prefilter_and_stage
from ordermill.operators.merge import (
    ACTION,
    INSERTED,
    KEPT,
    ORDER_VALUES,
    REPLACED,
    UPDATED,
)
from ordermill.sources.catalog import select_from_folders
from ordermill.sources.schemas import ORDER_COLUMNS, ORDERS
from ordermill.sources.scratch import SizedDataFrame
from ordermill.sources.tables import (
    COMPACTION,
    MERGE,
    PendingWrite,
    Table,
    Version,
    parse_partition_value,
)

# Version number of the merge that wrote the row. Only set on rows written by a merge.
MERGE_NO = "_merge_no"

_CHANGE_SCHEMA = StructType(
    [
        *ORDERS,
        StructField(ACTION, StringType()),
        StructField(REPLACED, StructType([ORDERS[name] for name in ORDER_VALUES])),
        StructField(MERGE_NO, IntegerType()),
    ]
)

# A merge replaces either all or none of the stored rows that match on these columns.
_CORRECTION_COLUMNS = ("id", "order_date", "amount")
_CORRECTION_BYTES = 40


class OrderTable(Table):
    """The bronze orders table. Each merge writes one folder per action, named <merge>_<action>."""

    def read(
        self,
        version: Version | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        orders = self._read_noted(version or self.current()).select(*ORDER_COLUMNS)
        return key_filter(orders) if key_filter else orders

    def read_ids(self, version: Version, order_ids: SizedDataFrame) -> DataFrame:
        """Read a version's rows for the given ids in one scan. The result may include other ids.

        An update has the same id as the rows it replaces, so only updates for these ids are needed.
        """
        earlier, later = (
            (
                prefilter_and_stage(self.scan(paths, _CHANGE_SCHEMA), ["id"], order_ids)
                if paths
                else self.scan([], _CHANGE_SCHEMA)
            )
            for paths in _split_at_last_correction(version.paths)
        )
        updates = earlier.where(F.col(ACTION) == UPDATED)
        if update_count := updates.count():
            earlier = _exclude_replaced_rows(earlier, updates, update_count)
        return earlier.unionByName(later).select(*ORDER_COLUMNS)

    def read_with_actions(self, version: Version) -> DataFrame:
        """Read all rows of a version, with the action its commit applied to each."""
        action_sql = f"if({MERGE_NO} = {version.number}, {ACTION}, '{KEPT}') AS action"
        return self._read_noted(version).selectExpr(*ORDER_COLUMNS, action_sql)

    def merges_between(self, after: int, end_version: Version) -> list[Version] | None:
        """Return the merges in (after, end_version], or None if other operations changed rows."""
        versions = [
            version
            for version in self.history(after)
            if version.number <= end_version.number
        ]
        if after > end_version.number or any(
            v.kind not in (MERGE, COMPACTION) for v in versions
        ):
            return None
        return [version for version in versions if version.kind == MERGE]

    def changes(self, merges: Sequence[Version]) -> DataFrame:
        """Read all rows inserted or updated by the given merges, including metadata columns."""
        return self.scan(
            [path for merge in merges for path in merge.written], _CHANGE_SCHEMA
        )

    def lasting_changes(self, merges: Sequence[Version]) -> DataFrame:
        """Those `changes` of successive merges that none of them has corrected again."""
        paths = [path for merge in merges for path in merge.written]
        return self._uncorrected(
            paths, sum(merge.counts["updated_rows"] for merge in merges)
        )

    def difference(
        self, before: Version, after: Version
    ) -> tuple[DataFrame, DataFrame]:
        merges = self.merges_between(before.number, after)
        if merges is None:
            return self.read(before), self.read(after)
        changes = self.changes(merges)
        replaced = changes.where(F.col(ACTION) == UPDATED).select("id", f"{REPLACED}.*")
        return replaced, changes.select(*ORDER_COLUMNS)

    def compact(self, commit_id: str, max_folders: int = 1) -> Version:
        """Rewrite the table with all updates applied if it has more than `max_folders` folders."""
        base = self.current()
        if len(base.paths) <= max_folders:
            return base
        pending_write = PendingWrite(
            [], ORDERS, base.counts | {"pending_corrections": 0}, COMPACTION
        )
        return self.publish(
            pending_write, commit_id, base, self.write(self.read(base)).paths
        )

    def _read_noted(self, version: Version) -> DataFrame:
        return self._uncorrected(
            version.paths, version.counts.get("pending_corrections")
        )

    def _uncorrected(
        self, paths: Sequence[str], known_update_count: int | None
    ) -> DataFrame:
        """Read `paths` (ordered oldest first), excluding rows superseded by a later folder."""
        earlier_paths, later_paths = _split_at_last_correction(paths)
        if not earlier_paths:
            return self.scan(later_paths, _CHANGE_SCHEMA)
        updates = self.scan(
            [path for path in earlier_paths if _parse_path_action(path) == UPDATED],
            _CHANGE_SCHEMA,
        )
        update_count = (
            updates.count() if known_update_count is None else known_update_count
        )
        current_rows = _exclude_replaced_rows(
            self.scan(earlier_paths, _CHANGE_SCHEMA), updates, update_count
        )
        return current_rows.unionByName(self.scan(later_paths, _CHANGE_SCHEMA))

    def _as_sql(self, version: Version) -> str:
        earlier_paths, later_paths = _split_at_last_correction(version.paths)
        if not earlier_paths:
            return select_from_folders(later_paths, ORDERS)

        def select_by_action(
            *actions: str | None, schema: StructType = _CHANGE_SCHEMA
        ) -> str:
            return select_from_folders(
                [p for p in earlier_paths if _parse_path_action(p) in actions], schema
            )

        column_list = ", ".join(ORDER_COLUMNS)
        return f"""
            SELECT {column_list} FROM (
                SELECT *, 0 AS {MERGE_NO} FROM ({select_by_action(None, schema=ORDERS)})
                UNION ALL SELECT {column_list}, {MERGE_NO} FROM ({select_by_action(INSERTED, UPDATED)})
            ) old ANTI JOIN ({select_by_action(UPDATED)}) new
                ON new.id = old.id AND new.{MERGE_NO} > old.{MERGE_NO}
                AND new.{REPLACED}.order_date <=> old.order_date
                AND new.{REPLACED}.amount <=> old.amount
            UNION ALL {select_from_folders(later_paths, ORDERS)}"""


def has_unnumbered_rows_after_corrections(version: Version) -> bool:
    """Return whether a non-merge write appended rows while updates were awaiting compaction."""
    earlier_paths, later_paths = _split_at_last_correction(version.paths)
    return bool(earlier_paths) and any(
        _parse_path_action(path) is None for path in later_paths
    )


def _exclude_replaced_rows(
    stored_rows: DataFrame, updates: DataFrame, update_count: int
) -> DataFrame:
    """Filter out stored rows that were superseded by a later update."""
    replaced = (
        updates.select("id", f"{REPLACED}.*", MERGE_NO)
        .groupBy(*_CORRECTION_COLUMNS)
        .agg(F.max(MERGE_NO).alias("replaced_in"))
    )
    lookup = SizedDataFrame(replaced, update_count, update_count * _CORRECTION_BYTES)
    joined = lookup_join(
        stored_rows, lookup, _CORRECTION_COLUMNS, null_safe=True, rare=True
    )
    return joined.where(f"replaced_in IS NULL OR replaced_in <= {MERGE_NO}").drop(
        "replaced_in"
    )


def _parse_path_action(path: str) -> str | None:
    partition_value = parse_partition_value(path)
    return partition_value and partition_value.partition("_")[2]


def _split_at_last_correction(
    paths: Sequence[str],
) -> tuple[Sequence[str], Sequence[str]]:
    split_index = max(
        (i for i, path in enumerate(paths, 1) if _parse_path_action(path) == UPDATED),
        default=0,
    )
    return paths[:split_index], paths[split_index:]
