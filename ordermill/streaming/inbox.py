"""Process streamed rows in key order, regardless of the order in which files arrive.

Spark reads files by modification time and picks arbitrary micro-batch boundaries. Order-sensitive
jobs therefore drain the stream into an inbox table first, then apply all pending rows as a single
batch. If late rows sort before rows that were already applied, the job's tables are rolled back to
their versions from before the affected batch, and everything from that point is replayed.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.files import Folder
from ordermill.sources.scratch import SizedDataFrame, scratch_scope, size_aggregates
from ordermill.sources.tables import COMPACTION, Version
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import run_stream

logger = logging.getLogger(__name__)

BatchHandler = Callable[[SizedDataFrame, str], None]


@dataclass(frozen=True)
class InboxBatch:
    """A batch covering the key range (`after`, `upto`], persisted before it is applied.

    Its rows are in inbox versions (`skipped`, `seen`]. `before` maps each of the job's tables to
    the version the batch starts from, which is restored first if `rewinds` is set.
    """

    number: int
    after: int | None
    upto: int
    skipped: int
    seen: int
    before: dict[str, int]
    rewinds: bool


def trigger_cycles(spark: SparkSession, every: str | None) -> Iterator[None]:
    """Yield once, or indefinitely with a pause of `every` (e.g. "1 minute") between cycles."""
    interval_seconds = (
        every and spark.sql("SELECT INTERVAL " + repr(every)).first()[0].total_seconds()
    )
    yield
    while every:
        sleep(interval_seconds)
        yield


class Inbox:
    """Buffer a job's input rows and apply them to its output tables in `key` order."""

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        table_names: Sequence[str],
        key: str = "row_id",
    ):
        self.warehouse = warehouse
        self.job = job
        self.key = key
        self._tables = {name: warehouse.table(name) for name in table_names}
        self._rows = warehouse.table(f"stream_inboxes/{job}")
        self._steps = Folder(warehouse.spark, f"{self._rows.location}/steps")

    def run(
        self, stream: DataFrame, handler: BatchHandler, every: str | None = None
    ) -> None:
        """Process pending rows once or, if `every` is set, repeatedly until the job is stopped."""
        for _ in trigger_cycles(self.warehouse.spark, every):
            self.catch_up(stream, handler)

    def catch_up(
        self, stream: DataFrame, handler: BatchHandler, hold_last: bool = False
    ) -> None:
        """Ingest all available input and call `handler(rows, commit_id)` on the new rows.

        With `hold_last`, rows with the highest key are deferred until a higher key shows that they
        are complete. Rows with a previously ingested row_id are skipped.
        """
        run_stream(stream, self.warehouse, self.job, self._receive)
        filename = self._steps.last_name()
        last_batch = self._step(int(filename.partition(".")[0])) if filename else None
        if last_batch and not filename.endswith(".over"):
            self._carry_out(last_batch, handler)
        if batch := self._plan(last_batch, hold_last):
            self._steps.publish_text(
                f"{batch.number:010d}.json", json.dumps(asdict(batch))
            )
            self._carry_out(batch, handler)

    def _receive(self, batch: DataFrame, commit_id: str) -> None:
        inbox, base = self._rows, self._rows.latest()
        if inbox.find(commit_id):
            return
        max_seen_row_id = base.counts["highest_row_id"] if base else None
        metrics = {
            "size": size_aggregates(batch.schema)[1],
            "low": F.min(self.key),
            "high": F.max(self.key),
            "lowest_row_id": F.min("row_id"),
            "highest_row_id": F.greatest(F.max("row_id"), F.lit(max_seen_row_id)),
        }
        staged = inbox.write(batch.dropDuplicates(["row_id"]), metrics)
        min_row_id = staged.counts["lowest_row_id"]
        if None not in (min_row_id, max_seen_row_id) and min_row_id <= max_seen_row_id:
            existing_df = inbox.read(base).where(F.col("row_id") >= min_row_id)
            new_df = inbox.scan(staged.paths, staged.schema).join(
                existing_df, "row_id", "left_anti"
            )
            staged = inbox.write(new_df.select(*batch.columns), metrics)
        if staged.counts["written_rows"]:
            inbox.publish(staged, commit_id, base, base.paths if base else [])

    def _plan(
        self, last_batch: InboxBatch | None, hold_last: bool
    ) -> InboxBatch | None:
        new_versions = self._rows.history(after=last_batch.seen if last_batch else 0)
        start_batch, needs_rollback = last_batch, False
        if (
            last_batch
            and new_versions
            and (min_key := min(v.counts["low"] for v in new_versions))
            <= last_batch.upto
        ):
            needs_rollback = True
            while start_batch.after is not None and min_key <= start_batch.after:
                start_batch = self._step(start_batch.number - 1)

        after = start_batch.after if needs_rollback else last_batch and last_batch.upto
        pending_versions = self._holding(
            after, start_batch.skipped if start_batch else 0
        )
        if not pending_versions:
            return None
        upto = max(version.counts["high"] for version in pending_versions) - hold_last
        if needs_rollback:
            upto = max(upto, last_batch.upto)
            base_versions = start_batch.before
        elif upto == after or upto < min(
            version.counts["low"] for version in pending_versions
        ):
            return None
        else:
            latest = {name: table.latest() for name, table in self._tables.items()}
            base_versions = {
                name: version.number if version else 0
                for name, version in latest.items()
            }
        number = last_batch.number + 1 if last_batch else 1
        inbox_version = self._rows.current().number
        return InboxBatch(
            number,
            after,
            upto,
            pending_versions[0].number - 1,
            inbox_version,
            base_versions,
            needs_rollback,
        )

    def _carry_out(self, batch: InboxBatch, handler: BatchHandler) -> None:
        commit_id = f"{self.job}-step-{batch.number}"
        if batch.rewinds:
            self._rewind(batch, f"{commit_id}-rewind")
        versions = [
            v
            for v in self._holding(batch.after, batch.skipped)
            if v.number <= batch.seen
        ]
        df = self._rows.scan(
            [path for v in versions for path in v.written], versions[0].columns
        )
        df = df.where(F.col(self.key) <= batch.upto)
        if batch.after is not None:
            df = df.where(F.col(self.key) > batch.after)
        upper_bounds = (
            sum(v.counts[name] for v in versions) for name in ("written_rows", "size")
        )
        with scratch_scope(self.warehouse.spark):
            handler(SizedDataFrame(df, *upper_bounds), commit_id)
        self._steps.publish_text(f"{batch.number:010d}.over", "")

    def _rewind(self, batch: InboxBatch, commit_id: str) -> None:
        logger.warning(
            "%s got late rows, and starts again after %s", self.job, batch.after
        )
        to_revert = {
            name: table.history(batch.before[name])
            for name, table in self._tables.items()
        }
        for name, versions in to_revert.items():
            if any(
                v.kind != COMPACTION and not v.commit_id.startswith(self.job)
                for v in versions
            ):
                raise RuntimeError(
                    f"Cannot apply late rows: another job has written to {name}"
                )
        for name in filter(to_revert.get, to_revert):
            self._tables[name].restore(batch.before[name], commit_id)

    def _holding(self, after: int | None, after_version: int) -> list[Version]:
        """Return the inbox versions newer than `after_version` that contain keys above `after`."""
        return [
            v
            for v in self._rows.history(after_version)
            if after is None or v.counts["high"] > after
        ]

    def _step(self, number: int) -> InboxBatch:
        return InboxBatch(**json.loads(self._steps.read_text(f"{number:010d}.json")))
