"""Merge numbered deliveries into bronze in order, committing one table version for each."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.catch_up import STEP, compute_changes_by_step
from ordermill.plans.bronze import (
    commit_merges,
    prepare_merge_base,
    merge_orders,
    table_amount,
)
from ordermill.sources.frames import create_small_dataframe
from ordermill.sources.order_table import MERGE_NO, OrderTable
from ordermill.sources.schemas import ORDER_COLUMNS
from ordermill.sources.scratch import SizedDataFrame, scratch_scope, size_aggregates
from ordermill.sources.tables import MERGE, Version

# Maximum number of deliveries processed in one pass over bronze.
CATCH_UP_DELIVERIES = 12


class _Delivery(NamedTuple):
    """The orders in one delivery, with a digest to verify that a replay has the same content."""

    number: int
    commit_id: str
    source: SizedDataFrame
    digest: int

    @property
    def identity(self) -> dict[str, int]:
        row_count = self.source.rows
        return {
            "last_delivery": self.number,
            "source_rows": row_count,
            "source_digest": self.digest,
        }


def merge_deliveries(
    bronze: OrderTable, incoming: DataFrame, commit_prefix: str = "delivery"
) -> list[Version]:
    """Merge complete, materialized deliveries in ascending order and return each one's version.

    Committed deliveries are skipped, so a retry resumes from the first uncommitted one.
    Out-of-order deliveries are rejected.
    """
    deliveries = _split(incoming, commit_prefix)
    pending = [delivery for delivery in deliveries if not _is_merged(bronze, delivery)]
    while pending:
        batch = pending[: CATCH_UP_DELIVERIES if bronze.latest() else 1]
        if len(batch) > 1:
            with scratch_scope(bronze.spark):
                _merge_backlog(bronze, incoming, batch)
        else:
            (delivery,) = batch
            merge_orders(
                bronze,
                delivery.source,
                ["row_id"],
                delivery.commit_id,
                delivery.identity,
            )
        del pending[: len(batch)]
    return [bronze.find(delivery.commit_id) for delivery in deliveries]


def read_delivery_log(bronze: OrderTable) -> DataFrame:
    """Read the merge metrics for each delivery from the table history."""
    count_names = ("source_rows", "inserted_rows", "updated_rows", "table_rows")
    log_rows = [
        (
            *(version.counts[name] for name in ("last_delivery", *count_names)),
            table_amount(version),
        )
        for version in bronze.history()
        if version.kind == MERGE and "source_digest" in version.counts
    ]
    counts_ddl = ", ".join(f"{name} bigint" for name in count_names)
    return create_small_dataframe(
        bronze.spark, log_rows, f"delivery_no int, {counts_ddl}, table_amount double"
    )


def _split(incoming: DataFrame, commit_prefix: str) -> list[_Delivery]:
    delivery_stats = incoming.groupBy("delivery_no").agg(
        *size_aggregates(incoming.schema), F.bit_xor(F.xxhash64(*ORDER_COLUMNS))
    )
    deliveries = []
    for number, row_count, size, digest in sorted(delivery_stats.collect()):
        source = SizedDataFrame(
            incoming.where(F.col("delivery_no") == number), row_count, size
        )
        deliveries.append(
            _Delivery(number, f"{commit_prefix}-{number}", source, digest)
        )
    return deliveries


def _is_merged(bronze: OrderTable, delivery: _Delivery) -> bool:
    """Check if a delivery is merged. A replay must match, or skipping it would lose orders."""
    if version := bronze.find(delivery.commit_id):
        if delivery.identity.items() <= version.counts.items():
            return True
        raise ValueError(
            f"Delivery {delivery.number} is merged already and has come again with other orders;"
            " deliveries must arrive whole"
        )
    latest_version = bronze.latest()
    last_delivery_no = (
        latest_version.counts.get("last_delivery") if latest_version else None
    )
    if last_delivery_no is not None and delivery.number <= last_delivery_no:
        raise ValueError(
            f"Delivery {delivery.number} comes too late: {last_delivery_no} is merged already"
        )
    return False


def _merge_backlog(
    bronze: OrderTable, incoming: DataFrame, deliveries: Sequence[_Delivery]
) -> None:
    """Commit the same versions as merging each delivery in turn, at about the cost of one merge."""
    delivery_numbers = F.lit([delivery.number for delivery in deliveries])
    step = (
        F.array_position(delivery_numbers, F.col("delivery_no")).cast("int").alias(STEP)
    )
    sources = SizedDataFrame(
        incoming.select(*ORDER_COLUMNS, "row_id", step).where(f"{STEP} > 0"),
        sum(delivery.source.rows for delivery in deliveries),
        sum(delivery.source.size for delivery in deliveries),
    )
    base = prepare_merge_base(bronze, deliveries[0].commit_id)
    changes = compute_changes_by_step(bronze.read(base), sources).withColumnRenamed(
        STEP, MERGE_NO
    )
    commit_merges(
        bronze,
        base,
        changes,
        {delivery.commit_id: delivery.identity for delivery in deliveries},
    )
