"""Streaming state backed by warehouse tables, with update costs that scale with batch size.

Orders can arrive arbitrarily late, so state can't be evicted by a watermark and grows over time.
Storing it in tables lets batch jobs seed it and any consumer read it. Each batch is aggregated
before it is merged into the state, so a hot key costs no more than any other.

Purchases are partitioned by order month, and a batch reads only the months it contains. Per-key
partial aggregates are appended as they arrive, merged on read, and periodically compacted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators import dedup
from ordermill.operators.gold import MERGE_AGGREGATES
from ordermill.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    estimate_subset_size,
)
from ordermill.sources.schemas import CUSTOMER_KEY, PURCHASE_KEY
from ordermill.sources.scratch import SizedDataFrame
from ordermill.sources.tables import Fold, MetricExpressions, Table, Version

# A table, or a monthly purchase partition, is compacted when it has more folders than this.
MAX_FOLDERS = 16

# Aggregation that merges the partial totals in `customer_totals`.
CUSTOMER_TOTALS_AGG = Fold(
    CUSTOMER_KEY,
    [f"{agg_func}({name}) AS {name}" for name, agg_func in MERGE_AGGREGATES.items()],
)

_COMMIT_NO = "_commit_no"


def find_new_purchases(
    batch: SizedDataFrame, table: Table, order: Sequence[Column | str] = ("row_id",)
) -> DataFrame:
    """Return the first row of each purchase in `batch` not yet in `table` (null-safe match)."""
    if table.latest() is None:
        return dedup.deduplicate_purchases(batch.frame, order)
    existing_df = table.read_parts(dedup.collect_order_months(batch.frame))
    existing_df = prefilter_by_keys(existing_df, PURCHASE_KEY, batch.frame, batch.rows)
    return dedup.deduplicate_new_purchases(batch.frame, existing_df, order)


def append_purchases(
    table: Table,
    purchases: DataFrame,
    commit_id: str,
    metrics: MetricExpressions | None = None,
) -> Version:
    """Append purchases to a table, partitioned by order month."""
    if table.latest() and not table.find(commit_id):
        table.compact(f"{commit_id}-compaction", MAX_FOLDERS)
    by_month = purchases.withColumn("_month", dedup.order_month()).hint(
        "rebalance", "_month"
    )
    return table.append(
        by_month.drop("_month"), commit_id, metrics, dedup.order_month()
    )


def insert_new_purchases(
    table: Table, batch: SizedDataFrame, commit_id: str
) -> SizedDataFrame:
    """Insert the purchases in `batch` that are not yet in `table`, and return them."""
    committed = table.find(commit_id)
    version = committed or append_purchases(
        table, find_new_purchases(batch, table), commit_id
    )
    return SizedDataFrame(
        table.read_written(version), version.counts["written_rows"], batch.size
    )


def merge_aggregates(
    table: Table, rows: DataFrame, fold: Fold, commit_id: str
) -> Version:
    """Append partial aggregates, one row per key, to a table that merges them on read with `fold`.

    The first folder is rewritten only once the later folders together hold more rows than it does.
    """
    if committed := table.find(commit_id):
        return committed
    base = table.latest()
    paths = retained_paths = base.paths if base else []
    compacted_count = base.counts.get("settled_rows", 0) if paths else 0
    pending_count = base.counts.get("pending_rows", 1) if paths else 0
    if pending_count > compacted_count:
        retained_paths = []
    elif len(paths) > MAX_FOLDERS:
        retained_paths, pending_count = paths[:1], 0
    if paths_to_compact := paths[len(retained_paths) :]:
        rows = fold.apply(
            rows.unionByName(table.scan(paths_to_compact, base.noted_columns))
        )

    staged = table.write(rows)
    written_count = staged.counts["written_rows"]
    compacted_count, pending_count = (
        (compacted_count, pending_count + written_count)
        if retained_paths
        else (written_count, 0)
    )
    counts = staged.counts | {
        "settled_rows": compacted_count,
        "pending_rows": pending_count,
    }
    return table.publish(
        staged._replace(counts=counts, fold=fold), commit_id, base, retained_paths
    )


def upsert_rows(
    table: Table, rows: DataFrame, keys: Sequence[str], commit_id: str
) -> Version:
    """Upsert `rows` into `table` by `keys`. The input must have one row per key."""
    latest_exprs = [
        f"max_by({name}, {_COMMIT_NO}) AS {name}" for name in rows.drop(*keys).columns
    ]
    aggregation = Fold(keys, [*latest_exprs, f"max({_COMMIT_NO}) AS {_COMMIT_NO}"])
    base = table.latest()
    versioned_df = rows.withColumn(_COMMIT_NO, F.lit(base.number + 1 if base else 1))
    return merge_aggregates(table, versioned_df, aggregation, commit_id)


def read_matching_rows(
    table: Table, version: Version, batch: SizedDataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows of `version` whose keys are in `batch`, without shuffling or merging others."""
    batch_keys = estimate_subset_size(batch, batch.frame.select(*keys).distinct())
    return table.read(
        version, lambda rows: lookup_join(rows, batch_keys, keys, "left_semi", True)
    )
