"""Exact ranks and running totals that never sort a whole table, or a whole group, in one task.

A plain window sends each group to a single task, and an ungrouped table is one group. This module
instead range-partitions the rows into slices of similar size. Windows run within each slice, and
the offset from the preceding slices is added from a small table of subtotals.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.sorting import constant_array, sort_key, with_insertion_index
from ordermill.operators.joins import (
    is_broadcastable,
    join_on,
    lookup_join,
    estimate_subset_size,
    get_shuffle_partitions,
)
from ordermill.sources.scratch import SizedDataFrame, stage_with_stats

SLICE = "_slice"

# Target rows per slice. Smaller tables are still spread over the session's shuffle partitions,
# as long as each slice gets at least MIN_SLICE_ROWS.
SLICE_ROWS = 2_000_000
MIN_SLICE_ROWS = 10_000

# Caps the sample and the boundaries, which are collected on one node. Past the cap, slices grow.
MAX_SLICES = 20_000

_SAMPLES_PER_SLICE = 100
_TASK, _HEADS = "_task", "_heads"


def estimate_slice_count(rows: SizedDataFrame, rows_per_slice: int = SLICE_ROWS) -> int:
    """Choose the number of slices from the row count and the session's shuffle partitions."""
    parallelism = min(
        get_shuffle_partitions(rows.frame.sparkSession), rows.rows // MIN_SLICE_ROWS
    )
    return min(max(2, parallelism, rows.rows // rows_per_slice + 1), MAX_SLICES)


def with_slices(
    rows: SizedDataFrame, order: Sequence[str], num_slices: int
) -> DataFrame:
    """Add `SLICE`, an id that increases with the sort order and is the same for tied rows.

    Slice boundaries are sampled once and inlined as literals, so task retries are deterministic.
    Rows between two boundaries get an even id below 2 * `num_slices`. Rows equal to a boundary
    get an odd id, and any key frequent enough to overflow a slice becomes a boundary.
    """
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(rows.rows, 1))
    sample = rows.frame.select(sort_key(order).alias("key")).sample(fraction, seed=0)
    indices_sql = f"transform(sequence(1L, {num_slices - 1}L), n -> n * size(keys) DIV {num_slices})"
    boundaries_sql = f"transform({indices_sql}, place -> get(keys, int(place)))"
    boundaries_json = (
        sample.selectExpr("sort_array(collect_list(key)) AS keys")
        .selectExpr(f"to_json(array_distinct(array_compact({boundaries_sql})))")
        .first()[0]
    )
    indexed = with_insertion_index(
        rows.frame, SLICE, json.loads(boundaries_json), sort_key(order)
    )
    return indexed.withColumn(SLICE, F.expr(f"2 * {SLICE} + int({SLICE}_hit)")).drop(
        f"{SLICE}_hit"
    )


def with_ranks(
    rows: DataFrame,
    order: Sequence[str],
    rank_groups: Mapping[str, Sequence[str]],
    rank_type: str = "int",
) -> DataFrame:
    """Add ranks by ascending `order`: 1 plus the number of rows that sort strictly before.

    `rank_groups` maps each output column to its grouping columns. Without ties, the ranks are
    row numbers. All ranks share a single shuffle of the rows, with one task per slice.
    """
    staged = stage_with_stats(rows)
    num_slices = estimate_slice_count(staged)
    sliced = with_slices(staged, order, num_slices)
    # Rows in an odd slice all tie and need not be co-located, so hash them across all tasks.
    hash_partition_sql = f"pmod(hash({', '.join(rows.columns)}), {num_slices})"
    partition_id = F.expr(
        f"if({SLICE} % 2 = 1, {hash_partition_sql}, int({SLICE} DIV 2))"
    )
    sliced = sliced.withColumn(_TASK, partition_id)

    ranked, headers = sliced, {}
    for name, group_cols in rank_groups.items():
        if not group_cols:
            ranked = ranked.withColumn(name, _slice_row_offset(sliced))
            continue
        offsets = estimate_subset_size(
            staged, _compute_slice_prefix_sums(sliced, group_cols, F.count("*"), name)
        )
        if is_broadcastable(offsets):
            ranked = lookup_join(ranked, offsets, [*group_cols, SLICE], null_safe=True)
        else:
            window_keys = sliced.select(*group_cols, SLICE, _TASK).distinct()
            headers[name] = join_on(
                window_keys,
                offsets.frame,
                [*group_cols, SLICE],
                "inner",
                null_safe=True,
            )
    # Offset tables too large to broadcast share the shuffle, as header rows that sort first.
    for name, header in headers.items():
        tagged_header = header.withColumn(_HEADS, F.lit(name))
        ranked = ranked.unionByName(tagged_header, allowMissingColumns=True)

    def build_rank_sql(name: str) -> str:
        partition_by = [*rank_groups[name], SLICE, _TASK]
        order_by = order
        if headers:
            partition_by = [*partition_by, f"({_HEADS} <> '{name}') IS TRUE"]
            order_by = [f"{_HEADS} IS NULL", *order]
        over_clause = f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)})"
        offset_sql = f"first({name}) {over_clause} - 1" if name in headers else name
        return f"CAST({offset_sql} + rank() {over_clause} AS {rank_type}) AS {name}"

    is_data_row = f"{_HEADS} IS NULL" if headers else "true"
    ranked = ranked.repartitionById(num_slices, _TASK)
    ranked = ranked.selectExpr(
        *rows.columns, *map(build_rank_sql, rank_groups), f"{is_data_row} AS _is_row"
    )
    return ranked.where("_is_row").drop("_is_row")


def with_running_total(
    rows: SizedDataFrame,
    group_cols: Sequence[str],
    order: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of `value` within each group. The `order` column must have no ties."""
    sliced = with_slices(rows, [order], estimate_slice_count(rows))
    running_window = (
        Window.partitionBy(*group_cols, SLICE)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = estimate_subset_size(
        rows, _compute_slice_prefix_sums(sliced, group_cols, F.sum(value), output_col)
    )
    return (
        lookup_join(sliced, offsets, [*group_cols, SLICE], null_safe=True)
        .withColumn(output_col, F.col(output_col) + F.sum(value).over(running_window))
        .drop(SLICE)
    )


def _slice_row_offset(sliced: DataFrame) -> Column:
    row_counts = dict(sliced.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    return F.get(constant_array(list(offsets), "bigint"), F.col(SLICE))


def _compute_slice_prefix_sums(
    sliced: DataFrame, group_cols: Sequence[str], subtotal: Column, output_col: str
) -> DataFrame:
    """For each group and slice, sum the group's subtotals in preceding slices as `output_col`."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.groupBy(*group_cols, SLICE)
        .agg(subtotal.alias(output_col))
        .withColumn(
            output_col, F.coalesce(F.sum(output_col).over(preceding_window), F.lit(0))
        )
    )
