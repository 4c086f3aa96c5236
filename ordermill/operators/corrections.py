"""Compute the current version of each order by applying its rows sequentially.

Whether a row replaces the current version depends on earlier updates, so an id's rows must be
replayed in order. A skewed id may have too many rows for one task, so rows are replayed in
bounded slices, each independently of the version it starts from.

Whatever that version is, the first row in a slice to replace it must hold one of the slice's first
two distinct non-null amounts or dates. Each slice is therefore replayed once from each of these
few candidate start rows, and the per-slice outcomes are then folded in order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.merge import ORDER_VALUES, is_correction_sql
from ordermill.operators.ordering import SLICE, estimate_slice_count, with_slices
from ordermill.sources.scratch import SizedDataFrame

REPLAY_SLICE_ROWS = 50_000


def replay_corrections(
    incoming: SizedDataFrame, current: DataFrame | None = None
) -> DataFrame:
    """Apply incoming rows to `current` in `row_id` order and return one row per id.

    In the result, `row_id` identifies the row that supplied the values and `updates` counts the
    corrections applied. Incoming rows with a null id are dropped.
    """
    sliced = (
        with_slices(
            incoming, ["row_id"], estimate_slice_count(incoming, REPLAY_SLICE_ROWS)
        )
        .where("id IS NOT NULL")
        .selectExpr("id", *ORDER_VALUES, "row_id", "0L AS updates", SLICE)
    )
    if current is not None:
        sliced = sliced.unionByName(current.withColumn(SLICE, F.lit(-1)))

    version = F.struct("row_id", *ORDER_VALUES, "updates")
    return (
        sliced.groupBy("id", SLICE)
        .agg(F.sort_array(F.collect_list(version)).alias("sent"))
        .selectExpr("id", SLICE, f"{_slice_outcomes_sql('sent')} AS outcomes")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct(SLICE, "outcomes"))).alias("slices"))
        .selectExpr("id", f"{_fold_slices_sql('slices.outcomes')} AS final")
        .select(
            "id", *(f"final.{name}" for name in (*ORDER_VALUES, "row_id", "updates"))
        )
    )


def _slice_outcomes_sql(versions: str) -> str:
    """Build SQL pairing each candidate start row, in order, with the slice's resulting version."""
    positions = " || ".join(
        _first_two_distinct_positions_sql(f"{versions}.{name}")
        for name in ("amount", "order_date")
    )
    start_positions = f"sort_array(array_distinct(filter(array(1) || {positions}, place -> place > 0)))"
    replacement = _with_update_count_sql("row", "kept.updates + 1")
    final_version = f"""aggregate(
        slice({versions}, place + 1, size({versions})), {versions}[place - 1],
        (kept, row) -> if({is_correction_sql("row", "kept")}, {replacement}, kept))"""
    return f"""transform(
        if(size({versions}) = 1, array(1), {start_positions}),
        place -> struct({versions}[place - 1] AS opener, {final_version} AS last))"""


def _first_two_distinct_positions_sql(values: str) -> str:
    """Build SQL for the 1-based positions of the first two distinct non-nulls; 0 if absent."""
    first = f"array_repeat(get(array_compact({values}), 0), size({values}))"
    differs = f"zip_with({values}, {first}, (a, b) -> a <> b)"
    return f"array(int(array_position({differs}, false)), int(array_position({differs}, true)))"


def _fold_slices_sql(slices: str) -> str:
    """Build SQL for the final version, using each slice's first start row that is a correction."""
    applicable = f"filter(outcomes, way -> {is_correction_sql('way.opener', 'kept')})"
    next_version = _with_update_count_sql(
        "way.last", "kept.updates + 1 + way.last.updates"
    )
    return f"""aggregate(
        slice({slices}, 2, size({slices})), {slices}[0][0].last,
        (kept, outcomes) -> coalesce(get(transform({applicable}, way -> {next_version}), 0), kept))"""


def _with_update_count_sql(version: str, update_count: str) -> str:
    """Build SQL that copies a version struct with a new update count."""
    fields = ", ".join(
        f"{version}.{name} AS {name}" for name in ("row_id", *ORDER_VALUES)
    )
    return f"struct({fields}, {update_count} AS updates)"
