"""Upserts of source rows into a target table, implemented as joins.

Results include an `ACTION` column indicating whether each row was inserted, updated or kept.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.dedup import deduplicate_by_key
from ordermill.operators.joins import lookup_join, estimate_subset_size
from ordermill.sources.schemas import ORDER_COLUMNS
from ordermill.sources.scratch import SizedDataFrame

ACTION = "_action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# Column holding the previous values (pre-image) of an updated order.
REPLACED = "_replaced"

ORDER_VALUES = tuple(name for name in ORDER_COLUMNS if name != "id")


def is_correction_sql(new: str, old: str) -> str:
    """Build a SQL predicate for whether `new` corrects `old` by changing its amount or date.

    A null on either side does not count as a change, nor does a different city or customer.
    """
    return f"({new}.amount <> {old}.amount OR {new}.order_date <> {old}.order_date) IS TRUE"


def upsert_orders(
    target: DataFrame, source: SizedDataFrame, sequence_cols: Sequence[str]
) -> DataFrame:
    """Conditionally upsert source orders into the target on id.

    All source rows with a null or new id are inserted. For an existing id, only the latest source
    row is used, and it updates each target row that it corrects. Nothing is deleted. Every lookup
    is a subset of the source, so a small source never causes the target to be shuffled.
    """
    latest = get_latest_per_id(source, sequence_cols)
    source_ids = estimate_subset_size(latest, latest.frame.select("id"))
    matched = lookup_join(target.select("id"), source_ids, ["id"], "left_semi")
    updated = apply_corrections(join_incoming_orders(target, latest, "left"))
    return updated.unionByName(select_new_orders(source, matched))


def get_latest_per_id(
    source: SizedDataFrame, sequence_cols: Sequence[str]
) -> SizedDataFrame:
    """Return the latest row per non-null id, by `sequence_cols`, as an `incoming` struct."""
    rows_with_id = source.frame.where("id IS NOT NULL")
    latest = deduplicate_by_key(
        rows_with_id, ["id"], [F.desc(name) for name in sequence_cols]
    )
    incoming = F.struct(*ORDER_VALUES, sequence_cols[-1]).alias("incoming")
    return estimate_subset_size(source, latest.select("id", incoming))


def join_incoming_orders(
    target: DataFrame, latest: SizedDataFrame, how: str = "inner"
) -> DataFrame:
    """Join target rows to their `incoming` row on id and add a `corrected` flag."""
    is_corrected = is_correction_sql("incoming", "struct(amount, order_date)")
    return lookup_join(target, latest, ["id"], how).withColumn(
        "corrected", F.expr(is_corrected)
    )


def apply_corrections(joined: DataFrame) -> DataFrame:
    """Apply the incoming values to the rows that `join_incoming_orders` flagged as corrected."""
    return joined.selectExpr(
        "id",
        *(f"if(corrected, incoming.{name}, {name}) AS {name}" for name in ORDER_VALUES),
        f"if(corrected, '{UPDATED}', '{KEPT}') AS {ACTION}",
        f"if(corrected, struct({', '.join(ORDER_VALUES)}), NULL) AS {REPLACED}",
    )


def select_new_orders(
    source: SizedDataFrame, matched: DataFrame | None = None
) -> DataFrame:
    """Select the source rows to insert. `matched` holds the target rows with a source id, if any."""
    orders = source.frame.select(*ORDER_COLUMNS)
    if matched is not None:
        existing_ids = estimate_subset_size(source, matched.select("id").distinct())
        orders = lookup_join(orders, existing_ids, ["id"], "left_anti")
    null_struct = f"if(false, struct({', '.join(ORDER_VALUES)}), NULL)"
    return orders.selectExpr(
        "*", f"'{INSERTED}' AS {ACTION}", f"{null_struct} AS {REPLACED}"
    )


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Update target rows that match a source row on `keys`, and insert unmatched source rows.

    Unless `null_safe`, a key containing a null never matches, as in SQL MERGE: the target row is
    kept and the source row is inserted as well.
    """
    old = target.select(F.struct(*source.columns).alias("old"))
    new = source.select(F.struct(*source.columns).alias("new"))
    operator = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(f"old.`{key}` {operator} new.`{key}`" for key in keys)
    )
    action = (
        F.when(F.isnull("new"), KEPT).when(F.isnull("old"), INSERTED).otherwise(UPDATED)
    )
    merged = old.join(new, condition, "full").select(
        F.coalesce("new", "old").alias("row"), action.alias(ACTION)
    )
    return merged.select("row.*", ACTION)
