"""Compute several consecutive order merges in a single pass over the target table.

A merge evaluates each target row independently, and has at most one source row that can update it.
A row's history can therefore be derived from the row itself and a short list of updates per id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.dedup import deduplicate_by_key
from ordermill.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    estimate_subset_size,
)
from ordermill.operators.merge import (
    ACTION,
    INSERTED,
    ORDER_VALUES,
    REPLACED,
    UPDATED,
    is_correction_sql,
)
from ordermill.sources.scratch import SizedDataFrame, stage_dataframe

# Merge sequence number, starting at 1. Existing target rows have step 0.
STEP = "_step"

_STATE = f"struct({STEP}, {', '.join(ORDER_VALUES)})"


def compute_changes_by_step(target: DataFrame, sources: SizedDataFrame) -> DataFrame:
    """Return the rows each merge inserts or updates. Sources and output have a `STEP` column."""
    history = stage_dataframe(_build_state_history(target, sources))
    matched = history.where(f"{STEP} = 0")
    existing_ids = estimate_subset_size(sources, matched.select("id").distinct())
    inserted = lookup_join(
        history.where(f"{STEP} > 0"), existing_ids, ["id"], "left_anti"
    )

    previous_values = ", ".join(
        f"states[place - 1].{name} AS {name}" for name in ORDER_VALUES
    )
    return (
        matched.unionByName(inserted)
        .selectExpr("id", "states", "posexplode(states) AS (place, state)")
        .where(f"state.{STEP} > 0")
        .selectExpr(
            "id",
            *(f"state.{name}" for name in ORDER_VALUES),
            f"if(place > 0, '{UPDATED}', '{INSERTED}') AS {ACTION}",
            f"if(place > 0, struct({previous_values}), NULL) AS {REPLACED}",
            f"state.{STEP}",
        )
    )


def _build_state_history(target: DataFrame, sources: SizedDataFrame) -> DataFrame:
    """Return the rows the merges may affect, with a `states` array in place of the value columns.

    The first merge containing an id inserts all its rows unless the id is already in the target.
    Those rows get a history too, and the caller drops them if the id already exists.
    """
    rows_with_id = sources.frame.where("id IS NOT NULL")
    latest = deduplicate_by_key(rows_with_id, ["id", STEP], [F.desc("row_id")])
    sorted_updates = F.expr(f"sort_array(collect_list({_STATE})) AS offers")
    updates_by_id = estimate_subset_size(
        sources, latest.groupBy("id").agg(sorted_updates)
    )

    prefiltered = prefilter_by_keys(target, ["id"], rows_with_id, sources.rows)
    candidates = prefiltered.withColumn(STEP, F.lit(0)).unionByName(
        sources.frame.drop("row_id")
    )
    is_insert_candidate = f"id IS NULL OR {STEP} = offers[0].{STEP}"
    joined = lookup_join(candidates, updates_by_id, ["id"]).where(
        f"if({STEP} = 0, offers IS NOT NULL, {is_insert_candidate})"
    )
    should_update = f"offer.{STEP} > {STEP} AND {is_correction_sql('offer', 'element_at(life, -1)')}"
    states = f"""aggregate(
        coalesce(offers, array()), array({_STATE}),
        (life, offer) -> if({should_update}, life || array(offer), life))"""
    return joined.withColumn("states", F.expr(states)).drop("offers", *ORDER_VALUES)
