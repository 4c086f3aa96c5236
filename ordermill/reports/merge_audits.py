"""Audits of source rows that the bronze merge would handle in unexpected ways."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join, estimate_subset_size
from ordermill.operators.merge import (
    ORDER_VALUES,
    is_correction_sql,
    get_latest_per_id,
    join_incoming_orders,
)
from ordermill.sources.scratch import SizedDataFrame, stage_dataframe, stage_with_stats


def merge_conflicts(bronze: DataFrame, incoming: SizedDataFrame) -> DataFrame:
    """Find duplicate ids in the source and classify their merge outcome.

    The verdict is double_insert if the id is not in bronze, ambiguous_update if at least two of
    its source rows correct the same bronze row, and repeat (harmless) otherwise.
    """
    source = incoming.frame.where("id IS NOT NULL")
    duplicate_ids = estimate_subset_size(
        incoming, source.groupBy("id").count().where("count > 1").select("id")
    )
    versions = stage_dataframe(
        lookup_join(source, duplicate_ids, ["id"], "left_semi")
        .groupBy("id", *ORDER_VALUES)
        .count()
    )
    counts = versions.groupBy("id").agg(
        F.sum("count").alias("source_rows"), F.count("*").alias("source_versions")
    )
    source_stats = stage_with_stats(
        counts.join(_select_extreme_rows(versions), "id", "left")
    )

    weight_sql = (
        f"if({is_correction_sql('sent', 'struct(amount, order_date)')}, sent.copies, 0)"
    )
    correction_count = F.expr(
        f"aggregate(extremes, 0L, (so_far, sent) -> so_far + {weight_sql})"
    )
    target_stats = (
        lookup_join(
            bronze.select("id", "amount", "order_date"), source_stats, ["id"], "inner"
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.max(correction_count).alias("correcting"),
        )
    )
    return source_stats.frame.join(target_stats, "id", "left").selectExpr(
        "id",
        "source_rows",
        "source_versions",
        "coalesce(stored_rows, 0) AS stored_rows",
        """CASE WHEN stored_rows IS NULL THEN 'double_insert'
                WHEN correcting >= 2 THEN 'ambiguous_update'
                ELSE 'repeat' END AS verdict""",
    )


def _select_extreme_rows(versions: DataFrame) -> DataFrame:
    """Collect each id's (amount, date) pairs with the two lowest and highest amounts and dates.

    A value that differs from the target is greater, smaller or NaN, so two NaN rows are also kept.
    If any two source rows correct a target row, two rows in this subset do too, so the remaining
    rows can be left out of the join.
    """
    candidates = (
        versions.groupBy("id", "amount", "order_date")
        .agg(F.sum("count").alias("copies"))
        .selectExpr(
            "id",
            "struct(amount, order_date, copies) AS row",
            "posexplode(array(amount, -amount, unix_date(order_date), -unix_date(order_date),"
            " if(isnan(amount), 0, NULL))) AS (side, value)",
        )
        .where("value IS NOT NULL")
    )
    row_number = F.row_number().over(Window.partitionBy("id", "side").orderBy("value"))
    extremes = candidates.withColumn("place", row_number).where("place <= 2")
    return extremes.groupBy("id").agg(
        F.array_distinct(F.collect_list("row")).alias("extremes")
    )


def ignored_changes(bronze: DataFrame, incoming: SizedDataFrame) -> DataFrame:
    """Find bronze rows that differ from their latest source row but that the merge won't update."""
    changed_columns = (
        F.expr(f"if({name} <=> incoming.{name}, NULL, '{name}')")
        for name in ORDER_VALUES
    )
    return (
        join_incoming_orders(bronze, get_latest_per_id(incoming, ["row_id"]))
        .where("NOT corrected")
        .select(
            "id",
            "incoming.row_id",
            *(F.col(name).alias(f"stored_{name}") for name in ORDER_VALUES),
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
        )
        .where("changed_columns <> ''")
    )
