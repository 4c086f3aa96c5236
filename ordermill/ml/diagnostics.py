"""Diagnostics for evaluating registered models against current customer data."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.functions.bands import VALUE_LABELS, label_column
from ordermill.ml.features import FEATURES, Scaling, mean_and_deviation
from ordermill.ml.model import SegmentModel
from ordermill.operators.joins import full_outer_join_as_structs
from ordermill.sources.frames import create_small_dataframe
from ordermill.sources.schemas import CUSTOMER_KEY

# A value is an outlier if its absolute z-score under the model's scaling exceeds this threshold.
OUTLIER_Z_THRESHOLD = 3


def compute_band_agreement(segments: DataFrame) -> DataFrame:
    """Return the count and share of band for all nine (rule-based band, learned cluster) pairs."""
    group_cols = ("customer_segment", "customer_cluster")
    zero_counts = create_small_dataframe(
        segments.sparkSession,
        product(VALUE_LABELS, VALUE_LABELS, [0]),
        "customer_segment string, customer_cluster string, weight bigint",
    )
    band_total = F.sum("customer_count").over(Window.partitionBy("customer_segment"))
    return (
        segments.selectExpr(*group_cols, "1L AS weight")
        .unionByName(zero_counts)
        .groupBy(*group_cols)
        .agg(F.sum("weight").alias("customer_count"))
        .withColumn("share_of_band", F.try_divide("customer_count", band_total))
    )


def compute_feature_drift(df: DataFrame, models: Sequence[SegmentModel]) -> DataFrame:
    """Compute each feature's drift from each model's scaling in a single pass over the data."""

    def build_drift_stats(
        version: int, feature: str, mean: float, scale: float
    ) -> Column:
        outlier_count = F.count_if(
            F.abs(F.col(feature) - mean) > OUTLIER_Z_THRESHOLD * scale
        )
        literals = map(F.lit, (version, feature, mean, scale))
        return F.struct(*literals, mean_and_deviation(feature), outlier_count)

    entries = F.array(
        *(
            build_drift_stats(model.version, *scaling)
            for model in models
            for scaling in zip(
                FEATURES, model.scaling.means, model.scaling.scales, strict=True
            )
        )
    ).cast(
        "array<struct<model_version: bigint, feature: string, mean: double, scale: double,"
        " today: struct<mean: double, deviation: double>, outlier_rows: bigint>>"
    )
    return (
        df.agg(entries.alias("entries"))
        .select(F.inline("entries"))
        .selectExpr(
            "model_version",
            "feature",
            "today.mean AS current_mean",
            "today.deviation AS current_std",
            "(today.mean - mean) / scale AS mean_shift",
            "today.deviation / scale AS scale_ratio",
            "outlier_rows",
        )
    )


def compare_models(df: DataFrame, models: Sequence[SegmentModel]) -> DataFrame:
    """Return each version's segment sizes, inertia and relabelled row count on stored features.

    Inertia (within-cluster sum of squares) uses the input's own z-scores, so that versions are
    comparable. Rows are aggregated once per version by current and previous cluster; all metrics
    are derived from that 3x3 transition matrix.
    """
    cluster_cols = [
        model.nearest().alias(f"cluster_{i}") for i, model in enumerate(models)
    ]
    stack_args = ", ".join(
        f"{i}, {model.version}L, cluster_{i}, cluster_{max(i - 1, 0)}"
        for i, model in enumerate(models)
    )
    z_scores = {f"z_{i}": sql for i, sql in enumerate(Scaling.standardising(df).sql())}
    transitions = (
        df.select(*FEATURES, *cluster_cols, money.cents("total_spent").alias("spent"))
        .selectExpr(
            "*",
            f"stack({len(models)}, {stack_args}) AS (age, model_version, now, before)",
        )
        .groupBy("age", "model_version", "now", "before")
        .agg(
            F.count("*").alias("size"),
            F.sum("spent").alias("spent"),
            F.expr(" + ".join(f"var_pop({sql})" for sql in z_scores.values())).alias(
                "variance"
            ),
            *(F.expr(f"avg({sql})").alias(name) for name, sql in z_scores.items()),
        )
    )

    def cluster_mean(total: Column, cluster_col: str) -> Column:
        window = Window.partitionBy("age", cluster_col)
        return F.sum(total).over(window) / F.sum("size").over(window)

    def rank_by_spend(cluster_col: str) -> Column:
        window = Window.partitionBy("age").orderBy(
            F.desc(f"mean_{cluster_col}"), cluster_col
        )
        return F.dense_rank().over(window)

    size = F.col("size")
    squared_offset = sum(
        (F.col(z) - cluster_mean(size * F.col(z), "now")) ** 2 for z in z_scores
    )
    ranked = (
        transitions.repartition("age")
        .withColumns(
            {f"mean_{c}": cluster_mean(F.col("spent"), c) for c in ("now", "before")}
        )
        .withColumn("squares", size * (F.col("variance") + squared_offset))
        .withColumns(
            {"place": rank_by_spend("now"), "place_before": rank_by_spend("before")}
        )
    )
    empty_cluster_error = F.raise_error(
        "Naming needs three occupied clusters in every model version"
    )
    version_metrics = ranked.groupBy("age", "model_version").agg(
        *(
            F.coalesce(
                F.sum(F.when(F.col("place") == rank, size)), empty_cluster_error
            ).alias(name)
            for rank, name in enumerate(map(label_column, VALUE_LABELS), start=1)
        ),
        F.sum("squares").alias("within_ss"),
        F.expr(
            "sum(if(place <> place_before, size, 0)) FILTER (WHERE age > 0) AS relabelled"
        ),
    )
    return version_metrics.drop("age")


def compare_labels(
    model: SegmentModel, training_df: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    """Compare each customer's cluster label between the training data and later scoring data."""
    trained, scored = (
        model.label(df).select(*CUSTOMER_KEY, "customer_cluster")
        for df in (training_df, scoring_df)
    )
    return full_outer_join_as_structs(
        CUSTOMER_KEY, trained=trained, scored=scored
    ).select(
        *CUSTOMER_KEY,
        F.lit(model.version).cast("bigint").alias("model_version"),
        F.isnotnull("trained").alias("in_training"),
        F.isnotnull("scored").alias("in_scoring"),
        F.col("trained.customer_cluster").alias("trained_cluster"),
        F.col("scored.customer_cluster").alias("scored_cluster"),
    )
