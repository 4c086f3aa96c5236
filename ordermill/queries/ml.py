"""Queries for customer segmentation training, scoring and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.ml import diagnostics
from ordermill.ml.features import select_feature_rows, standardise_features
from ordermill.ml.registry import load_models, register_model
from ordermill.ml.silhouette import silhouette_report
from ordermill.ml.training import refit_centroids, train
from ordermill.plans.segment import (
    compare_cluster_counts,
    publish_segments,
    run_segmentation,
    write_silhouettes,
)
from ordermill.queries.inputs import FIRST_RUN, Inputs
from ordermill.sources.schemas import CUSTOMER_KEY


def ml_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer_segments after the segmentation task fits k-means (k=3) on gold."""
    warehouse = Inputs(spark, data_dir).warehouse_with_gold()
    return warehouse.segments.read(run_segmentation(warehouse, FIRST_RUN))


def ml_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's four features as z-scores."""
    return standardise_features(Inputs(spark, data_dir).features())


def ml_score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's nearest centroid in the current model and the distance to it."""
    inputs = Inputs(spark, data_dir)
    scored_df = inputs.model().score(select_feature_rows(inputs.customers()))
    return scored_df.select(*CUSTOMER_KEY, "cluster_no", "distance")


def ml_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the current model's clusters, labelled by mean spend."""
    inputs = Inputs(spark, data_dir)
    return inputs.model().describe_clusters(select_feature_rows(inputs.customers()))


def ml_segment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return customer_segments using the current model, without retraining."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.with_models(inputs.warehouse_with_gold())
    return warehouse.segments.read(publish_segments(warehouse, FIRST_RUN))


def ml_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's Euclidean silhouette score, per cluster and overall."""
    inputs = Inputs(spark, data_dir)
    return silhouette_report(inputs.features(), inputs.model())


def ml_silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact silhouette score using squared Euclidean distance.

    Low scores indicate customers near a segment boundary.
    """
    inputs = Inputs(spark, data_dir)
    return write_silhouettes(
        inputs.empty_warehouse(), inputs.features(), inputs.model(), FIRST_RUN
    )


def ml_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids, inertia and silhouette score of the best fit for each k from 2 to 6."""
    inputs = Inputs(spark, data_dir)
    return compare_cluster_counts(
        inputs.empty_warehouse(), inputs.features(), FIRST_RUN
    )


def ml_kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centroids refitted to current customers, warm-started from the current model."""
    inputs = Inputs(spark, data_dir)
    return refit_centroids(inputs.features(), inputs.model())


def ml_register_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, register and reload a model, then return its labels for the current and next runs."""
    inputs = Inputs(spark, data_dir)
    features_df = inputs.features()
    registry = inputs.with_models(inputs.empty_warehouse()).models
    model = register_model(
        registry, train(features_df, evaluate=False).model(), FIRST_RUN
    )
    return diagnostics.compare_labels(
        model, features_df, select_feature_rows(inputs.later_customers())
    )


def ml_band_vs_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between rule-based value bands and learned clusters of the same name."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.compute_band_agreement(inputs.model().label(inputs.features()))


def ml_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fit, segment sizes and relabelled customers across registered model versions."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.compare_models(inputs.features(), load_models(inputs.models()))


def ml_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift against the scaling parameters of each registered model version."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.compute_feature_drift(
        select_feature_rows(inputs.customers()), load_models(inputs.models())
    )
