"""Registry of reports that depend only on persisted warehouse tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from ordermill.ml import diagnostics, silhouette, training
from ordermill.ml.features import select_feature_rows
from ordermill.ml.model import SegmentModel
from ordermill.ml.registry import load_models, load_latest_model
from ordermill.reports import cities, customers, reconciliation, sketches
from ordermill.sources.warehouse import Warehouse

# Every run registers a model, so limit version comparisons to about one day of hourly runs.
MAX_RECENT_MODELS = 24


def _load_features(warehouse: Warehouse) -> DataFrame:
    return select_feature_rows(warehouse.gold.read())


def _load_current_model(warehouse: Warehouse) -> SegmentModel:
    return load_latest_model(warehouse.models.read())


def _load_recent_models(warehouse: Warehouse) -> list[SegmentModel]:
    return load_models(warehouse.models.read())[-MAX_RECENT_MODELS:]


# Each report is called with the warehouse and the as-of date.
ANALYSES: dict[str, Callable[[Warehouse, date], DataFrame]] = {
    "city-leaderboards": lambda w, _: cities.build_leaderboards(w.gold.read()),
    "city-scorecard": lambda w, _: cities.build_scorecard(w.gold.read()),
    "city-spellings": lambda w, _: cities.find_spelling_variants(w.gold.read()),
    "cohorts": lambda w, as_of: customers.compute_cohort_retention(
        w.silver.read(), as_of
    ),
    "monthly-revenue": lambda w, _: cities.compute_monthly_revenue(w.silver.read()),
    "customer-rollup": lambda w, _: customers.rollup(w.gold.read()),
    "duplicates": lambda w, _: reconciliation.find_duplicate_purchases(w.bronze.read()),
    "stale-orders": lambda w, _: reconciliation.find_stale_purchases(
        w.silver.read(), w.bronze.read()
    ),
    "layers": lambda w, _: reconciliation.reconcile_layers_by_city(
        w.bronze.read(), w.gold.read()
    ),
    "spend-quantiles": lambda w, _: sketches.estimate_spend_quantiles(w.gold.read()),
    "approximate-ranks": lambda w, _: sketches.estimate_ranks(w.gold.read()),
    "active-customers": lambda w, as_of: sketches.estimate_active_customers(
        w.bronze.read(), as_of
    ),
    "clusters": lambda w, _: _load_current_model(w).describe_clusters(
        _load_features(w)
    ),
    "bands-and-clusters": lambda w, _: diagnostics.compute_band_agreement(
        w.segments.read()
    ),
    "silhouette": lambda w, _: silhouette.silhouette_report(
        _load_features(w), _load_current_model(w)
    ),
    "border-customers": lambda w, _: silhouette.squared_silhouettes(
        _load_features(w), _load_current_model(w)
    ),
    "cluster-counts": lambda w, _: training.sweep_cluster_counts(
        _load_features(w)
    ).report(),
    "refitted-centres": lambda w, _: training.refit_centroids(
        _load_features(w), _load_current_model(w)
    ),
    "model-comparison": lambda w, _: diagnostics.compare_models(
        _load_features(w), _load_recent_models(w)
    ),
    "feature-drift": lambda w, _: diagnostics.compute_feature_drift(
        _load_features(w), _load_recent_models(w)
    ),
}
