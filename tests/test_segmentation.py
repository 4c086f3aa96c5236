"""Test k-means segmentation against a brute-force reference, and the model registry lifecycle."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.ml import kernels, kmeans, points
from ordermill.ml.features import FEATURES, Scaling, select_feature_rows
from ordermill.ml.model import SegmentModel
from ordermill.ml.registry import load_models, register_model
from ordermill.ml.silhouette import silhouette_report, squared_silhouettes
from ordermill.ml.training import sweep_cluster_counts, train
from ordermill.plans.segment import TASK, compare_cluster_counts, write_silhouettes
from ordermill.queries import jobs, ml
from ordermill.queries.csv_files_sql import PARSED_ORDERS
from ordermill.queries.inputs import Inputs
from ordermill.queries.inputs_sql import (
    IS_COMPLETE,
    GOLD,
    GOLD_AFTER_MERGE,
    IS_SERVABLE,
    gold,
    silver,
)
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, connect, collect_rows
from tests.samples import HIGH, LOW, MEDIUM, frame

LABELS = [HIGH, MEDIUM, LOW]
FEATURES_SCHEMA = (
    "customer_id bigint, city string, total_orders bigint, total_spent double,"
    " avg_order_value double, days_since_last_order int"
)
IDENTITY_SCALING = Scaling((0.0,) * 4, (1.0,) * 4)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def features_by_key(data_dir, table=GOLD):
    sql = f"SELECT customer_id, city, {', '.join(FEATURES)} FROM {table} WHERE {IS_SERVABLE}"
    with connect(data_dir) as connection:
        return {row[:2]: row[2:] for row in connection.sql(sql).fetchall()}


def as_points(features):
    return np.array(list(features.values()), dtype=float)


def scaled_by_current_model(spark, data_dir):
    model = Inputs(spark, data_dir).model()
    scaled = (
        as_points(features_by_key(data_dir)) - model.scaling.means
    ) / model.scaling.scales
    return scaled, np.array(model.centres)


def customers(spark, features):
    return frame(
        spark,
        [(i, None, *values) for i, values in enumerate(features)],
        FEATURES_SCHEMA,
    )


def assert_good_segments(features, labels):
    """Assert that the three clusters are labelled by spend, converged and near the best inertia."""
    scaled = brute_force.standardise(features)
    assignments = np.array(list(map(LABELS.index, labels)))
    mean_spends = [
        features[assignments == cluster_id, 1].mean() for cluster_id in range(3)
    ]
    centroids = np.array(
        [scaled[assignments == cluster_id].mean(axis=0) for cluster_id in range(3)]
    )
    assert mean_spends[0] > mean_spends[1] > mean_spends[2]
    assert (brute_force.nearest(scaled, centroids) == assignments).mean() >= 0.99
    inertia = np.square(scaled - centroids[assignments]).sum()
    assert inertia <= 1.01 * brute_force.best_inertia_of_ten_runs(scaled, 3)
    return centroids


def assert_segments_fit_gold(segments, gold_sql, data_dir):
    expected_sql = f"FROM {gold_sql} WHERE {IS_SERVABLE}"
    assert_matches_sql(segments.drop("customer_cluster"), expected_sql, data_dir)
    rows = collect_rows(segments.select("customer_cluster", *FEATURES))
    assert_good_segments(np.array([row[1:] for row in rows]), [row[0] for row in rows])


def test_segmentation_task_clusters_gold_customers(spark, data_dir):
    assert_segments_fit_gold(ml.ml_kmeans_segments(spark, data_dir), GOLD, data_dir)


def test_initial_load_quarantines_invalid_orders(spark, small_dir):
    clean_sql = f"(FROM ({PARSED_ORDERS}) WHERE {IS_COMPLETE} AND amount > 0)"
    assert_segments_fit_gold(
        jobs.orders_job_clean_run(spark, small_dir), gold(silver(clean_sql)), small_dir
    )


def test_cluster_count_sweep_matches_reference(spark, data_dir):
    scaled = brute_force.standardise(as_points(features_by_key(data_dir)))
    sweep = collect_rows(ml.ml_elbow(spark, data_dir))
    assert [row[:2] for row in sweep] == [(k, len(scaled)) for k in range(2, 7)]
    for k, _, centroids, inertia, silhouette in sweep:
        assignments = brute_force.nearest(scaled, np.array(centroids))
        assert len(set(assignments)) == k
        assert inertia == pytest.approx(
            brute_force.inertia(scaled, np.array(centroids))
        )
        assert inertia <= 1.05 * brute_force.best_inertia_of_ten_runs(scaled, k)
        assert silhouette == pytest.approx(
            brute_force.silhouettes(scaled, assignments).mean(), abs=0.005
        )


def test_small_seeding_summary_yields_near_optimal_fit(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SEEDING_CELLS", 256)
    monkeypatch.setattr(points, "FAN_IN", 2)
    rng = np.random.default_rng(1)
    counts = rng.geometric(0.2, 4000).tolist()
    values = rng.lognormal(5, 0.7, 4000)
    features = [
        (n, n * v, v, rng.integers(700)) for n, v in zip(counts, values, strict=True)
    ]
    features += [(1, 600.0, 600.0, 30)] * 2000 + [(900, 4e5, 444.0, 0)]

    training = train(customers(spark, features), sweep=[6])
    scaled = brute_force.standardise(np.array(features))
    for k, fit in training.fits.items():
        expected = brute_force.silhouettes(
            scaled, brute_force.nearest(scaled, fit.centres)
        ).mean()
        assert fit.inertia <= 1.01 * brute_force.best_inertia_of_ten_runs(scaled, k)
        assert training.silhouettes[k] == pytest.approx(expected, abs=0.005)


def test_current_model_silhouette_matches_reference(spark, data_dir):
    scaled, centroids = scaled_by_current_model(spark, data_dir)
    assignments = brute_force.nearest(scaled, centroids)
    exact_scores = brute_force.silhouettes(scaled, assignments)
    report = collect_rows(ml.ml_silhouette(spark, data_dir))
    assert {row[0] for row in report} == {None, *assignments}
    for cluster_id, count, silhouette in report:
        scores = (
            exact_scores
            if cluster_id is None
            else exact_scores[assignments == cluster_id]
        )
        assert (count, silhouette) == (
            len(scores),
            pytest.approx(scores.mean(), abs=0.005),
        )


def test_warm_start_matches_reference_kmeans(spark, data_dir):
    scaling = Inputs(spark, data_dir).model().scaling
    scaled, initial_centroids = scaled_by_current_model(spark, data_dir)
    centroids, iterations = brute_force.lloyd(scaled, initial_centroids)
    assignments = brute_force.nearest(scaled, centroids)
    refitted = collect_rows(ml.ml_kmeans_warm_start(spark, data_dir))
    for cluster_id, (row, centroid) in enumerate(zip(refitted, centroids, strict=True)):
        unscaled = centroid * scaling.scales + scaling.means
        members = scaled[assignments == cluster_id]
        inertia = np.square(members - centroid).sum()
        assert row == pytest.approx(
            (cluster_id, iterations, *unscaled, len(members), inertia)
        )


def test_reloaded_model_scores_new_data_consistently_with_training(spark, awkward_dir):
    training = features_by_key(awkward_dir)
    scoring = features_by_key(awkward_dir, GOLD_AFTER_MERGE)
    rows = ml.ml_register_and_score(spark, awkward_dir).collect()
    trained = {row[:2]: row.trained_cluster for row in rows if row.in_training}
    scored = {row[:2]: row.scored_cluster for row in rows if row.in_scoring}
    assert (trained.keys(), scored.keys()) == (training.keys(), scoring.keys())
    assert len(rows) == len(training | scoring)
    assert {row.model_version for row in rows} == {10}

    centroids = assert_good_segments(as_points(training), map(trained.get, training))
    rescaled = brute_force.standardise(as_points(scoring), by=as_points(training))
    assignments = [LABELS.index(scored[key]) for key in scoring]
    assert (brute_force.nearest(rescaled, centroids) == assignments).mean() >= 0.99
    assert all(
        trained[key] == scored[key]
        for key in training
        if scoring.get(key) == training[key]
    )


def test_trains_on_three_distinct_rows_with_constant_feature(spark):
    df = customers(
        spark, [(1, 5.0, 5.0, 9)] * 50 + [(1, 70.0, 70.0, 9), (1, 900.0, 900.0, 9)]
    )
    cluster_sizes = (
        train(df, evaluate=False).model().label(df).groupBy("customer_cluster").count()
    )
    assert_rows_equal(cluster_sizes, [(HIGH, 1), (MEDIUM, 1), (LOW, 50)])


@pytest.mark.parametrize(
    ("fit", "distinct"), [(train, 0), (train, 2), (sweep_cluster_counts, 6)]
)
def test_fit_raises_on_too_few_distinct_rows(spark, fit, distinct):
    df = customers(
        spark, [(1, 5.0, 5.0, days) for days in [None, *range(distinct)]] * 4
    )
    with pytest.raises(ValueError, match="distinct feature rows"):
        fit(select_feature_rows(df))


def test_single_nonempty_cluster_has_null_silhouette_and_cannot_be_labelled(spark):
    df = customers(spark, [(1, 1.0, 1.0, 1), (2, 2.0, 1.0, 1)])
    model = SegmentModel(IDENTITY_SCALING, ((99.0,) * 4, (0.0,) * 4, (0.0,) * 4))
    assert_rows_equal(silhouette_report(df, model), [(1, 2, None), (None, 2, None)])
    assert_rows_equal(
        squared_silhouettes(df, model), [(i, None, 1, None, None) for i in (0, 1)]
    )
    with pytest.raises(ValueError, match="three occupied clusters"):
        model.label(df)


def test_registry_tracks_versions_and_model_validates_input_schema(spark, warehouse):
    centroids = ((0.1,) * 4, (1 / 3,) * 4, (-2e-9,) * 4)
    model = SegmentModel(
        IDENTITY_SCALING, centroids, tuple(LABELS), "total_spent double", ((1.0,) * 4,)
    )
    first, second, retried = (
        register_model(warehouse.models, model, run_id) for run_id in "aba"
    )
    assert (first.version, second.version, first.centres) == (1, 2, centroids)
    assert load_models(warehouse.models.read()) == [retried, second]
    assert second.input_example == model.input_example
    with pytest.raises(TypeError, match="total_spent"):
        second.label(customers(spark, []).withColumn("total_spent", F.lit("a lot")))


def test_slow_converging_initialisation_can_yield_best_fit(spark):
    spends = [*np.linspace(0, 100, 101), *[165.0] * 8]
    df = customers(spark, [(0, float(spend), 0.0, 0) for spend in spends])
    slow_init, local_optimum = (
        np.outer(coords, [0, 1, 0, 0]) for coords in ([0.0, 1.0], [50.0, 165.0])
    )
    with points.Points(df, IDENTITY_SCALING) as scaled:
        early_fits = kmeans.run_lloyd(
            scaled, [slow_init, local_optimum], max_iterations=2
        )
        (best_fit,) = kmeans.fit_best_per_k(scaled, [slow_init, local_optimum]).values()
    assert best_fit.inertia < early_fits[1].inertia < early_fits[0].inertia


def compute_reference_moments(clusterings, block):
    assignments = (kernels.nearest_centre(block[:-1], c) for c in clusterings)
    return np.vstack(
        [kernels.compute_moments(block[:-1], c, next(assignments)) for c in clusterings]
    )


def test_cluster_moments_avoids_per_centroid_scans(monkeypatch):
    rng = np.random.default_rng(1)
    block = rng.normal(size=(5, 10_000))
    clusterings = [rng.normal(size=(k, 4)) for k in (1, 2, 2, 6, 6, 6, 2)]
    clusterings.append(np.array([[0.0] * 4, [99.0] * 4]))
    expected = compute_reference_moments(clusterings, block)
    monkeypatch.delattr(kernels, "nearest_centre")
    assert kernels.cluster_moments(clusterings, block) == pytest.approx(
        expected, rel=1e-10
    )


@pytest.mark.parametrize("distance", [0.0, 0.1, 1e3, 1e9])
def test_moments_are_exact_for_ties_and_tight_clusters_far_from_origin(distance):
    block = np.tile([0.0, 0.0, 0.0, 1.0, 2.0], (5, 1)) + distance
    centroid_coords = ([0, 2], [2, 0], [1, 1], [0, 1, 2])
    clusterings = [
        np.outer(coords, np.ones(4)) + distance for coords in centroid_coords
    ]
    expected = compute_reference_moments(clusterings, block)
    assert np.array_equal(kernels.cluster_moments(clusterings, block), expected)


def test_records_silhouette_metrics_and_model_input_example(spark, warehouse):
    features = [
        (1, spend, 1.0, 1) for spend in (0.0, 2.0, 10.0, 12.0, 50.0, 52.0, 54.0)
    ]
    df = customers(spark, features)
    sweep = compare_cluster_counts(warehouse, df, "sweep").collect()
    metrics = warehouse.metrics.values("sweep", TASK)
    assert metrics == {f"silhouette_k{fit.k}": fit.silhouette for fit in sweep}

    two_cluster_model = SegmentModel(
        IDENTITY_SCALING, ((1.0, 1.0, 1.0, 1.0), (1.0, 11.0, 1.0, 1.0))
    )
    write_silhouettes(
        warehouse, df.where("total_spent < 20"), two_cluster_model, "border"
    )
    mean_silhouette = warehouse.metrics.values("border", TASK)["silhouette_squared"]
    assert mean_silhouette == pytest.approx(1 - (4 / 122 + 4 / 82) / 2)

    input_example = train(df, evaluate=False).model().input_example
    assert len(input_example) == 5 and set(input_example) < set(features)
