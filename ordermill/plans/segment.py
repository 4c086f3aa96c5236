"""The segmentation task: fit three customer clusters on gold and publish the segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.ml.features import FEATURES, select_feature_rows
from ordermill.ml.model import SegmentModel
from ordermill.ml.points import SEED
from ordermill.ml.registry import (
    load_latest_model,
    register_model,
    find_model_by_commit,
)
from ordermill.ml.silhouette import squared_silhouettes
from ordermill.ml.training import (
    NUM_SEGMENTS,
    SWEEP_K_VALUES,
    sweep_cluster_counts,
    train,
)
from ordermill.plans.transform import write_customer_table
from ordermill.plans.validate import get_validated_gold_version
from ordermill.plans.versions import require_not_superseded, resolve_run_version
from ordermill.sources.tables import Version
from ordermill.sources.warehouse import Warehouse

TASK = "ml_segmentation"


def run_segmentation(
    warehouse: Warehouse,
    run_id: str,
    k_values: Sequence[int] = SWEEP_K_VALUES,
    seed: int = SEED,
) -> Version:
    """Train on the run's gold version, register the model, and overwrite customer_segments.

    Also records the silhouette score for each cluster count in `k_values`.
    """
    model = find_model_by_commit(warehouse.models, run_id)
    if model is None:
        gold_version = _resolve_gold_version(warehouse, run_id)
        training = train(
            select_feature_rows(warehouse.gold.read(gold_version)), k_values, seed
        )
        warehouse.metrics.record(
            run_id,
            TASK,
            gold_version=gold_version.number,
            k=NUM_SEGMENTS,
            features=FEATURES,
            seed=seed,
            metric="silhouette",
            silhouette=training.silhouettes[NUM_SEGMENTS],
            inertia=training.fits[NUM_SEGMENTS].inertia,
            **training.sweep_metrics(),
        )
        model = register_model(warehouse.models, training.model(), run_id)
    return publish_segments(warehouse, run_id, model)


def publish_segments(
    warehouse: Warehouse, run_id: str, model: SegmentModel | None = None
) -> Version:
    """Overwrite customer_segments with gold labelled by `model`, defaulting to the latest model.

    Rows are labelled directly, which avoids join fan-out for customers in several cities. Rows
    missing a customer or a feature are excluded and counted in the run metrics.
    The commit records the gold and model versions it was built from.
    """
    version = warehouse.segments.find(run_id)
    if version is None:
        model = model or load_latest_model(warehouse.models.read())
        gold_version = _resolve_gold_version(warehouse, run_id)
        labelled = model.label(select_feature_rows(warehouse.gold.read(gold_version)))
        lineage = {"gold_version": gold_version.number, "model_version": model.version}
        version = write_customer_table(warehouse.segments, labelled, run_id, **lineage)
    counts = version.counts
    gold_row_count = warehouse.gold.count(
        warehouse.gold.version(counts["gold_version"])
    )
    warehouse.metrics.record(
        run_id,
        TASK,
        model_version=counts["model_version"],
        gold_version=counts["gold_version"],
        segment_row_count=counts["written_rows"],
        unsegmented_rows=gold_row_count - counts["written_rows"],
        total_amount=counts["total_amount"],
    )
    return version


def write_silhouettes(
    warehouse: Warehouse, features: DataFrame, model: SegmentModel, run_id: str
) -> DataFrame:
    """Overwrite customer_silhouettes with each row's squared silhouette and record the mean."""
    table = warehouse.table("customer_silhouettes")
    scores = squared_silhouettes(features, model)
    mean = table.overwrite(scores, run_id, {"mean": F.avg("silhouette")}).counts["mean"]
    warehouse.metrics.record(
        run_id, TASK, model_version=model.version, silhouette_squared=mean
    )
    return table.read()


def compare_cluster_counts(
    warehouse: Warehouse, features: DataFrame, run_id: str
) -> DataFrame:
    """Report the best fit for each k in the sweep and record the silhouettes as run metrics."""
    sweep = sweep_cluster_counts(features)
    warehouse.metrics.record(run_id, TASK, **sweep.sweep_metrics())
    return sweep.report()


def _resolve_gold_version(warehouse: Warehouse, run_id: str) -> Version:
    """Return the run's validated gold version, falling back to the one it trained on or wrote."""
    gold_version = get_validated_gold_version(warehouse, run_id)
    training_version_number = warehouse.metrics.values(run_id, TASK).get("gold_version")
    if gold_version is None and training_version_number:
        gold_version = warehouse.gold.version(training_version_number)
    gold_version = gold_version or resolve_run_version(warehouse.gold, run_id)
    require_not_superseded(warehouse.segments, "gold_version", gold_version)
    return gold_version
