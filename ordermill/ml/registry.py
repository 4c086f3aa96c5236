"""Model registry backed by a table with one row per version. The highest version is current."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ordermill.ml.features import Scaling
from ordermill.ml.model import OUTPUT_SCHEMA, SegmentModel
from ordermill.sources.frames import create_small_dataframe
from ordermill.sources.schemas import SEGMENT_MODELS
from ordermill.sources.tables import NotCommittedError, Table

MODEL_NAME = "customer_segmentation"

_METADATA_SCHEMA = """model_name string, labels array<string>, input_schema string,
    input_example array<array<double>>, output_schema string"""


def register_model(
    registry: Table, model: SegmentModel, commit_id: str
) -> SegmentModel:
    """Append the model as the next version and return it reloaded from the registry."""
    max_version = (
        registry.read().agg(F.max("model_version")).first()[0]
        if registry.latest()
        else None
    )
    row = (
        (max_version or 0) + 1,
        datetime.now(UTC).replace(tzinfo=None),
        model.scaling.means,
        model.scaling.scales,
        model.centres,
        MODEL_NAME,
        model.labels,
        model.input_schema,
        model.input_example,
        OUTPUT_SCHEMA,
    )
    schema = f"{SEGMENT_MODELS.toDDL()}, {_METADATA_SCHEMA}"
    registry.append(create_small_dataframe(registry.spark, [row], schema), commit_id)
    return find_model_by_commit(registry, commit_id)


def find_model_by_commit(registry: Table, commit_id: str) -> SegmentModel | None:
    """Return the model registered under `commit_id`, or None if there is none."""
    version = registry.find(commit_id)
    return load_latest_model(registry.read_written(version)) if version else None


def load_latest_model(models: DataFrame) -> SegmentModel:
    """Load the model with the highest version."""
    row = models.orderBy(F.desc("model_version")).first()
    if row is None:
        raise NotCommittedError("No segmentation model is registered")
    return _model_from_row(row)


def load_models(models: DataFrame) -> list[SegmentModel]:
    """Load the given registry rows as models, oldest version first."""
    return sorted(
        map(_model_from_row, models.collect()), key=lambda model: model.version
    )


def _model_from_row(row: Row) -> SegmentModel:
    record = row.asDict()
    return SegmentModel(
        scaling=Scaling(tuple(row.feature_means), tuple(row.feature_scales)),
        centres=tuple(map(tuple, row.centres)),
        labels=tuple(record["labels"]) if record.get("labels") else None,
        input_schema=record.get("input_schema"),
        input_example=tuple(map(tuple, record.get("input_example") or ())) or None,
        version=row.model_version,
    )
