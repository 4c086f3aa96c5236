"""The segmentation model and its scoring, a plain projection with no joins or Python UDFs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions import money
from ordermill.functions.bands import VALUE_LABELS
from ordermill.ml.features import FEATURES, Scaling
from ordermill.sources.frames import create_small_dataframe

OUTPUT_SCHEMA = "cluster_no int, distance double, customer_cluster string"


@dataclass(frozen=True)
class SegmentModel:
    """Centres in scaled feature space. Older versions have no labels, input schema or example."""

    scaling: Scaling
    centres: tuple[tuple[float, ...], ...]
    labels: tuple[str, ...] | None = None
    input_schema: str | None = None
    input_example: tuple[tuple[float, ...], ...] | None = None
    version: int | None = None

    def squared_distance(self, point: Sequence[float]) -> Column:
        """Return each row's squared Euclidean distance to a point in scaled feature space."""
        coordinate_pairs = zip(self.scaling.sql(), point, strict=True)
        terms = (
            f"({feature} - ({float(value)!r}D))" for feature, value in coordinate_pairs
        )
        return F.expr(" + ".join(f"{term} * {term}" for term in terms))

    def nearest(self) -> Column:
        """Return the zero-based index of each row's nearest centre (lowest on ties)."""
        distances = F.array(*map(self.squared_distance, self.centres))
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def score(self, df: DataFrame) -> DataFrame:
        """Add each feature row's `cluster_no` and its `distance` to that centre."""
        self.check_input(df.schema)
        distance = F.sqrt(
            F.array_min(F.array(*map(self.squared_distance, self.centres)))
        )
        return df.withColumns({"cluster_no": self.nearest(), "distance": distance})

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's `customer_cluster`, deriving labels from `df` if the model has none."""
        self.check_input(df.schema)
        labels = self.labels or self.labelled_by(df).labels
        return df.withColumn(
            "customer_cluster", F.get(F.lit(list(labels)), self.nearest())
        )

    def labelled_by(self, df: DataFrame) -> "SegmentModel":
        """Return a copy of this model with its clusters labelled by their mean spend in `df`."""
        return replace(self, labels=tuple(label for _, label, *_ in self._profiles(df)))

    def describe_clusters(self, df: DataFrame) -> DataFrame:
        """Return each cluster's label (by mean spend), size and unscaled feature means."""
        mean_fields = ", ".join(f"mean_{feature} double" for feature in FEATURES)
        schema = f"cluster_no int, customer_cluster string, customer_count bigint, {mean_fields}"
        return create_small_dataframe(df.sparkSession, self._profiles(df), schema)

    def check_input(self, schema: StructType) -> None:
        """Raise TypeError if a training column is missing from `schema` or has a different type."""
        if self.input_schema is None:
            return
        mismatches = [
            field.simpleString()
            for field in StructType.fromDDL(self.input_schema)
            if field.name not in schema.names
            or schema[field.name].dataType != field.dataType
        ]
        if mismatches:
            raise TypeError(
                f"Model version {self.version} needs the columns {', '.join(mismatches)}"
            )

    def _profiles(self, df: DataFrame) -> list[tuple]:
        count = F.count("*")
        means = {feature: F.avg(feature) for feature in FEATURES}
        means["total_spent"] = money.total("total_spent") / count
        clusters = sorted(
            df.groupBy(self.nearest().alias("no"))
            .agg(count, *(mean.alias(feature) for feature, mean in means.items()))
            .collect()
        )
        if len(clusters) != len(VALUE_LABELS):
            raise ValueError(
                f"Naming needs three occupied clusters, but there are {len(clusters)}"
            )
        by_spend = sorted(
            clusters, key=lambda cluster: (-cluster.total_spent, cluster.no)
        )
        labels = {
            cluster.no: label
            for cluster, label in zip(by_spend, VALUE_LABELS, strict=True)
        }
        return [
            (cluster_no, labels[cluster_no], *stats) for cluster_no, *stats in clusters
        ]
