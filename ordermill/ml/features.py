"""Feature definitions and scaling for customer clustering."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.schemas import CUSTOMER_KEY

# The gold columns that a model reads, in the order of its means, scales and centres.
FEATURES = ("total_orders", "total_spent", "avg_order_value", "days_since_last_order")


def select_feature_rows(gold_df: DataFrame) -> DataFrame:
    """Return the gold rows that have a non-null customer_id and no null features."""
    return gold_df.dropna(subset=["customer_id", *FEATURES])


def mean_and_deviation(feature: str) -> Column:
    """Aggregate a feature into a struct of its mean and population standard deviation.

    Constant features are detected by min = max, as rounding can leave a tiny non-zero deviation.
    """
    is_constant = f"min({feature}) = max({feature})"
    return F.expr(
        f"struct(if({is_constant}, min({feature}), avg({feature})) AS mean,"
        f" if({is_constant}, 0, stddev_pop({feature})) AS deviation)"
    )


@dataclass(frozen=True)
class Scaling:
    """Per-feature scaling parameters, applied as (value - mean) / scale."""

    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def standardising(cls, df: DataFrame) -> "Scaling":
        """Fit a scaling to zero mean and unit variance. Constant features scale to 0."""
        moments = df.agg(*map(mean_and_deviation, FEATURES)).first()
        return cls(
            means=tuple(feature.mean or 0.0 for feature in moments),
            scales=tuple(feature.deviation or 1.0 for feature in moments),
        )

    def sql(self) -> list[str]:
        """Return the scaled features as SQL expressions."""
        return [
            f"(({feature} - ({mean!r}D)) / {scale!r}D)"
            for feature, mean, scale in zip(
                FEATURES, self.means, self.scales, strict=True
            )
        ]


def standardise_features(df: DataFrame) -> DataFrame:
    """Convert stored features to z-scores. Outliers are not clipped."""
    z_scores = zip(Scaling.standardising(df).sql(), FEATURES, strict=True)
    return df.selectExpr(
        *CUSTOMER_KEY, *(f"{sql} AS z_{feature}" for sql, feature in z_scores)
    )
