"""Business rules that assign customers to value bands and recency classes."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels, ordered from highest to lowest value.
VALUE_LABELS = ("High Value", "Medium Value", "Low Value")

# Maximum days since the last order (inclusive) for the Active and Warm classes.
ACTIVE_DAYS = 90
WARM_DAYS = 365


class SpendThresholds(NamedTuple):
    """Exclusive lower bounds on spend for the high and medium value bands."""

    high: float = 1200
    medium: float = 600


DEFAULT_SPEND_THRESHOLDS = SpendThresholds()


def value_band(
    spend: Column, thresholds: SpendThresholds = DEFAULT_SPEND_THRESHOLDS
) -> Column:
    """Map total spend to a value band. Thresholds are exclusive, and null spend is Low Value."""
    high, medium, low = VALUE_LABELS
    return (
        F.when(spend > thresholds.high, high)
        .when(spend > thresholds.medium, medium)
        .otherwise(low)
    )


def label_column(label: str) -> str:
    """Return the count column name for a band label, e.g. high_value for 'High Value'."""
    return label.lower().replace(" ", "_")


def recency_class(days: Column) -> Column:
    """Classify days since the last order. Pre-orders have negative days and count as Active."""
    return (
        F.when(days <= ACTIVE_DAYS, "Active")
        .when(days <= WARM_DAYS, "Warm")
        .when(days.isNotNull(), "Inactive")
        .otherwise("Unknown")
    )
