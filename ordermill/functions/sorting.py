"""Ascending SQL sort keys, and binary search over sorted array literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_nulls_last_keys(column: str) -> list[str]:
    """Return ascending sort keys equivalent to ASC NULLS LAST."""
    return [f"{column} IS NULL", column]


def desc_nulls_last_keys(column: str) -> list[str]:
    """Return an ascending sort key equivalent to DESC NULLS LAST for finite numbers."""
    return [f"coalesce(-{column}, double('Infinity'))"]


def sort_key(keys: Sequence[str]) -> Column:
    """Combine sort keys into a single column with the same ordering."""
    return F.expr(keys[0] if len(keys) == 1 else f"struct({', '.join(keys)})")


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a single array literal of any length; `lit` would create one expression per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def with_insertion_index(
    df: DataFrame, name: str, sorted_values: Sequence, value: Column
) -> DataFrame:
    """Add the left insertion index of `value` in `sorted_values`, and a `<name>_hit` match flag.

    Uses binary search, so it scales to many thousands of constants. The steps are chained
    projections, which support codegen; a higher-order function would be interpreted row by row.
    """
    search_df = df.withColumns({"_sought": value, name: F.lit(0)})
    element_type = search_df.schema["_sought"].dataType.simpleString()
    search_df = search_df.withColumn(
        "_sorted", constant_array(sorted_values, element_type)
    )
    for bit in reversed(range(len(sorted_values).bit_length())):
        step = f"if(get(_sorted, {name} + {2**bit - 1}) < _sought, {2**bit}, 0)"
        search_df = search_df.withColumn(name, F.expr(f"{name} + {step}"))
    is_match = F.expr(f"get(_sorted, {name}) <=> _sought")
    return search_df.withColumn(f"{name}_hit", is_match).drop("_sought", "_sorted")
