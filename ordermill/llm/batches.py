"""Apply vectorised functions to a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.ragged import lengths_to_offsets, run_start_mask

# Bytes of text per batch, exceeded by at most one text. Working memory is a multiple of this.
BATCH_BYTES = 2 << 20

Columns = Mapping[str, Any]


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of a string column or the element count of a list column."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        start_offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[
            :-1
        ]
        split_points = np.flatnonzero(run_start_mask(start_offsets // limit))
        for start, stop in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, stop - start)
        # Arrow's memory pool would otherwise retain freed memory for the worker's lifetime.
        pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to each size-bounded batch and return its columns, without a shuffle."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column, limit):
            yield pa.RecordBatch.from_pydict(batch_fn(batch), output_schema)

    return df.mapInArrow(process_partition, schema)
