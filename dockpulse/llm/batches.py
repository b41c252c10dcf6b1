"""Helpers for running vectorized code on Arrow batches sized by bytes rather than row count."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockpulse.llm.arrays import counts_to_offsets, run_start_mask, expand_segments

# Vectorized code uses tens of bytes per byte of text; slices of this size fit in the CPU cache.
SLICE_BYTES = 1 << 19

_TEXT_TYPES = (pa.string(), pa.binary(), pa.large_string(), pa.large_binary())

Columns = Mapping[str, object]


def map_slices(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to batch slices holding about ``slice_bytes`` of string and binary data.

    Rows are never split, so a slice can exceed the limit by up to the size of its last row.
    """
    map_func = partial(
        _map_slices, compute=compute, schema=arrow_schema(schema), size=slice_bytes
    )
    return df.mapInArrow(map_func, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to ``schema``."""
    arrays = [_to_arrow_array(columns[field.name], field.type) for field in schema]
    return pa.record_batch(arrays, schema=schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries after every ``size`` bytes of string and binary data."""
    for batch in batches:
        text_columns = (
            column for column in batch.columns if column.type in _TEXT_TYPES
        )
        row_bytes = sum(
            pc.binary_length(column).fill_null(0).to_numpy() for column in text_columns
        )
        slice_starts = np.flatnonzero(
            run_start_mask(counts_to_offsets(row_bytes)[:-1] // size)
        ).tolist()
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def explode_structs(lists: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
    """Flatten lists of structs, returning the parent row indices and a batch of the structs."""
    parent_indices, _ = expand_segments(lists.value_lengths().fill_null(0).to_numpy())
    return parent_indices, pa.RecordBatch.from_struct_array(lists.flatten())


def integers(batch: pa.RecordBatch | pa.Table, *column_names: str) -> list[np.ndarray]:
    """Convert integer columns to int64 NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy().astype(np.int64) for name in column_names]


def _map_slices(
    batches: Iterator[pa.RecordBatch],
    compute: Callable[[pa.RecordBatch], Columns],
    schema: pa.Schema,
    size: int,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size):
        yield to_record_batch(compute(batch), schema)


def _to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
