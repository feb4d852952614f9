"""Utilities for running vectorized Arrow/NumPy code over text columns in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 * 2**20


def text_or_empty(text: Column | str = "text") -> Column:
    """Make a text column safe to read in Python: replace null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name, derived from ``base_name``, that does not collide with ``df``'s columns."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_arrow_columns(
    df: DataFrame, schema_ddl: str, func: Callable[..., Sequence], *input_cols: Column
) -> DataFrame:
    """Add the columns in ``schema_ddl`` to ``df`` using an Arrow UDF, replacing any with the same names.

    ``func`` receives one Arrow array per input column and returns one array or list per output column.
    The first input must be a string or binary column; its byte size determines the number of rows per call.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices_by_bytes(batch.field(0)):
                results = func(*batch[row_slice].flatten())
                arrays = [
                    _to_arrow_array(result, field.type)
                    for result, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = F.struct(
        *(col.alias(f"input_{i}") for i, col in enumerate(input_cols))
    )
    return with_struct_fields(
        df, F.arrow_udf(process_batches, schema)(input_struct), schema.names
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand an expensive ``struct`` expression into columns, replacing any existing ones in ``field_names``."""
    temp_col = unique_column_name(df, "_computed")
    # A generator blocks predicate pushdown, so filtering on a field never evaluates the struct twice.
    return (
        df.withColumn(temp_col, struct)
        .drop(*field_names)
        .select("*", F.inline(F.array(temp_col)))
        .drop(temp_col)
    )


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def iter_slices_by_bytes(
    values: pa.Array, max_bytes: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices of up to ``max_bytes`` (default ``SLICE_BYTES``); a larger value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_stop = (
            int(
                np.searchsorted(
                    offsets, offsets[start] + (max_bytes or SLICE_BYTES), side="right"
                )
            )
            - 1
        )
        stop = max(max_stop, start + 1)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment with ``ufunc``, returning zero for empty ones. The segments must cover ``values``."""
    is_non_empty = offsets[:-1] < offsets[1:]
    reduced = ufunc.reduceat(values, offsets[:-1][is_non_empty])
    results = np.zeros(len(is_non_empty), reduced.dtype)
    results[is_non_empty] = reduced
    return results


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of ``data`` as a zero-copy Arrow binary array."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def concatenate_segments(values: pa.Array, segment_offsets: np.ndarray) -> pa.Array:
    """Concatenate each segment of ``values`` into a single binary value."""
    data, byte_offsets = flatten_bytes(values)
    return to_binary_array(data, byte_offsets[segment_offsets])
