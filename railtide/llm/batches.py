"""Helpers for running NumPy kernels on Arrow batches in size-bounded slices.

A kernel takes Arrow columns and returns a dict of columns. Its memory usage scales with the slice size, or with the
largest single text or group, and never with the partition size.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtide.llm.ragged import group_offsets, lengths_to_offsets

Columns = Mapping[str, np.ndarray | pa.Array | list]

SLICE_BYTES = 1 << 18
_ROW_BYTES = 64


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a string column as UTF-8 binary. Null becomes empty bytes."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode a binary column as UTF-8. Invalid bytes become the replacement character."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def slice_by_bytes(
    sizes: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split items into consecutive slices of about ``slice_bytes``. A slice may exceed this by at most its last item."""
    bounds = group_offsets(lengths_to_offsets(sizes + _ROW_BYTES)[:-1] // slice_bytes)
    return (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def byte_sizes(column: pa.Array) -> np.ndarray:
    """Return the byte length of each value in a binary column, which must not contain nulls."""
    return pc.binary_length(column).to_numpy().astype(np.int64)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert a kernel's output to a record batch with the schema's column order and types."""
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def make_text_udf(
    kernel: Callable[..., Columns], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap a kernel in an Arrow UDF that returns a struct column. The first argument must be the text as binary."""
    output_schema = arrow_schema(schema)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(byte_sizes(columns[0]), slice_bytes)
        results = (
            kernel(*(column[row_slice] for column in columns)) for row_slice in slices
        )
        return pa.concat_arrays(
            [to_batch(result, output_schema).to_struct_array() for result in results]
        )

    return F.arrow_udf(apply_kernel, schema)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once per row. Columns with the same names are replaced."""
    fields = F.inline(F.array(struct_col))
    return df.drop(*df.select(fields).columns).select("*", fields)


def map_groups(
    df: DataFrame,
    key_col: str,
    payload_col: str,
    kernel: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Like ``applyInArrow``, but for many small groups: ``kernel(batch, offsets)`` gets several complete groups at once.

    ``key_col`` must be numeric. ``payload_col`` is the binary column used to measure group size, which callers must bound.
    """
    output_schema = arrow_schema(schema)

    def process_complete_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = group_offsets(batch[key_col].to_numpy())
        for group_slice in slice_by_bytes(
            np.diff(lengths_to_offsets(byte_sizes(batch[payload_col]))[offsets]),
            2 * SLICE_BYTES,
        ):
            bounds = offsets[group_slice.start : group_slice.stop + 1]
            yield to_batch(
                kernel(batch[bounds[0] : bounds[-1]], bounds - bounds[0]), output_schema
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = group_offsets(batch[key_col].to_numpy())[-2]
            yield from process_complete_groups(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        for batch in pending:
            yield from process_complete_groups(batch)

    return (
        df.repartition(key_col)
        .sortWithinPartitions(key_col)
        .mapInArrow(process_partition, schema)
    )
