"""Helpers for deriving new columns from a source column in size-bounded Arrow batches."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillworks.session import set_default, unique_name

# Intermediate arrays are many times the size of their input, so larger batches are sliced down to this size.
SLICE_BYTES = 3 << 20
# Spark buffers a batch's rows until the UDF returns its results, and the default batch size is 64 MB.
_BATCH_BYTES = 2 << 20

# Maps a slice of input values to one sequence per output column, each with one entry per input value.
Kernel = Callable[[pa.Array], Iterable[Sequence]]


def sanitize_text(column: str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def with_computed_columns(
    rows: DataFrame, source: Column, schema: str, kernel: Kernel
) -> DataFrame:
    """Add or replace the columns in ``schema``. Only ``source`` is sent to the Python worker.

    Each task gets its own copy of the kernel, so a kernel can safely cache state across slices.
    """
    set_default(
        rows.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(_BATCH_BYTES),
    )
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    @arrow_udf(struct)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_freed_memory()
        for batch in batches:
            for values in _iter_slices(batch):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(kernel(values), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Kernels are deterministic, but marking the UDF nondeterministic stops Spark from inlining it into later filters.
    result_column = unique_name("_computed")
    computed_df = rows.withColumn(result_column, compute.asNondeterministic()(source))
    return computed_df.withColumns(
        {name: col(result_column)[name] for name in struct.names}
    ).drop(result_column)


def release_freed_memory() -> None:
    """Return memory freed by this Python worker's earlier tasks to the OS, so allocators don't retain their peaks."""
    pa.default_memory_pool().release_unused()
    if trim_heap := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim_heap(0)


def make_text_kernel(text_fn: Callable[[str], Sequence]) -> Kernel:
    """Build a kernel from a function that returns the output column values for a single text."""
    return lambda texts: zip(*map(text_fn, texts.to_pylist()), strict=True)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert the lengths of contiguous items to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    if values.nbytes > SLICE_BYTES and len(values) > 1:
        yield from _iter_slices(values[: len(values) // 2])
        yield from _iter_slices(values[len(values) // 2 :])
    elif len(values):
        yield values
