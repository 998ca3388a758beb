"""Helpers for running NumPy code over a text column on the executors in size-limited blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tieweave.llm.arrays import lengths_to_offsets
from tieweave.plans.shipping import ship_library

# A row's index within its block fits in the high bits of a 64-bit sort key.
ROW_BITS = 12
BLOCK_BYTES = 2**18

# Each Arrow batch is copied several times between the JVM and Python, and all copies are held off-heap.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    ship_library(spark)


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return make_valid_utf8(coalesce(column, lit("")))


def block_slices(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of at most ``block_bytes`` over a string or binary array. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + 2**ROW_BITS)
        yield slice(start, end)
        start = end


def iter_blocks(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    return (values[rows] for rows in block_slices(values, block_bytes))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of whole texts in an Arrow UDF. It must return one value per text."""
    prepare_workers(SparkSession.active())

    @arrow_udf(return_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_blocks(batch, block_bytes))
        release_memory()

    return process_blocks(sanitize_text(text_col))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library first and releasing memory after each partition."""
    prepare_workers(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_batches, schema)


def with_fields(df: DataFrame, struct_col: Column, *field_names: str) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Otherwise a process retains the peak allocation of its tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
