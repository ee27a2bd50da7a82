"""Utilities for passing text to Python workers in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sized
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T", bound=Sized)
BatchTransform = Callable[[pa.Array], pa.Array]

# Bytes of text to process at a time, sized so the working set fits in the CPU cache.
BLOCK_BYTES = 1 << 19
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit Python worker memory, unless a size is already configured."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Return the result of ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def make_batch_udf(
    spark: SparkSession, transform: BatchTransform, return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``transform`` to each batch of a column."""
    return make_stateful_batch_udf(spark, lambda: transform, return_type)


def make_stateful_batch_udf(
    spark: SparkSession,
    transform_factory: Callable[[], BatchTransform],
    return_type: str,
) -> Callable[[Column | str], Column]:
    """Like ``make_batch_udf``, but stateful: each task gets its own transform from ``transform_factory``."""

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(transform_factory(), batches)

    limit_arrow_batch_size(spark)
    return F.arrow_udf(convert_batches, return_type)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_text_blocks(texts: pa.Array) -> list[slice]:
    """Return slices that group consecutive texts into blocks of about ``BLOCK_BYTES``, without splitting a text."""
    block_ids = flatten_text_bytes(texts)[1][:-1] // BLOCK_BYTES
    return [slice(*bounds) for bounds in pairwise(run_bounds(block_ids).tolist())]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_bounds(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``. ``offsets`` must span the entire array."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def batch_by_size(items: Iterable[T], target_size: int) -> Iterator[list[T]]:
    """Yield batches of consecutive items whose total length reaches ``target_size``. The last may be smaller."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += len(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
