"""Helpers for vectorized text processing in Arrow batches of bounded size."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Built = TypeVar("Built")

# The text column as UTF-8 bytes, with null treated as empty.
TEXT_BYTES = "binary(coalesce(text, ''))"

# Target bytes of text per slice; its n-grams can take thirty times as much memory. Documents larger
# than this are never split.
SLICE_BYTES = 1 << 20


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    carry: Sequence[str] = ("doc_id",),
    text: str = TEXT_BYTES,
) -> DataFrame:
    """Apply `func` to batches of texts, returning the `carry` columns then those in `output_ddl`."""
    input_df = docs.selectExpr(*carry, f"{text} AS _text")
    schema = StructType([*input_df.schema[:-1], *StructType.fromDDL(output_ddl)])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "_text"):
            *passthrough_columns, texts = batch.columns
            yield pa.record_batch(
                [*passthrough_columns, *func(texts)], names=schema.names
            )

    return input_df.mapInArrow(process_batches, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into balanced slices with about `size` elements of a variable-length column."""
    for batch in batches:
        offsets = get_offsets(batch[column])
        num_slices = max(1, round(offsets[-1] / size))
        for start, end in runs(offsets[:-1] * num_slices // (offsets[-1] + 1)):
            yield batch.slice(start, end - start)
        _release_unused_memory()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for use in tasks that computes `factory(*args)` once per Python worker.

    `args` are broadcast, so they must be plain values whose size does not depend on the corpus.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            # Free objects cached by earlier jobs first; reference cycles may be keeping them alive.
            gc.collect()
            cache["built"] = factory(*cache["data"])
            _release_unused_memory()
        return cache["built"]

    return get_or_create


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets of a binary or list array, rebased to 0 and including the end offset."""
    offsets = _get_raw_offsets(values)
    return offsets.astype(np.int64) - offsets[0]


def get_value_bytes(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the bytes of all values in a binary array."""
    offsets = _get_raw_offsets(values)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` at the given element `offsets`."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `items` at the given `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), items)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element covered by `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges defined by `starts` and `ends`."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    starts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *starts.tolist(), len(values)] if len(values) else [])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to an unsigned 64-bit value with the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _release_unused_memory() -> None:
    """Release unused Arrow memory, as reused workers would otherwise keep both pools at peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _get_raw_offsets(values: pa.Array) -> np.ndarray:
    is_large_type = values.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64 if is_large_type else np.int32
    )
    return offsets[values.offset : values.offset + len(values) + 1]
