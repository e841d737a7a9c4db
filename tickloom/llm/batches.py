"""Utilities for processing Arrow batches of text within a task, using bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

CHUNK_BYTES = 2 << 20
ROW_BYTES = 256
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 32


def flatten(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary column."""
    strings = strings.cast(pa.large_binary())
    strings = (
        strings.combine_chunks() if isinstance(strings, pa.ChunkedArray) else strings
    )
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into `(start, end)` index ranges, each smaller than `target_size` excluding its last item."""
    return pairwise(run_bounds(lengths_to_offsets(sizes)[:-1] // target_size).tolist())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the standard SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` bytes in the `text` column."""
    for batch in batches:
        for start, end in chunk_ranges(
            np.diff(flatten(batch["text"])[1]) + ROW_BYTES, target_bytes
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by the integer columns `keys`."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_bounds(*(combined[key].to_numpy() for key in keys))[-2]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending


class WorkerSingleton:
    """Lazily builds an object from broadcast content once per Python worker and reuses it across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Any], content: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"content": content})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["content"])
        return state["built"]


class WordCache:
    """Applies an expensive function once per distinct word and memoizes the results in a bounded cache."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable], result_type: pa.DataType
    ):
        self._compute = compute
        self._type = result_type
        self._known = {}

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, distinct_words))
        misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            misses,
            self._compute([distinct_words[i].decode() for i in misses]),
            strict=True,
        ):
            results[i] = result
            if (
                len(self._known) < MAX_CACHED_WORDS
                and len(distinct_words[i]) <= MAX_CACHED_WORD_BYTES
            ):
                self._known[distinct_words[i]] = result
        return pa.array(results, self._type).take(encoded.indices)
