"""Find duplicate substrings within one task by merging the Burrows-Wheeler transforms (BWTs) of small shards.

Each shard's suffixes are sorted once. The global suffix order and its longest common prefix (LCP) array are computed
from the BWTs alone, following Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), with the
block boundaries of Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017). Shards are
treated as cyclic strings, so no separator byte is reserved. Suffixes are only sorted up to a given depth.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tickloom.llm.batches import (
    lengths_to_offsets,
    chunk_ranges,
    concat_ranges,
    run_bounds,
)

SHARD_BYTES = 48 << 10
NO_OWNER = np.iinfo(np.int64).max


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic text, sorted by at least the first `depth` bytes of each suffix.

    Each pass sorts 64-bit keys with several ranks from the previous pass in the high bits and the position in the
    low bits.
    """
    position_bits = max(len(text) - 1, 1).bit_length()
    if 3 * position_bits > 64:
        raise ValueError("a shard may have at most 2 MiB")
    positions = np.arange(len(text), dtype=np.uint64)
    ranks = text.astype(np.uint64)
    rank_bits = 8
    prefix_len = 1
    while True:
        keys = ranks
        ranks_per_key = min((64 - position_bits) // rank_bits, 8)
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * prefix_len)
        keys = np.sort(keys << position_bits | positions)
        order = (keys & ((1 << position_bits) - 1)).view(np.int64)
        prefix_len = prefix_len * ranks_per_key
        if prefix_len >= depth:
            return order
        keys >>= position_bits
        ranks[order], rank_bits = (
            lengths_to_offsets(keys[1:] != keys[:-1]),
            position_bits,
        )


def _lf_mapping(bwt: np.ndarray) -> np.ndarray:
    """Compute the last-to-first (LF) mapping from each BWT row to the row of the suffix starting one byte earlier."""
    lf = np.empty(len(bwt), np.intp)
    lf[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    return lf


def merge_transforms(
    bwts: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge BWTs and return their interleave and each merged row's LCP with the previous row, capped at `depth`.

    Rows are numbered globally across the BWTs, and the interleave starts in shard order. Each pass stably sorts it
    by BWT byte, which extends the sorted prefix by one byte. Adjacent rows from different blocks get a permanent
    block boundary between them, and their LCP is the number of passes they stayed in the same block.
    """
    offsets = lengths_to_offsets([len(bwt) for bwt in bwts])
    bwt_bytes = np.concatenate(bwts)
    lf = np.concatenate(
        [offset + _lf_mapping(bwt) for offset, bwt in zip(offsets, bwts)]
    )
    bucket_starts = run_bounds(np.sort(bwt_bytes, kind="stable"))[:-1]

    interleave = np.arange(len(bwt_bytes))
    blocks = np.zeros(len(bwt_bytes), np.int32)
    is_boundary = np.empty(len(bwt_bytes), bool)
    lcp = np.full(len(bwt_bytes), depth, np.min_scalar_type(depth))
    for _ in range(depth):
        order = np.argsort(bwt_bytes.take(interleave), kind="stable")
        interleave = lf.take(interleave).take(order)
        prev_blocks = blocks.take(order)
        np.not_equal(prev_blocks[1:], prev_blocks[:-1], out=is_boundary[1:])
        is_boundary[bucket_starts] = True
        np.cumsum(is_boundary, dtype=np.int32, out=blocks)
        lcp -= is_boundary.view(np.uint8)
    return interleave, lcp


def find_min_window_owners(
    data: np.ndarray, offsets: np.ndarray, owners: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Label every `width`-byte window of the input strings with the minimum owner among identical windows.

    Takes concatenated strings, each at least `width` bytes long, and one owner per string. Returns the runs of
    windows with the same label as four arrays: string index, start and end byte offsets in the string, and label.
    """
    lengths = np.diff(offsets)
    suffix_arrays, bwts = [], []
    for start, end in chunk_ranges(lengths, SHARD_BYTES):
        shard = data[offsets[start] : offsets[end]]
        order = suffix_array(shard, width)
        suffix_arrays.append(order + offsets[start])
        bwts.append(shard[order - 1])
    interleave, lcp = merge_transforms(bwts, width)
    merged = np.concatenate(suffix_arrays)[interleave]
    intervals = np.flatnonzero(lcp < width)

    window_starts = concat_ranges(offsets[:-1], lengths - width + 1)
    string_ids = np.repeat(np.arange(len(lengths)), lengths - width + 1)
    labels = np.full(len(data), NO_OWNER)
    labels[window_starts] = owners[string_ids]
    labels[merged] = np.repeat(
        np.minimum.reduceat(labels[merged], intervals),
        np.diff(intervals, append=len(data)),
    )

    bounds = run_bounds(string_ids, labels[window_starts])
    run_string_ids = string_ids[bounds[:-1]]
    start = window_starts[bounds[:-1]]
    last = window_starts[bounds[1:] - 1]
    return (
        run_string_ids,
        start - offsets[run_string_ids],
        last + width - offsets[run_string_ids],
        labels[start],
    )
