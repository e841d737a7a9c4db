"""Partition the search for duplicate passages into small, independent groups of text fragments.

A window's anchor is its minimum n-gram hash (Schleimer et al., "Winnowing", 2003). Identical windows have the same
anchor, so a window whose anchor occurs in no other document has no duplicate there and can be skipped. Every other
window is grouped by the position of its anchor's first occurrence, so identical windows always land in the same
group. Consecutive anchors of a copied passage map to the same position block, so it is shuffled as long fragments.
Hash collisions only add false-positive candidates, in which the search finds no match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    mix64,
    split_batches,
)

LOT_BYTES, MAX_LOT_BYTES = 4 << 20, 64 << 20
POSITION_BLOCK_BYTES = 512
MAX_FRAGMENT_WINDOWS = 4096
WINDOWS_PER_BATCH = 1 << 15

# One record per anchor and lot (a hash partition of documents). The tag's lowest bit is set if the anchor occurs in
# multiple documents of the lot.
_OCCURRENCE_DTYPE = np.dtype([("tag", "<u4"), ("place", "<u2")])
_MESSAGE_SCHEMA = "lot long, bucket long, records binary"
_REPLY_SCHEMA = "lot long, bucket long, flags binary, groups binary"
_FRAGMENT_SCHEMA = "group long, content binary, holder long, digest long, start long"


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span = span + step
    return values


def anchor_bytes(width: int) -> int:
    """Return the anchor n-gram length, two thirds of the window width.

    This is long enough to make chance matches rare, yet short enough for many consecutive windows to share an anchor.
    """
    return max(2 * width // 3, 1)


def window_anchors(data: np.ndarray, width: int, ngram_size: int) -> np.ndarray:
    """Compute each window's anchor, the minimum hash of its `ngram_size`-byte substrings. Anchors are never 0."""
    factors = mix64(np.arange(1, ngram_size + 1, dtype=np.uint64)) | 1
    hashes = _sliding_reduce(
        data * factors[0],
        ngram_size,
        lambda left, right, span: left * factors[span] + right,
    )
    return (
        _sliding_reduce(
            hashes,
            width - ngram_size + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        | 1
    )


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the start, exclusive end and mixed anchor hash of each run of windows with the same anchor.

    `offsets` delimits the texts in `data`. Windows never cross a text boundary.
    """
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    segment_lengths = np.column_stack(
        [window_counts, np.diff(offsets) - window_counts]
    ).ravel()
    is_valid = np.repeat(np.tile([True, False], len(window_counts)), segment_lengths)

    starts, anchors = [], []
    num_windows = max(len(data) - width + 1, 0)
    for start in range(0, num_windows, WINDOWS_PER_BATCH):
        end = min(start + WINDOWS_PER_BATCH, num_windows)
        batch_anchors = (
            window_anchors(data[start : end + width - 1], width, ngram_size)
            * is_valid[start:end]
        )
        run_starts = run_bounds(batch_anchors)[:-1]
        starts.append(start + run_starts)
        anchors.append(batch_anchors[run_starts])
    bounds = np.concatenate([*starts, [num_windows]])
    anchors = np.concatenate([*anchors, np.empty(0, np.uint64)])
    valid_runs = np.flatnonzero(anchors)
    return bounds[valid_runs], bounds[valid_runs + 1], mix64(anchors[valid_runs])


def split_by_anchor(fragments: DataFrame, width: int, ngram_size: int) -> DataFrame:
    """Split fragments into one row per anchor run, with the anchor as `group`, plus its `parent` and `start` offset."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, WINDOWS_PER_BATCH):
            data, offsets = flatten(batch["text"])
            starts, ends, anchors = anchor_runs(data, offsets, width, ngram_size)
            rows = np.searchsorted(offsets, starts, "right") - 1
            lengths = ends - starts + width - 1
            content = to_binary_array(
                data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
            parent_columns = [
                batch["holder"].take(rows),
                batch["fragment"].take(rows),
                starts - offsets[rows],
            ]
            names = ["group", "content", "holder", "parent", "start"]
            yield pa.record_batch(
                [anchors.view(np.int64), content, *parent_columns], names
            )

    texts = fragments.select("fragment", "holder", F.col("content").alias("text"))
    return texts.mapInArrow(
        split_partition,
        "group long, content binary, holder long, parent binary, start long",
    )


def _flag_bit_offsets(flag_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flag's bit offset and the messages' byte offsets, with each message padded to whole bytes."""
    byte_offsets = lengths_to_offsets((flag_counts + 7) // 8)
    return concat_ranges(8 * byte_offsets[:-1], flag_counts), byte_offsets


class _AnchorRuns(NamedTuple):
    """A lot's runs of windows with the same anchor. Each slot encodes an anchor as `bucket << 32 | tag`."""

    docs: pa.Table
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    slots: np.ndarray

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


@dataclass(frozen=True)
class _SharedAnchorFinder:
    """Finds each lot's anchors that occur in multiple documents, in three stages: `report`, `reply` and `extract`."""

    width: int
    buckets: int

    @property
    def _group_type(self) -> str:
        """The dtype of a group id, `lot << 16 | place`. The number of lots equals the number of buckets."""
        return "<u4" if self.buckets <= 1 << 16 else "<i8"

    def _runs(self, lot: pa.Table) -> _AnchorRuns:
        # Sort so that positions are deterministic across task retries.
        docs = lot.sort_by([("digest", "ascending"), ("holder", "ascending")])
        data, offsets = flatten(docs["text"])
        starts, ends, anchors = anchor_runs(
            data, offsets, self.width, anchor_bytes(self.width)
        )
        buckets = ((anchors >> 32) * self.buckets) >> 32
        return _AnchorRuns(
            docs,
            data,
            offsets,
            starts,
            ends,
            (buckets << 32 | anchors & 0xFFFFFFFE).view(np.int64),
        )

    def report(self, lot: pa.Table) -> pa.Table:
        """Deduplicate the lot's anchors and emit one message per bucket with their occurrence records."""
        runs = self._runs(lot)
        order = np.argsort(runs.slots)
        slot_starts = run_bounds(runs.slots[order])[:-1]
        rows = runs.rows_at(runs.starts)[order]
        slots = runs.slots[order[slot_starts]]
        occurrences = np.empty(len(slot_starts), _OCCURRENCE_DTYPE)
        occurrences["tag"] = slots | (
            np.minimum.reduceat(rows, slot_starts)
            < np.maximum.reduceat(rows, slot_starts)
        )
        occurrences["place"] = (
            np.minimum.reduceat(runs.starts[order], slot_starts) // POSITION_BLOCK_BYTES
        )
        bounds = run_bounds(slots >> 32)
        buckets = slots[bounds[:-1]] >> 32
        lot_ids = pa.repeat(lot["lot"][0], len(buckets))
        return pa.table(
            {
                "lot": lot_ids,
                "bucket": buckets,
                "records": to_binary_array(occurrences, bounds),
            }
        )

    def reply(self, messages: pa.Table) -> pa.Table:
        """Reply to each message with a bitmap of its shared anchors and their group ids, preserving record order."""
        messages = messages.sort_by("lot")
        data, offsets = flatten(messages["records"])
        occurrences = data.view(_OCCURRENCE_DTYPE)
        lot_ids = np.repeat(
            messages["lot"].to_numpy(), np.diff(offsets) // _OCCURRENCE_DTYPE.itemsize
        )
        anchor_ids, unique_tags = pd.factorize(occurrences["tag"] >> 1)
        doc_counts = np.bincount(anchor_ids, 1 + (occurrences["tag"] & 1))
        groups = np.full(len(unique_tags), np.iinfo(np.int64).max)
        np.minimum.at(groups, anchor_ids, lot_ids << 16 | occurrences["place"])

        is_shared = doc_counts[anchor_ids] > 1
        bounds = offsets // _OCCURRENCE_DTYPE.itemsize
        bit_offsets, byte_offsets = _flag_bit_offsets(np.diff(bounds))
        flags = np.zeros(8 * byte_offsets[-1], bool)
        flags[bit_offsets] = is_shared
        shared_groups = to_binary_array(
            groups[anchor_ids[is_shared]].astype(self._group_type),
            lengths_to_offsets(is_shared)[bounds],
        )
        columns = [
            messages["lot"],
            messages["bucket"],
            to_binary_array(np.packbits(flags), byte_offsets),
            shared_groups,
        ]
        return pa.table(columns, ["lot", "bucket", "flags", "groups"])

    def extract(self, lot: pa.Table, replies: pa.Table) -> pa.Table:
        """Extract fragments of consecutive windows that belong to the same group."""
        runs = self._runs(lot)
        replies = replies.sort_by("bucket")
        unique_slots, anchor_ids = np.unique(runs.slots, return_inverse=True)
        bit_offsets, _ = _flag_bit_offsets(np.diff(run_bounds(unique_slots >> 32)))
        is_shared = np.unpackbits(flatten(replies["flags"])[0])[bit_offsets].view(bool)
        run_mask = is_shared[anchor_ids]
        groups = flatten(replies["groups"])[0].view(self._group_type)[
            lengths_to_offsets(is_shared)[anchor_ids[run_mask]]
        ]
        starts = runs.starts[run_mask]
        ends = runs.ends[run_mask]

        cumulative_gaps = starts - lengths_to_offsets(ends - starts)[:-1]
        bounds = run_bounds(groups, cumulative_gaps)
        groups = groups[bounds[:-1]]
        starts = starts[bounds[:-1]]
        ends = ends[bounds[1:] - 1]

        num_chunks = -((starts - ends) // MAX_FRAGMENT_WINDOWS)
        starts = np.repeat(starts, num_chunks) + MAX_FRAGMENT_WINDOWS * concat_ranges(
            np.zeros_like(num_chunks), num_chunks
        )
        lengths = (
            np.minimum(np.repeat(ends, num_chunks) - starts, MAX_FRAGMENT_WINDOWS)
            + self.width
            - 1
        )
        rows = runs.rows_at(starts)
        return pa.table(
            {
                "group": np.repeat(groups.astype(np.int64), num_chunks),
                "content": to_binary_array(
                    runs.data[concat_ranges(starts, lengths)],
                    lengths_to_offsets(lengths),
                ),
                "holder": runs.docs["holder"].take(rows),
                "digest": runs.docs["digest"].take(rows),
                "start": starts - runs.offsets[rows],
            }
        )


def candidate_fragments(
    texts: DataFrame, width: int, lot_bytes: int = LOT_BYTES
) -> DataFrame:
    """Return fragments covering every `width`-byte window found in multiple rows. Identical windows share a `group`.

    `texts` has a binary `text` column, keyed by the long columns `holder` and `digest`. Each fragment has its row's
    key, a `start` offset and its `content`. Rows are hash-partitioned into lots with a target size of at least
    `lot_bytes` and deduplicated by key. Texts are shuffled once, and each anchor is sent to its bucket once per lot,
    so a passage that occurs in most documents does not cause task skew.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    # Every lot writes to every bucket. Use larger lots on huge corpora so each message still has over a dozen anchors.
    num_lots = max(
        math.ceil(
            total_bytes
            / max(lot_bytes, min(math.isqrt(160 * total_bytes), MAX_LOT_BYTES))
        ),
        1,
    )
    finder = _SharedAnchorFinder(width, num_lots)

    def partition_texts() -> DataFrame:
        lot_id = F.pmod(F.xxhash64("holder", "digest"), F.lit(num_lots)).alias("lot")
        # Aliasing gives each call its own expression ids, while both plans still reuse the same exchange.
        assigned = texts.select(
            lot_id, *(F.col(name).alias(name) for name in ("holder", "digest", "text"))
        )
        return assigned.repartition("lot").dropDuplicates(["lot", "holder", "digest"])

    messages = (
        partition_texts()
        .groupBy("lot")
        .applyInArrow(lambda lot: finder.report(lot), _MESSAGE_SCHEMA)
    )
    replies = messages.groupBy("bucket").applyInArrow(
        lambda bucket: finder.reply(bucket), _REPLY_SCHEMA
    )
    cogrouped = partition_texts().groupBy("lot").cogroup(replies.groupBy("lot"))
    return cogrouped.applyInArrow(
        lambda lot, lot_replies: finder.extract(lot, lot_replies), _FRAGMENT_SCHEMA
    )
