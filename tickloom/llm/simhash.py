"""Near-duplicate detection by SimHash, with a byte-position inverted index and count filtering.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index maps each
(position, byte) to a posting list of fingerprints. Shared posting lists are counted per pair, and the exact distance
is computed only for pairs that reach that threshold.

Each posting list holds 1/256 of the corpus, so the index is sharded by the first few bytes that a pair has in common,
and each shard counts matches at the later positions. Fingerprints are deduplicated before indexing, oversized shards
are split into tiles, and each task emits a spanning forest instead of every matching pair. All of these
optimizations preserve the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.expressions import quote
from tickloom.llm.batches import (
    chunk_ranges,
    concat_ranges,
    run_bounds,
    rebatch_by_group,
)
from tickloom.llm.columns import row_key, text_bytes
from tickloom.llm.components import connected_components, find_local_roots
from tickloom.llm.tables import Materializer, temporary_tables, materialize_to_parquet
from tickloom.operators.joins import SALT_COLUMN, MIN_LANE_ROWS, salt_hot_keys

HASH_SEED = 42
POSITIONS = 8
SLICE_SIZE = 256
PAIRS_PER_BATCH = 1 << 18
SHINGLES_PER_BATCH = (1 << 16) - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are joined by a single space. A text with fewer than `shingle_words`
    words forms one shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _fingerprint(shingle_words: int) -> Column:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return F.arrow_udf(compute_fingerprints, "long")(text_bytes())


@dataclass(frozen=True)
class HammingIndex:
    """Links fingerprints within `max_distance` bits. `depth` and `slice_size` affect partitioning, not results."""

    max_distance: int
    depth: int
    slice_size: int = SLICE_SIZE

    @classmethod
    def sized_for(cls, n_fingerprints: int, max_distance: int) -> HammingIndex:
        """Create an index with enough shard key bytes for an average shard to fit in a quarter of a slice."""
        depth = 0
        while (
            4 * n_fingerprints > SLICE_SIZE * 256**depth
            and depth + 1 < POSITIONS - max_distance
        ):
            depth += 1
        return cls(max_distance, depth)

    @property
    def routes(self) -> list[tuple[int, ...]]:
        """All possible combinations of the first `depth` byte positions at which a near-duplicate pair matches."""
        return list(combinations(range(self.max_distance + self.depth), self.depth))

    def links(
        self, fingerprints: DataFrame, materialize_temp: Materializer
    ) -> DataFrame:
        """Return edges (`a`, `b`) between the distinct values of `fingerprint`.

        The edges form the same connected components as the full set of pairs within `max_distance`.
        """
        sharded = fingerprints.select(
            "fingerprint", F.explode(F.array(*self._shard_keys())).alias("shard")
        )
        slice_counts = sharded.groupBy("shard").agg(
            F.ceil(F.count("*") / self.slice_size).alias("slices")
        )
        sliced = sharded.join(
            materialize_temp(slice_counts.filter("slices > 1"), "crowded-shards"),
            "shard",
            "left",
        ).selectExpr(
            "shard",
            "fingerprint",
            "pmod(xxhash64(fingerprint), coalesce(slices, 1)) AS own",
            "explode(sequence(0L, coalesce(slices, 1) - 1)) AS other",
        )
        tile_expr = "shiftleft(least(own, other), 32) + greatest(own, other) AS tile"
        tiles = sliced.selectExpr("shard", tile_expr, "fingerprint").repartition(
            "shard", "tile"
        )
        return tiles.sortWithinPartitions("shard", "tile", "fingerprint").mapInArrow(
            self._search, "a long, b long"
        )

    def _shard_keys(self) -> Iterator[Column]:
        """Yield one shard key per route, packing the route index (top byte) and the selected fingerprint bytes."""
        for route_index, route in enumerate(self.routes):
            byte_exprs = [
                f"shiftleft(shiftright(fingerprint, {8 * src}) & 255, {8 * dst})"
                for dst, src in enumerate(route)
            ]
            yield F.expr(" + ".join([f"{route_index << 56}L", *byte_exprs]))

    def _search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key_positions = np.array([max(route, default=-1) for route in self.routes])
        for batch in rebatch_by_group(batches, ["shard", "tile"]):
            shards, tiles, fingerprints = (
                column.to_numpy() for column in batch.columns
            )
            bounds = run_bounds(shards, tiles)
            tile_sizes = np.diff(bounds)
            for first, end in chunk_ranges(
                tile_sizes * tile_sizes // 2, PAIRS_PER_BATCH
            ):
                row_slice = slice(bounds[first], bounds[end])
                values = fingerprints[row_slice]
                tile_ids = np.repeat(np.arange(end - first), tile_sizes[first:end])
                pairs = self._close_pairs(
                    values, tile_ids, last_key_positions[shards[row_slice] >> 56]
                )
                roots = values[find_local_roots(len(values), *pairs)]
                yield pa.record_batch(
                    [values[roots != values], roots[roots != values]], ["a", "b"]
                )

    def _close_pairs(
        self,
        fingerprints: np.ndarray,
        tile_ids: np.ndarray,
        last_key_positions: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Index the bytes after the shard key, filter pairs by shared posting lists, and verify Hamming distance."""
        row_indices, positions = np.nonzero(
            np.arange(POSITIONS) > last_key_positions[:, None]
        )
        posting_keys = (tile_ids[row_indices] * POSITIONS + positions) << 8 | (
            fingerprints[row_indices] >> 8 * positions
        ) & 255
        order = np.argsort(posting_keys, kind="stable")
        row_indices = row_indices[order]
        bounds = run_bounds(posting_keys[order])

        next_postings = np.arange(1, len(row_indices) + 1)
        pair_counts = np.repeat(bounds[1:], np.diff(bounds)) - next_postings
        candidate_pairs = (
            np.repeat(row_indices, pair_counts) << 32
            | row_indices[concat_ranges(next_postings, pair_counts)]
        )
        pairs, match_counts = np.unique(candidate_pairs, return_counts=True)

        left, right = np.divmod(
            pairs[self.depth + match_counts >= POSITIONS - self.max_distance], 1 << 32
        )
        within_distance = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= self.max_distance
        )
        return left[within_distance], right[within_distance]


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, `key` and `fingerprint`, with its group's canonical id and key in `first`."""
    if shingle_words < 1 or not 0 <= max_distance < POSITIONS:
        raise ValueError(
            "a shingle needs a word, and only distances from 0 to 7 guarantee a common byte"
        )
    fingerprint = _fingerprint(shingle_words).alias("fingerprint")
    hashed_docs = materialize_to_parquet(
        docs.select("doc_id", row_key().alias("key"), fingerprint), "simhashes"
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")

    with temporary_tables() as materialize_temp:
        distinct_fingerprints = materialize_temp(
            hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
            "simhash-classes",
        )
        edges = HammingIndex.sized_for(
            distinct_fingerprints.count(), max_distance
        ).links(distinct_fingerprints, materialize_temp)
        components = connected_components(edges, materialize_temp).toDF(
            "fingerprint", "label"
        )
        linked = materialize_temp(
            distinct_fingerprints.join(components, "fingerprint"), "linked-classes"
        )
        canonical_rows = materialize_temp(
            linked.groupBy("label").agg(F.min("first").alias("first")), "first-rows"
        )
        merged = linked.drop("first").join(canonical_rows, "label").drop("label")
        groups = materialize_to_parquet(
            distinct_fingerprints.join(linked, "fingerprint", "left_anti").unionByName(
                merged
            ),
            "simhash-groups",
        )

    salted_docs, replicated_groups = salt_hot_keys(
        hashed_docs, groups, ["fingerprint"], "key", MIN_LANE_ROWS
    )
    return salted_docs.join(replicated_groups, ["fingerprint", SALT_COLUMN])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts without words have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Null ids
    stay null, and `component_id` is null only if every id in the group is null. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the smallest id (nulls last)."""
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter("key = first.key")
        .select("key")
    )
    keyed_docs = docs.select(
        row_key().alias("key"), F.struct(*map(quote, docs.columns)).alias("row")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )
