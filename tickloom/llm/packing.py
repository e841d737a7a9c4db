"""Best-fit-decreasing packing of documents into training sequences, with related documents in separate sequences.

Only documents longer than a sequence are split, into full-length pieces and a remainder (Ding et al., "Fewer
Truncations Improve Language Modeling", 2024). Pieces are placed longest first, each into the fullest sequence that
has enough capacity and contains no piece from the same source or duplicate cluster.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import materialize_to_parquet

POOL_PIECES = 4096

_PLACEMENT_SCHEMA = "key string, doc_id long, piece long, token_start long, n_tokens long, sequence_id long, sequence_offset long"


@dataclass
class _Bin:
    sources: int = 0
    clusters: int = 0


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    capacity: int,
) -> list[tuple[int, int]]:
    """Return `(bin index, offset)` for each item, in input order. Items whose bitmaps intersect never share a bin.

    Open bins are sorted by residual capacity, then by creation order. The search starts at the first bin with
    enough capacity and scans forward until it finds one with no source or cluster conflict.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    placements = []
    for length, source, cluster in zip(lengths, sources, clusters, strict=True):
        for i in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            candidate = bins[open_bins[i][1]]
            if not (candidate.sources & source or candidate.clusters & cluster):
                residual, bin_id = open_bins.pop(i)
                break
        else:
            residual, bin_id = capacity, len(bins)
            bins.append(_Bin())
        bins[bin_id].sources |= source
        bins[bin_id].clusters |= cluster
        placements.append((bin_id, capacity - residual))
        if residual > length:
            insort(open_bins, (residual - length, bin_id))
    return placements


def _one_hot_bitmaps(values: pa.ChunkedArray) -> list[int]:
    """One-hot encode a pool's values as integer bitmaps. Null maps to 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster", "key")
    ]
    pool = pool.sort_by([("n_tokens", "descending"), *tie_breakers])
    placements = best_fit(
        pool["n_tokens"].to_pylist(),
        _one_hot_bitmaps(pool["source"]),
        _one_hot_bitmaps(pool["cluster"]),
        capacity,
    )
    base_id = pool["pool"][0].as_py() << 32
    pieces = pool.select(["key", "doc_id", "piece", "token_start", "n_tokens"])
    pieces = pieces.append_column(
        "sequence_id", pa.array([base_id + bin_id for bin_id, _ in placements])
    )
    return pieces.append_column(
        "sequence_offset", pa.array([offset for _, offset in placements])
    )


def pack(
    docs: DataFrame,
    token_count: Column,
    capacity: int,
    source: Column | None = None,
    cluster: Column | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign all `token_count` tokens of each row to sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, the `piece` index, `token_start` in the document, `n_tokens`, `sequence_id`
    and `sequence_offset`. Sequence ids are unique but not consecutive. No sequence has two pieces with the same
    `source` or the same `cluster`, so a source with a fraction s of all pieces limits the average sequence to
    1 / s pieces. Omit `source` if that is too restrictive.

    Pieces are hash-partitioned into pools of about `pool_pieces`, which are packed independently. This spreads skewed
    sources, large clusters and very long documents across all pools, and makes the result independent of the input
    partitioning.

    A null source or cluster never conflicts. Rows with a null or non-positive `token_count` produce no pieces.
    Duplicate rows are all packed, null ids are preserved, and length ties are broken by id. Other columns are ignored.
    """
    return _assign_placements(
        docs, None, token_count, capacity, source, cluster, pool_pieces
    ).drop("key")


def pack_ids(
    encoded: DataFrame,
    capacity: int,
    source: Column | None = None,
    cluster: Column | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Build training sequences from rows with a `doc_id` and an array of token `ids`, following the rules of `pack`.

    Returns one row per sequence: `sequence_id`, the unpadded `ids`, and the `doc_ids` and start `offsets` of its
    pieces in order. The offsets mark where attention masks and position ids reset.
    `encoded` is read twice, so materialize it first if it is expensive to compute.

    Null or empty `ids` produce no pieces. Rows with a null or duplicate `doc_id` each keep their own tokens.
    """
    key = F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.size("ids"), F.hex(F.xxhash64("ids"))
    )
    placements = _assign_placements(
        encoded, key, F.size("ids"), capacity, source, cluster, pool_pieces
    )

    slices_expr = f"transform(sequence(1, size(ids), {capacity}), first -> slice(ids, first, {capacity}))"
    keyed_docs = encoded.select(key.alias("key"), "ids").filter("size(ids) > 0")
    piece_tokens = keyed_docs.selectExpr(
        "key", f"posexplode({slices_expr}) AS (piece, ids)"
    ).distinct()
    pieces = F.sort_array(
        F.collect_list(F.struct("sequence_offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = (
        placements.join(piece_tokens, ["key", "piece"])
        .groupBy("sequence_id")
        .agg(pieces)
    )
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.sequence_offset AS offsets",
    )


def _assign_placements(
    docs: DataFrame,
    key: Column | None,
    token_count: Column,
    capacity: int,
    source: Column | None,
    cluster: Column | None,
    pool_pieces: int,
) -> DataFrame:
    """Split documents into pieces and assign each to a sequence, keeping the `key` of its input row."""
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("the capacity and the pool size must be positive")
    doc_metadata = docs.select(
        F.lit(key).cast("string").alias("key"),
        F.col("doc_id").cast("long"),
        token_count.cast("long").alias("tokens"),
        F.lit(source).cast("string").alias("source"),
        F.lit(cluster).cast("string").alias("cluster"),
    )
    lengths = (
        materialize_to_parquet(doc_metadata, "lengths")
        .filter("tokens > 0")
        .selectExpr("*", f"(tokens - 1) DIV {capacity} AS last")
    )
    num_pools = math.ceil(
        (lengths.agg(F.sum(F.col("last") + 1)).first()[0] or 1) / pool_pieces
    )

    numbered = (
        lengths.groupBy(*lengths.columns)
        .count()
        .selectExpr("*", "explode(sequence(1L, count)) AS copy")
    )
    pieces = numbered.selectExpr(
        "*", "explode(sequence(0L, last)) AS piece"
    ).selectExpr(
        f"pmod(xxhash64(key, doc_id, tokens, source, cluster, copy, piece), {num_pools}) AS pool",
        "key",
        "doc_id",
        "piece",
        f"piece * {capacity} AS token_start",
        f"least(tokens - piece * {capacity}, {capacity}) AS n_tokens",
        "source",
        "cluster",
    )
    return pieces.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, capacity), _PLACEMENT_SCHEMA
    )
