"""Test conflict-constrained best-fit packing against a brute-force reference, and check output invariants."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    read_texts,
)
from tickloom.llm.packing import best_fit, pack, pack_ids
from tickloom.llm.queries import BYTE_TOKENIZER, packed_sequences
from tickloom.llm.vocabularies import tokenizer_file

BITMAPS = st.sampled_from([0, 1, 2, 4, 1 << 70])


def assert_valid_packing(
    packed_df, lengths, capacity: int, *attributes: dict
) -> list[list]:
    """Assert that each token is packed exactly once and no sequence exceeds capacity or repeats an attribute value."""
    rows = packed_df.collect()
    sequences = defaultdict(list)
    expected = [
        (doc_id, start, min(capacity, size - start))
        for doc_id, size in lengths
        for start in range(0, size or 0, capacity)
    ]
    assert to_multiset(
        (row.doc_id, row.token_start, row.n_tokens) for row in rows
    ) == to_multiset(expected)
    for row in sorted(rows, key=lambda row: row.sequence_offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, end = accumulate((row.n_tokens for row in chunks), initial=0)
        assert [row.sequence_offset for row in chunks] == offsets and end <= capacity
        for attribute in attributes:
            values = [
                attribute[row.doc_id]
                for row in chunks
                if attribute[row.doc_id] is not None
            ]
            assert len(values) == len(set(values))
    return list(sequences.values())


@given(
    st.lists(st.tuples(st.integers(1, 12), BITMAPS, BITMAPS), min_size=1, max_size=60)
)
def test_best_fit_selects_tightest_compatible_bin(items):
    bins, expected = [], []
    for length, source, cluster in items:
        loads = [sum(item[0] for item in members) for members in bins]
        compatible = [
            all(not (source & s or cluster & c) for _, s, c in members)
            for members in bins
        ]
        candidates = [
            bin_id
            for bin_id in range(len(bins))
            if compatible[bin_id] and loads[bin_id] + length <= 12
        ]
        bin_id = max(candidates, key=loads.__getitem__, default=len(bins))
        bins += [] if candidates else [[]]
        expected.append((bin_id, [*loads, 0][bin_id]))
        bins[bin_id].append((length, source, cluster))
    assert best_fit(*zip(*items), 12) == expected


def test_skewed_sources_and_clusters_pack_densely_without_conflicts(spark):
    rng = random.Random(1)
    sources = {
        doc_id: "hot" if doc_id % 3 == 0 else rng.choice([None, *"abcdefgh"])
        for doc_id in range(3000)
    }
    clusters = {
        doc_id: 0 if doc_id % 4 == 0 else rng.choice([None, doc_id])
        for doc_id in sources
    }
    lengths = {doc_id: rng.randint(1, 250) for doc_id in sources} | {7: 50_000}
    rows = [
        (doc_id, lengths[doc_id], sources[doc_id], clusters[doc_id])
        for doc_id in sources
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, size int, site string, copies long"
    )
    pack_args = (F.col("size"), 100, F.col("site"), F.col("copies"))
    sequences = assert_valid_packing(
        pack(docs, *pack_args), lengths.items(), 100, sources, clusters
    )
    assert sum(lengths.values()) > 0.98 * 100 * len(sequences)

    baseline_df, repartitioned_df = (
        pack(df, *pack_args, pool_pieces=300) for df in (docs, docs.repartition(5))
    )
    assert_valid_packing(baseline_df, lengths.items(), 100, sources, clusters)
    pool_sizes = to_multiset(baseline_df.selectExpr("shiftright(sequence_id, 32)"))
    assert (
        to_multiset(baseline_df) == to_multiset(repartitioned_df)
        and max(pool_sizes.values()) < 1.2 * 300
    )


def test_packs_all_edge_case_rows(spark):
    lengths = [(doc_id, text and len(text)) for doc_id, text in make_edge_case_rows()]
    assert_valid_packing(
        pack(make_documents(spark, make_edge_case_rows()), F.length("text"), 300),
        lengths,
        300,
    )
    assert pack(make_documents(spark, []), F.length("text"), 300).count() == 0
    assert (
        pack(make_documents(spark, make_edge_case_rows()), F.lit(-1), 300).count() == 0
    )


def test_packs_sample_corpus_by_token_count(spark, market):
    texts = read_texts(market)
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    lengths = {
        doc_id: len(ids) + 1
        for doc_id, ids in zip(texts, tokenizer.encode_batch(list(texts.values())))
    }
    sources = dict(
        spark.read.parquet(f"{market}/documents.parquet")
        .select("doc_id", "source")
        .collect()
    )
    sequences = assert_valid_packing(
        packed_sequences(spark, market), lengths.items(), 2048, sources, texts
    )
    assert sum(lengths.values()) > 0.98 * 2048 * len(sequences)


def test_pack_ids_preserves_tokens_and_separates_same_source_chunks(spark):
    rows = [
        (doc_id, list(range(1000 * doc_id, 1000 * doc_id + doc_id % 37)))
        for doc_id in range(200)
    ]
    rows += [
        (7, [1, 2, 3]),
        (7, [1, 2, 3]),
        (None, [4, 5]),
        (None, [5, 4]),
        (300, None),
        (301, [9] * 1000),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>").selectExpr(
        "*", "0 AS key", "0 AS piece"
    )
    sequences = pack_ids(
        encoded_df, 16, source=F.col("doc_id") % 5, pool_pieces=100
    ).collect()

    actual = []
    for row in sequences:
        sources = [doc_id % 5 for doc_id in row.doc_ids if doc_id is not None]
        assert len(row.ids) <= 16 and len(set(sources)) == len(sources)
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None], strict=True
        ):
            actual.append((doc_id, *row.ids[start:end]))
    expected = [
        (doc_id, *ids[start : start + 16])
        for doc_id, ids in rows
        for start in range(0, len(ids or ()), 16)
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert sum(len(row.ids) for row in sequences) > 0.9 * 16 * len(sequences)
    assert pack_ids(encoded_df.limit(0), 16).collect() == []
