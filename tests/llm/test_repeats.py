"""Test BWT merging against a naive suffix sort, and passage deduplication against a sliding-window reference."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    make_prose,
    read_texts,
)
from tests.measuring import shuffle_bytes_written
from tickloom.llm.bwt import merge_transforms, suffix_array
from tickloom.llm.queries import repeated_passages
from tickloom.llm.repeats import PassageDeduplicator

SHARD = st.lists(st.sampled_from([0, 97, 255]), min_size=1, max_size=40)


def expected_removals(rows, width: int = 50) -> list[tuple]:
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank_by_window, result = {}, []
    for doc_id, rank, text in sorted(texts, key=lambda row: row[1]):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if (
                first_rank_by_window.setdefault(text[start : start + width], rank)
                < rank
            ):
                removal_mask[start : start + width] = b"\1" * width
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        result.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return result


def collect_removals(deduplicator: PassageDeduplicator, docs_df) -> list[tuple]:
    rows = deduplicator.find(docs_df).collect()
    return [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]


@settings(deadline=None)
@given(st.lists(SHARD, min_size=1, max_size=4), st.integers(1, 60))
def test_bwt_merge_returns_global_suffix_order_and_lcp_array(shards, depth):
    prefixes, transforms = [], []
    for shard in map(bytes, shards):
        text = np.frombuffer(shard, np.uint8)
        order = suffix_array(text, depth)
        prefixes += [(shard * (depth + 1))[start : start + depth] for start in order]
        transforms.append(text[order - 1])
    interleave, lcp = merge_transforms(transforms, depth)
    merged = [prefixes[row] for row in interleave]
    assert merged == sorted(prefixes) and sorted(interleave) == list(
        range(len(prefixes))
    )
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_digests_match_reference_on_stored_corpus(spark, market):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in expected_removals(
            read_texts(market).items()
        )
    ]
    assert to_multiset(repeated_passages(spark, market)) == to_multiset(expected)


def test_removals_match_reference_on_edge_cases(spark):
    passage = "".join(random.Random(0).choices("abcdefghij", k=200))
    edge_case_texts = [
        passage[:100],
        passage[100:],
        passage[70:130],
        f"<{passage[:49]}> <{passage[10:60]}>",
        passage[:50] + passage[150:],
        make_prose(8, 30) * 2,
        "a" * 20_000,
        make_prose(5, 30_000)[1000:],
    ]
    rows = make_edge_case_rows() + list(enumerate(edge_case_texts, 100))
    assert to_multiset(
        collect_removals(PassageDeduplicator(), make_documents(spark, rows))
    ) == to_multiset(expected_removals(rows))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "short")], [(1, make_prose(1, 99)), (2, make_prose(2, 99))]],
)
def test_handles_input_without_duplicate_passages(spark, rows):
    assert to_multiset(
        collect_removals(PassageDeduplicator(), make_documents(spark, rows))
    ) == to_multiset(expected_removals(rows))


@pytest.mark.parametrize(
    "width, max_group_bytes", [(2, 4000), (13, 4000), (50, 4000), (50, 300)]
)
def test_small_batches_and_oversized_groups_do_not_affect_results(
    spark, width, max_group_bytes
):
    rng = random.Random(width)
    original = make_prose(1, 150)
    edited = [
        original[:pos] + make_prose(pos, 2) + original[pos + 5 :]
        for pos in rng.sample(range(len(original)), 60)
    ]
    texts = (
        edited
        + [original] * 20
        + ["".join(rng.choices("ab", k=150)) for _ in range(20)]
    )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    deduplicator = PassageDeduplicator(
        width, lot_bytes=8000, max_group_bytes=max_group_bytes
    )
    assert to_multiset(
        collect_removals(deduplicator, make_documents(spark, rows))
    ) == to_multiset(expected_removals(rows, width))


def test_shuffle_size_is_bounded_for_short_shared_phrases(spark):
    # Synthetic texts of random letters. Shared phrases are longer than an anchor but below the minimum repeat length.
    rng = random.Random(0)
    letters = "abcdefghijklmnopqrstuvwxyz"
    phrases = ["".join(rng.choices(letters, k=44)) for _ in range(2000)]
    texts = [
        "".join(
            phrase + "".join(rng.choices(letters, k=8))
            for phrase in rng.sample(phrases, 40)
        )
        for _ in range(300)
    ]
    rows, removals = list(enumerate(texts)), []
    shuffle_bytes = shuffle_bytes_written(
        spark,
        lambda: removals.extend(
            collect_removals(PassageDeduplicator(), make_documents(spark, rows))
        ),
    )
    assert to_multiset(removals) == to_multiset(expected_removals(rows))
    assert shuffle_bytes / sum(map(len, texts)) < 6.5


def test_removal_respects_utf8_boundaries_and_drops_exact_duplicates(spark):
    # The synthetic texts share the second byte of their first character and the first byte of their last.
    shared = "x" * 30 + "y" * 30
    docs_df = make_documents(
        spark,
        [
            (1, f"é{shared}é"),
            (2, f"©{shared}è"),
            (3, f"é{shared}é"),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = PassageDeduplicator().remove(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, f"é{shared}é"), (2, "©è"), (4, None), (5, "")]
    assert to_multiset(deduplicated_df.select("doc_id", "text", "kept")) == to_multiset(
        (*row, "extra") for row in expected
    )
