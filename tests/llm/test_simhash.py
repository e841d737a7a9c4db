"""Test SimHash fingerprints, the Hamming index and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    make_prose,
    read_texts,
    split_words,
)
from tickloom.llm.components import connected_components
from tickloom.llm.queries import simhash_groups
from tickloom.llm.simhash import (
    HammingIndex,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from tickloom.llm.tables import temporary_tables

ALL_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def group_by_hamming_distance(fingerprints, max_distance: int = 4) -> set[frozenset]:
    return reference_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
        ],
    )


def expected_rows(rows) -> list[tuple]:
    hashed_docs = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    result = []
    for group in group_by_hamming_distance(
        {fingerprint for _, fingerprint in hashed_docs}
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in hashed_docs
            if fingerprint in group
        ]
        group_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        result += [
            (doc_id, f"{fingerprint:016x}", group_id) for doc_id, fingerprint in members
        ]
    return result


def test_groups_match_reference_on_stored_corpus(spark, market):
    expected = expected_rows(read_texts(market).items())
    assert to_multiset(simhash_groups(spark, market)) == to_multiset(expected)
    assert len({group_id for _, _, group_id in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )


def test_groups_match_reference_on_edge_cases(spark):
    assert to_multiset(
        near_duplicate_groups(make_documents(spark, make_edge_case_rows()))
    ) == to_multiset(expected_rows(make_edge_case_rows()))
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash(b"same " * 140_000, 4) & ALL_BITS == reference_simhash("same " * 4)


@pytest.mark.parametrize(
    "distance, depth, slice_size",
    [(4, 0, 256), (4, 1, 40), (4, 2, 16), (4, 3, 256), (7, 0, 64)],
)
def test_index_components_match_reference_regardless_of_partitioning(
    spark, distance, depth, slice_size
):
    rng, fingerprints = random.Random(depth), set()
    for _ in range(150):
        # Flipping one bit in each of `distance` bytes leaves only the guaranteed number of matching bytes.
        # One additional flip must not produce an edge.
        base, positions = rng.getrandbits(64), rng.sample(
            range(8), rng.choice([distance, distance + 1])
        )
        fingerprints |= {
            base,
            base ^ sum(1 << 8 * position + rng.randrange(8) for position in positions),
        }
    fingerprints |= {
        base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        for _ in range(200)
    }
    fingerprints = {value - (value >> 63 << 64) for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    with temporary_tables() as store:
        edges = (
            HammingIndex(distance, depth, slice_size)
            .links(fingerprints_df, store)
            .collect()
        )
    assert reference_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(1000, node) for node in range(1001, 1300)]
        + [(-5, -5)]
    )
    with temporary_tables() as store:
        labels = connected_components(
            spark.createDataFrame(edges, "a long, b long"), store
        ).collect()
    components = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert (
        components == {frozenset(range(151)), frozenset(range(1000, 1300))}
        and len(labels) == 451
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = make_prose(1, 3000)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (None, make_prose(2, 50)),
        (9, None),
        (8, ""),
    ]
    docs_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text", "key")) == to_multiset(
        (*rows[index], "extra") for index in (1, 4, 6)
    )
