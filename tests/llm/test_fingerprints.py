"""Test bottom-k sketches against exact shingle sets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    get_physical_plan,
    make_prose,
    split_words,
)
from tickloom.llm.fingerprints import BottomKSketcher, to_hex


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def estimate_similarities(spark, sketcher: BottomKSketcher, pairs):
    left = sketcher.sketch(F.col("a"))
    right = sketcher.sketch(F.col("b"))
    metrics = (
        sketcher.resemblance(left, right),
        sketcher.containment(left, right),
        sketcher.distinct_shingles(left),
    )
    return spark.createDataFrame(pairs, "a string, b string").select(*metrics).collect()


def test_estimates_are_exact_when_all_shingles_fit_in_sketch(spark):
    texts = [
        None,
        "",
        "one two",
        "One  TWO",
        make_prose(1, 60),
        make_prose(1, 60) + " " + make_prose(2, 40),
        "ha " * 500,
    ]
    pairs = [(a, b) for a in texts for b in texts]
    for (a, b), actual in zip(
        pairs, estimate_similarities(spark, BottomKSketcher(), pairs), strict=True
    ):
        left, right = shingles(a), shingles(b)
        intersection_size = len(left & right)
        resemblance = intersection_size / len(left | right) if left | right else 1
        assert tuple(actual) == (
            resemblance,
            intersection_size / len(left) if left else 1,
            len(left),
        )


def test_estimates_for_long_texts_are_within_tolerance(spark):
    common = make_prose(1, 6000)
    pairs = [
        (f"{common} {make_prose(2, extra_a)}", f"{make_prose(3, extra_b)} {common}")
        for extra_a, extra_b in [(1, 9000), (6000, 300)]
    ]
    for (a, b), (resemblance, containment, cardinality) in zip(
        pairs, estimate_similarities(spark, BottomKSketcher(1024), pairs)
    ):
        left, right = shingles(a), shingles(b)
        assert resemblance == pytest.approx(
            len(left & right) / len(left | right), abs=0.05
        )
        assert containment == pytest.approx(len(left & right) / len(left), abs=0.05)
        assert cardinality == pytest.approx(len(left), rel=0.1)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    sketcher = BottomKSketcher()
    words = split_words(make_prose(7, 10_000))
    chunks = [
        (1, " ".join(words[start : start + 1004])) for start in range(0, 10_000, 1000)
    ] + [(None, None)]
    merged_df = sketcher.merge_groups(
        sketcher.fingerprint(make_documents(spark, chunks)), ["doc_id"]
    )
    expected = (
        sketcher.fingerprint(make_documents(spark, [(1, " ".join(words))]))
        .first()
        .sketch
    )
    assert dict(merged_df.collect()) == {1: expected, None: []} and len(expected) == 128


def test_edge_case_rows_produce_sorted_sketches(spark):
    rows = (
        BottomKSketcher()
        .fingerprint(make_documents(spark, make_edge_case_rows()))
        .withColumn("hex", to_hex(F.col("sketch")))
        .collect()
    )
    assert sorted(len(row.sketch) for row in rows) == sorted(
        min(len(shingles(text)), 128) for _, text in make_edge_case_rows()
    )
    assert all(
        row.hex == "".join(f"{value:016x}" for value in sorted(set(row.sketch)))
        for row in rows
    )
    assert BottomKSketcher().fingerprint(make_documents(spark, [])).count() == 0


def test_sketch_plan_has_no_python_udf_or_shuffle(spark, tiny_market):
    sketches_df = BottomKSketcher().fingerprint(
        spark.read.parquet(f"{tiny_market}/documents.parquet")
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(sketches_df))
