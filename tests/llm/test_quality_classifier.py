"""Test the k-NN quality classifier against brute-force cosine ranking, and check held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    make_prose,
    split_words,
)
from tickloom.llm.quality_classifier import (
    QualityClassifier,
    term_frequencies,
    knn_predict,
)
from tickloom.llm.queries import quality_scores


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").withColumn(
        "text", F.lit("extra")
    )


def test_blockwise_knn_matches_brute_force():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5500, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    queries = points[:500]
    examples = points[500:]
    train_labels = rng.integers(0, 2, 5000).astype(float)
    nearest = [(cosines, np.argsort(-cosines)[:7]) for cosines in queries @ examples.T]
    expected = [
        np.average(train_labels[top_k], weights=cosines[top_k])
        for cosines, top_k in nearest
    ]
    assert knn_predict(queries, examples, train_labels, 7) == pytest.approx(
        expected, abs=1e-8
    )


def test_knn_includes_ties_and_ignores_negative_similarities():
    examples = np.array([[1.0, 0], [1, 0], [1, 0], [1, 0], [-1, 0]])
    train_labels = np.array([1.0, 0, 0, 0, 1])
    assert knn_predict(
        np.array([[1.0, 0], [0, 1]]), examples, train_labels, 1
    ).tolist() == [0.25, 0.4]
    assert knn_predict(np.array([[1.0, 0]]), examples, train_labels, 9).tolist() == [
        0.25
    ]


def test_term_frequencies_are_independent_of_batching():
    texts = [text or "" for _, text in make_edge_case_rows()] + ["go go go", "go go go"]
    unbatched = np.vstack([term_frequencies(pa.array([text])) for text in texts])
    assert np.array_equal(term_frequencies(pa.array(["first", *texts])[1:]), unbatched)


def test_held_out_accuracy_is_high_without_label_leakage(spark, market, tmp_path):
    labels_df = spark.read.parquet(f"{market}/labels.parquet")
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    rows = quality_scores(spark, market).collect()
    assert (
        all(
            row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
            for row in rows
        )
        and len(rows) == 1000
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0

    flipped_label = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{market}/documents.parquet")
    scores_after_flip = {
        row.doc_id: row.score for row in quality_scores(spark, str(tmp_path)).collect()
    }
    assert scores_after_flip == pytest.approx(
        {row.doc_id: row.score for row in rows}, abs=1e-6
    )


def test_handles_edge_case_rows_and_labels(spark):
    # The spam texts are synthetic test data.
    rows = make_edge_case_rows() + [(60, "BUY!! " * 80), (61, "WIN!! " * 70)]
    labels_df = labels(
        spark,
        [(50, 1), (50, 1), (60, 0), (0, 0), (3, None), (None, 1), (999, 1), (4, 7)],
    )
    classifier = QualityClassifier.fit(make_documents(spark, rows), labels_df)
    scored = classifier.score(make_documents(spark, rows), neighbours=1).collect()
    assert len(classifier.labels) == 3 and to_multiset(
        [row.doc_id] for row in scored
    ) == to_multiset([doc_id] for doc_id, _ in rows)
    scores = {row.doc_id: row.score for row in scored}
    assert [
        scores[doc_id] for doc_id, text in rows[:3] if not split_words(text)
    ] == pytest.approx([1 / 3] * 3)
    assert (scores[61], scores[-(2**63)]) == (0, 1)
    assert classifier.score(make_documents(spark, [])).count() == 0


def test_fit_respects_max_examples_and_handles_empty_labels(spark):
    docs = make_documents(
        spark, [(doc_id, make_prose(doc_id, 30)) for doc_id in range(30)]
    )
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(90)])
    assert len(QualityClassifier.fit(docs, labels_df, max_examples=10).labels) == 10
    assert {
        row.score
        for row in QualityClassifier.fit(docs, labels(spark, [])).score(docs).collect()
    } == {0.5}
