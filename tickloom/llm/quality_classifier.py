"""A k-nearest-neighbours (k-NN) quality classifier over latent semantic analysis (LSA) vectors.

Each text is a vector of term frequencies. Each word contributes three terms: its hash, its shape and its repetition
flags. The leading singular vectors of the labelled texts' TF-IDF matrix span the latent space (Deerwester et
al., "Indexing by Latent Semantic Analysis", 1990). The labelled vectors are broadcast, and each document is compared
with all of them in batches and scored by a vote of its nearest neighbours, weighted by cosine similarity.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.frames import first_rows
from tickloom.functions.matrices import Partials, from_lists, tree_aggregate, to_lists
from tickloom.llm.batches import flatten, mix64, split_batches
from tickloom.llm.columns import text_or_empty
from tickloom.llm.tables import temporary_tables

MAX_EXAMPLES = 16_384
COSINES_PER_BATCH = 1 << 20
TOLERANCE = 1e-9

# A word's shape combines the classes of its first and last bytes with its length bucket. Lowercase letters and
# non-ASCII bytes are class 0.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "\"'()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
)
_LENGTH_CLASSES = (2, 4, 16)

_WORD_TERMS = 764
_SHAPE_TERMS = 256
_REPEAT_TERMS = 4
TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_TERMS


def _word_shapes(words: pa.Array) -> np.ndarray:
    classes = np.zeros(256, np.int64)
    for class_id, chars in enumerate(_BYTE_CLASSES, 1):
        classes[list(chars.encode())] = class_id
    data, offsets = flatten(words)
    length_buckets = np.searchsorted(_LENGTH_CLASSES, np.diff(offsets), "right")
    return (
        classes[data[offsets[:-1]]] << 5
        | classes[data[offsets[1:] - 1]] << 2
        | length_buckets
    )


def _repetition_flags(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Flag each word: bit 0 if it equals the previous word, bit 1 if it ends a trigram seen earlier in its text."""
    flags = np.zeros(len(hashes), np.int64)
    flags[1:] = (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    ends = 2 + np.flatnonzero(row_ids[2:] == row_ids[:-2])
    trigram_hashes = (
        mix64(hashes[ends - 2] + row_ids[ends].view(np.uint64))
        + 3 * hashes[ends - 1]
        + hashes[ends]
    )
    flags[ends[pd.Index(trigram_hashes).duplicated()]] += 2
    return flags


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one row of sqrt(term count / word count) per text, so all rows with words have the same L2 norm."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(non_empty).dictionary_encode()
    row_ids = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
    word_ids = words.indices.to_numpy()

    vocab = words.dictionary.cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocab.to_numpy(zero_copy_only=False)), np.uint64
    )
    features = (
        (hashes % _WORD_TERMS).view(np.int64)[word_ids],
        (_WORD_TERMS + _word_shapes(vocab))[word_ids],
        _WORD_TERMS + _SHAPE_TERMS + _repetition_flags(hashes[word_ids], row_ids),
    )
    counts = np.bincount(
        np.concatenate([row_ids * TERMS + terms for terms in features]),
        minlength=len(texts) * TERMS,
    )
    return np.sqrt(
        counts.reshape(-1, TERMS)
        / np.maximum(np.bincount(row_ids, minlength=len(texts)), 1)[:, None]
    )


def latent_vectors(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Project texts to unit vectors in the latent space. A text with a negligible projection gets a zero vector."""
    vectors = term_frequencies(texts) @ projection
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(
        vectors, norms, out=np.zeros_like(vectors), where=norms > TOLERANCE
    )


def knn_predict(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each vector's k nearest examples, including ties for k-th place.

    Only positive similarities count. A vector with none gets the mean of all labels, or 0.5 if there are no labels.
    """
    if not len(labels):
        return np.full(len(vectors), 0.5)
    scores = np.full(len(vectors), labels.mean())
    kth = max(len(labels) - neighbours, 0)
    batch_size = max(COSINES_PER_BATCH // len(labels), 1)
    for start in range(0, len(vectors), batch_size):
        cosines = vectors[start : start + batch_size] @ examples.T
        thresholds = np.maximum(
            np.partition(cosines, kth, axis=1)[:, kth] - TOLERANCE, TOLERANCE
        )
        row_ids, nearest = np.divmod(
            np.flatnonzero(cosines >= thresholds[:, None]), len(labels)
        )
        weights = cosines[row_ids, nearest]
        positive, total = (
            np.bincount(row_ids, votes, len(cosines))
            for votes in (weights * labels[nearest], weights)
        )
        np.divide(
            positive, total, out=scores[start : start + batch_size], where=total > 0
        )
    return scores.round(9)


def _fit_projection(examples: DataFrame, dimensions: int) -> np.ndarray:
    """Fit the projection from term frequencies to the latent space. One scan gives the IDF weights and Gram matrix."""

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Partials:
        for batch in split_batches(batches):
            frequencies = term_frequencies(batch["text"])
            yield "texts", len(frequencies)
            yield "texts with term", np.count_nonzero(frequencies, axis=0)
            yield "products", frequencies.T @ frequencies

    totals = tree_aggregate(examples, compute_partials, np.add)
    if not totals:
        return np.zeros((TERMS, dimensions))
    idf = 1 + np.log((1 + totals["texts"]) / (1 + totals["texts with term"]))
    eigenvalues, eigenvectors = np.linalg.eigh(totals["products"] * np.outer(idf, idf))
    return (idf[:, None] * eigenvectors * (eigenvalues > TOLERANCE * eigenvalues[-1]))[
        :, -dimensions:
    ]


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A fitted model: the projection matrix and the latent vectors and labels of the training examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        dimensions: int = 32,
        max_examples: int = MAX_EXAMPLES,
    ) -> QualityClassifier:
        """Train on the documents with a `quality` of 0 or 1 in `labels`, joined on `doc_id`.

        At most `max_examples` are sampled by a hash of their id, which bounds the data collected and broadcast.
        Labels that are null, have a null id or match no document are ignored. Duplicate ids become one example, with
        the mean of their labels and the first of their texts in sort order.
        """
        if not 1 <= dimensions <= TERMS or max_examples < 1:
            raise ValueError(
                f"the classifier needs 1 to {TERMS} dimensions and room for an example"
            )
        mean_labels = (
            labels.where(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
        )
        matched = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
        with temporary_tables() as materialize:
            sampled = materialize(
                matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples),
                "chosen-labels",
            )
            texts = docs.select("doc_id", text_or_empty().alias("text")).join(
                F.broadcast(sampled), "doc_id"
            )
            examples = materialize(first_rows(texts, ["doc_id"], "text"), "examples")
            projection = _fit_projection(examples, dimensions)

            def project_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in split_batches(batches):
                    vectors = to_lists(latent_vectors(batch["text"], projection))
                    yield pa.record_batch(
                        [batch["label"], vectors], ["label", "vector"]
                    )

            table = examples.mapInArrow(
                project_batches, "label double, vector array<double>"
            ).toArrow()
        return cls(
            projection,
            from_lists(table["vector"], dimensions),
            table["label"].to_numpy(),
        )

    def score(self, docs: DataFrame, neighbours: int = 7) -> DataFrame:
        """Return `doc_id`, a `score` from 0 to 1 and the `predicted` label for each row, in one scan without a shuffle.

        The score depends only on the text. A null or empty text has no neighbours and gets the mean label. Null and
        duplicate ids pass through unchanged, and other columns are ignored.
        """
        if neighbours < 1:
            raise ValueError("at least one neighbour must vote")
        model = docs.sparkSession.sparkContext.broadcast(
            (self.projection, self.examples, self.labels)
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            projection, examples, labels = model.value
            for batch in split_batches(batches):
                scores = knn_predict(
                    latent_vectors(batch["text"], projection),
                    examples,
                    labels,
                    neighbours,
                )
                yield pa.record_batch([batch["doc_id"], scores], ["doc_id", "score"])

        input_df = docs.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        scored_df = input_df.mapInArrow(score_batches, "doc_id long, score double")
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
