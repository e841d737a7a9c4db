"""Count tokens under a unigram vocabulary, using a Viterbi search that never materializes the tokens.

An Aho-Corasick automaton finds the pieces that end at each character. The search tracks only the best score and its
token count. It follows the rules of unigram tokenizers (Kudo, "Subword Regularization", 2018), with scores summed
in double precision to match the `tokenizers` library:

- Ties are broken in favor of the path with the longer last piece.
- An out-of-vocabulary character scores 10 less than the lowest-scoring piece. With byte fallback, it counts as one
  token per UTF-8 byte; otherwise consecutive unknown characters count as one token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.batches import (
    WorkerSingleton,
    WordCache,
    to_binary_array,
    flatten,
    lengths_to_offsets,
    split_batches,
)
from tickloom.llm.columns import text_or_empty
from tickloom.llm.vocabularies import PieceVocabulary

UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts the tokens of normalized texts, given the score of every piece."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._breaks = self._certain_breaks(scores)
        self._counts = WordCache(lambda words: map(self.count, words), pa.int64())

    def _certain_breaks(self, scores: Mapping[str, float]) -> np.ndarray:
        """Build a mask of byte pairs that no token spans. Segments split there can be searched independently."""
        is_boundary = np.full((256, 256), self._byte_fallback)
        known_ascii = [
            ord(character) for character in self._alphabet if character.isascii()
        ]
        is_boundary[known_ascii, :] = is_boundary[:, known_ascii] = True
        is_boundary[:, 0x80:0xC0] = False
        for encoded in map(str.encode, scores):
            is_boundary[list(encoded[:-1]), list(encoded[1:])] = False
        return is_boundary.ravel()

    def count(self, text: str) -> int:
        """Count the tokens in the highest-scoring segmentation of `text`.

        Matches are ordered by end position, longest first. A match with a token count of 0 marks an unknown
        character that may be merged with adjacent unknown characters.
        """
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            unknown_matches = [
                (
                    last_index,
                    (
                        1,
                        self._unknown_score,
                        len(character.encode()) if self._byte_fallback else 0,
                    ),
                )
                for last_index, character in enumerate(text)
                if character not in self._alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_end = -1
        for last_index, (length, score, n_tokens) in matches:
            end = last_index + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not n_tokens:
                    n_tokens = int(unknown_end != last_index)
                    unknown_end = end
                best_scores[end], counts[end] = score, counts[end - length] + n_tokens
        return counts[-1]

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Batch version of `count` that splits at guaranteed token boundaries and caches each segment's count."""
        data, offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._breaks.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        cumulative_counts = lengths_to_offsets(
            self._counts(to_binary_array(data, bounds)).to_numpy()
        )
        return np.diff(cumulative_counts[np.searchsorted(bounds, offsets)])


def _load_model(model: bytes) -> tuple[PieceVocabulary, UnigramCounter]:
    vocabulary = PieceVocabulary(model)
    return vocabulary, UnigramCounter(
        vocabulary.scores, byte_fallback=vocabulary.byte_ids is not None
    )


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and `n_tokens` for every row, in one scan without a shuffle.

    The SentencePiece model at `model_path` supplies the normalization, pieces and scores. It is treated as a unigram
    vocabulary regardless of how it was trained. Null or empty texts have 0 tokens, and runtime is linear in text
    length. Null and duplicate ids are passed through unchanged, and other columns are ignored.
    """
    model = WorkerSingleton(
        docs.sparkSession, _load_model, Path(model_path).read_bytes()
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, counter = model.get()
        for chunk in split_batches(batches):
            texts = pa.array(
                [
                    vocabulary.processor.normalize(text)
                    for text in chunk["text"].to_pylist()
                ],
                pa.large_binary(),
            )
            yield chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(counter.count_all(texts))
            )

    input_df = docs.select(
        docs["doc_id"].cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return input_df.mapInArrow(count_partition_tokens, "doc_id long, n_tokens long")
