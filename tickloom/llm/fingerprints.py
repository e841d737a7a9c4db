"""Document fingerprints: bottom-k sketches of word shingles, using only built-in Spark functions.

A sketch is the ascending array of a text's k smallest distinct shingle hashes (Broder, "On the resemblance and
containment of documents", 1997). It is a uniform sample of the shingle set, or the entire set if there are fewer
than k shingles, so estimates for short texts are exact. Merging sketches gives the sketch of the union of their sets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.expressions import quote
from tickloom.functions.frames import first_rows
from tickloom.llm.columns import evaluate_once, split_on_whitespace

MAX_HASH = (1 << 63) - 1
SHINGLES_PER_CHUNK = 4096


def _empty_hash_array() -> Column:
    return F.array().cast("array<bigint>")


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares sketches of `size` hashes over lowercased shingles of `shingle_words` words.

    A text with fewer words yields one shingle, and a null text or one without words yields none. Null sketches are
    treated as empty. Duplicate shingles count once, and identical texts produce identical sketches.
    """

    size: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.size < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs at least two hashes, and a shingle at least one word"
            )

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a text. Long texts are processed in chunks to bound the size of each sort."""

        def sketch_words(words: Column) -> Column:
            last_start = F.greatest(F.size(words) - self.shingle_words, F.lit(0))

            def hash_shingle(start: Column) -> Column:
                shingle = [F.get(words, start + i) for i in range(self.shingle_words)]
                return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

            def merge_chunk(acc: Column, chunk_start: Column) -> Column:
                starts = F.sequence(
                    chunk_start,
                    F.least(chunk_start + (SHINGLES_PER_CHUNK - 1), last_start),
                )
                return self.merge(acc, F.transform(starts, hash_shingle))

            merged = F.aggregate(
                F.sequence(F.lit(0), last_start, F.lit(SHINGLES_PER_CHUNK)),
                _empty_hash_array(),
                merge_chunk,
            )
            return F.when(F.size(words) > 0, merged).otherwise(_empty_hash_array())

        return evaluate_once(split_on_whitespace(F.lower(text)), sketch_words)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        union = F.array_union(
            F.coalesce(left, _empty_hash_array()),
            F.coalesce(right, _empty_hash_array()),
        )
        return F.slice(F.sort_array(union), 1, self.size)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles, with a relative standard error of 1 / sqrt(size - 2)."""
        estimate = (self.size - 1) * float(MAX_HASH) / F.get(sketch, self.size - 1)
        return F.coalesce(estimate, F.array_size(sketch).cast("double"), F.lit(0.0))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from their sketches. Returns 1 if both are empty."""

        def jaccard(n_common: Column, n_left: Column, n_right: Column) -> Column:
            return F.coalesce(
                F.try_divide(n_common, n_left + n_right - n_common), F.lit(1.0)
            )

        return self._compare(left, right, jaccard)

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of shingles in `query` that also occur in `reference`. Returns 1 if `query` is empty.

        Returns null if `reference` is so much larger that the hash range sampled by both has no shingle of `query`.
        """
        ratio = self._compare(
            query,
            reference,
            lambda n_common, n_query, _: F.try_divide(n_common, n_query),
        )
        return F.when(F.array_size(query) > 0, ratio).otherwise(1.0)

    def _compare(
        self,
        left: Column,
        right: Column,
        metric: Callable[[Column, Column, Column], Column],
    ) -> Column:
        """Apply `metric` to the intersection, left and right counts in the hash range both sketches fully cover."""

        def compare_pair(pair: Column) -> Column:
            def compute_metric(threshold: Column) -> Column:
                counts = [
                    F.size(F.filter(pair[side], lambda value: value <= threshold))
                    for side in (0, 1)
                ]
                return evaluate_once(
                    F.size(F.array_intersect(pair[0], pair[1])),
                    lambda n: metric(n, *counts),
                )

            return evaluate_once(
                F.least(
                    *(F.get(pair[side], self.size - 1) for side in (0, 1)),
                    F.lit(MAX_HASH),
                ),
                compute_metric,
            )

        return evaluate_once(
            F.array(
                F.coalesce(left, _empty_hash_array()),
                F.coalesce(right, _empty_hash_array()),
            ),
            compare_pair,
        )

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `sketch` and the estimated `n_shingles` for each row, without a shuffle."""
        sketches = docs.select("doc_id", self.sketch(F.col("text")).alias("sketch"))
        return sketches.withColumn(
            "n_shingles", self.distinct_shingles(F.col("sketch"))
        )

    def merge_groups(
        self, df: DataFrame, by: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge the sketches in each group of rows, such as the pages of a book or the documents of a source.

        Each task emits at most `size` hashes per group, so large groups stay distributed. Null is a valid group key.
        """
        hashes = df.select(
            F.struct(*map(quote, by)).alias("key"),
            F.explode_outer(quote(sketch_col)).alias("value"),
        )
        bottom_k = first_rows(hashes.distinct(), ["key"], "value NULLS LAST", self.size)
        merged = bottom_k.groupBy("key").agg(
            F.sort_array(F.collect_list("value")).alias("hashes")
        )
        return merged.select("key.*", F.col("hashes").alias(sketch_col))


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )
