"""Suffix-array deduplication: remove passages that already appear in an earlier document.

A byte is removed if it lies in a window of `min_bytes` that also occurs in a document with a smaller id, as in Lee
et al., "Deduplicating Training Data Makes Language Models Better" (2022). Matches never cross document boundaries
and are computed on the original input. `fragments` buckets candidate duplicates into small groups, and `bwt` finds
the exact matches within each group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.expressions import quote
from tickloom.llm.batches import (
    flatten,
    lengths_to_offsets,
    chunk_ranges,
    concat_ranges,
    run_bounds,
    rebatch_by_group,
)
from tickloom.llm.bwt import NO_OWNER, find_min_window_owners
from tickloom.llm.columns import text_bytes
from tickloom.llm.fragments import (
    LOT_BYTES,
    anchor_bytes,
    candidate_fragments,
    split_by_anchor,
)
from tickloom.llm.tables import Materializer, temporary_tables, materialize_to_parquet

MERGE_BYTES = 96 << 10
MAX_GROUP_BYTES = 512 << 10

_KEY_COLUMNS = ["holder", "digest"]
_REPEAT_SCHEMA = "holder long, digest long, first long, end long"
_RUN_SCHEMA = "fragment binary, first long, end long, earliest long"
_REMOVAL_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"


def _with_join_key(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `text` as bytes with a non-null join key. Rows that share a key have the same spans removed."""
    owner_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_OWNER)).alias("holder")
    return docs.select(
        owner_id,
        F.xxhash64(text_bytes()).alias("digest"),
        text_bytes().alias("text"),
        *extra_columns,
    )


def _content_length() -> Column:
    return F.length("content").alias("bytes")


def _partition_by_group(fragments: DataFrame) -> DataFrame:
    return fragments.repartition("group").sortWithinPartitions("group")


def _iter_merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete groups, each with about `MERGE_BYTES` of content and sorted by `holder`."""
    for batch in rebatch_by_group(batches, ["group"]):
        bounds = run_bounds(batch["group"].to_numpy())
        for first_group, end_group in chunk_ranges(
            np.diff(flatten(batch["content"])[1][bounds]), MERGE_BYTES
        ):
            yield batch[bounds[first_group] : bounds[end_group]].sort_by("holder")


def _with_fragment_id(fragments: DataFrame) -> DataFrame:
    """Add a `fragment` column with the SHA-256 hash of `content`, so identical fragments share an id."""
    return fragments.withColumn("fragment", F.unhex(F.sha2("content", 256)))


def _merge_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping runs per fragment and earliest owner, to minimize fan-out when joining to occurrences."""
    window = Window.partitionBy("fragment", "earliest").orderBy("first")
    starts_new_run = F.col("first") > F.lag("end", 1, -1).over(window)
    numbered = runs.withColumn("apart", starts_new_run).withColumn(
        "stretch", F.count_if("apart").over(window)
    )
    grouped = numbered.groupBy("fragment", "earliest", "stretch")
    return grouped.agg(F.min("first").alias("first"), F.max("end").alias("end")).drop(
        "stretch"
    )


def _is_utf8_continuation(text: bytes, position: int) -> bool:
    return position < len(text) and text[position] & 0xC0 == 0x80


def merge_spans(
    text: bytes, spans: Iterable[list[int]], whole_characters: bool
) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent spans, optionally shrinking the results to UTF-8 character boundaries."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    for start, end in merged:
        while whole_characters and start < end and _is_utf8_continuation(text, start):
            start += 1
        while whole_characters and start < end and _is_utf8_continuation(text, end):
            end -= 1
        if start < end:
            yield start, end


@dataclass(frozen=True)
class PassageDeduplicator:
    """Finds and removes duplicate passages of at least `min_bytes`.

    The other settings limit memory use and do not affect results. Passages repeated only within one document are
    kept. Rows with equal ids are not deduplicated against each other, and null ids sort last. Texts that are null
    or shorter than `min_bytes` are unchanged.
    """

    min_bytes: int = 50
    lot_bytes: int = LOT_BYTES
    max_group_bytes: int = MAX_GROUP_BYTES

    def __post_init__(self) -> None:
        if self.min_bytes < 2:
            raise ValueError("a repeat has at least two bytes")

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_bytes`, maximal duplicate `spans` and remaining bytes (`kept`).

        Spans are exact byte offsets, so they may split a multi-byte character. Other columns are ignored.
        """
        removals = self._cut(docs.select("doc_id", "text"), whole_characters=False)
        return removals.select(
            "rest.doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "cut.*"
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate passages. Partially duplicated characters are kept, so texts remain valid UTF-8.

        Fully duplicated documents are dropped. Null texts and all other columns are unchanged.
        """
        removals = self._cut(docs, whole_characters=True)
        # Expand the UDF result through a generator so it is evaluated once for both the filter and the new text.
        remaining = removals.select("rest", "absent", F.inline(F.array("cut"))).filter(
            "length(kept) > 0 OR size(spans) = 0"
        )
        text = F.when(~F.col("absent"), F.col("kept").cast("string"))
        return remaining.select("rest.*", text.alias("text")).select(
            *map(quote, docs.columns)
        )

    def _cut(self, docs: DataFrame, whole_characters: bool) -> DataFrame:
        def remove_spans(texts: pa.Array, duplicate_spans: pa.Array) -> pa.Array:
            spans, deduped_texts = [], []
            for value, row_spans in zip(texts, duplicate_spans):
                text = value.as_py()
                spans.append(
                    list(merge_spans(text, row_spans.as_py() or (), whole_characters))
                )
                bounds = [
                    0,
                    *(offset for span in spans[-1] for offset in span),
                    len(text),
                ]
                deduped_texts.append(
                    b"".join(
                        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                    )
                )
            span_lists = pa.array(
                spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            )
            return pa.StructArray.from_arrays(
                [span_lists, pa.array(deduped_texts, pa.binary())], ["spans", "kept"]
            )

        passthrough = F.struct(*map(quote, docs.drop("text").columns)).alias("rest")
        keyed_docs = _with_join_key(docs, F.isnull("text").alias("absent"), passthrough)
        return keyed_docs.join(self._spans(docs), _KEY_COLUMNS, "left").withColumn(
            "cut", F.arrow_udf(remove_spans, _REMOVAL_SCHEMA)("text", "found")
        )

    def _spans(self, docs: DataFrame) -> DataFrame:
        """Collect the start and end offsets of duplicate spans into `found`, for each join key that has any.

        Most groups fit in one merge with all their fragment occurrences and need a single shuffle. Only oversized
        groups have their fragments deduplicated first and the results joined back to the occurrences.
        """
        candidates = candidate_fragments(
            _with_join_key(docs), self.min_bytes, self.lot_bytes
        )
        min_anchor_bytes = anchor_bytes(self.min_bytes)
        with temporary_tables() as materialize_temp:
            fragments = materialize_temp(candidates, "fragments")
            oversized_groups = materialize_temp(
                self._too_large(fragments.select("group", _content_length())),
                "large-groups",
            )
            duplicates = _partition_by_group(
                fragments.join(oversized_groups, "group", "left_anti")
            ).mapInArrow(self._settle, _REPEAT_SCHEMA)
            if not oversized_groups.isEmpty():
                occurrences = _with_fragment_id(
                    fragments.join(oversized_groups, "group", "left_semi")
                )
                runs = self._runs(
                    occurrences,
                    materialize_temp,
                    finer=[
                        min_anchor_bytes,
                        (min_anchor_bytes + self.min_bytes + 1) // 2,
                        self.min_bytes,
                    ],
                )
                duplicate_runs = occurrences.join(runs, "fragment").filter(
                    "earliest < holder"
                )
                duplicates = duplicates.unionByName(
                    duplicate_runs.selectExpr(
                        *_KEY_COLUMNS, "start + first AS first", "start + end AS end"
                    )
                )
            return materialize_to_parquet(
                duplicates.groupBy(*_KEY_COLUMNS).agg(
                    F.collect_set(F.array("first", "end")).alias("found")
                ),
                "repeats",
            )

    def _too_large(self, lengths: DataFrame) -> DataFrame:
        """Return the groups whose total `bytes` exceeds `max_group_bytes`, the limit for one merge."""
        totals = lengths.groupBy("group").agg(F.sum("bytes").alias("bytes"))
        return totals.filter(f"bytes > {self.max_group_bytes}").select("group")

    def _runs(
        self,
        occurrences: DataFrame,
        materialize_temp: Materializer,
        finer: Sequence[int],
    ) -> DataFrame:
        """Return byte ranges of each distinct fragment, with the `earliest` document id containing their windows.

        Groups too large for one merge, e.g. due to many near-duplicates, are split recursively using the anchor
        lengths in `finer`. The last length equals the window size, which gives each distinct window its own group.
        """
        distinct_fragments = occurrences.groupBy("fragment", "group", "content").agg(
            F.min("holder").alias("holder")
        )
        lengths = occurrences.select("group", "fragment", _content_length()).distinct()
        if (
            not finer
            or (
                oversized_groups := materialize_temp(
                    self._too_large(lengths), "crowded-groups"
                )
            ).isEmpty()
        ):
            return self._merged(distinct_fragments)

        split_fragments = split_by_anchor(
            distinct_fragments.join(oversized_groups, "group", "left_semi"),
            self.min_bytes,
            finer[0],
        )
        subfragments = _with_fragment_id(materialize_temp(split_fragments, "parts"))
        parent_runs = subfragments.join(
            self._runs(subfragments, materialize_temp, finer[1:]), "fragment"
        ).selectExpr(
            "parent AS fragment",
            "start + first AS first",
            "start + end AS end",
            "earliest",
        )
        return self._merged(
            distinct_fragments.join(oversized_groups, "group", "left_anti")
        ).unionByName(_merge_overlapping_runs(parent_runs))

    def _merged(self, fragments: DataFrame) -> DataFrame:
        return _partition_by_group(fragments).mapInArrow(self._merge, _RUN_SCHEMA)

    def _merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_merge_batches(batches):
            fragment_indices, *run_columns = find_min_window_owners(
                *flatten(batch["content"]), batch["holder"].to_numpy(), self.min_bytes
            )
            yield pa.record_batch(
                [batch["fragment"].take(fragment_indices), *run_columns],
                ["fragment", "first", "end", "earliest"],
            )

    def _settle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find duplicate spans in groups that include every occurrence. Each distinct content is merged only once."""
        for batch in _iter_merge_batches(batches):
            contents = batch["content"].dictionary_encode()
            owners = batch["holder"].to_numpy()
            content_ids = contents.indices.to_numpy()
            min_owners = owners[np.unique(content_ids, return_index=True)[1]]
            run_content_ids, run_starts, run_ends, run_owners = find_min_window_owners(
                *flatten(contents.dictionary), min_owners, self.min_bytes
            )

            run_counts = np.bincount(run_content_ids, minlength=len(min_owners))
            run_indices = np.argsort(run_content_ids)[
                concat_ranges(
                    lengths_to_offsets(run_counts)[content_ids], run_counts[content_ids]
                )
            ]
            row_indices = np.repeat(
                np.arange(len(content_ids)), run_counts[content_ids]
            )
            is_duplicate = run_owners[run_indices] < owners[row_indices]
            row_indices = row_indices[is_duplicate]
            run_indices = run_indices[is_duplicate]
            offsets = batch["start"].to_numpy()[row_indices]
            columns = [
                owners[row_indices],
                batch["digest"].take(row_indices),
                offsets + run_starts[run_indices],
                offsets + run_ends[run_indices],
            ]
            yield pa.record_batch(columns, [*_KEY_COLUMNS, "first", "end"])
