"""SentencePiece byte-pair encoding (BPE) with seeded merge dropout and lossless decoding.

Encoding starts from characters and processes a priority queue of candidate merges: highest score first, leftmost on
ties. A candidate is dropped when the hash of the seed, the document id, its position and the merged piece falls below
the dropout rate (Provilkov et al., "BPE-Dropout", 2020). For a given seed, the result is therefore deterministic
across runs, partitionings and retries. Without dropout it matches the model's standard encoding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    flatten,
    lengths_to_offsets,
    mix64,
    split_batches,
)
from tickloom.llm.columns import text_or_empty
from tickloom.llm.vocabularies import SPACE_MARK, PieceVocabulary

CHUNK_BYTES = 1 << 20

# Segments of up to 2 ** _POSITION_BITS characters use the vectorized merge; longer ones use a heap per segment.
_POSITION_BITS = 6
_TOMBSTONE = -1


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback.

    To keep the round trip lossless, texts are not normalized and a literal space marker is encoded as bytes.
    """

    def __init__(self, model: bytes):
        vocab = PieceVocabulary(model)
        if vocab.byte_ids is None:
            raise ValueError("lossless encoding needs a model with byte fallback")
        ids = {
            piece.replace(SPACE_MARK, " "): token_id
            for piece, token_id in vocab.ids.items()
        }
        self._none = vocab.size
        self._byte_ids = np.array(vocab.byte_ids, np.int32)
        self._prefix = (
            " " if vocab.processor.normalize("a").startswith(SPACE_MARK) else ""
        )

        self._characters = np.full(0x110000, self._none, np.int32)
        token_bytes, merges = [b""] * vocab.size, {}
        for byte, token_id in enumerate(vocab.byte_ids):
            token_bytes[token_id] = bytes([byte])
        for piece, token_id in ids.items():
            token_bytes[token_id] = piece.encode()
            if len(piece) == 1:
                self._characters[ord(piece)] = token_id
            for i in range(1, len(piece)):
                if piece[i - 1] in ids and piece[i] in ids:
                    merges.setdefault(
                        self._pair(ids[piece[i - 1]], ids[piece[i]]), self._none
                    )
                if piece[:i] in ids and piece[i:] in ids:
                    merges[self._pair(ids[piece[:i]], ids[piece[i:]])] = token_id
        self._spellings = pa.array(token_bytes, pa.large_binary())
        # The index also includes character pairs that are adjacent within a piece but are not a piece themselves.
        self._pairs, self._results = pd.Index(list(merges)), np.array(
            [*merges.values(), self._none]
        )

        self._last_rank = vocab.size << _POSITION_BITS
        self._ranks = np.full(vocab.size + 1, self._last_rank, np.int32)
        _, ranks = np.unique(
            -np.array(list(vocab.scores.values())), return_inverse=True
        )
        self._ranks[list(vocab.ids.values())] = ranks << _POSITION_BITS

    def _pair(self, left, right):
        return left * (self._none + 1) + right

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._results[self._pairs.get_indexer(self._pair(left, right))]

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Return the token ids of each text, using its unsigned 64-bit key to seed the dropout."""
        texts = [text and self._prefix + text for text in texts]
        offsets = lengths_to_offsets([len(text) for text in texts])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        symbols = self._characters[code_points].astype(np.int64)
        salts = np.repeat(keys - (offsets[:-1].view(np.uint64) << 32), np.diff(offsets))
        salts += np.arange(len(code_points), dtype=np.uint64) << 32

        # No piece spans a character pair missing from the index, so split there and merge each segment independently.
        pair_indices = np.full(len(code_points) + 1, -1)
        pair_indices[1:-1] = self._pairs.get_indexer(
            self._pair(symbols[:-1], symbols[1:])
        )
        pair_indices[offsets] = -1
        bounds = np.flatnonzero(pair_indices < 0)
        candidates = self._results[pair_indices[1:]]
        lengths = np.diff(bounds)
        threshold = int(dropout * 2**64)
        for length in np.unique(lengths[lengths > 1]).tolist():
            segments = bounds[:-1][lengths == length] + np.arange(length)[:, None]
            merge = (
                self._merge_side_by_side
                if length <= 1 << _POSITION_BITS
                else self._merge_by_heap
            )
            symbols[segments] = merge(
                symbols[segments], candidates[segments], salts[segments[0]], threshold
            )

        remaining = np.flatnonzero(symbols != _TOMBSTONE)
        ids, widths = self._spell_unknown(symbols[remaining], code_points[remaining])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(widths)[np.searchsorted(remaining, offsets)].astype(
                np.int32
            ),
            ids,
        )

    @staticmethod
    def _survives(
        salts: np.ndarray, positions: np.ndarray, merged: np.ndarray, threshold: int
    ) -> np.ndarray:
        return mix64(salts + (positions << 32 | merged).view(np.uint64)) >= threshold

    def _merge_side_by_side(
        self,
        segments: np.ndarray,
        candidates: np.ndarray,
        salts: np.ndarray,
        threshold: int,
    ):
        """Run vectorized merges on equal-length segments (one per column), popping one candidate from each per step."""
        length, count = segments.shape
        # A trailing sentinel row serves as both the first symbol's predecessor (row -1) and the last one's successor.
        symbols, candidates = (
            np.append(table, np.full(count, self._none))
            for table in (segments, candidates)
        )
        positions = np.repeat(np.arange(length + 1, dtype=np.int8), count)
        prev_pos = positions - 1
        next_pos = positions + 1
        queue = self._ranks[candidates] + positions
        while len(
            active := np.flatnonzero(
                (best := queue.reshape(-1, count).min(axis=0)) < self._last_rank
            )
        ):
            pos = (best[active] & ((1 << _POSITION_BITS) - 1)).astype(np.int64)
            cell = pos * count + active
            queue[cell], merged = self._last_rank, candidates[cell]
            accepted = np.flatnonzero(
                self._survives(salts[active], pos, merged, threshold)
            )
            active = active[accepted]
            pos = pos[accepted]
            cell = cell[accepted]
            merged = merged[accepted]

            removed = next_pos[cell].astype(np.int64) * count + active
            left_pos = prev_pos[cell].astype(np.int64)
            right_pos = next_pos[removed]
            left = left_pos * count + active
            right = right_pos.astype(np.int64) * count + active
            symbols[cell], symbols[removed], queue[removed] = (
                merged,
                _TOMBSTONE,
                self._last_rank,
            )
            next_pos[cell], prev_pos[right] = right_pos, pos
            candidates[cell] = right_merge = self._merged(merged, symbols[right])
            candidates[left] = left_merge = self._merged(symbols[left], merged)
            queue[cell], queue[left] = self._ranks[right_merge] + pos, self._ranks[
                left_merge
            ] + np.abs(left_pos)
        return symbols.reshape(-1, count)[:length]

    def _merge_by_heap(
        self,
        segments: np.ndarray,
        candidates: np.ndarray,
        salts: np.ndarray,
        threshold: int,
    ):
        """Merge long segments, such as one repeated letter, in the same priority order using a heap in O(n log n)."""
        length = len(segments)
        for symbols, current, salt in zip(segments.T, candidates.T, salts[:, None]):
            prev_pos = list(range(-1, length))
            next_pos = list(range(1, length + 1))
            heap = sorted(
                zip(self._ranks[current].tolist(), range(length), current.tolist())
            )
            while heap and heap[0][0] < self._last_rank:
                _, pos, merged = heapq.heappop(heap)
                if (
                    current[pos] != merged
                    or not self._survives(salt, np.array([pos]), merged, threshold)[0]
                ):
                    continue
                removed = next_pos[pos]
                symbols[pos], symbols[removed] = merged, _TOMBSTONE
                current[pos] = current[removed] = self._none
                next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    if left >= 0 and right < length:
                        pair = self._pair(symbols[left], symbols[right])
                        current[left] = (
                            self._results[self._pairs.get_loc(pair)]
                            if pair in self._pairs
                            else self._none
                        )
                        heapq.heappush(
                            heap,
                            (int(self._ranks[current[left]]), left, int(current[left])),
                        )
        return segments

    def _spell_unknown(
        self, symbols: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to out-of-vocabulary characters. Return the ids and the number of ids per symbol."""
        unknown = symbols == self._none
        widths = np.ones(len(symbols), np.int64)
        widths[unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown], "right"
        )
        utf8_bytes = code_points[unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(symbols.astype(np.int32), widths)
        ids[ids == self._none] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, widths

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null lists, null ids and control ids produce no bytes."""
        data, offsets = flatten(self._spellings.take(ids.flatten()))
        bounds = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        starts = bounds[:-1][np.diff(bounds) > 0]
        prefixes = starts[data[starts] == ord(" ")] if self._prefix else starts[:0]
        return to_binary_array(
            np.delete(data, prefixes), bounds - np.searchsorted(prefixes, bounds)
        )


def encode(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return each row's `doc_id`, token `ids` and `lossless`, which says whether the ids decoded back to the text.

    Runs in one scan without a shuffle. A null or empty text has no tokens. Rows with the same `doc_id` (including null)
    and text get the same segmentation; duplicates with another `doc_id` get different ones. Other columns are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    shared_codec = WorkerSingleton(
        docs.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec.get()
        for batch in split_batches(batches, CHUNK_BYTES):
            ids = codec.encode(
                batch["text"].to_pylist(),
                batch["key"].to_numpy().view(np.uint64),
                dropout,
            )
            lossless = pc.equal(codec.decode(ids), batch["text"].cast(pa.binary()))
            yield pa.record_batch(
                [batch["doc_id"], ids, lossless], ["doc_id", "ids", "lossless"]
            )

    doc_id = F.col("doc_id").cast("long")
    input_df = docs.select(
        doc_id,
        F.xxhash64(F.lit(seed).cast("long"), doc_id).alias("key"),
        text_or_empty().alias("text"),
    )
    return input_df.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, lossless boolean"
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `ids`. Null ids give an empty text; invalid UTF-8 becomes U+FFFD."""
    shared_codec = WorkerSingleton(
        encoded.sparkSession, PieceCodec, Path(model_path).read_bytes()
    )

    def decode_ids(ids: pa.Array) -> pa.Array:
        return shared_codec.get().decode(ids)

    decoded_bytes = F.arrow_udf(decode_ids, "binary")(F.col("ids").cast("array<int>"))
    return encoded.select(
        "doc_id", F.make_valid_utf8(decoded_bytes.cast("string")).alias("text")
    )
