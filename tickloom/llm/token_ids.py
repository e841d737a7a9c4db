"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    WorkerSingleton,
    WordCache,
    to_binary_array,
    flatten,
    lengths_to_offsets,
    split_batches,
)
from tickloom.llm.columns import text_or_empty

CHUNK_BYTES = 4 << 20
WORDS_PER_BATCH = 256

_LETTER, _MARK, _SOLID = 1, 2, 4


def _byte_class_flags() -> np.ndarray:
    """Build a lookup table flagging ASCII letters, ASCII punctuation, and lead bytes that never start whitespace."""
    flags = np.zeros(256, np.uint8)
    flags[0x21:0x7F] = flags[0xC3:0xE1] = flags[0xE4:] = _SOLID
    flags[list(string.ascii_letters.encode())] |= _LETTER
    flags[list(string.punctuation.encode())] |= _MARK
    return flags


def _uses_gpt2_pretokenizer(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_gpt2_options = (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and has_gpt2_options
        and not config["model"].get("dropout")
    )


class TokenEncoder:
    """Encodes texts to the same ids as the `tokenizers` library, without special tokens, padding or truncation.

    A byte-level tokenizer pre-tokenizes text with a fixed regex. Splitting where that regex always splits gives the
    same result and allows each distinct word to be encoded once and cached. Texts that contain an added token, and
    all texts for other tokenizer types, are passed to the library unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = _uses_gpt2_pretokenizer(config)
        self._added = [token["content"].encode() for token in config["added_tokens"]]

        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = WordCache(self._encode_words, pa.large_binary())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return a uint32 array of token ids for each text."""
        data, offsets = flatten(texts)
        encoded = (
            self._encode_by_word(data, offsets)
            if self._by_word
            else [None] * len(texts)
        )
        for row, token_ids in enumerate(encoded):
            text = data[offsets[row] : offsets[row + 1]].tobytes()
            if token_ids is None or any(token in text for token in self._added):
                encoded[row] = np.array(
                    self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
                    np.uint32,
                )
        return encoded

    def _encode_by_word(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Encode texts using the word cache.

        Texts are split before a word's leading space, between a letter and punctuation, and around a lone line feed.
        """
        flags = _byte_class_flags().take(data)
        non_whitespace = flags >= _SOLID
        non_whitespace[offsets[offsets < len(data)]] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & non_whitespace[1:]
        is_boundary[1:-1] |= (flags[:-1] == _SOLID | _LETTER) & (
            flags[1:] == _SOLID | _MARK
        )
        line_feeds = 1 + np.flatnonzero(
            non_whitespace[:-2] & (data[1:-1] == ord("\n")) & non_whitespace[2:]
        )
        is_boundary[line_feeds] = is_boundary[line_feeds + 1] = is_boundary[offsets] = (
            True
        )

        bounds = np.flatnonzero(is_boundary)
        packed_ids, word_offsets = flatten(self._words(to_binary_array(data, bounds)))
        return np.split(
            packed_ids.view(np.uint32),
            word_offsets[np.searchsorted(bounds, offsets[1:-1])] // 4,
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Return the packed token ids of each word.

        Each character of a byte-level token represents one byte, so token lengths determine where a word's ids end.
        """
        token_ids: list[int] = []
        for start in range(0, len(words), WORDS_PER_BATCH):
            batch = [words[start : start + WORDS_PER_BATCH]]
            token_ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        id_array = np.array(token_ids, np.uint32)
        word_offsets = flatten(pa.array(words, pa.large_string()))[1]
        token_offsets = lengths_to_offsets(self._token_bytes[id_array])
        if token_offsets[-1] != word_offsets[-1]:
            raise ValueError(
                "the tokens of this byte-level tokenizer do not spell the text"
            )
        return (
            to_binary_array(id_array, np.searchsorted(token_offsets, word_offsets))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def shared_encoder(spark: SparkSession, tokenizer_path: str) -> WorkerSingleton:
    return WorkerSingleton(
        spark, TokenEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )


def encoded_length(spark: SparkSession, tokenizer_path: str) -> Column:
    """Return the token count of the `text` column, or 0 for null."""
    worker_encoder = shared_encoder(spark, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch([texts], ["text"])], CHUNK_BYTES)
        return pa.array(
            [
                len(token_ids)
                for chunk in chunks
                for token_ids in worker_encoder.get().encode(chunk["text"])
            ],
            pa.int64(),
        )

    return F.arrow_udf(count_tokens, "long")(text_or_empty())
