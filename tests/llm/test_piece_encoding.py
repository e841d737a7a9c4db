"""Test BPE-dropout against SentencePiece and a naive reference encoder, and check round trips."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    make_edge_case_rows,
    make_prose,
    read_texts,
)
from tickloom.llm.batches import mix64
from tickloom.llm.piece_encoding import PieceCodec, decode, encode
from tickloom.llm.queries import PIECE_MODEL, dropout_encodings
from tickloom.llm.vocabularies import PieceVocabulary, tokenizer_file

ANY_TEXT = st.text(st.characters(codec="utf-8") | st.sampled_from("the ▁\n"))
TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + [
    make_prose(1, 40),
    " " * 100 + "x",
    "the" * 50,
    "=" * 63,
    "=" * 64,
    "in" * 32,
]


@pytest.fixture(scope="module")
def pieces() -> PieceVocabulary:
    return PieceVocabulary(Path(tokenizer_file(PIECE_MODEL)).read_bytes())


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec(Path(tokenizer_file(PIECE_MODEL)).read_bytes())


def reference_bpe_encode(
    vocab: PieceVocabulary, text: str, seed: int, dropout: float
) -> list[int]:
    """Encode the whole text by applying the highest-scoring merge not skipped by dropout until none remain."""
    symbols = list(enumerate(text and f" {text}".replace(" ", "▁")))
    while True:
        pairs = [
            (index, start, left + symbols[index + 1][1])
            for index, (start, left) in enumerate(symbols[:-1])
        ]
        pairs = [pair for pair in pairs if pair[2] in vocab.ids]
        draws = mix64(
            np.array(
                [seed + (start << 32) + vocab.ids[piece] for _, start, piece in pairs],
                np.uint64,
            )
        )
        candidates = [
            pair for pair, draw in zip(pairs, draws.tolist()) if draw >= dropout * 2**64
        ]
        if not candidates:
            break
        index, start, piece = max(
            candidates, key=lambda pair: (vocab.scores[pair[2]], -pair[0])
        )
        symbols[index : index + 2] = [(start, piece)]
    ids = []
    for _, symbol in symbols:
        ids += (
            [vocab.ids[symbol]]
            if symbol in vocab.ids
            else [vocab.byte_ids[byte] for byte in symbol.encode()]
        )
    return ids


def test_encoding_without_dropout_matches_sentencepiece(codec, pieces, tiny_market):
    texts = TEXTS + list(read_texts(tiny_market).values())
    assert codec.encode(
        texts, np.zeros(len(texts), np.uint64), 0
    ).to_pylist() == pieces.processor.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_encoding_with_dropout_matches_reference(codec, pieces, dropout):
    seeds = 1_000_003 * np.arange(len(TEXTS), dtype=np.uint64)
    expected = [
        reference_bpe_encode(pieces, text, seed, dropout)
        for text, seed in zip(TEXTS, seeds.tolist())
    ]
    assert codec.encode(TEXTS, seeds, dropout).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(ANY_TEXT, min_size=1), st.integers(0, 2**64 - 1))
def test_arbitrary_text_round_trips(codec, texts, seed):
    ids = codec.encode(texts, np.full(len(texts), seed, np.uint64), 0.3)
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_sentencepiece_decodes_encoded_sample_corpus(spark, pieces, tiny_market):
    texts = read_texts(tiny_market)
    rows = dropout_encodings(spark, tiny_market).collect()
    assert {row.doc_id: pieces.processor.decode(row.ids) for row in rows} == texts
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in rows)
    assert sum(row.n_tokens for row in rows) > 1.02 * sum(
        map(len, pieces.processor.encode(list(texts.values())))
    )


def test_segmentation_depends_on_seed_and_doc_id_but_not_partitioning(spark):
    docs = make_documents(spark, [(doc_id, make_prose(1, 200)) for doc_id in range(6)])
    path = tokenizer_file(PIECE_MODEL)
    runs = [
        encode(df, path, seed=seed)
        for df, seed in [(docs, 1), (docs.coalesce(1), 1), (docs, 2)]
    ]
    baseline, coalesced, reseeded = (
        {row.doc_id: tuple(row.ids) for row in run.collect()} for run in runs
    )
    assert baseline == coalesced and len({*baseline.values(), *reseeded.values()}) == 12


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_cases_and_empty_input_round_trip(spark, rows):
    path = tokenizer_file(PIECE_MODEL)
    assert to_multiset(
        decode(encode(make_documents(spark, rows), path), path)
    ) == to_multiset((doc_id, text or "") for doc_id, text in rows)


def test_decode_handles_nulls_control_tokens_and_invalid_utf8(spark, pieces):
    rows = [
        (1, None),
        (2, [1, pieces.ids["▁the"], None, 2]),
        (3, [pieces.byte_ids[0xFF]]),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"),
        tokenizer_file(PIECE_MODEL),
    )
    assert dict(decoded_df.collect()) == {1: "", 2: "the", 3: "�"}
