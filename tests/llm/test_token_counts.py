"""Test count-only Viterbi against the unigram models of Hugging Face Tokenizers and SentencePiece."""

from __future__ import annotations

import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    make_prose,
    read_texts,
)
from tickloom.llm.queries import PIECE_MODEL, unigram_token_counts
from tickloom.llm.token_counts import UnigramCounter, count_tokens
from tickloom.llm.vocabularies import PieceVocabulary, tokenizer_file

# Appending this protobuf field to a model file sets the model type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


def make_reference_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


@pytest.fixture(scope="module")
def library_count():
    vocabulary = PieceVocabulary(Path(tokenizer_file(PIECE_MODEL)).read_bytes())
    model = make_reference_model(vocabulary.scores, byte_fallback=True)
    return lambda text: len(model.tokenize(vocabulary.processor.normalize(text or "")))


@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -14.0]),
        min_size=1,
    ),
    st.lists(st.text("abé▁x😀", max_size=25), min_size=1, max_size=4),
    st.booleans(),
)
def test_counts_match_reference_on_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    model = make_reference_model(scores, byte_fallback)
    counter = UnigramCounter(scores, byte_fallback)
    expected = [len(model.tokenize(text)) for text in texts]
    assert (
        counter.count_all(pa.array(texts)).tolist()
        == [counter.count(text) for text in texts]
        == expected
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"abcd": -2.0, "e": -1.0, "a": -1.0, "b": -1.0, "cde": -1.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcde") == 3


def test_counts_match_sentencepiece_unigram_model(spark, tmp_path):
    # SentencePiece sums in float32, so adding the model's -1e9 score for spaces would round away all other scores.
    model = (
        Path(tokenizer_file(PIECE_MODEL))
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -3e4))
    )
    (path := tmp_path / "unigram.model").write_bytes(model + UNIGRAM_TRAINER_SPEC)
    processor = SentencePieceProcessor(str(path))
    rows = [(seed, make_prose(seed, 40)) for seed in range(200)]
    expected = [(doc_id, len(processor.encode(text))) for doc_id, text in rows]
    assert to_multiset(
        count_tokens(make_documents(spark, rows), str(path))
    ) == to_multiset(expected)


def test_counts_match_reference_on_stored_corpus(spark, tiny_market, library_count):
    expected = {
        doc_id: library_count(text) for doc_id, text in read_texts(tiny_market).items()
    }
    assert to_multiset(unigram_token_counts(spark, tiny_market)) == to_multiset(
        expected.items()
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_counts_match_reference_on_edge_cases(spark, library_count, rows):
    counts_df = count_tokens(make_documents(spark, rows), tokenizer_file(PIECE_MODEL))
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, library_count(text)) for doc_id, text in rows
    )
