"""Test token file contents against the reference tokenizer, and the format against a standard zstd decompressor."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    make_edge_case_rows,
    make_prose,
    read_texts,
)
from tickloom.llm.queries import BYTE_TOKENIZER, token_file_digests
from tickloom.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from tickloom.llm.token_files import write_token_files
from tickloom.llm.token_ids import TokenEncoder
from tickloom.llm.vocabularies import tokenizer_file
from tickloom.session import temporary_conf

PARTS = [*"ab Z1\n\t'.,-é日  \u0085\x1c", "  ", "'s", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(library) -> TokenEncoder:
    return TokenEncoder(library.to_str())


def reference_token_ids(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def write(spark, rows, output_dir, eos_token_id: int = 2):
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        return write_token_files(
            make_documents(spark, rows),
            str(output_dir),
            tokenizer_file(BYTE_TOKENIZER),
            eos_token_id,
        )


def make_doc_ids_df(spark, *doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(PARTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference(library, encoder, texts):
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
        reference_token_ids(library, text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encoded = TokenEncoder(tokenizer.to_str()).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_digests_match_reference_on_stored_corpus(spark, library, tiny_market):
    texts = read_texts(tiny_market)
    encoded = {
        doc_id: np.array([*reference_token_ids(library, text), 2], "<u4")
        for doc_id, text in texts.items()
    }
    offsets = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, ids), offset in zip(encoded.items(), offsets)
    ]
    assert to_multiset(token_file_digests(spark, tiny_market)) == to_multiset(expected)


@pytest.mark.parametrize("end_id", [2, 2**32 - 1])
def test_edge_case_rows_round_trip_in_order_and_support_lookup_by_id(
    spark, library, tmp_path, end_id
):
    corpus = write(spark, make_edge_case_rows(), tmp_path / "with space", end_id)
    rows = sorted(corpus.read().collect(), key=lambda row: row.start)
    expected = [
        (doc_id, (*reference_token_ids(library, text), end_id))
        for doc_id, text in make_edge_case_rows()
    ]
    assert corpus.manifest.count() > 3 and to_multiset(
        (row.doc_id, tuple(row.ids)) for row in rows
    ) == to_multiset(expected)
    assert [row.doc_id for row in rows] == sorted(
        doc_id for doc_id, _ in expected if doc_id is not None
    ) + [None] * 3
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    selected_rows = corpus.read(
        make_doc_ids_df(spark, 50, 50, 3, None, 49, -(2**63), 2**63 - 1)
    ).collect()
    assert sorted(selected_rows, key=lambda row: row.start) == [
        row for row in rows if row.doc_id in (3, 50, -(2**63))
    ]


def test_writes_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    corpus = write(spark, [], tmp_path / "tokens")
    assert corpus.read().count() == corpus.read(make_doc_ids_df(spark, 1)).count() == 0
    with pytest.raises(FileExistsError):
        write(spark, [], tmp_path / "tokens")


def test_files_are_valid_zstd_and_corruption_is_isolated_per_document(
    spark, library, tmp_path
):
    texts = [make_prose(seed, 100) for seed in range(40)]
    corpus = write(spark, enumerate(texts), tmp_path / "tokens")
    paths = sorted((tmp_path / "tokens").glob("*.zst"))
    readers = (
        zstandard.ZstdDecompressor().stream_reader(
            path.read_bytes(), read_across_frames=True
        )
        for path in paths
    )
    stream = np.frombuffer(b"".join(reader.read() for reader in readers), "<u2")
    assert stream.tolist() == [
        token_id
        for text in texts
        for token_id in [*reference_token_ids(library, text), 2]
    ]

    # Simulate corruption by flipping one bit in the first document's frame.
    content = bytearray(paths[0].read_bytes())
    content[60] ^= 1
    paths[0].write_bytes(content)
    assert corpus.read(make_doc_ids_df(spark, *range(1, 40))).count() == 39
    with pytest.raises(PythonException, match="frame 0"):
        corpus.read(make_doc_ids_df(spark, 0)).collect()


def test_bit_flips_and_truncation_never_cause_silent_corruption():
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, level=3)
    writer.add(b"first")
    writer.add(b"second " * 9)
    writer.finish(b"note")
    original = sink.getvalue().to_pybytes()
    flipped = [
        original[:pos] + bytes([original[pos] ^ 4]) + original[pos + 1 :]
        for pos in range(len(original))
    ]
    for content in flipped + [original[:end] for end in range(len(original))]:
        try:
            reader = FrameReader(pa.BufferReader(content))
            actual = reader.note, *reader.read([0, 1])
        except CorruptFileError:
            continue
        assert actual == (b"note", b"first", b"second " * 9)
