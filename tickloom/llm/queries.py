"""Ready-made corpus jobs, each a function of a session and a folder that holds `documents.parquet`."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import piece_encoding, quality_rules
from tickloom.llm.columns import text_bytes
from tickloom.llm.packing import pack
from tickloom.llm.pseudonyms import pseudonymize_with_findings
from tickloom.llm.quality_classifier import QualityClassifier
from tickloom.llm.repeats import PassageDeduplicator
from tickloom.llm.simhash import near_duplicate_groups
from tickloom.llm.tables import read_documents, read_labels, materialize_to_parquet
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.token_files import write_token_files
from tickloom.llm.token_ids import encoded_length
from tickloom.llm.vocabularies import tokenizer_file
from tickloom.sources.scratch import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
SEQUENCE_TOKENS = 2048

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET = "spark.tickloom.pseudonymSecret"


def pseudonym_key(spark: SparkSession) -> bytes:
    """Return the pseudonymization key from the session config. If unset, warn and use a publicly known trial key."""
    secret = spark.conf.get(PSEUDONYM_SECRET, None)
    if not secret:
        warnings.warn(
            f"{PSEUDONYM_SECRET} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return (secret or "public key for trial runs").encode()


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and the smallest id in its near-duplicate group.

    Groups are connected components, linking documents within a Hamming distance of four.
    """
    return near_duplicate_groups(
        read_documents(spark, sf_dir), shingle_words=4, max_distance=4
    )


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    return count_tokens(read_documents(spark, sf_dir), tokenizer_file(PIECE_MODEL))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with the k-NN quality classifier, holding out the labels for a third of the ids."""
    docs = read_documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    classifier = QualityClassifier.fit(
        docs, read_labels(spark, sf_dir).filter(~held_out)
    )
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack each document's tokens plus EOS into sequences, separating exact duplicates and same-source documents."""
    token_count = encoded_length(docs.sparkSession, tokenizer_file(BYTE_TOKENIZER)) + 1
    return pack(
        docs,
        token_count,
        SEQUENCE_TOKENS,
        source=F.col("source"),
        cluster=F.xxhash64(text_bytes()),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token training sequences."""
    return pack_documents(read_documents(spark, sf_dir))


def dropout_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token ids with 10% BPE dropout, and whether they decode back to its text."""
    encoded = piece_encoding.encode(
        read_documents(spark, sf_dir), tokenizer_file(PIECE_MODEL), dropout=0.1, seed=42
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    corpus = write_token_files(
        read_documents(spark, sf_dir),
        output_dir,
        tokenizer_file(BYTE_TOKENIZER),
        END_ID,
    )
    return corpus.read(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def pseudonymized_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, and the spans of the replacements."""
    rewritten = pseudonymize_with_findings(
        read_documents(spark, sf_dir), pseudonym_key(spark)
    )
    return rewritten.select(
        "doc_id",
        "text",
        F.size("findings").cast("long").alias("n_replaced"),
        "findings",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document; return removal counts and a digest of the remainder."""
    return (
        PassageDeduplicator(min_bytes=50)
        .find(read_documents(spark, sf_dir))
        .select(
            "doc_id",
            "n_bytes",
            (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
            F.size("spans").cast("long").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256"),
        )
    )


def quality_rule_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the quality rule ledger and return its results under the base and standard policies."""
    ledger = materialize_to_parquet(
        quality_rules.build_ledger(read_documents(spark, sf_dir)), "ledger"
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality_rules.BASE.keeps()).alias("base_failed")
    results_df = quality_rules.apply_policy(ledger, quality_rules.STANDARD)
    return results_df.select(
        "doc_id", *metric_cols, base_failed, "kept", "failures", "policy_version"
    )
