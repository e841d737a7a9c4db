"""Build packed training sequences from raw documents: filter, deduplicate documents and passages, pseudonymize, pack.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the
document schema. Results are materialized between stages, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.pseudonyms import pseudonymize
from tickloom.llm.quality_rules import STANDARD, filter_by_policy
from tickloom.llm.queries import pack_documents, pseudonym_key
from tickloom.llm.repeats import PassageDeduplicator
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.tables import read_documents, materialize_to_parquet


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if present, after the text has changed. Null text gives a null count."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return filter_by_policy(docs, STANDARD)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in an earlier document, and drop documents left empty."""
    return _update_char_counts(PassageDeduplicator(min_bytes=50).remove(docs))


def pseudonymize_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. All rows are preserved, and null text stays null."""
    return _update_char_counts(pseudonymize(docs, pseudonym_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a training sequence. Null or empty text becomes one EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", remove_repeated_passages),
    ("pii", pseudonymize_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
