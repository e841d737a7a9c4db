"""Document column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_bytes() -> Column:
    """Return the raw bytes of the `text` column, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def row_key() -> Column:
    """Build a non-null join key from `doc_id` and a text hash, which distinguishes rows with null or duplicate ids."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `func` references it repeatedly or inside nested lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]
