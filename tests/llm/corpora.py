"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "rest",
    "cut",
    "found",
    "absent",
    "kept",
    "start",
    "group",
    "holder",
    "fingerprint",
    "first",
    "label",
    "score",
    "sketch",
    "failures",
    "n_words",
    "n_tokens",
    "tokens",
    "ids",
    "new",
    "count",
    "pool",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading,  double\n\nand trailing \n",
    "naïve Ünïcode ß 日本語のテキスト 😀😀  nbsp em\u0085next \x00nul\x1c",
    "it's they're we'll 'quoted' a--b 1,234.5 x\ny .\n'z",
    "a" * 300,
]


def make_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, a few sentences per line."""
    rng = random.Random(seed)
    syllables = [
        "th",
        "er",
        "on",
        "an",
        "re",
        "in",
        "tion",
        "ble",
        "ou",
        "ea",
        "sch",
        "é",
        "ñ",
        "st",
        "ly",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    text = "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1])[0] for word in words
    )
    return text.strip(" ,.\n") + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows, with extra columns to test name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts plus a very long text, a duplicate row, an ID with two texts, null and extreme IDs."""
    duplicate_row = (50, make_prose(1, 80))
    null_id_rows = [(None, make_prose(3, 70)), (None, make_prose(1, 80)), (None, None)]
    extreme_rows = [(-(2**63), make_prose(4, 60)), (2**62 + 1, make_prose(5, 30_000))]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        (50, make_prose(2, 60)),
        *null_id_rows,
        *extreme_rows,
    ]


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return {
        doc_id: text or ""
        for doc_id, text in sorted(zip(table["doc_id"], table["text"]))
    }


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
