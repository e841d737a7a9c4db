"""End-to-end pipeline tests on a corpus with known cases for each stage. All texts and PII are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import make_edge_case_rows, make_prose
from tickloom.llm.queries import PSEUDONYM_SECRET
from tickloom.llm.tables import materialize_to_parquet
from tickloom.session import temporary_conf

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, kept int"


@pytest.fixture(autouse=True)
def secret(spark):
    with temporary_conf(spark, PSEUDONYM_SECRET, "made-up key"):
        yield


def make_corpus(spark, rows):
    return spark.createDataFrame(
        [(*row, None, None, len(row[1] or ""), "extra", None) for row in rows], SCHEMA
    )


def test_each_stage_transforms_previous_stage_output(spark):
    passage = make_prose(1, 60)
    long_text = make_prose(2, 3000)
    texts = {
        1: f"{make_prose(3, 100)} {passage}",
        2: "SALE!! " * 90,
        3: long_text,
        4: f"{long_text} again",
        5: f"{make_prose(4, 100)}|{passage}|{make_prose(5, 100)}",
        6: f"{make_prose(6, 100)} ann@example.com",
        7: None,
    }
    docs, stage_outputs = make_corpus(spark, texts.items()), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize_to_parquet(
            stage(spark, docs, ""), name
        )
        rows = docs.collect()
        assert docs.dtypes == input_dtypes and all(
            (row.n_chars, row.key) == (len(row.text), "extra") for row in rows
        )
        stage_outputs.append({row.doc_id: row.text for row in rows})

    filtered, doc_deduped, passage_deduped, pseudonymized = stage_outputs
    assert filtered == {doc_id: texts[doc_id] for doc_id in (1, 3, 4, 5, 6)}
    assert doc_deduped == {doc_id: texts[doc_id] for doc_id in (1, 3, 5, 6)}
    assert passage_deduped == doc_deduped | {5: texts[5].replace(passage, "")}
    assert (
        pseudonymized | {6: ""} == passage_deduped | {6: ""}
        and "ann@example.com" not in pseudonymized[6]
    )
    assert {
        row.doc_id for row in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    } == {1, 3, 5, 6}


@pytest.mark.parametrize(
    "rows, packed",
    [(make_edge_case_rows(), {None, 50, -(2**63), 2**62 + 1}), ([], set())],
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, packed):
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == packed
