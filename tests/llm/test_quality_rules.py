"""Test quality metrics against a pure-Python reference, and check that policies and ablations are consistent."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpora import (
    to_multiset,
    make_documents,
    make_edge_case_rows,
    get_physical_plan,
    make_prose,
    read_texts,
    split_words,
)
from tickloom.llm import quality_rules as rules
from tickloom.llm.queries import quality_rule_results

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Synthetic low-quality texts, keyed by the rule each one violates.
FAILING_TEXT_BY_RULE = {
    rules.FEW_WORDS: make_prose(1, 49),
    rules.REPEATED_WORDS: " ".join([make_prose(2, 40)] * 2),
    rules.MANY_SYMBOLS: make_prose(3, 80).replace(" ", "# "),
    rules.REPEATED_LINES: "\n".join(
        f"{make_prose(seed, 9)}\nOk.\nOk." for seed in range(20)
    ),
    rules.ABNORMAL_WORD_LENGTH: " ".join(
        word * 4 for word in split_words(make_prose(5, 80))
    ),
    rules.MANY_CAPITALS: make_prose(6, 80).upper(),
    rules.FEW_LETTERS: " ".join(map(str, range(1000, 1080))),
    rules.BULLET_LIST: "\n".join(
        f"- {word} and{word}." for word in split_words(make_prose(8, 40))
    ),
    rules.UNFINISHED_LINES: make_prose(9, 80).replace(".", ""),
}


def base_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    edge_case_texts = [
        "a a a a",
        "a b c a b c",
        "a b c x a b c d b c d",
        "ab c d a bc d",
        "x\n \nx\n \nx\r\nx",
        "<#>|\\^",
    ]
    rows = make_edge_case_rows() + list(enumerate(edge_case_texts, 100))
    ledger_df = rules.build_ledger(make_documents(spark, rows))
    assert to_multiset(ledger_df.select("doc_id", *BASE_COUNTS)) == to_multiset(
        (doc_id, *base_counts(text)) for doc_id, text in rows
    )


def test_rule_results_match_reference_and_labels_on_stored_corpus(spark, market):
    texts = read_texts(market)
    results = quality_rule_results(spark, market).collect()
    assert sorted(row.doc_id for row in results) == list(texts)
    for row in results:
        assert tuple(row[name] for name in BASE_COUNTS) == base_counts(
            texts[row.doc_id]
        )
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = dict(
        spark.read.parquet(f"{market}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    matches = [
        row.kept == labels[row.doc_id]
        for row in results
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(matches) > 0.98 * len(matches)


def test_each_rule_sets_its_failure_bit_and_clean_text_passes(spark):
    rows = [(rule.bit, text) for rule, text in FAILING_TEXT_BY_RULE.items()] + [
        (-1, make_prose(0, 50))
    ]
    failures = dict(
        rules.build_ledger(make_documents(spark, rows))
        .select("doc_id", "failures")
        .collect()
    )
    assert failures.pop(-1) == 0
    assert all(bitmask >> bit & 1 for bit, bitmask in failures.items())


def test_ablations_match_toggling_each_rule_in_the_policy(spark):
    texts = [
        *FAILING_TEXT_BY_RULE.values(),
        make_prose(0, 70),
        None,
        FAILING_TEXT_BY_RULE[rules.MANY_SYMBOLS].upper(),
    ]
    ledger_df = spark.createDataFrame(
        rules.build_ledger(make_documents(spark, enumerate(texts))).toArrow()
    )
    report = {row.rule: row for row in rules.ablations(ledger_df).collect()}
    baseline_count = rules.apply_policy(ledger_df).filter("kept").count()
    for rule in rules.RULES:
        toggled_policy = rules.Policy(99, tuple(set(rules.STANDARD.rules) ^ {rule}))
        assert report[rule.name].n_decided == abs(
            ledger_df.filter(toggled_policy.keeps()).count() - baseline_count
        )
        assert report[rule.name].n_failed == ledger_df.filter(rule.fails_when).count()


def test_new_rule_can_be_evaluated_from_stored_metrics(spark):
    ledger_df = rules.build_ledger(
        make_documents(spark, [(1, make_prose(1, 60)), (2, make_prose(2, 200))])
    )
    new_policy = rules.Policy(4, (rules.Rule(20, "under_100_words", "n_words < 100"),))
    with pytest.raises(PySparkException, match="evaluate the rules again"):
        rules.apply_policy(ledger_df, new_policy).collect()
    result_df = rules.apply_policy(
        rules.evaluate_rules(ledger_df, rules.RULES + new_policy.rules), new_policy
    )
    assert to_multiset(
        result_df.select("doc_id", "kept", "policy_version")
    ) == to_multiset([(1, False, 4), (2, True, 4)])


def test_filter_preserves_passing_rows_and_input_columns(spark):
    docs_df = make_documents(spark, make_edge_case_rows())
    assert to_multiset(rules.filter_by_policy(docs_df)) == to_multiset(
        row for row in docs_df.collect() if len(split_words(row.text)) >= 50
    )
    empty_df = rules.filter_by_policy(make_documents(spark, []))
    assert empty_df.columns == docs_df.columns and empty_df.count() == 0


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, tiny_market
):
    plan = get_physical_plan(
        rules.filter_by_policy(spark.read.parquet(f"{tiny_market}/documents.parquet"))
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("array_distinct") == 1
    )
