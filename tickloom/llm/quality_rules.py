"""Rule-based quality filtering with a failure bitmask, using only built-in Spark functions.

Texts are scanned once to build a ledger: a table of text metrics with one bit set per failed rule. A policy is a mask
over those bits, so trying another policy or measuring each rule's impact needs only the ledger. The rules follow the
heuristics of Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher" (2021).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.expressions import quote
from tickloom.llm.columns import (
    SPACES,
    WORD,
    evaluate_once,
    text_or_empty,
    split_on_whitespace,
)

WINDOW_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the text metrics. Stored ledgers identify rules by bit, so a changed rule needs a new bit."""

    bit: int
    name: str
    fails_when: str

    def __post_init__(self) -> None:
        if not 0 <= self.bit < 63:
            raise ValueError("a rule's bit must be between 0 and 62")


FEW_WORDS = Rule(0, "few_words", "n_words < 50")
REPEATED_WORDS = Rule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words")
MANY_SYMBOLS = Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words")
REPEATED_LINES = Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines")
ABNORMAL_WORD_LENGTH = Rule(
    4, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
)
MANY_CAPITALS = Rule(5, "shouting", "100 * n_capitals > 50 * n_letters")
FEW_LETTERS = Rule(6, "few_letters", "100 * n_letters < 60 * word_chars")
BULLET_LIST = Rule(7, "bullet_list", "100 * n_bullet_lines > 90 * n_lines")
UNFINISHED_LINES = Rule(8, "unfinished_lines", "100 * n_finished_lines < 50 * n_lines")
MANY_WORDS = Rule(9, "many_words", "n_words > 100000")


def mask(rules: Sequence[Rule]) -> int:
    if len({rule.bit for rule in rules}) < len(rules):
        raise ValueError("two rules share a bit")
    return sum(1 << rule.bit for rule in rules)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[Rule, ...]

    def violations(self) -> Column:
        """Return a ledger row's failure bits for this policy. The query fails if any of its rules was not evaluated."""
        policy_mask = mask(self.rules)
        error = F.raise_error(
            f"the ledger lacks a rule of policy {self.version}: evaluate the rules again"
        )
        all_evaluated = F.col("evaluated").bitwiseAND(policy_mask) == policy_mask
        return F.when(
            all_evaluated, F.col("failures").bitwiseAND(policy_mask)
        ).otherwise(error)

    def keeps(self) -> Column:
        return self.violations() == 0


BASE = Policy(1, (FEW_WORDS, REPEATED_WORDS))
STANDARD = Policy(
    2,
    (
        *BASE.rules,
        MANY_SYMBOLS,
        REPEATED_LINES,
        ABNORMAL_WORD_LENGTH,
        MANY_CAPITALS,
        FEW_LETTERS,
        BULLET_LIST,
    ),
)
STRICT = Policy(3, (*STANDARD.rules, UNFINISHED_LINES, MANY_WORDS))
RULES = STRICT.rules


def _filter_duplicated(items: Column, key) -> Column:
    """Return the items whose key occurs more than once."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return evaluate_once(F.sort_array(items), filter_sorted)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram's hash (high bits) and start index (low bits) are packed into a long and sorted to find candidate
    duplicates. Only the candidates are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def resolve_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), pack_hash_and_start
    )
    candidates = _filter_duplicated(hashes, lambda item: F.shiftright(item, 32))
    duplicates = _filter_duplicated(
        F.transform(candidates, resolve_ngram), lambda item: item["words"]
    )
    return F.when(
        F.size(words) > WINDOW_WORDS,
        evaluate_once(F.sort_array(duplicates["start"]), count_covered),
    ).otherwise(0)


def text_metrics(text: Column) -> Column:
    """Return a struct of all counts used by the rules. Lines are split on line feeds; wordless lines are ignored."""

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]

        def count_chars(pattern: str) -> Column:
            return F.regexp_count(parts["text"], F.lit(pattern))

        def count_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        def build_struct(word_chars: Column) -> Column:
            metrics = {
                "n_words": F.size(words),
                "word_chars": word_chars,
                "n_symbols": count_chars("[#*$%&|<>]"),
                "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
                "n_repeat_words": _count_repeated_words(words),
                "n_lines": F.size(lines),
                "n_letters": word_chars - count_chars(rf"[^\p{{L}}\p{{M}}{SPACES}]"),
                "n_capitals": count_chars(r"\p{Lu}"),
                "n_bullet_lines": count_lines(rf"\A[{SPACES}]*+[-*•‣◦][{SPACES}]"),
                "n_finished_lines": count_lines(
                    rf"""(?s)\A.*[.!?"'”’»。！？][{SPACES}]*+\z"""
                ),
            }
            return F.struct(
                *(count.cast("long").alias(name) for name, count in metrics.items())
            )

        return evaluate_once(F.length(F.array_join(words, "")), build_struct)

    def split_text(full_text: Column) -> Column:
        lines = F.filter(F.split(full_text, "\n"), lambda line: line.rlike(WORD))
        return F.struct(
            full_text.alias("text"),
            split_on_whitespace(full_text).alias("words"),
            lines.alias("lines"),
        )

    return evaluate_once(evaluate_once(text, split_text), compute_counts)


def _compute_metrics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # Using a generator stops Spark from duplicating the metric expressions in downstream filters and projections.
    return docs.select(
        passthrough_col, F.inline(F.array(text_metrics(text_or_empty())))
    )


def evaluate_rules(ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Compute the `failures` bitmask from the metrics alone, and set `evaluated` to the bitmask of all `rules`."""
    bits = [
        F.when(F.expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    ]
    failures = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits, F.lit(0).cast("long"))
    return ledger.withColumns(
        {"failures": failures, "evaluated": F.lit(mask(rules)).cast("long")}
    )


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id`, the text metrics and the failure bitmask for each row, in one scan without a shuffle.

    All counts are 0 for a null or empty text, so it fails `FEW_WORDS`. A ratio exactly at its threshold passes. Null
    and duplicate ids pass through unchanged, and other columns are ignored.
    """
    return evaluate_rules(_compute_metrics(docs, F.col("doc_id")), rules)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the `kept` flag and the `policy_version` that produced it to the ledger."""
    return ledger.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Each is carried in a struct with its metrics to avoid a join."""
    ledger = evaluate_rules(
        _compute_metrics(docs, F.struct(*map(quote, docs.columns)).alias("row")),
        policy.rules,
    )
    return ledger.filter(policy.keeps()).select("row.*")


def ablations(
    ledger: DataFrame, policy: Policy = STANDARD, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """For each rule, count the documents that fail it, and the documents and words whose outcome depends on it alone.

    The latter would be recovered by removing the rule from the policy, or lost by adding it. The ledger is first
    aggregated to one row per combination of bitmasks. An empty ledger returns no rows.
    """
    mask_counts = ledger.groupBy("failures", "evaluated").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule in policy.rules).alias("in_policy"),
            F.lit(1 << rule.bit).cast("long").alias("flag"),
        )
        for rule in rules
    ]
    fails_rule = F.col("failures").bitwiseAND(F.col("flag")) != 0
    is_sole_failure = fails_rule & (
        policy.violations().bitwiseAND(F.bitwise_not("flag")) == 0
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        mask_counts.select("*", F.inline(F.array(*rule_structs)))
        .groupBy("rule", "in_policy")
        .agg(
            sum_if("docs", fails_rule).alias("n_failed"),
            sum_if("docs", is_sole_failure).alias("n_decided"),
            sum_if("words", is_sole_failure).alias("words_decided"),
        )
    )
