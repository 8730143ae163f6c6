"""Heuristic quality rules, with failures recorded as a bitmask per document.

:func:`evaluate_rules` scans each text once and records its metrics and one bit per failed rule.
Policies and ablations need only those results, so they are worth persisting. Nothing here runs Python on
the executors, and only :func:`compute_ablations` shuffles, with one row per combination of failures.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardgate.llm.corpus import (
    WORD_PATTERN,
    indices,
    let,
    extract_matches,
    valid_utf8_text,
)

REPEAT_WINDOW = 3

# Failure predicates over a document's metrics. A rule's position determines its bit, so append new rules last.
# The thresholds largely follow Rae et al., "Scaling Language Models" (2021), appendix A.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "short_words": lambda m: m["word_chars"] < 3 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 10 * m["n_words"],
    "shouting": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "few_letters": lambda m: 2 * m["n_non_letters"] > m["word_chars"],
    "duplicate_lines": lambda m: 100 * m["n_dup_lines"] > 30 * m["n_lines"],
    "bullet_lines": lambda m: 100 * m["n_bullet_lines"] > 90 * m["n_lines"],
    "truncated_lines": lambda m: 100 * m["n_truncated_lines"] > 30 * m["n_lines"],
    "too_long": lambda m: m["n_words"] > 100_000,
}


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a document that fails no ``fatal`` rule and at most ``tolerated`` of the ``minor`` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        minor_failures = bit_count(failures.bitwiseAND(rule_mask(self.minor)))
        return (failures.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASIC_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(
        *BASIC_POLICY.fatal,
        "many_symbols",
        "short_words",
        "long_words",
        "shouting",
        "few_letters",
    ),
    minor=("duplicate_lines", "bullet_lines", "truncated_lines", "too_long"),
    tolerated=1,
)


def _filter_duplicates(
    sorted_array: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def is_duplicate(item: Column, index: Column) -> Column:
        return (key_fn(item) == key_fn(get(sorted_array, index - 1))) | (
            key_fn(item) == key_fn(get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Candidates are found cheaply by sorting longs that pack an n-gram's hash (high bits) and position (low bits).
    Only the candidates are then sorted by their words, which rules out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def decode_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    packed_ngrams = transform(
        indices(size(words) - REPEAT_WINDOW + 1),
        lambda start: shiftleft(F.hash(*get_ngram(start)).cast("long"), 32).bitwiseOR(
            start
        ),
    )
    candidates = let(
        sort_array(packed_ngrams),
        lambda items: _filter_duplicates(items, lambda packed: shiftright(packed, 32)),
    )
    ngrams = sort_array(transform(candidates, decode_ngram))
    repeated = let(
        ngrams, lambda items: _filter_duplicates(items, lambda ngram: ngram["words"])
    )
    covered_positions = transform(
        repeated,
        lambda ngram: sequence(ngram["start"], ngram["start"] + REPEAT_WINDOW - 1),
    )
    return size(array_distinct(flatten(covered_positions)))


def _compute_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def is_truncated(line: Column) -> Column:
        trimmed = rtrim(line, lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: left(ltrim(line), lit(1)).isin(*"-*•‣◦"))
        ),
        "n_truncated_lines": size(F.filter(lines, is_truncated)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    def measure(text: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return let(
            extract_matches(text, WORD_PATTERN),
            lambda words: let(
                lines, lambda lines: _compute_metrics(text, words, lines)
            ),
        )

    failure_bits = [
        shiftleft(predicate(col("measured")).cast("long"), bit)
        for bit, predicate in enumerate(RULES.values())
    ]
    # The generator blocks predicate pushdown, so filtering on the result cannot make Spark recompute the metrics.
    with_metrics = docs.select(
        passthrough_col,
        explode(array(let(valid_utf8_text(), measure))).alias("measured"),
    )
    return with_metrics.withColumn("failures", reduce(Column.bitwiseOR, failure_bits))


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the metrics and the ``failures`` bitmask for each input row.

    Words are delimited by ASCII whitespace, and only lines containing a word count. A null or empty text has
    all-zero metrics and fails only ``too_short``. Each row is evaluated independently on its full text, so null
    ids, duplicate rows and other columns have no effect. A value exactly at a threshold passes.
    """
    return _evaluate_rules(docs, col("doc_id")).select(
        "doc_id", "measured.*", "failures"
    )


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add or replace the ``kept`` flag and the ``policy_version`` that produced it."""
    return rule_results.withColumns(
        {"kept": policy.keeps(col("failures")), "policy_version": lit(policy.version)}
    )


def compute_ablations(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return one row per rule summarising its impact, with zeros for empty input.

    ``n_failed`` documents fail the rule and ``n_failed_alone`` fail only that rule. The policy would keep
    ``n_rescued`` more without it. ``seen_with`` is the bitmask of other rules that ever fail on the same document.
    """
    failures = col("failures")

    def count_documents(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def summarise_rule(rule: str) -> Column:
        bit = rule_mask([rule])
        failed = failures.bitwiseAND(bit) != 0
        other_failures = failures.bitwiseAND(~bit)
        return struct(
            lit(rule).alias("rule"),
            count_documents(failed).alias("n_failed"),
            count_documents(failures == bit).alias("n_failed_alone"),
            count_documents(
                policy.keeps(other_failures) & ~policy.keeps(failures)
            ).alias("n_rescued"),
            coalesce(bit_or(when(failed, other_failures)), lit(0)).alias("seen_with"),
        )

    by_rule = (
        rule_results.groupBy("failures")
        .count()
        .agg(array(*map(summarise_rule, RULES)).alias("rules"))
    )
    return by_rule.select(inline("rules"))


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged."""
    return (
        _evaluate_rules(docs, struct("*").alias("row"))
        .filter(policy.keeps(col("failures")))
        .select("row.*")
    )
