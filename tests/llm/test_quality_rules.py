import random
import re
from collections import Counter

from pyspark.sql.functions import col, expr

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_words,
    read_sample_rows,
    split_words,
)
from tests.support.results import (
    assert_rows_equal,
    create_df,
    get_query_plan,
    collect_rows,
)
from wardgate.llm import jobs
from wardgate.llm.quality_rules import (
    BASIC_POLICY,
    RULES,
    QualityPolicy,
    compute_ablations,
    apply_policy,
    filter_by_policy,
    evaluate_rules,
    rule_mask,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "b",
        "ab",
        "#",
        "<é>",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
    ]
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(200)
    ]
    rows.append((500, "same " * 50_000))
    metrics_df = evaluate_rules(create_documents_df(spark, rows))
    assert_rows_equal(
        metrics_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )
    assert not re.search("Python|Pandas|InArrow", get_query_plan(metrics_df))


def test_each_rule_sets_its_own_bit(spark):
    words = random_words(random.Random(2), 100)
    lines = [" ".join(words[start : start + 10]) for start in range(0, 100, 10)]
    failing_text_by_rule = {
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words + words[:34]),
        "many_symbols": " ".join(words) + "#" * 11,
        "short_words": " ".join(word[-2:] for word in words),
        "long_words": " ".join(word * 3 for word in words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(f"{word[-2:]}123" for word in words),
        "duplicate_lines": "\nmenu\n".join(lines),
        "bullet_lines": "\n".join(f"•{line}" for line in lines),
        "truncated_lines": "...\n".join(lines),
        "too_long": " ".join(random_words(random.Random(3), 100_001)),
    }
    assert list(failing_text_by_rule) == list(RULES)
    rows = [(rule_mask([rule]), text) for rule, text in failing_text_by_rule.items()]
    rows += [
        (0, " ".join(words[:50])),
        (0, " ".join(words) + "#" * 10),
        (0, " ".join(words[:75] + words[:25])),
    ]
    assert_rows_equal(
        evaluate_rules(create_documents_df(spark, rows)).select("doc_id", "failures"),
        [(mask, mask) for mask, _ in rows],
    )


def test_policies_and_ablations_require_only_failure_bitmask(spark):
    short_mask, symbols_mask, bullets_mask, dup_lines_mask = (
        rule_mask([rule])
        for rule in ("too_short", "many_symbols", "bullet_lines", "duplicate_lines")
    )
    masks = [
        0,
        short_mask,
        short_mask,
        short_mask | symbols_mask,
        symbols_mask,
        bullets_mask,
        bullets_mask | dup_lines_mask,
    ]
    failures_df = create_df(spark, "failures bigint", [(mask,) for mask in masks])
    assert_rows_equal(
        apply_policy(failures_df).where("kept"), [(0, True, 2), (bullets_mask, True, 2)]
    )
    assert (
        apply_policy(apply_policy(failures_df), BASIC_POLICY)
        .where("kept AND policy_version = 1")
        .count()
        == 4
    )
    ablations_by_rule = {
        rule: tuple(counts)
        for rule, *counts in collect_rows(compute_ablations(failures_df))
    }
    assert ablations_by_rule["too_short"] == (3, 2, 2, symbols_mask)
    assert ablations_by_rule["bullet_lines"] == (2, 1, 1, dup_lines_mask)
    assert ablations_by_rule["shouting"] == (0, 0, 0, 0)
    assert_rows_equal(
        compute_ablations(evaluate_rules(create_documents_df(spark, []))),
        [(rule, 0, 0, 0, 0) for rule in RULES],
    )


def test_filter_preserves_columns_and_computes_metrics_once(spark):
    docs = create_documents_df(spark, edge_case_rows())
    filtered_df = filter_by_policy(docs, QualityPolicy(3, fatal=("too_short",)))
    assert get_query_plan(filtered_df).count("regexp_extract_all") == get_query_plan(
        evaluate_rules(docs)
    ).count("regexp_extract_all")
    assert_rows_equal(
        filtered_df,
        [row for row in collect_rows(docs) if len(split_words(row[1])) >= 50],
    )


def test_sample_corpus_matches_reference_and_quality_labels(spark, sample_clinic):
    results_df = jobs.rule_verdicts(spark, sample_clinic)
    expected = [
        (doc_id, *reference_metrics(text))
        for doc_id, text in read_sample_rows(sample_clinic)
    ]
    expected = [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in expected]
    assert_rows_equal(
        results_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    labelled_df = results_df.join(
        spark.read.parquet(f"{sample_clinic}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.where(
            col("kept") != expr("quality = 1 AND NOT base_failed")
        ).count()
        == 0
    )
