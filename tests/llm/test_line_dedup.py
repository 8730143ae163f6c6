import random

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    replace_random_words,
    lower_ascii,
    edge_case_rows,
    random_words,
    read_sample_rows,
    split_words,
)
from tests.support.results import assert_rows_equal
from wardgate.llm import jobs
from wardgate.llm.line_dedup import (
    LineSimilarity,
    deduplicate_lines,
    drop_duplicate_lines,
)


def reference_line_dedup(rows, threshold_pct=80):
    seen_token_sets, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed_indices, num_nonblank = (text or "").split("\n"), [], 0
        for index, line in enumerate(lines):
            if tokens := set(split_words(lower_ascii(line))):
                num_nonblank += 1
                if any(
                    (100 + threshold_pct) * len(tokens & seen)
                    >= threshold_pct * (len(tokens) + len(seen))
                    for seen in seen_token_sets
                ):
                    removed_indices.append(index)
                seen_token_sets.append(tokens)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text if removed_indices else text,
            num_nonblank,
            removed_indices,
        )
    return [results[row] for row in rows]


def make_adversarial_corpus():
    """Generate lines of varied length on both sides of the similarity threshold, plus short lines from a tiny vocabulary."""
    rng = random.Random(1)
    lines = [random_words(rng, rng.randint(1, 9), 12) for _ in range(300)] + [
        [],
        ["\t"],
    ] * 5
    for length in (4, 5, 9, 10, 20, 70, 150, 600):
        original = random_words(rng, length)
        lines += [
            replace_random_words(
                rng, original, rng.randint(length // 25, 1 + length // 6)
            )
            for _ in range(25)
        ]
        lines += [
            rng.sample(original, rng.randint(length * 6 // 10, length))
            for _ in range(10)
        ]
        unique_words = list(dict.fromkeys(random_words(rng, 5 * length, 10**9)))
        lines += [unique_words, unique_words[: 4 * length], unique_words[length + 1 :]]
    rng.shuffle(lines)
    formatted_lines = [
        " ".join(words).upper() if rng.random() < 0.2 else " ".join(words)
        for words in lines
    ]
    doc_ids = rng.sample(range(1000), 100)
    return [
        (doc_id, "\n".join(formatted_lines[start::100]))
        for start, doc_id in enumerate(doc_ids)
    ] + edge_case_rows()


@pytest.mark.parametrize(
    "similarity",
    [
        LineSimilarity(),
        LineSimilarity(slots=2**16, block_postings=3),
        LineSimilarity(percent=50, slots=64),
    ],
    ids=["as in production", "long lists cut", "crowded counters"],
)
def test_removed_lines_match_all_pairs_reference(cluster, similarity):
    rows = make_adversarial_corpus()
    assert_rows_equal(
        deduplicate_lines(create_documents_df(cluster, rows), similarity),
        reference_line_dedup(rows, similarity.percent),
    )


def test_drops_documents_only_when_all_lines_are_removed(spark):
    rows = [
        (1, "a b\n\nc d\nB A"),
        (2, "c  d\n \na b"),
        (3, "a b\nnew"),
        (3, "a b\nnew"),
        (4, None),
        (5, " "),
    ]
    rows.append((6, "z\n" * 70_000))
    expected = [
        (1, "a b\n\nc d"),
        (3, "new"),
        (3, "new"),
        (4, None),
        (5, " "),
        (6, "z\n"),
    ]
    passthrough_values = ("untouched",) * len(CONFLICTING_COLUMNS)
    assert_rows_equal(
        drop_duplicate_lines(create_documents_df(spark, rows)),
        [row + passthrough_values for row in expected],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_tables_without_tokens(spark, rows):
    assert_rows_equal(
        deduplicate_lines(create_documents_df(spark, rows)), reference_line_dedup(rows)
    )


def test_sample_corpus_matches_reference(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    assert_rows_equal(
        jobs.distinct_lines(spark, sf_dir),
        [
            (*row, len(row[-1]))
            for row in reference_line_dedup(read_sample_rows(sf_dir))
        ],
    )
