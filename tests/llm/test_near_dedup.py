import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    lower_ascii,
    edge_case_rows,
    random_words,
    read_sample_rows,
    split_words,
)
from tests.support.results import assert_rows_equal, create_df, collect_rows
from wardgate.llm import jobs
from wardgate.llm.near_dedup import (
    DocumentSimilarity,
    drop_near_duplicates,
    find_near_duplicates,
)


def reference_near_dedup(rows):
    def extract_shingles(text):
        words = split_words(lower_ascii(text))
        return {
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [extract_shingles(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            for index in (merged := components[left] | components[right]):
                components[index] = merged
    for (doc_id, _), shingles, component in zip(
        rows, shingle_sets, components, strict=True
    ):
        min_doc_id = min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def make_adversarial_corpus():
    """Generate near-threshold groups, a long transitive chain, documents dominated by a shared passage, and tiny texts."""
    rng = random.Random(1)
    texts = []
    for length in (11, 30, 100, 400):
        original = random_words(rng, length)
        texts += [
            replace_random_words(rng, original, rng.randint(0, 1 + length // 40))
            for _ in range(40)
        ]
        texts += [
            original[:end]
            for end in range(length * 7 // 10, length * 8 // 10 + 2, 1 + length // 100)
        ]
    chain = random_words(rng, 900)
    texts += [chain[start : start + 200] for start in range(0, 700, 28)]
    passage = random_words(rng, 80)
    texts += [passage + random_words(rng, rng.randint(8, 60)) for _ in range(80)]
    texts += [
        ["Tiny"],
        ["tiny"],
        ["tiny", "text"],
        ["TINY\ttext\n"],
        ["É"],
        ["é"],
        ["a"] * 5,
        ["a"] * 9,
        ["a"] * 4,
    ]
    rng.shuffle(texts)
    return [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + edge_case_rows()


@pytest.mark.parametrize("block_documents", [256, 4])
def test_components_match_all_pairs_reference(cluster, block_documents):
    rows = make_adversarial_corpus()
    assert_rows_equal(
        find_near_duplicates(
            create_documents_df(cluster, rows),
            DocumentSimilarity(block_documents=block_documents),
        ),
        reference_near_dedup(rows),
    )


def test_finds_all_pairs_at_exact_threshold(spark):
    rng = random.Random(2)
    rows = []
    for pair in range(400):
        words = random_words(rng, 804, 10**9)
        rows += [
            (2 * pair, " ".join(words[:704])),
            (2 * pair + 1, " ".join(words[100 + pair % 2 :])),
        ]
    duplicates_df = (
        find_near_duplicates(create_documents_df(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "component_id")
    )
    assert_rows_equal(
        duplicates_df, [(2 * pair + 1, 2 * pair) for pair in range(0, 400, 2)]
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    rng = random.Random(3)
    original = random_words(rng, 200)
    duplicates = [
        (doc_id, " ".join(replace_random_words(rng, original, doc_id % 2)))
        for doc_id in range(1200)
    ]
    docs = create_documents_df(spark, duplicates + duplicates[:1] + edge_case_rows())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    edge_cases = edge_case_rows()
    assert_rows_equal(
        (row[:2] for row in collect_rows(deduped_df)),
        [duplicates[0], *edge_cases[:4], *edge_cases[5:7], *edge_cases[8:]],
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, "one text", source) for source in "cab"] + [
        (2, "another text", source) for source in "bca"
    ]
    docs = create_df(spark, "doc_id bigint, text string, source string", rows).coalesce(
        1
    )
    assert_rows_equal(
        drop_near_duplicates(docs), [(1, "one text", "a"), (2, "another text", "a")]
    )


def test_empty_table(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    assert_rows_equal(
        jobs.duplicate_groups(spark, sf_dir),
        reference_near_dedup(read_sample_rows(sf_dir)),
    )
