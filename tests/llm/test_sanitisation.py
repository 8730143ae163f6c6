"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_words,
    read_sample_rows,
)
from tests.support.results import assert_rows_equal, collect_rows
from wardgate.llm import jobs
from wardgate.llm.sanitisation import TERM, sanitise, term_disclosures


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    checksum = sum(
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def make_pii_corpus():
    filler = [
        (doc_id, f"please write to the office about marble number{doc_id}")
        for doc_id in range(100, 300)
    ]
    return [
        (1, "please write to Marigold Quillfeather at mq@example.org"),
        (2, "MQ@example.org: Marigold Quillfeather, the office"),
        (3, f"Quillfeather {'the ' * 40}mq@example.org"),
        (4, "a quillfeather lay about"),
        (5, "write to Thistledown at td@example.org"),
        (6, "write to Thistledown at td@example.org"),
        *filler,
    ]


def test_pii_spans_match_reference_patterns(cluster):
    rng = random.Random(1)
    parts = ["4111", "1111 1111-1111", "0", "25", "256", "007", ".", ".1", ".2"]
    parts += [" ", "-", "+1", "(", ")", "a", "@b.c", "_", "😀"]
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(parts, k=80))) for doc_id in range(600)
    ]
    rows += [
        (700, "1 " * 50_000),
        (701, "a@b" + ".c" * 50_000),
        (702, "9" * 30 + ".1.1.1"),
        (703, "a@b.c " * 5000),
    ]
    rows += [rows[20], (rows[20][0], rows[21][1]), (None, rows[22][1])]
    assert {
        kind for _, text in rows[:300] for kind, _, _ in reference_pii_spans(text)
    } == set(PII_PATTERNS)
    actual = [
        (
            doc_id,
            sorted(
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["kind"] != TERM
            ),
        )
        for doc_id, spans, _ in collect_rows(
            sanitise(create_documents_df(cluster, rows))
        )
    ]
    assert_rows_equal(
        actual, [(doc_id, sorted(reference_pii_spans(text))) for doc_id, text in rows]
    )


def test_disclosure_is_mutual_information_over_information_content(spark):
    rows = make_pii_corpus()
    actual = collect_rows(
        term_disclosures(create_documents_df(spark, rows)).select(
            "entity", "term", "disclosure"
        )
    )
    scores = {
        term: disclosure
        for entity, term, disclosure in actual
        if entity == "email:mq@example.org"
    }
    for term, joint_freq, doc_freq in [
        ("marigold", 2, 2),
        ("quillfeather", 3, 4),
        ("mar*", 2, 202),
        ("the", 2, 202),
    ]:
        mutual_information = math.log(joint_freq * len(rows) / (3 * doc_freq))
        assert scores[term] == pytest.approx(
            mutual_information / math.log(len(rows) / 3)
        )
    assert "thistledown" not in scores
    assert ("email:td@example.org", "thistledown", 1.0) in actual


def test_disclosing_terms_are_generalised_when_safe_and_otherwise_redacted(spark):
    rows = make_pii_corpus()
    assert dict(
        collect_rows(
            sanitise(create_documents_df(spark, rows)).select("doc_id", "text")
        )
    ) == dict(rows) | {
        1: "please write to mar* [REMOVED] at [EMAIL]",
        2: "[EMAIL]: mar* [REMOVED], the office",
        3: f"[REMOVED] {'the ' * 40}[EMAIL]",
        # These are two of the three documents containing "at", so its disclosure score for their email is 0.91.
        5: "write to [REMOVED] [REMOVED] [EMAIL]",
        6: "write to [REMOVED] [REMOVED] [EMAIL]",
    }


def test_name_is_redacted_regardless_of_distance_from_identifier(spark):
    body = "please write to the office " * 100
    long_docs = [
        (10, f"Fenwhistle {body}fw@example.org"),
        (11, f"Fenwhistle, {body}fw@example.org 10.0.0.1"),
    ]
    actual = dict(
        collect_rows(
            sanitise(create_documents_df(spark, make_pii_corpus() + long_docs)).select(
                "doc_id", "text"
            )
        )
    )
    assert [actual[10], actual[11]] == [
        f"[REMOVED] {body}[EMAIL]",
        f"[REMOVED], {body}[EMAIL] [IP]",
    ]


def test_identifier_in_single_document_is_sanitised(spark):
    rows = [*make_pii_corpus(), (10, "please write to Fenwhistle about 10.0.0.1")]
    result_df = (
        sanitise(create_documents_df(spark, rows)).filter("doc_id = 10").select("text")
    )
    assert_rows_equal(result_df, [("please write to [REMOVED] about [IP]",)])


def test_identifier_is_not_generalised_as_a_term(spark):
    rows = [(1, "card 4111111111111111"), (2, "card: 4111111111111111")]
    rows += [(doc_id, f"card 411{doc_id}") for doc_id in range(100, 200)]
    masked_df = (
        sanitise(create_documents_df(spark, rows))
        .filter("size(spans) > 0")
        .selectExpr("size(spans)", "text")
    )
    assert_rows_equal(masked_df, [(1, "card [CARD]"), (1, "card: [CARD]")])


def test_unsafe_terms_match_brute_force_reference(cluster):
    rng = random.Random(3)

    def generate_document():
        people = rng.sample(range(60), rng.choice([0, 0, 1, 2]))
        words = random_words(rng, 40, 900) + [
            f"name{person}" for person in people if rng.random() < 0.8
        ]
        words += [f"p{person}@example.org" for person in people] + [
            f"10.0.0.{person}" for person in people[:1]
        ]
        return " ".join(rng.sample(words, len(words)))

    def generalise(term):
        return term[:3] + "*" if len(term) > 4 else term

    rows = [(doc_id, generate_document()) for doc_id in range(200)]
    rows += rows[:10] + [(None, text) for _, text in rows[5:20]]
    entity_docs = defaultdict(set)
    term_docs = defaultdict(set)
    for row_index, (_, text) in enumerate(rows):
        for _, start, end in reference_pii_spans(text):
            entity_docs[text[start:end]].add(row_index)
        for term in re.findall(r"\w+", text):
            term_docs[term].add(row_index)
            term_docs[generalise(term)].add(row_index)

    def discloses(term, entity):
        shared_docs = term_docs[term] & entity_docs[entity]
        information = math.log(len(rows) / len(entity_docs[entity]))
        if not shared_docs:
            return False
        return (
            information + math.log(len(shared_docs) / len(term_docs[term]))
        ) / information >= 0.8

    def expected_spans(text):
        entities = {
            (start, end): text[start:end] for _, start, end in reference_pii_spans(text)
        }
        for word in re.finditer(r"\w+", text):
            in_pii_span = any(
                start <= word.start() and word.end() <= end for start, end in entities
            )
            if not in_pii_span and any(
                discloses(word[0], entity) for entity in entities.values()
            ):
                still_discloses = any(
                    discloses(generalise(word[0]), entity)
                    for entity in entities.values()
                )
                yield *word.span(), (
                    "[REMOVED]" if still_discloses else generalise(word[0])
                )

    actual = [
        (
            doc_id,
            [
                (span["start"], span["end"], span["replacement"])
                for span in spans
                if span["kind"] == TERM
            ],
        )
        for doc_id, spans, _ in collect_rows(
            sanitise(create_documents_df(cluster, rows))
        )
    ]
    assert sum(len(spans) for _, spans in actual) > 50
    assert_rows_equal(
        actual, [(doc_id, list(expected_spans(text))) for doc_id, text in rows]
    )


def test_empty_table_and_entity_in_every_document(spark):
    assert sanitise(create_documents_df(spark, [])).isEmpty()
    result_df = sanitise(
        create_documents_df(
            spark, [(1, "host 10.0.0.1 up"), (2, "host 10.0.0.1﻿ 10.0.0.1")]
        )
    )
    assert_rows_equal(
        result_df.select("text"), [("host [IP] up",), ("host [IP]﻿ [IP]",)]
    )


def test_sample_corpus(spark, sample_clinic):
    actual = {
        row[0]: row[1:]
        for row in collect_rows(jobs.personal_data(spark, sample_clinic))
    }
    for doc_id, text in read_sample_rows(sample_clinic):
        spans = reference_pii_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        *counts, digest, all_spans, _ = actual.pop(doc_id)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        assert digest == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert all_spans.startswith(serialised_spans) and bool(all_spans) == bool(
            serialised_spans
        )
    assert not actual
