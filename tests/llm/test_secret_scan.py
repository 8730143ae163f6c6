"""All credentials in these tests are synthetic, either randomly generated or handwritten."""

import base64
import hashlib
import random
import re
import string

from tests.llm.corpora import create_documents_df, edge_case_rows, read_sample_rows
from tests.support.results import assert_rows_equal, collect_rows
from wardgate.llm import jobs
from wardgate.llm.secret_scan import NOVEL, find_secrets, build_identifier_dictionary

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
NAME_PARTS = """account buffer client config context default factory handler manager message provider request response
    service session storage""".split()


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, rows):
    docs = create_documents_df(spark, rows)
    return collect_rows(find_secrets(docs, build_identifier_dictionary(docs)))


def test_known_secret_formats_match_reference_patterns(spark):
    rng = random.Random(1)
    parts = ["Token", "API_KEY", "apikey", "paſsword", "=", ":", " ", '"', "\n", "😀"]
    parts += ["AKIA", "Q7" * 6, "c0ffee12" * 2, "x"]
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(parts, k=60))) for doc_id in range(300)
    ]
    actual = [
        (
            doc_id,
            [
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["kind"] != NOVEL
            ],
        )
        for doc_id, spans, _ in scan(spark, rows)
    ]
    assert_rows_equal(
        actual, [(doc_id, reference_secret_spans(text)) for doc_id, text in rows]
    )


def test_flags_random_strings_but_not_identifiers(spark):
    rng = random.Random(2)

    def make_identifier():
        parts = rng.sample(NAME_PARTS, rng.randint(3, 4))
        return rng.choice(
            ["_".join(parts), "_".join(parts).upper(), "".join(map(str.title, parts))]
        )

    def make_secret():
        alphabet = rng.choice(
            [
                string.ascii_letters + string.digits,
                string.ascii_lowercase + string.digits,
            ]
        )
        return "".join(rng.choices(alphabet, k=rng.randint(20, 44)))

    def make_code(line):
        return "\n".join(
            [
                *(f"{make_identifier()} = {make_identifier()}(self)" for _ in range(5)),
                line,
                f"return {make_identifier()}",
            ]
        )

    reused_key = make_secret()
    rows = [
        (doc_id, make_code(f'headers["Authorization"] = "Bearer {make_secret()}"'))
        for doc_id in range(100)
    ]
    rows += [
        (doc_id, make_code(f"signing_key({reused_key}) or signing_key({reused_key})"))
        for doc_id in range(100, 150)
    ]
    rows += [
        (doc_id, make_code(f"signing_key({make_identifier()})"))
        for doc_id in range(200, 300)
    ]
    rows += [
        (doc_id, make_code(f"checksum({make_secret()})")) for doc_id in range(300, 320)
    ]
    flagged_ids = {doc_id for doc_id, spans, _ in scan(spark, rows) if spans}
    assert len(flagged_ids & set(range(150))) >= 147
    assert len(flagged_ids - set(range(150))) <= 2


def test_detects_sensitive_keywords_within_candidate_and_on_preceding_lines(spark):
    rng = random.Random(3)
    templates = [
        "-----BEGIN PRIVATE KEY-----\n" + "{}\n" * 25 + "-----END PRIVATE KEY-----",
        "-----BEGIN RSA PRIVATE KEY-----\r\nProc-Type: 4,ENCRYPTED\r\n\r\n{}\r\n{}\r\n",
        "private_key: |\n  {}\n  {}",
        'SECRET_KEY = (\n\n    # rotated in May\n    "{}"\n)',
        "the key " + "that we spoke of " * 50 + "is {}",
    ]
    texts = [
        re.sub("{}", lambda _: base64.b64encode(rng.randbytes(48)).decode(), template)
        for template in templates
    ]
    expected = [template.replace("{}", "[SECRET]") for template in templates]
    value = "".join(rng.choices(string.ascii_letters + string.digits, k=32))
    unrelated_text = f"the key\nis lost\n\nchecksum({value})"
    texts += [f"use secret_{value}", f"use key-{value}", unrelated_text]
    expected += ["use [SECRET]", "use [SECRET]", unrelated_text]
    texts += ["the key is 8350271946038172", "token=abcdefgh\norder 8350271946038172"]
    expected += ["the key is [SECRET]", "[SECRET]\norder 8350271946038172"]
    assert {
        doc_id: text for doc_id, _, text in scan(spark, list(enumerate(texts)))
    } == dict(enumerate(expected))


def test_overlapping_spans_are_masked_once(spark):
    [(_, spans, text)] = scan(
        spark, [(1, f'😀 token = "{"0a" * 20}" ﻿and AKIA{"Q7" * 8}, the end')]
    )
    assert [span["kind"] for span in spans] == ["assign", "hex", "access"]
    assert text == '😀 [SECRET]" ﻿and [SECRET], the end'
    assert scan(spark, []) == [] and scan(spark, [(1, None)]) == [(1, [], "")]


def test_sample_corpus(spark, sample_clinic):
    def expected_row(doc_id, spans):
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )

    result_df = jobs.leaked_secrets(spark, sample_clinic).drop("masked_text")
    assert_rows_equal(
        result_df,
        [
            expected_row(doc_id, reference_secret_spans(text))
            for doc_id, text in read_sample_rows(sample_clinic)
        ],
    )
