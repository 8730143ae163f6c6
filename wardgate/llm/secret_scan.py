"""Detect credentials in text using known patterns and a compression-based novelty score.

A string that contains or follows a keyword such as "key" or "bearer" is a candidate. Zstandard compresses its context
with and without it, using a dictionary of the corpus's common identifier words. A name made of known words or
used nearby adds few bytes, while a random string adds nearly its own length and is reported.
"""

import math
import re
from bisect import bisect
from collections.abc import Iterator
from statistics import fmean

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
)

from wardgate.llm.batches import map_texts
from wardgate.llm.corpus import mask_spans, valid_utf8_text

# Known credential formats: a regex and the minimum length of its last group (or of the whole match if it has none).
KNOWN_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f]{32,}", 32),
}
NOVEL = "novel"

# Keywords that start a sensitive context.
SENSITIVE_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "pass",
    "private",
    "pwd",
    "secret",
    "signature",
    "token",
)
CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
ENCODED_LINE_PATTERN = re.compile(rf"""[\s"']*{CANDIDATE_PATTERN.pattern}[\s"',;]*""")
# Group 1 captures one word of an identifier. Alphanumeric runs containing a digit are skipped.
IDENTIFIER_WORD_PATTERN = (
    r"(?<![A-Za-z])[A-Za-z]*+[0-9][A-Za-z0-9]*+|([A-Z]?[a-z]{3,15}|[A-Z]{4,16})"
)
CONTEXT_CHARS = 512

# Key alphabets by size: hexadecimal, single-case alphanumeric, and anything else.
ALPHABETS = {
    16: r"[0-9a-f-]+|[0-9A-F-]+",
    36: r"(?=.*[0-9])(?:[0-9a-z]+|[0-9A-Z]+)",
    64: r".+",
}

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "novelty": pa.float64(),
        }
    )
)


def build_identifier_dictionary(docs: DataFrame, max_words: int = 8192) -> bytes:
    """Build a compression dictionary of the corpus's most frequent identifier words, breaking ties lexicographically.

    The most frequent come last, where Zstandard references them most cheaply. Words that occur once or in a run with
    digits are excluded, so fragments of a secret stay out of the dictionary however often it was copied.
    """
    words = docs.select(
        explode(regexp_extract_all("text", lit(IDENTIFIER_WORD_PATTERN), 1)).alias(
            "word"
        )
    )
    word_counts = (
        words.filter(length("word") > 3).groupBy("word").count().filter("count > 1")
    )
    top_words = word_counts.orderBy(desc("count"), "word").limit(max_words)
    [sorted_words] = top_words.agg(
        sort_array(collect_list(struct("count", "word")))["word"]
    ).first()
    return "_".join(sorted_words).encode()


def _novelty_score(
    compressor: zstandard.ZstdCompressor, text: str, start: int, end: int
) -> float:
    """Return the bits the span adds to its compressed context, relative to the entropy of a random string.

    Other copies of the span are removed from the context; otherwise a repeated secret would compress well and be missed.
    """
    candidate = text[start:end]
    before = text[max(start - CONTEXT_CHARS, 0) : start]
    after = text[end : end + CONTEXT_CHARS]
    # Zstandard's table overhead varies by a few bytes, so average over several contexts to reduce the noise.
    contexts = [
        context.replace(candidate, "").encode()
        for context in (before, after, after + before)
    ]
    added_bytes = fmean(
        len(compressor.compress(c + candidate.encode())) - len(compressor.compress(c))
        for c in contexts
    )
    alphabet_size = next(
        size for size, pattern in ALPHABETS.items() if re.fullmatch(pattern, candidate)
    )
    return 8 * added_bytes / (len(candidate) * math.log2(alphabet_size))


def _is_sensitive(text: str) -> bool:
    return any(map(text.lower().__contains__, SENSITIVE_WORDS))


def _find_sensitive_candidates(text: str) -> Iterator[re.Match]:
    """Yield candidates that contain a sensitive keyword or follow one anywhere in the same paragraph.

    The context also extends across blank lines that follow the keyword's line or precede a line of encoded data.
    """
    end = -1
    in_context = has_keyword = after_blank = False
    for line in text.split("\n"):
        start, end = end + 1, end + 1 + len(line)
        if not line.strip():
            after_blank = True
            continue
        in_context = has_keyword or (
            in_context
            and (not after_blank or bool(ENCODED_LINE_PATTERN.fullmatch(line)))
        )
        has_keyword = _is_sensitive(line)
        after_blank = False
        if in_context or has_keyword:
            for match in CANDIDATE_PATTERN.finditer(text, start, end):
                in_context = in_context or _is_sensitive(text[start : match.end()])
                start = match.end()
                if in_context:
                    yield match


def _is_prose(match: re.Match, expects_value: bool) -> bool:
    """Return whether the candidate is a plain word (or a number, unless ``expects_value``) and not assigned or quoted."""
    prefix_end = match.start()
    while prefix_end and match.string[prefix_end - 1].isspace():
        prefix_end -= 1
    is_plain = (match[0].isalpha() and match[0][1:].islower()) or (
        match[0].isdigit() and not expects_value
    )
    return is_plain and not match.string.endswith(tuple("=:\"'"), 0, prefix_end)


def _find_secret_spans(
    text: str, compressor: zstandard.ZstdCompressor, min_novelty: float
) -> Iterator[tuple]:
    known_ends = set()
    for kind, (pattern, min_length) in KNOWN_PATTERNS.items():
        for match in re.finditer(pattern, text):
            start, end = match.span(match.re.groups)
            if end - start >= min_length:
                known_ends.add(end)
                yield kind, *match.span(), _novelty_score(compressor, text, start, end)
    sorted_ends = [0, *sorted(known_ends)]
    prev_start = 0
    expects_value = False
    for match in _find_sensitive_candidates(text):
        # After a sensitive keyword, expect a value until a credential in a known format appears.
        last_known_end = sorted_ends[bisect(sorted_ends, match.start()) - 1]
        expects_value = (
            expects_value and last_known_end <= prev_start
        ) or _is_sensitive(text[max(last_known_end, prev_start) : match.start()])
        prev_start = match.start()
        if match.end() not in known_ends and not _is_prose(match, expects_value):
            novelty = _novelty_score(compressor, text, *match.span())
            if novelty >= min_novelty:
                yield NOVEL, *match.span(), novelty


def find_secrets(
    docs: DataFrame, dictionary: bytes, min_novelty: float = 0.95
) -> DataFrame:
    """Return ``doc_id``, the ``spans`` of detected secrets and the masked ``text`` for each input row.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``novelty`` score, which is 1
    or more for a random string. Known formats are always reported; other candidates must reach ``min_novelty``.
    Spans may overlap and are ordered by start, then by kind. A null or empty text yields no spans and an empty
    string. Each row is scanned independently and in full, so null ids, duplicate rows and other columns have no
    effect.
    """

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(
            level=19, dict_data=zstd_dict, write_content_size=False
        )
        spans_per_text = (
            _find_secret_spans(text, compressor, min_novelty)
            for text in texts.to_pylist()
        )
        return [
            pa.array(
                [sorted(spans, key=lambda span: span[1]) for spans in spans_per_text],
                _SPANS_TYPE,
            )
        ]

    schema = "spans array<struct<kind: string, start: int, end: int, novelty: double>>"
    scanned = map_texts(
        docs.select("doc_id", valid_utf8_text()), scan_batch, schema, keep_text=True
    )
    replacement_spans = transform(
        "spans", lambda span: span.withField("replacement", lit("[SECRET]"))
    )
    return scanned.select(
        "doc_id", "spans", mask_spans(col("text"), replacement_spans).alias("text")
    )
