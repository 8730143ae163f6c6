"""Mask personal identifiers (PII) and the terms that could re-identify them.

Masking an address is of little use if a name that only ever co-occurs with it is left in place. Following
Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), a term's
disclosure score for an entity is PMI(entity, term) / IC(entity): the fraction of the entity's information
content that the term reveals, estimated from document counts. A term that reaches the threshold is replaced by
a broader term if that one is below it, and removed otherwise. Nothing here runs Python on the executors.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    format_string,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    log,
    lower,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    upper,
    when,
)

from wardgate.llm.corpus import (
    keyed_texts,
    let,
    mask_spans,
    extract_matches,
    materialise_and_cleanup,
)
from wardgate.operators.lookup import lookup, lookup_skewed, lookup_sparse
from wardgate.operators.screen import BloomFilter
from wardgate.sources.scratch import release

TERM = "term"
TERM_PATTERN = r"[\p{L}\p{N}\p{M}]+"
REMOVED = "[REMOVED]"


@dataclass(frozen=True)
class IdentifierPattern:
    """A protected entity type: matches of the Java regex ``pattern`` that pass the ``valid`` check."""

    pattern: str
    valid: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return transform(extract_matches(value, "[0-9]"), lambda digit: digit.cast("int"))


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        aggregate(
            transform(reverse(_extract_digits(value)), weight_digit),
            lit(0),
            lambda a, b: a + b,
        )
        % 10
        == 0
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long character runs.
IDENTIFIERS = {
    "email": IdentifierPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": IdentifierPattern(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    "card": IdentifierPattern(
        r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", _passes_luhn
    ),
    "phone": IdentifierPattern(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: size(_extract_digits(value)).between(8, 15),
    ),
}


def first_letters(term: Column) -> Column:
    """Generalise a term to a wildcard prefix. Return null for short terms, where the prefix would reveal too much."""
    return when(length(term) > 4, concat(left(term, lit(3)), lit("*")))


@dataclass(frozen=True)
class ProtectionPolicy:
    """The disclosure threshold and the generalisation applied to unsafe terms.

    A term co-occurs with an entity if one document contains both, at any distance. It is unsafe if
    its disclosure score is at least ``most_disclosure``, even when based on a single text.
    ``broaden`` returns a more general term, or null; it may look terms up in a taxonomy.
    """

    most_disclosure: float = 0.8
    broaden: Callable[[Column], Column] = first_letters


def _extract_terms(text: Column) -> Column:
    return extract_matches(lower(text), TERM_PATTERN)


def _with_broader_terms(terms: Column, policy: ProtectionPolicy) -> Column:
    """Return the distinct terms and their broader forms, which are counted as separate terms."""

    def add_broader_terms(distinct_terms: Column) -> Column:
        return array_union(
            distinct_terms,
            transform(
                distinct_terms, lambda term: coalesce(policy.broaden(term), term)
            ),
        )

    return let(array_distinct(terms), add_broader_terms)


def _find_identifiers(
    texts: DataFrame, identifiers: Mapping[str, IdentifierPattern]
) -> DataFrame:
    """Return each valid match: ``key``, ``copies`` of the input row, ``kind``, ``value``, ``start`` and ``end``.

    Spark does not return match offsets, so they are derived from a running sum of match and gap lengths.
    """

    def find_matches(kind: str, identifier: IdentifierPattern) -> Column:
        def build_match(gaps: Column, value: Column, index: Column) -> Column:
            fields = {
                "kind": lit(kind),
                "number": index,
                "value": value,
                "gap": length(gaps[index]),
            }
            return struct(*(column.alias(name) for name, column in fields.items()))

        def build_matches(gaps: Column) -> Column:
            return transform(
                extract_matches("text", identifier.pattern),
                lambda value, index: build_match(gaps, value, index),
            )

        return let(split("text", identifier.pattern), build_matches)

    running_window = Window.partitionBy("key", "kind").orderBy("number")
    is_valid = coalesce(
        *(
            when(col("kind") == kind, identifier.valid(col("value")))
            for kind, identifier in identifiers.items()
        )
    )
    return (
        texts.select(
            "key",
            inline(concat(*(find_matches(*item) for item in identifiers.items()))),
        )
        .groupBy("key", "kind", "number", "value", "gap")
        .agg(count("*").alias("copies"))
        .withColumn(
            "end", F.sum(col("gap") + length("value")).over(running_window).cast("int")
        )
        .filter(is_valid)
        .select(
            "key",
            "copies",
            "kind",
            "value",
            (col("end") - length("value")).alias("start"),
            "end",
        )
    )


def _find_mentions(
    texts: DataFrame, identifiers: Mapping[str, IdentifierPattern]
) -> DataFrame:
    """Return identifier matches with an ``entity`` key normalised for spacing and case."""
    entity = concat_ws(
        ":", "kind", regexp_replace(lower("value"), r"[ ()]|(?<=[0-9)])-(?=[0-9(])", "")
    )
    return materialise_and_cleanup(
        _find_identifiers(texts, identifiers).withColumn("entity", entity)
    )


def _texts_with_mentions(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the deduplicated ``key`` and ``text`` of documents that contain an identifier."""
    return materialise_and_cleanup(
        lookup_sparse(texts, mentions.select("key"), "key", "semi")
        .select("key", "text")
        .distinct()
    )


def _representative_mentions(mentions: DataFrame) -> DataFrame:
    """Return the mentions of one entity from each group of entities that occur in exactly the same texts.

    A term has the same disclosure score for the whole group, so a page of addresses need not pair each with every term.
    """
    texts_by_entity = (
        mentions.select("entity", "key.variant").distinct().groupBy("entity")
    )
    entities = texts_by_entity.agg(
        count("*").alias("n_texts"), bit_xor("variant").alias("fingerprint")
    )
    representatives = materialise_and_cleanup(
        entities.groupBy("n_texts", "fingerprint").agg(F.min("entity").alias("entity"))
    )
    return lookup_skewed(
        mentions, representatives, "entity", "n_texts", "inner"
    ).select(*mentions.columns)


def _disclosure_score(cooccurrence_count: Column) -> Column:
    information_content = log(col("n_documents") / col("n_entity"))
    return try_divide(
        information_content + log(cooccurrence_count / col("n_term")),
        information_content,
    )


def _entity_term_pairs(
    texts: DataFrame,
    mention_texts: DataFrame,
    mentions: DataFrame,
    policy: ProtectionPolicy,
    condition: Column,
) -> DataFrame:
    """Pair each ``entity`` with each ``term`` in the same document, where their document counts satisfy ``condition``.

    If a term satisfies it with one entity, it must also do so with any more frequent entity not in every document.
    """
    doc_entities = materialise_and_cleanup(
        mentions.select("key", "copies", "entity").distinct()
    )
    entity_counts = materialise_and_cleanup(
        doc_entities.groupBy("entity").agg(F.sum("copies").alias("n_entity"))
    )
    exploded_terms = explode(
        _with_broader_terms(_extract_terms(col("text")), policy)
    ).alias(TERM)
    doc_terms = materialise_and_cleanup(mention_texts.select("key", exploded_terms))
    corpus_terms = BloomFilter(doc_terms.select(TERM)).suspects(
        texts.select(exploded_terms), TERM
    )
    n_documents = texts.count()
    term_counts = (
        corpus_terms.groupBy(TERM)
        .agg(count("*").alias("n_term"))
        .withColumn("n_documents", lit(n_documents))
    )
    [max_entity_count] = (
        entity_counts.filter(col("n_entity") < n_documents)
        .agg(F.max("n_entity"))
        .first()
    )
    candidate_terms = materialise_and_cleanup(
        term_counts.withColumn("n_entity", lit(max_entity_count).cast("long"))
        .filter(condition)
        .drop("n_entity")
    )

    with_terms = lookup_skewed(
        BloomFilter(candidate_terms.select(TERM)).suspects(doc_terms, TERM),
        candidate_terms,
        TERM,
        "n_term",
        "inner",
    )
    with_entities = lookup_skewed(
        doc_entities, entity_counts, "entity", "n_entity", "inner"
    )
    pairs = materialise_and_cleanup(
        lookup(with_terms, with_entities, "key", "inner").filter(condition)
    )
    release(doc_entities, entity_counts, doc_terms, candidate_terms)
    return pairs


def _compute_disclosures(pairs: DataFrame) -> DataFrame:
    return materialise_and_cleanup(
        pairs.groupBy("entity", TERM, "n_term", "n_entity", "n_documents")
        .agg(F.sum("copies").alias("n_together"))
        .withColumn("disclosure", _disclosure_score(col("n_together")))
        .select("entity", TERM, "n_together", "n_term", "n_entity", "disclosure")
    )


def term_disclosures(
    docs: DataFrame,
    policy: ProtectionPolicy = ProtectionPolicy(),
    identifiers: Mapping[str, IdentifierPattern] = IDENTIFIERS,
) -> DataFrame:
    """Return the disclosure score and underlying counts for each co-occurring ``entity`` and ``term``.

    The score is null for an entity that appears in every document, since its information content is zero.
    """
    texts = keyed_texts(docs)
    mentions = _find_mentions(texts, identifiers)
    mention_texts = _texts_with_mentions(texts, mentions)
    pairs = _entity_term_pairs(texts, mention_texts, mentions, policy, lit(True))
    disclosures = _compute_disclosures(pairs)
    release(mentions, mention_texts, pairs)
    return disclosures


def _find_unsafe_terms(
    texts: DataFrame, mentions: DataFrame, policy: ProtectionPolicy
) -> DataFrame:
    """Return spans and replacements for terms that reach the disclosure threshold for an entity in their document."""
    mention_texts = _texts_with_mentions(texts, mentions)
    # The smaller document count bounds the co-occurrence count. Skip pairs that are safe even at that bound.
    may_be_unsafe = (
        _disclosure_score(least("n_entity", "n_term")) >= policy.most_disclosure
    )
    pairs = _entity_term_pairs(
        texts, mention_texts, _representative_mentions(mentions), policy, may_be_unsafe
    )
    disclosures = _compute_disclosures(pairs)
    unsafe_pairs = disclosures.filter(
        col("disclosure") >= policy.most_disclosure
    ).select("entity", TERM)
    unsafe_doc_terms = materialise_and_cleanup(
        lookup(pairs, unsafe_pairs, ["entity", TERM], "semi")
        .select("key", TERM)
        .distinct()
    )
    release(pairs, disclosures)

    term = lower("value")
    # Repartition the texts by key so that computing offsets for the far more numerous terms needs no shuffle.
    unsafe_texts = lookup(
        mention_texts, unsafe_doc_terms.select("key").distinct(), "key", "semi"
    ).repartition("key")
    term_spans = _find_identifiers(
        unsafe_texts, {TERM: IdentifierPattern(TERM_PATTERN)}
    )
    unsafe_spans = lookup_sparse(
        term_spans, unsafe_doc_terms, {"key": col("key"), TERM: term}, "semi"
    )
    broader_term = policy.broaden(term)
    flagged_spans = lookup(
        unsafe_spans,
        unsafe_doc_terms.withColumn("too_narrow", lit(True)),
        {"key": col("key"), TERM: broader_term},
    )
    return flagged_spans.withColumn(
        "replacement", coalesce(when(isnull("too_narrow"), broader_term), lit(REMOVED))
    )


def _drop_covered_terms(spans: DataFrame) -> DataFrame:
    """Drop term spans inside an identifier; otherwise a card's leading digits could appear instead of its label."""
    is_term = col("span.kind") == TERM
    running_window = Window.partitionBy("key").orderBy("span.start")
    is_covered = is_term & (
        col("span.end")
        <= F.max(when(is_term, 0).otherwise(col("span.end"))).over(running_window)
    )
    return (
        spans.withColumn("covered", is_covered).filter(~col("covered")).drop("covered")
    )


def sanitise(
    docs: DataFrame,
    policy: ProtectionPolicy = ProtectionPolicy(),
    identifiers: Mapping[str, IdentifierPattern] = IDENTIFIERS,
) -> DataFrame:
    """Return ``doc_id``, the ``spans`` to mask and the masked ``text`` for each input row.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``replacement``. Spans cover
    every valid identifier, plus unsafe terms outside identifiers in documents that mention the disclosed
    entity. Documents without identifiers are unchanged. Spans may overlap and are ordered by start.

    A null or empty text yields no spans and an empty string. Each copy of a text counts as a document. Duplicate
    rows get the same result, rows with null or shared ids each get their own, and other columns are not read.
    """
    texts = keyed_texts(docs)
    mentions = _find_mentions(texts, identifiers)
    labelled = mentions.withColumn("replacement", format_string("[%s]", upper("kind")))
    span = struct("start", "end", "kind", "replacement").alias("span")
    spans = labelled.select("key", span).union(
        _find_unsafe_terms(texts, mentions, policy).select("key", span)
    )
    spans = _drop_covered_terms(spans)
    spans_by_doc = materialise_and_cleanup(
        spans.groupBy("key").agg(sort_array(collect_list("span")).alias("spans"))
    )
    release(mentions)
    return (
        lookup_sparse(texts, spans_by_doc, "key")
        .withColumn("spans", coalesce("spans", array()))
        .select("doc_id", "spans", mask_spans(col("text"), col("spans")).alias("text"))
    )
