"""Jobs that run each operator with production settings on the ``documents``, ``benchmark`` and ``labels`` tables.

Each job reads from an input directory and returns one row per document. Digests allow runs to be compared
without their full spans or lists. Jobs that train a model hold out one fold for evaluation, assigned by a
checksum of the document id. Rows with a null id belong to no fold and are never held out.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    when,
)

from wardgate.llm import (
    decontamination,
    language,
    line_dedup,
    lm_scoring,
    near_dedup,
    pieces,
    quality_model,
    quality_rules,
    sanitisation,
    secret_scan,
)
from wardgate.llm.corpus import read_table

QUALITY_THRESHOLD = 0.7


def _is_held_out(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _span_report(spans: Column, base_kinds: Collection[str]) -> list[Column]:
    """Build report columns: a span count per base kind, a digest of those spans, and all spans as ``kind:start:end``."""

    def serialise_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return concat_ws(",", formatted)

    return [
        *(
            size(_filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialise_spans(_filter_spans_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        serialise_spans(spans).alias("spans"),
    ]


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word and item counts, an item digest and a contamination flag."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's PII and sensitive terms by kind, with the sanitised text if any were found."""
    kinds = list(sanitisation.IDENTIFIERS)
    spans_by_kind = concat(
        *(_filter_spans_by_kind("spans", kind) for kind in (*kinds, sanitisation.TERM))
    )
    return sanitisation.sanitise(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *_span_report(spans_by_kind, kinds),
        when(size("spans") > 0, col("text")).alias("sanitised_text"),
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on a 75% training split."""
    docs = read_table(spark, input_dir, "documents")
    is_held_out = _is_held_out(2, 4)
    predictions = language.identify_language(
        docs, language.fit_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_ids(
    spark: SparkSession, input_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as token ids and report whether they decode back to the original text."""
    return pieces.encode(
        read_table(spark, input_dir, "documents"), pieces.read_vocabulary(model_file)
    )


def text_likelihoods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's log10 probability under language models fitted on an 80% training split."""
    scored = lm_scoring.score_texts(
        read_table(spark, input_dir, "documents"), trains=~_is_held_out(1, 5)
    )
    return scored.select(
        "doc_id",
        (~col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def distinct_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report which lines were removed."""
    deduplicated = line_dedup.deduplicate_lines(
        read_table(spark, input_dir, "documents")
    )
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("long"))


def rule_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's quality rule results and its outcome under the basic and current policies."""
    rule_results = quality_rules.evaluate_rules(
        read_table(spark, input_dir, "documents")
    )
    base_failed = ~quality_rules.BASIC_POLICY.keeps(col("failures"))
    policy_results = quality_rules.apply_policy(rule_results).withColumn(
        "base_failed", base_failed
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return policy_results.select(
        *leading_columns,
        *(name for name in policy_results.columns if name not in leading_columns),
    )


def duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_dedup.find_near_duplicates(read_table(spark, input_dir, "documents"))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each document's probability of being high quality, using only the positive labels in a 75% training split."""
    is_held_out = _is_held_out(2, 4)
    positive_labels = read_table(spark, input_dir, "labels").filter(
        (col("quality") == 1) & ~is_held_out
    )
    scored = quality_model.score_quality(
        read_table(spark, input_dir, "documents"), positive_labels
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def leaked_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the credential spans in each document, with the masked text if any were found."""
    docs = read_table(spark, input_dir, "documents")
    return secret_scan.find_secrets(
        docs, secret_scan.build_identifier_dictionary(docs)
    ).select(
        "doc_id",
        *_span_report(col("spans"), secret_scan.KNOWN_PATTERNS),
        when(size("spans") > 0, col("text")).alias("masked_text"),
    )


JOBS = {
    job.__name__: job
    for job in (
        rule_verdicts,
        quality_scores,
        document_languages,
        text_likelihoods,
        distinct_lines,
        duplicate_groups,
        benchmark_overlap,
        personal_data,
        leaked_secrets,
        piece_ids,
    )
}
