"""Corpus preprocessing pipeline: quality filtering, line dedup, near-dedup, decontamination and tokenization.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the input tables. All but the last
return the retained rows with the input schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardgate.cli import main
from wardgate.llm import decontamination, line_dedup, near_dedup, pieces, quality_rules
from wardgate.llm.corpus import read_table, materialise_and_cleanup
from wardgate.llm.stages import run_stages
from wardgate.sources.scratch import release
from wardgate.sources.store import Store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including all null and empty documents."""
    return quality_rules.filter_by_policy(docs)


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines, drop documents that lose every line, and recompute ``n_chars``."""
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates, choosing the smallest id."""
    return near_dedup.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with text in the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether they decode back to the original text."""
    return pieces.encode(docs, pieces.read_vocabulary())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_duplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_df = docs
        docs = materialise_and_cleanup(stage(spark, docs, sf_dir))
        if stage_index > 0:
            release(previous_df)
    return docs


def build(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write each stage's output to a table in ``output_dir`` and return the document count after each stage.

    A rerun on unchanged input resumes after the last completed stage.
    """
    return run_stages(
        Store(spark, output_dir), STAGES, sf_dir, side_tables=["benchmark"]
    )


if __name__ == "__main__":
    main(
        jobs={"run": run, "build": build}, program="corpus_pipeline.py", purpose=__doc__
    )
