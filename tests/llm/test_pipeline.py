import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import create_documents_df, edge_case_rows, random_words
from tests.support.results import assert_rows_equal, create_df, collect_rows
from wardgate.llm.pieces import decode, read_vocabulary
from wardgate.sources.scratch import materialize


def wrap_words(words, words_per_line):
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


def write_tables(spark, sf_dir, rows, benchmark_items):
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{sf_dir}/documents.parquet")
    create_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{sf_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_words, other_words, prefix_words, benchmark_words = (
        random_words(rng, count) for count in (120, 120, 100, 20)
    )
    rows = [
        (1, wrap_words(clean_words, 10)),
        (2, " | ".join(random_words(rng, 100))),
        (3, wrap_words(clean_words, 10)),
        (4, wrap_words(clean_words[:10] + other_words, 10)),
        (5, wrap_words(clean_words, 30)),
        (6, wrap_words(prefix_words + benchmark_words, 10)),
    ]
    docs = write_tables(spark, tmp_path, rows, [(1, " ".join(benchmark_words))])
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(doc_id for doc_id, *_ in collect_rows(docs)))
    assert doc_ids_by_stage == [[1, 3, 4, 5, 6], [1, 4, 5, 6], [1, 4, 6], [1, 4]]
    assert_rows_equal(
        docs.select("text", "n_chars"),
        [(text, len(text)) for text in (rows[0][1], wrap_words(other_words, 10))],
    )


@pytest.mark.parametrize("odd", [True, False], ids=["odd rows", "no rows"])
def test_pipeline_end_to_end(spark, tmp_path, odd):
    rows = edge_case_rows() if odd else []
    write_tables(spark, tmp_path, rows, [(None, None)] if odd else [])
    decoded_df = decode(corpus_pipeline.run(spark, str(tmp_path)), read_vocabulary())
    assert_rows_equal(
        decoded_df.select("doc_id", "text"),
        [rows[index] for index in (5, 6, 8, 10)] if odd else [],
    )
