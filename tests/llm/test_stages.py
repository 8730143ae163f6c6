import pytest

from tests.llm.corpora import create_documents_df
from tests.support.results import assert_rows_equal
from wardgate.llm.corpus import read_table
from wardgate.llm.stages import run_stages
from wardgate.sources.store import Store


def drop_null(spark, docs, folder):
    return docs.dropna(subset="text")


def drop_banned(spark, docs, folder):
    return docs.join(read_table(spark, folder, "banned"), "text", "anti")


def break_down(spark, docs, folder):
    raise ConnectionError


STAGES = [("filled", drop_null), ("allowed", drop_banned)]


def append_tables(spark, folder, **tables):
    for name, rows in tables.items():
        create_documents_df(spark, rows).write.parquet(
            f"{folder}/{name}.parquet", mode="append"
        )


def run(spark, folder, stages=STAGES):
    return run_stages(Store(spark, f"{folder}/output"), stages, str(folder), ["banned"])


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    append_tables(
        spark, tmp_path, documents=[(1, "a"), (2, "b"), (3, None)], banned=[(1, "b")]
    )
    with pytest.raises(ConnectionError):
        run(spark, tmp_path, [STAGES[0], ("allowed", break_down)])
    report = run(spark, tmp_path, [("filled", break_down), STAGES[1]])
    assert_rows_equal(
        report,
        [(0, "documents", 3, False), (1, "filled", 2, True), (2, "allowed", 1, False)],
    )
    assert_rows_equal(
        Store(spark, f"{tmp_path}/output")["allowed"].select("doc_id", "text"),
        [(1, "a")],
    )


def test_results_are_recomputed_when_inputs_or_stages_change(spark, tmp_path):
    def run_and_report_last_stage(stages=STAGES):
        return (
            run(spark, tmp_path, stages)
            .filter("stage = 'allowed'")
            .select("n_documents", "reused")
        )

    append_tables(spark, tmp_path, documents=[], banned=[])
    assert_rows_equal(run_and_report_last_stage(), [(0, False)])
    append_tables(spark, tmp_path, documents=[(1, "a"), (2, "b"), (3, None)])
    assert_rows_equal(run_and_report_last_stage(), [(2, False)])
    append_tables(spark, tmp_path, banned=[(1, "b")])
    assert_rows_equal(run_and_report_last_stage(), [(1, False)])
    assert_rows_equal(run_and_report_last_stage(STAGES[1:]), [(2, False)])
