"""Tests for publishing results and for the shared directory that holds intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from tests.support.results import assert_rows_equal
from wardgate.session import run_concurrently
from wardgate.sources.folders import Folder
from wardgate.sources.scratch import materialize, shared_folder
from wardgate.sources.store import Store


def test_written_rows_are_invisible_until_published(spark, output_dir):
    store = Store(spark, output_dir)
    files = store.write("numbers", spark.range(3))
    assert "numbers" not in Store(spark, output_dir)
    store.publish(replace={"numbers": files}, notes={"source": "test"})
    reader = Store(spark, output_dir)
    assert_rows_equal(reader["numbers"], zip(range(3)))
    assert reader.notes == {"source": "test"}


def test_reader_keeps_snapshot_when_table_is_replaced(spark, output_dir):
    Store(spark, output_dir).save("numbers", spark.range(3))
    reader = Store(spark, output_dir)
    Store(spark, output_dir).save("numbers", spark.range(5))
    assert (reader["numbers"].count(), Store(spark, output_dir)["numbers"].count()) == (
        3,
        5,
    )


def test_second_concurrent_writer_is_rejected(spark, output_dir):
    first = Store(spark, output_dir)
    second = Store(spark, output_dir)
    first.publish(notes={"writer": 1})
    with pytest.raises(FileExistsError):
        second.publish(notes={"writer": 2})
    assert Store(spark, output_dir).notes == {"writer": 1}


def test_append_rejects_schema_mismatch(spark, output_dir):
    store = Store(spark, output_dir)
    store.save("numbers", spark.range(1))
    with pytest.raises(ValueError, match="cannot append"):
        store.publish(
            append={"numbers": store.write("numbers", spark.range(1).toDF("other"))}
        )


def test_empty_rejected_output_reads_as_empty_table(spark, tmp_path):
    store = Store(spark, str(tmp_path / "with space"))
    accepted, rejected = store.write_judged("numbers", spark.range(3), lit(True))
    assert (store.read(accepted).count(), store.read(rejected).count()) == (3, 0)
    assert (
        store.read(rejected).dtypes == store.read(accepted).dtypes == [("id", "bigint")]
    )


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(Folder(spark, shared_folder(spark)).path)
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(Path(file).is_relative_to(shared_dir) for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        shared_folder(SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )


def test_run_concurrently_waits_for_dependencies_and_propagates_failure(spark):
    started = []

    def run_task(name: str) -> None:
        started.append(name)
        if name == "child":
            raise OSError("disk full")

    dependencies = {"parent": [], "child": ["parent"], "grandchild": ["child"]}
    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, run_task, dependencies, after=dependencies.get)
    assert started == ["parent", "child"]
