"""Test that streaming jobs produce the same table regardless of batching, arrival order and restarts."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.extracts import DECEMBER, appointment, request, write_extracts
from tests.support.results import assert_matches_reference, assert_rows_equal
from wardgate import streaming
from wardgate.sources.store import Store
from wardgate.streaming import bookings, sinks

STREAMED_FILES = ("appointments", "payment_methods", "change_requests")
NUM_CHUNKS = 3


@pytest.fixture
def inbox(odd_clinic, tmp_path):
    """Create an input directory with the parent tables; return a function that writes chunks of each stream to it."""
    input_dir = tmp_path / "inbox"
    for name in STREAMED_FILES:
        (input_dir / f"{name}.parquet").mkdir(parents=True)
    for name in ("patients", "doctors"):
        shutil.copy(Path(odd_clinic, f"{name}.parquet"), input_dir)

    def write_chunks(*chunk_ids: int) -> str:
        for name in STREAMED_FILES:
            table = pq.read_table(Path(odd_clinic, f"{name}.parquet"))
            for chunk_id in chunk_ids:
                pq.write_table(
                    table[chunk_id::NUM_CHUNKS],
                    input_dir / f"{name}.parquet" / f"{chunk_id}.parquet",
                )
        return str(input_dir)

    return write_chunks


@pytest.mark.parametrize("name", streaming.__all__)
def test_result_is_unaffected_by_batching_and_restart(
    spark, odd_clinic, inbox, output_dir, monkeypatch, name
):
    monkeypatch.setattr(sinks, "MAX_CHANGE_FOLDERS", 3)
    job = getattr(streaming, name)
    job(spark, inbox(2), output_dir)
    assert_matches_reference(
        job(spark, inbox(0, 1), output_dir, batch_bytes=1), job, odd_clinic
    )


def test_replay_of_published_but_unacknowledged_batch_is_idempotent(
    spark, odd_clinic, inbox, output_dir, monkeypatch
):
    job = streaming.stream_daily_revenue
    publish = Store.publish

    def publish_then_fail(store: Store, **kwargs: object) -> None:
        publish(store, **kwargs)
        raise OSError("the cluster went away")

    job(spark, inbox(0), output_dir)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Store, "publish", publish_then_fail)
        job(spark, inbox(1), output_dir)
    assert_matches_reference(job(spark, inbox(2), output_dir), job, odd_clinic)


def test_bookings_without_amendments_are_not_kept_in_state(spark, tmp_path, output_dir):
    num_bookings = 100_000
    deletion = request(1, "appointments", "delete", 7)
    input_dir = write_extracts(
        tmp_path / "in",
        appointments=map(appointment, range(num_bookings)),
        change_requests=[deletion],
    )
    matches_df = streaming.stream_booking_amendments(spark, input_dir, output_dir)
    assert_rows_equal(
        matches_df, [(1, DECEMBER, 7, "delete", DECEMBER + timedelta(minutes=1))]
    )
    checkpoint_files = [
        file for file in Path(output_dir, "checkpoints").rglob("*") if file.is_file()
    ]
    assert sum(file.stat().st_size for file in checkpoint_files) < 2 * num_bookings


def test_rows_logged_before_failure_are_matched_after_restart(
    spark, odd_clinic, inbox, output_dir, monkeypatch
):
    job = streaming.stream_booking_amendments

    def fail_append(*args: object) -> None:
        raise OSError("the cluster went away")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(bookings, "append_rows", fail_append)
        job(spark, inbox(1), output_dir)
    assert_matches_reference(job(spark, inbox(0, 2), output_dir), job, odd_clinic)
