"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.support.extracts import patient, write_extracts
from tests.support.results import collect_rows
from wardgate.cli import build_parser, main
from wardgate.jobs import JOBS


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_parameter_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["resume_model_load", "--input-dir", "somewhere"])
    assert "--output-dir" in capsys.readouterr().err


def test_passes_options_to_job_and_writes_result(spark, tmp_path, output_dir):
    patients = [patient(1, dob=date(1990, 1, 1)), patient(2, dob=date(2010, 1, 1))]
    input_dir = write_extracts(tmp_path / "in", patients=patients)
    main(
        [
            "check_before_now",
            "--input-dir",
            input_dir,
            "--clock",
            "2000-01-01T00:00",
            "--result-dir",
            output_dir,
        ]
    )
    assert collect_rows(spark.read.parquet(output_dir)) == [
        ("patients", ["2"], "ck_dob", ["2010-01-01"])
    ]
