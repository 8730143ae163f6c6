"""Collect per-task shuffle read row counts from the event log of a separate Spark application."""

import json
import subprocess
import sys
from collections import defaultdict
from collections.abc import Mapping
from pathlib import Path

from wardgate.jobs import JOBS
from wardgate.session import build_session

PARTITIONS = 32

_JOB_PROPERTY = "test.job"


def _run_jobs(log_folder: str, inputs: Mapping[str, str]) -> None:
    """Run the jobs without broadcast joins to simulate large tables, and without AQE to keep partitions fixed."""
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxPlanStringLength": "100",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_folder,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = build_session("local[*]", settings)
    for name, folder in inputs.items():
        spark.sparkContext.setLocalProperty(_JOB_PROPERTY, name)
        JOBS[name](spark, folder).write.format("noop").mode("append").save()
    spark.stop()


def collect_shuffle_row_counts(
    log_folder: Path, inputs: Mapping[str, str]
) -> dict[str, list[list[int]]]:
    """Run each job on its input folder and return per-task row counts for every shuffle read, keyed by job name."""
    command = [sys.executable, "-m", __name__, str(log_folder), json.dumps(inputs)]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True)
    job_by_stage = {}
    counts_by_stage = defaultdict(dict)
    with next(log_folder.glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                    _JOB_PROPERTY
                ]
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                counts_by_stage[event["Stage ID"]][
                    event["Task Info"]["Index"]
                ] = records_read
    shuffles = defaultdict(list)
    for stage, counts_by_task in counts_by_stage.items():
        # In a union stage, tasks for any leading constant inputs come first, followed by each shuffle's tasks in turn.
        counts = [
            counts_by_task[index] for index in sorted(counts_by_task, reverse=True)
        ]
        shuffles[job_by_stage[stage]] += [
            counts[i : i + PARTITIONS] for i in range(0, len(counts), PARTITIONS)
        ]
    return shuffles


if __name__ == "__main__":
    _run_jobs(sys.argv[1], json.loads(sys.argv[2]))
