"""Run a pipeline of corpus stages, checkpointing each so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardgate.llm.corpus import file_fingerprint, shuffle_cleanup, read_table
from wardgate.sources.store import Store

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_log = logging.getLogger(__name__)


def _summarise_stage(
    stage_number: int, name: str, df: DataFrame, reused: bool
) -> DataFrame:
    return df.agg(
        lit(stage_number).alias("number"),
        lit(name).alias("stage"),
        count("*").alias("n_documents"),
        lit(reused).alias("reused"),
    )


def run_stages(
    store: Store,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    side_tables: Iterable[str] = (),
) -> DataFrame:
    """Apply the stages to ``documents`` in order, publishing each result to the store under the stage's name.

    A published result is reused if the stage names up to that point are unchanged, as are the files of
    ``documents`` and of the ``side_tables`` that stages read. Changes to a stage's code or
    configuration are not detected, so they require a new store or a new stage name.

    Returns one row for the input (``number`` 0) and one per ``stage``, with the remaining ``n_documents``
    (possibly 0) and whether the result was ``reused``.
    """
    spark = store.spark
    docs = read_table(store.spark, input_dir, "documents")
    lineage = [
        file_fingerprint(read_table(spark, input_dir, name))
        for name in ("documents", *side_tables)
    ]
    summaries = [_summarise_stage(0, "documents", docs, reused=False)]
    for stage_number, (name, stage) in enumerate(stages, 1):
        lineage = [*lineage, name]
        lineage_key = f"origin/{name}"
        reused = store.notes.get(lineage_key) == lineage
        _log.info("stage %s: %s", name, "reused" if reused else "running")
        if not reused:
            output_df = stage(spark, docs, input_dir)
            with shuffle_cleanup(spark):
                store.publish(
                    replace={name: store.write(name, output_df)},
                    notes={lineage_key: lineage},
                )
        docs = store[name]
        summaries.append(_summarise_stage(stage_number, name, docs, reused))
    return reduce(DataFrame.union, summaries)
