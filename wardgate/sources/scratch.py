"""Materialize intermediate results in the cluster's shared checkpoint folder."""

import tempfile
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wardgate.sources.folders import TemporaryFolder

# Maps each DataFrame returned by `materialize` to its scratch subfolder.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardgate-"))
    return sc.getCheckpointDir()


@cache
def _scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, shared_folder(spark), "wardgate-scratch")


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared folder. It is cleaned up when the application exits."""
    return _scratch_folder(spark).child(uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet in the shared folder and reading it back.

    This truncates the lineage and tolerates executor loss. Unlike ``checkpoint()``, it also allows
    downstream column pruning and gives the planner accurate size statistics, so the result is only
    broadcast if it really is small.
    """
    spark, subfolder = df.sparkSession, uuid4().hex
    path = _scratch_folder(spark).child(subfolder)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = subfolder
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing results of :func:`materialize`. The DataFrames must not be read afterwards."""
    for df in materialized_dfs:
        _scratch_folder(df.sparkSession).remove(_materialized_paths.pop(df))


def reads_much(df: DataFrame) -> bool:
    """Return whether any of the DataFrame's sources exceeds the session's auto-broadcast threshold.

    Spark estimates a result's size from its input. Unless materialized first, even a few rows from such
    a source are considered too large to broadcast, and the other side of the join is shuffled.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return any(
        int(str(sources.apply(index).stats().sizeInBytes())) > threshold
        for index in range(sources.size())
    )
