"""Durable streaming sinks with exactly-once semantics across restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter

from wardgate.session import set_conf_default
from wardgate.sources.store import Files, Store

# Maximum input size per micro-batch, which also bounds the work lost on failure.
BATCH_BYTES = 8 * 1024**3

# An upserted table is compacted into a single folder once it has this many change folders.
MAX_CHANGE_FOLDERS = 16

_BATCH = "_batch"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run_available_now(store: Store, name: str, writer: DataStreamWriter) -> None:
    """Process all input that has arrived since the last run, then stop."""
    # State is never evicted, so use RocksDB to let it grow beyond the JVM heap.
    set_conf_default(
        store.spark, "spark.sql.streaming.stateStore.providerClass", _ROCKSDB
    )
    set_conf_default(
        store.spark,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
        "true",
    )
    checkpoint_path = store.folder.child(f"checkpoints/{name}")
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


def _append_sink_path(store: Store, name: str) -> str:
    return store.folder.child(f"streams/{name}")


def append_rows(
    store: Store, name: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to Parquet files in ``streams/<name>`` and return all rows written so far."""
    path = _append_sink_path(store, name)
    _run_available_now(
        store,
        name,
        df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by),
    )
    return store.spark.read.schema(df.schema).parquet(path)


def append_and_stream_rows(
    store: Store, name: str, df: DataFrame, batch_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`append_rows`, but return the output as both a static DataFrame and a stream for downstream use."""
    static_df = append_rows(store, name, df)
    reader = store.spark.readStream.schema(df.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return static_df, reader.parquet(_append_sink_path(store, name))


def _latest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    return (
        df.groupBy(*key)
        .agg(*(max_by(name, _BATCH).alias(name) for name in value_columns))
        .select(df.columns)
    )


def read_current_rows(store: Store, name: str, key: Sequence[str]) -> DataFrame:
    """Return the latest row for each key of a table maintained by :func:`upsert_rows`."""
    changes_df = store[name]
    return (
        _latest_per_key(changes_df, key)
        if len(store.files(name).folders) > 1
        else changes_df
    ).drop(_BATCH)


def upsert_rows(
    store: Store, name: str, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation into a table and return the table's current rows.

    Each micro-batch writes only the keys it changed. Replaying a batch after a failure is idempotent,
    because it appends the same rows with the same batch id.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.publish(
            append={
                name: store.write(
                    name, batch_df.withColumn(_BATCH, lit(batch_id).cast("bigint"))
                )
            }
        )
        if len(store.files(name).folders) >= MAX_CHANGE_FOLDERS:
            store.save(name, _latest_per_key(store[name], key))

    if name not in store:
        store.publish(
            replace={name: Files(df.withColumn(_BATCH, lit(0).cast("bigint")).schema)}
        )
    _run_available_now(
        store, name, df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )
    return read_current_rows(store, name, key)
