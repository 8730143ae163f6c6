"""Load payments incrementally in batches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    struct,
    to_json,
    trunc,
    when,
    xxhash64,
)

from wardgate.functions.flags import conditional_counts
from wardgate.functions.money import as_total
from wardgate.model.clinic import CLINIC, REFERENCE_TIME
from wardgate.operators.conform import conform_to_schema
from wardgate.operators.validate import admit, is_valid, reject_rows
from wardgate.plans.loading.model_load import rejection_conditions
from wardgate.sources.extracts import Extracts
from wardgate.sources.scratch import materialize, scratch_path
from wardgate.sources.store import Files, Store

PAYMENTS_TABLE = "incremental/payment_methods"
REJECTED_PAYMENTS_TABLE = "incremental/refused_payments"

_DELIVERED_PREFIX = "incremental/delivered/"


def append_payment_batch(
    store: Store, batch_name: str, batch: DataFrame, digest: str
) -> None:
    """Append a batch's valid payments and quarantine the rest, recording its ``digest`` in the same commit.

    If the batch was delivered before, rows that are already stored or quarantined are skipped.
    """
    table = CLINIC["payment_methods"]
    digest_key = _DELIVERED_PREFIX + batch_name
    if digest_key in store.notes:
        processed = store[PAYMENTS_TABLE].union(
            store[REJECTED_PAYMENTS_TABLE].select(batch.columns)
        )
        is_current_batch = col("batch_start").eqNullSafe(
            lit(batch_name).try_cast("date")
        )
        batch = materialize(batch.exceptAll(processed.filter(is_current_batch)))
    validated = admit(
        conform_to_schema(batch, table),
        table,
        {},
        REFERENCE_TIME,
        store[PAYMENTS_TABLE],
    )
    accepted, rejected = store.write_judged(PAYMENTS_TABLE, validated, is_valid())
    store.publish(
        append={
            PAYMENTS_TABLE: accepted.select(batch.columns),
            REJECTED_PAYMENTS_TABLE: rejected,
        },
        notes={digest_key: digest},
    )


def _batch_report(store: Store) -> DataFrame:
    payments = store[PAYMENTS_TABLE].unionByName(
        store[REJECTED_PAYMENTS_TABLE], allowMissingColumns=True
    )
    conditions = (
        {"rows_read": lit(True)}
        | rejection_conditions("row", "stored", "key")
        | {"rows_accepted": is_valid()}
    )
    batch_totals = payments.groupBy("batch_start").agg(
        *conditional_counts(conditions),
        F.sum(when(is_valid(), col("amount"))).alias("amount"),
    )
    # An unpartitioned window is safe here because there is only one row per quarter.
    cumulative_window = Window.orderBy("batch_start")
    return batch_totals.select(
        "batch_start",
        *conditions,
        F.sum("rows_accepted").over(cumulative_window).alias("stored_rows"),
        as_total(F.sum("amount").over(cumulative_window)).alias("stored_amount"),
    )


def load_payments_incrementally(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append payments in batches by quarter received, enforcing key uniqueness against all previously accepted rows.

    The extract is first partitioned into batches in a single pass to avoid a full scan per batch.
    Reloading a quarter is idempotent, and late-arriving rows are validated against all stored rows.
    """
    store = Store(spark, output_dir)
    quarter = trunc(col("received_at").cast("date"), "quarter")
    payments = Extracts(spark, input_dir)["payment_methods"].withColumn(
        "batch_start", quarter
    )
    if PAYMENTS_TABLE not in store:
        empty_tables = {
            PAYMENTS_TABLE: Files(payments.schema),
            REJECTED_PAYMENTS_TABLE: Files(reject_rows("row", payments, {}).schema),
        }
        store.publish(replace=empty_tables)
    batch_name = coalesce(col("batch_start").cast("string"), lit("undated"))
    checksum = F.sum(xxhash64(to_json(struct(payments.columns))).cast("decimal(38,0)"))
    digests = dict(
        payments.groupBy(batch_name).agg(concat_ws("/", count("*"), checksum)).collect()
    )
    changed_batches = [
        name
        for name, digest in digests.items()
        if store.notes.get(_DELIVERED_PREFIX + name) != digest
    ]
    staging_store = Store(spark, scratch_path(spark))
    batch_files = staging_store.write_split(
        "batches", payments.filter(batch_name.isin(changed_batches)), batch_name
    )
    for name in sorted(batch_files):
        append_payment_batch(
            store, name, staging_store.read(batch_files[name]), digests[name]
        )
    return _batch_report(store)
