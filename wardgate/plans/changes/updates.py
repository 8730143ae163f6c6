"""Validate and apply updates, upserts and change log replays to the stored tables."""

from collections import ChainMap
from datetime import datetime
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    isnull,
    lit,
    size,
    when,
)

from wardgate.model import Table
from wardgate.model.clinic import CLINIC, REFERENCE_TIME, FEED_TABLES
from wardgate.operators.commits import resolve_update_batches
from wardgate.operators.frames import union_all
from wardgate.operators.keys import holders
from wardgate.operators.lookup import lookup
from wardgate.operators.replay import apply_change_log, validate_change_log
from wardgate.operators.requests import parse_requests
from wardgate.operators.updates import (
    apply_upserts,
    validate_updates,
    validate_upserts,
    replace_rows,
)
from wardgate.operators.validate import STAGE, VIOLATIONS, is_valid, reject_rows
from wardgate.plans.changes.journal import Journal
from wardgate.plans.loading.model_load import ensure_tables_loaded, stored_parent_ids
from wardgate.session import run_concurrently
from wardgate.sources.extracts import Extracts
from wardgate.sources.store import Files, Store

LAST_REPLAYED_METADATA_KEY = "replay/appointments/last_change_id"

_UPDATE_COLUMNS = ["change_id", "batch_id", "table_name", "row_key", "cells"]


def _validate_update_requests(
    requests: DataFrame, store: Store, table: Table, clock: datetime
) -> DataFrame:
    parsed_df = parse_requests(requests.select(_UPDATE_COLUMNS), table)
    return validate_updates(
        parsed_df, store[table.name], table, stored_parent_ids(store, table.name), clock
    )


def _batch_verdicts(requests: DataFrame) -> DataFrame:
    # There are few distinct combinations of violations, so collect_set stays small regardless of batch size.
    violations = array_sort(array_distinct(flatten(collect_set(VIOLATIONS))))
    is_accepted = size(VIOLATIONS) == 0
    return (
        requests.groupBy("batch_id", "table_name")
        .agg(count("*").alias("requests"), violations.alias(VIOLATIONS))
        .withColumns(
            {
                "applied": is_accepted,
                "rows_changed": when(is_accepted, col("requests")).otherwise(0),
            }
        )
    )


def admit_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Validate each table's update batches, accepting or rejecting each batch as a whole.

    Batches are validated independently against the stored state, so accepted batches may still conflict
    with each other. The stored tables are not modified; use :func:`commit_updates` for that. Updated rows
    from accepted batches go to ``accepted_updates/<table>``, and all requests from rejected batches go to
    ``refused_updates/<table>``.
    """
    extracts = Extracts(spark, input_dir)
    store = ensure_tables_loaded(extracts, output_dir, clock, FEED_TABLES)
    journals = {name: Journal(store, f"updates/{name}") for name in FEED_TABLES}

    def validate_and_write(name: str) -> dict[str, Files]:
        validated_df = _validate_update_requests(
            extracts.requests([name], ["update"]), store, CLINIC[name], clock
        )
        return journals[name].entries(*journals[name].write(validated_df))

    entries_by_table = run_concurrently(spark, validate_and_write, FEED_TABLES)
    store.publish(replace=ChainMap(*entries_by_table.values()))
    return _batch_verdicts(
        union_all(
            j.read().select("batch_id", "table_name", VIOLATIONS)
            for j in journals.values()
        )
    )


def commit_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Apply update batches atomically and in order to the stored tables, reporting each as 'committed' or 'refused'.

    Each batch is validated as in :func:`admit_updates`, but against the table state after all batches with
    lower ids. A run processes every pending request and rewrites only the files that contain a changed
    row. Requests are journaled in ``accepted_commits/<table>`` and ``refused_commits/<table>``, the
    latter with the constraints their batch violated.
    """
    extracts = Extracts(spark, input_dir)
    store = ensure_tables_loaded(extracts, output_dir, clock, FEED_TABLES)
    journals = {name: Journal(store, f"commits/{name}") for name in FEED_TABLES}
    rewritten_files: dict[str, Files] = {}

    def apply_table_updates(name: str) -> dict[str, Files]:
        table, journal = CLINIC[name], journals[name]
        requests = journal.unseen(
            extracts.requests([name], ["update"]).select(_UPDATE_COLUMNS)
        )
        parent_ids = stored_parent_ids(store, name)
        verdicts, changed_df = resolve_update_batches(
            parse_requests(requests, table), store[name], table, parent_ids, clock
        )
        find_affected_rows = partial(holders, batch=changed_df, key=table.primary_key)
        rewritten_files[name] = store.rewrite(
            name,
            find_affected_rows,
            partial(replace_rows, changed=changed_df, table=table),
        )
        is_accepted = size(VIOLATIONS) == 0
        outcome = when(is_accepted, "committed").otherwise("refused")
        validated_df = lookup(requests, verdicts, "batch_id").withColumn(
            "outcome", outcome
        )
        return journal.entries(
            *store.write_judged(journal.name, validated_df, is_accepted)
        )

    entries = ChainMap(
        *run_concurrently(spark, apply_table_updates, FEED_TABLES).values()
    )
    store.publish(replace=rewritten_files, append=entries)
    validated_df = store.read(reduce(add, entries.values()))
    return validated_df.groupBy("batch_id", "table_name", "outcome").agg(
        count("*").alias("requests")
    )


def upsert_patients(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Merge inserts and partial updates into the stored patients, keeping the latest value per column.

    Requests with a null key or unparseable cells go to ``skipped_upserts/patients``. A merged row that
    would violate a constraint goes to ``refused_upserts/patients``, leaving the stored row unchanged.
    Merging the same requests again is idempotent.
    """
    extracts = Extracts(spark, input_dir)
    table = CLINIC["patients"]
    store = ensure_tables_loaded(extracts, output_dir, clock, [table.name])
    requests = extracts.requests([table.name], ["insert", "update"]).select(
        "change_id", "row_key", "cells"
    )
    requests = reject_rows(
        "row",
        parse_requests(requests, table),
        {f"nn_{table.id_column}": isnull("row_key")},
    )
    valid_request_files, skipped_files = store.write_judged(
        "upserts/patients", requests, is_valid()
    )
    parent_ids = stored_parent_ids(store, table.name)
    validated_df = validate_upserts(
        store.read(valid_request_files), store[table.name], table, parent_ids, clock
    )
    accepted_files, rejected_files = store.write_judged(
        "upserts/patients", validated_df, is_valid()
    )
    merged_files = store.write(
        table.name,
        apply_upserts(
            store.read(accepted_files + rejected_files), store[table.name], table
        ),
    )
    store.publish(
        replace={
            table.name: merged_files.select(table.columns),
            "skipped_upserts/patients": skipped_files.select(
                ["change_id", "row_key", "cells", STAGE, VIOLATIONS]
            ),
            "refused_upserts/patients": rejected_files.select(
                [*table.columns, STAGE, VIOLATIONS]
            ),
        }
    )
    return store.read(merged_files)


def replay_appointment_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Update the stored appointments by replaying inserts, updates and deletes in log order.

    The table, the journal and the last change id are published atomically, so a restart never applies
    a change twice. A request that arrives after later ones were applied is rejected as 'late'.
    """
    extracts = Extracts(spark, input_dir)
    table = CLINIC["appointments"]
    store = ensure_tables_loaded(extracts, output_dir, clock, [table.name])
    journal = Journal(store, f"changes/{table.name}")
    requests = journal.unseen(
        extracts.requests([table.name], ["insert", "update", "delete"])
    )
    high_watermark = store.notes.get(LAST_REPLAYED_METADATA_KEY)
    validated_df = validate_change_log(
        requests.select("change_id", "op", "row_key", "cells"),
        store[table.name],
        table,
        stored_parent_ids(store, table.name),
        clock,
        after=high_watermark,
    )
    accepted_files, rejected_files = journal.write(validated_df)
    new_high_watermark = (
        store.read(accepted_files + rejected_files)
        .agg(greatest(F.max("change_id"), lit(high_watermark)))
        .first()[0]
    )
    rewritten_files = {}
    if accepted_files.folders:
        rewritten_files[table.name] = store.write(
            table.name,
            apply_change_log(store.read(accepted_files), store[table.name], table),
        )
    store.publish(
        replace=rewritten_files,
        append=journal.entries(accepted_files, rejected_files),
        notes={LAST_REPLAYED_METADATA_KEY: new_high_watermark},
    )

    change_counts = (
        store[journal.accepted]
        .groupBy(table.id_column)
        .agg(count("*").alias("changes_applied"))
    )
    appointments = store[table.name].withColumnRenamed(
        "appointment_time", "time_micros"
    )
    return lookup(appointments, change_counts, table.id_column).fillna(
        0, "changes_applied"
    )
