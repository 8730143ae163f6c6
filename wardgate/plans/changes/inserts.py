"""Validate insert requests and apply them to the stored tables.

Each job journals its accepted and rejected requests and publishes them atomically with the new
rows. Subsequent runs process only new requests.
"""

from collections import ChainMap
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when

from wardgate.functions.flags import empty_string_array
from wardgate.model import Table
from wardgate.model.clinic import CLINIC, REFERENCE_TIME, FEED_TABLES
from wardgate.operators.frames import union_all
from wardgate.operators.requests import NAMED_COLUMNS, parse_requests
from wardgate.operators.row_rules import row_violations
from wardgate.operators.sequential import find_sequential_insert_conflicts
from wardgate.operators.validate import (
    STAGE,
    VIOLATIONS,
    is_valid,
    reject_rows,
    reject_conflicts,
    existing_key_violations,
)
from wardgate.plans.changes.journal import Journal
from wardgate.plans.loading.model_load import ensure_tables_loaded, stored_parent_ids
from wardgate.session import run_concurrently, run_parents_first
from wardgate.sources.extracts import Extracts
from wardgate.sources.scratch import materialize
from wardgate.sources.store import Files, Store

_REQUEST_COLUMNS = ("change_id", "table_name", "row_key")


def _parse_pending_inserts(
    extracts: Extracts, journal: Journal, table: Table, clock: datetime
) -> DataFrame:
    """Parse unprocessed inserts into typed rows, marking those that fail parsing or row-level checks as rejected."""
    requests = journal.unseen(extracts.requests([table.name], ["insert"]))
    parsed_df = parse_requests(
        requests.select(*_REQUEST_COLUMNS, "cells"), table, with_defaults=True
    )
    return materialize(
        reject_rows("row", parsed_df, row_violations(parsed_df, table, clock)).drop(
            NAMED_COLUMNS
        )
    )


def process_insert_requests(
    extracts: Extracts, store: Store, clock: datetime
) -> list[Journal]:
    """Validate and apply pending inserts as one batch, parent tables first, and return each table's journal."""
    journals = {name: Journal(store, f"inserts/{name}") for name in FEED_TABLES}
    tables = {name: store[name] for name in CLINIC.with_ancestors(FEED_TABLES)}
    pending_dfs = run_concurrently(
        store.spark,
        lambda n: _parse_pending_inserts(extracts, journals[n], CLINIC[n], clock),
        FEED_TABLES,
    )

    def validate_and_write(name: str) -> dict[str, Files]:
        validated_df = reject_conflicts(
            pending_dfs[name],
            CLINIC[name],
            stored_parent_ids(tables, name),
            tables[name],
        )
        accepted_files, rejected_files = journals[name].write(validated_df)
        new_files = accepted_files.select(CLINIC[name].columns)
        tables[name] = store.read(store.files(name) + new_files)
        return journals[name].entries(accepted_files, rejected_files) | {
            name: new_files
        }

    store.publish(
        append=ChainMap(
            *run_parents_first(
                store.spark, CLINIC, FEED_TABLES, validate_and_write
            ).values()
        )
    )
    return list(journals.values())


def admit_inserts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Split insert requests into accepted and quarantined rows so that the stored tables stay valid.

    A request is rejected at the first stage it fails: 'cells', 'type', 'row', 'parent', 'stored' or 'key'.
    Foreign keys may reference a parent inserted in the same batch.
    """
    extracts = Extracts(spark, input_dir)
    journals = process_insert_requests(
        extracts, ensure_tables_loaded(extracts, output_dir, clock, FEED_TABLES), clock
    )
    verdicts = union_all(
        journal.read().select(*_REQUEST_COLUMNS, STAGE, VIOLATIONS)
        for journal in journals
    )
    return verdicts.fillna("accepted", STAGE).withColumn(
        VIOLATIONS, coalesce(VIOLATIONS, empty_string_array())
    )


def admit_doctors_in_order(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Insert doctors in log order, keeping the first on an id, phone or email conflict instead of rejecting all.

    The verdict is 'invalid', 'stored' (conflicts with an existing row), 'lost' (conflicts with an
    earlier accepted request) or 'accepted'.
    """
    extracts = Extracts(spark, input_dir)
    table = CLINIC["doctors"]
    store = ensure_tables_loaded(extracts, output_dir, clock, [table.name])
    journal = Journal(store, f"ordered_inserts/{table.name}")
    pending_df = _parse_pending_inserts(extracts, journal, table, clock)
    pending_df = materialize(
        reject_rows(
            "stored", *existing_key_violations(pending_df, table, store[table.name])
        )
    )
    conflicts = find_sequential_insert_conflicts(
        pending_df.filter(is_valid()), table.keys, "change_id"
    )
    validated_df = reject_rows(
        "lost",
        pending_df.join(conflicts, "change_id", "left"),
        {"key_taken": isnotnull("lost_to")},
    )
    accepted_files, rejected_files = journal.write(validated_df)
    store.publish(
        append=journal.entries(accepted_files, rejected_files)
        | {table.name: accepted_files.select(table.columns)}
    )

    verdict = when(is_valid(), "accepted").when(
        col(STAGE).isin("stored", "lost"), col(STAGE)
    )
    return journal.read().select(
        "change_id",
        "doctor_id",
        verdict.otherwise("invalid").alias("verdict"),
        "lost_to",
    )
