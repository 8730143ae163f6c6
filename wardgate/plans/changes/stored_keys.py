"""Apply deletes and key changes to the stored tables.

Each run validates all unprocessed requests against the table state at the start of the run and
publishes the updated tables together with the verdicts. Only files that contain a changed row are
rewritten.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wardgate.functions.flags import empty_string_array
from wardgate.model import Table
from wardgate.model.clinic import CLINIC, REFERENCE_TIME, FEED_TABLES
from wardgate.operators.cascade import DEPENDENT, dependent_ids, mark_dependent
from wardgate.operators.frames import row_counts
from wardgate.operators.keys import (
    distinct_ids,
    normalized_key_columns,
    select_key_values,
)
from wardgate.operators.lookup import lookup
from wardgate.operators.restrict import (
    ALLOWED,
    allowed_rows,
    apply_deletes,
    apply_rekeys,
    validate_deletes,
    validate_key_changes,
)
from wardgate.plans.changes.journal import Journal
from wardgate.plans.loading.model_load import (
    ensure_tables_loaded,
    quarantine_table_name,
)
from wardgate.session import run_concurrently
from wardgate.sources.extracts import Extracts
from wardgate.sources.scratch import materialize
from wardgate.sources.store import Files, Store

_AFFECTED_TABLES = [*FEED_TABLES, *(fk.table for fk in CLINIC.links_to(*FEED_TABLES))]


def _commit(
    journal: Journal, verdicts: DataFrame, apply_changes: Callable[..., DataFrame]
) -> None:
    store = journal.store
    accepted_files, rejected_files = store.write_judged(
        journal.name, verdicts, col("verdict") == ALLOWED
    )
    accepted_df = store.read(accepted_files)

    def rewrite_table(name: str) -> Files:
        kwargs = {"table": CLINIC[name], "verdicts": accepted_df}
        return store.rewrite(
            name, partial(allowed_rows, **kwargs), partial(apply_changes, **kwargs)
        )

    affected_tables = [
        row.table_name for row in accepted_df.select("table_name").distinct().collect()
    ]
    store.publish(
        replace=run_concurrently(store.spark, rewrite_table, affected_tables),
        append=journal.entries(accepted_files, rejected_files),
    )


def commit_deletes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Apply delete requests to unreferenced stored rows and return the verdict for every request."""
    extracts = Extracts(spark, input_dir)
    journal = Journal(
        ensure_tables_loaded(extracts, output_dir, clock, _AFFECTED_TABLES),
        "stored_deletes",
    )
    requests = journal.unseen(
        extracts.requests(FEED_TABLES, ["delete"]).select(
            "change_id", "table_name", "row_key"
        )
    )
    verdicts = validate_deletes(requests, journal.store, CLINIC, FEED_TABLES).drop(
        "rows_deleted"
    )
    null_key_defaults = {
        "verdict": lit("not_found"),
        "referencing_rows": lit(0),
        "blocking_tables": empty_string_array(),
    }
    validated_df = lookup(requests, verdicts, ["table_name", "row_key"])
    validated_df = validated_df.withColumns(
        {name: coalesce(name, value) for name, value in null_key_defaults.items()}
    )
    _commit(journal, validated_df, apply_deletes)
    return journal.read()


def commit_key_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Rekey unreferenced stored rows where the new key is unused and return the verdict for every request."""
    extracts = Extracts(spark, input_dir)
    journal = Journal(
        ensure_tables_loaded(extracts, output_dir, clock, _AFFECTED_TABLES),
        "stored_rekeys",
    )
    requests = extracts.requests(FEED_TABLES, ["rekey"]).select(
        "change_id", "table_name", "row_key", "new_key"
    )
    _commit(
        journal,
        validate_key_changes(
            journal.unseen(requests), journal.store, CLINIC, FEED_TABLES
        ),
        apply_rekeys,
    )
    return journal.read()


def _delete_dependent_rows(
    store: Store, mark_fns: dict[str, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Atomically delete the rows that each table's function marks ``is_dependent`` and return row counts."""

    def rewrite_table(name: str) -> Files:
        mark_fn = mark_fns[name]
        should_delete = col(DEPENDENT)
        return store.rewrite(
            name,
            lambda df: mark_fn(df).filter(should_delete),
            lambda df: mark_fn(df).filter(~should_delete),
        )

    counts_before = row_counts({name: store[name] for name in mark_fns}, "rows_before")
    store.publish(replace=run_concurrently(store.spark, rewrite_table, mark_fns))
    counts = counts_before.join(
        row_counts({name: store[name] for name in mark_fns}, "rows_after"), "table_name"
    )
    return counts.selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_removed",
        "rows_after",
    )


def erase_stored_patients(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Apply patient delete requests to the stored and quarantine tables, cascading to all dependent rows.

    Payments are retained without their payer, and reruns are idempotent. Deletes do not cascade from a
    quarantined row to stored rows, since its id may match another patient's valid row. Request journals
    and superseded files are not modified.
    """
    extracts = Extracts(spark, input_dir)
    table_names = CLINIC.with_descendants("patients")
    store = ensure_tables_loaded(extracts, output_dir, clock, table_names)
    patient_ids = materialize(
        distinct_ids(extracts.requests(["patients"], ["delete"]), "row_key")
    )
    combined_dfs = {
        name: store[name].union(
            store[quarantine_table_name(name)].select(CLINIC[name].columns)
        )
        for name in table_names
    }
    stored_ids, all_ids = (
        dependent_ids(dfs, CLINIC, "patients", patient_ids)
        for dfs in (store, combined_dfs)
    )

    def build_mark_fn(
        name: str, ids: dict[str, DataFrame]
    ) -> Callable[[DataFrame], DataFrame]:
        return lambda df: mark_dependent(df, CLINIC[name], "patients", ids)

    quarantine_mark_fns = {
        quarantine_table_name(name): build_mark_fn(name, all_ids)
        for name in table_names
    }
    return _delete_dependent_rows(
        store,
        {name: build_mark_fn(name, stored_ids) for name in table_names}
        | quarantine_mark_fns,
    )


def delete_links(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Delete the rows listed in ``pair_rows`` under ``input_dir`` from stored tables with a composite key.

    These hold links, phones, sites and comments. No foreign keys reference them, so deletes are never blocked.
    Text is compared using the key's normalization, missing rows are skipped, and reruns are idempotent.
    """
    extracts = Extracts(spark, input_dir)
    store = Store(spark, output_dir)

    def build_mark_fn(table: Table) -> Callable[[DataFrame], DataFrame]:
        keys = (
            select_key_values(extracts[table.name], table.primary_key)
            .distinct()
            .withColumn(DEPENDENT, lit(True))
        )
        return lambda df: lookup(
            df, keys, normalized_key_columns(table.primary_key)
        ).fillna(False, DEPENDENT)

    mark_fns = {
        table.name: build_mark_fn(table)
        for table in CLINIC
        if table.key_size > 1 and table.name in store
    }
    if not mark_fns:
        raise ValueError(f"{output_dir} holds no loaded table of links")
    return _delete_dependent_rows(store, mark_fns)
