"""Root cause analysis and reprocessing for rows quarantined during a load."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardgate.model.clinic import CLINIC, REFERENCE_TIME
from wardgate.operators.cascade import trace_orphans
from wardgate.operators.frames import count_by_condition
from wardgate.operators.validate import STAGE, VIOLATIONS, is_valid, reject_conflicts
from wardgate.plans.changes.inserts import process_insert_requests
from wardgate.plans.loading.model_load import (
    ensure_tables_loaded,
    quarantine_table_name,
    rejection_conditions,
    stored_parent_ids,
)
from wardgate.session import run_parents_first
from wardgate.sources.extracts import Extracts
from wardgate.sources.store import Files, Store

CHILD_TABLES = [table.name for table in CLINIC if table.parents]


def quarantine_root_causes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Trace quarantined orphans to their missing or rejected ancestors to help prioritize fixes."""
    extracts = Extracts(spark, input_dir)
    store = ensure_tables_loaded(extracts, output_dir, clock, CLINIC.names)
    orphans = {
        name: store[quarantine_table_name(name)].filter(col(STAGE) == "parent")
        for name in CHILD_TABLES
    }
    return trace_orphans(orphans, extracts, CLINIC)


def _reprocess_quarantined(
    store: Store, quarantine_dfs: Mapping[str, DataFrame], should_retry: Column
) -> DataFrame:
    """Revalidate quarantined rows matching ``should_retry``, parents first, release valid ones and count the outcomes."""
    tables = {name: store[name] for name in CLINIC.names}
    released_files: dict[str, Files] = {}
    remaining_files: dict[str, Files] = {}
    retry_results: dict[str, DataFrame] = {}

    def reprocess_table(name: str) -> None:
        reset_columns = {"offered": should_retry} | {
            column: when(~should_retry, col(column)) for column in (STAGE, VIOLATIONS)
        }
        df = quarantine_dfs[name].withColumns(reset_columns)
        validated_df = reject_conflicts(
            df, CLINIC[name], stored_parent_ids(tables, name), tables[name]
        )
        accepted_files, rejected_files = store.write_judged(
            name, validated_df, is_valid()
        )
        released_files[name] = accepted_files.select(CLINIC[name].columns)
        remaining_files[quarantine_table_name(name)] = rejected_files.select(
            quarantine_dfs[name].columns
        )
        tables[name] = store.read(store.files(name) + released_files[name])
        retry_results[name] = (
            store.read(accepted_files + rejected_files).filter("offered").select(STAGE)
        )

    run_parents_first(store.spark, CLINIC, quarantine_dfs, reprocess_table)
    store.publish(append=released_files, replace=remaining_files)
    conditions = {
        "rows_offered": lit(True),
        "rows_released": is_valid(),
    } | rejection_conditions("parent", "stored", "key")
    return count_by_condition(retry_results, conditions, CLINIC.names)


def requeue_quarantine(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Process insert requests, then release quarantined orphans whose parents now exist.

    Releases cascade to descendants. Other rows stay in quarantine with up-to-date rejection reasons.
    """
    extracts = Extracts(spark, input_dir)
    store = ensure_tables_loaded(extracts, output_dir, clock, CLINIC.names)
    process_insert_requests(extracts, store, clock)
    return _reprocess_quarantined(
        store,
        {name: store[quarantine_table_name(name)] for name in CHILD_TABLES},
        col(STAGE) == "parent",
    )


def release_exact_copies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Release one row from each group of exact duplicates in quarantine, along with its descendants.

    A load rejects all rows that share a key because it cannot tell which is correct. Identical rows
    are unambiguous, so the extra copies are dropped. Conflicting rows stay in quarantine.
    """
    store = ensure_tables_loaded(
        Extracts(spark, input_dir), output_dir, clock, CLINIC.names
    )
    should_retry = col(STAGE).isin("key", "parent")

    def deduplicate_quarantine(name: str) -> DataFrame:
        quarantine_df = store[quarantine_table_name(name)]
        return (
            quarantine_df.filter(should_retry)
            .dropDuplicates(CLINIC[name].columns)
            .union(quarantine_df.filter(~should_retry))
        )

    return _reprocess_quarantined(
        store,
        {name: deduplicate_quarantine(name) for name in CLINIC.names},
        should_retry,
    )
