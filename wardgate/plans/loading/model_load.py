"""Load the extracts into a store, enforcing all validation rules."""

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardgate.model import Model
from wardgate.model.clinic import CLINIC, REFERENCE_TIME
from wardgate.operators.audit import rule_summary
from wardgate.operators.conform import conform_to_schema
from wardgate.operators.frames import TableProvider, literal_table, count_by_condition
from wardgate.operators.validate import STAGE, admit, is_valid
from wardgate.session import run_parents_first
from wardgate.sources.extracts import Extracts
from wardgate.sources.store import Files, Store

logger = logging.getLogger(__name__)

_CLOCK_METADATA_KEY = "load/clock"
_ATTEMPTS_METADATA_KEY = "load/starts"


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds rejected rows with their raw text, failed stage and rule violations."""
    return f"quarantine/{table}"


def _staging_table_name(table: str) -> str:
    return f"loading/{table}"


def _completion_metadata_key(table: str) -> str:
    return f"load/finished_in/{table}"


class ModelLoad:
    """A single load attempt, which resumes where earlier attempts on the same store stopped.

    Each completed table is committed under a staging name. Once all are complete, they are published
    atomically under their final names, so readers never see a partial load. Every attempt reuses the first
    attempt's reference time (``clock``), so that validation is consistent across restarts.
    """

    def __init__(
        self, store: Store, model: Model, source_tables: TableProvider, clock: datetime
    ) -> None:
        self.store = store
        self.model = model
        self.given = source_tables
        self.clock = datetime.fromisoformat(
            store.notes.get(_CLOCK_METADATA_KEY, clock.isoformat())
        )
        self.start = store.notes.get(_ATTEMPTS_METADATA_KEY, 0) + 1

    def _accepted_ids(self, table: str) -> DataFrame:
        return self.store[
            table if table in self.store else _staging_table_name(table)
        ].select(self.model[table].id_column)

    def write_table(self, name: str) -> tuple[Files, Files]:
        """Validate a table against its loaded parents and write its files without committing them."""
        table = self.model[name]
        source = self.given[name]
        conformed = conform_to_schema(
            source.select(
                [column for column in table.columns if column in source.columns]
            ),
            table,
        )
        validated = admit(
            conformed,
            table,
            {parent: self._accepted_ids(parent) for parent in table.parents},
            self.clock,
        )
        accepted, rejected = self.store.write_judged(name, validated, is_valid())
        return accepted.select(table.columns), rejected

    def _finish_table(self, name: str) -> None:
        accepted, rejected = self.write_table(name)
        staged = {
            _staging_table_name(name): accepted,
            _staging_table_name(quarantine_table_name(name)): rejected,
        }
        self.store.publish(
            replace=staged, notes={_completion_metadata_key(name): self.start}
        )
        logger.info("finished %s in start %d", name, self.start)

    def finish(self, tables: Iterable[str]) -> None:
        """Write and stage the tables and their ancestors, skipping any that are already complete."""
        pending = [
            name
            for name in self.model.with_ancestors(tables)
            if _completion_metadata_key(name) not in self.store.notes
        ]
        if pending:
            self.store.publish(
                notes={
                    _CLOCK_METADATA_KEY: self.clock.isoformat(),
                    _ATTEMPTS_METADATA_KEY: self.start,
                }
            )
            run_parents_first(self.store.spark, self.model, pending, self._finish_table)

    def run(self, tables: Sequence[str]) -> None:
        """Stage the tables and their ancestors, then publish them under their final names."""
        self.finish(tables)
        names = [
            name
            for table in self.model.with_ancestors(tables)
            for name in (table, quarantine_table_name(table))
        ]
        if staged := {
            name: self.store.files(_staging_table_name(name))
            for name in names
            if _staging_table_name(name) in self.store
        }:
            self.store.publish(
                replace=staged, withdraw=map(_staging_table_name, staged)
            )


def ensure_tables_loaded(
    extracts: Extracts, output_dir: str | None, clock: datetime, tables: Sequence[str]
) -> Store:
    """Return the store in ``output_dir``, first loading any of the tables or their ancestors that are missing."""
    store = Store(extracts.spark, output_dir)
    ModelLoad(store, CLINIC, extracts, clock).run(tables)
    return store


def stored_parent_ids(stored_tables: TableProvider, table: str) -> dict[str, DataFrame]:
    """Return the ids of each loaded parent table that ``table`` references. The ids are already unique."""
    return {
        parent: stored_tables[parent].select(CLINIC[parent].id_column)
        for parent in CLINIC[table].parents
    }


def rejection_conditions(*stages: str) -> dict[str, Column]:
    """Map each stage's report column name to the condition matching rows rejected at that stage."""
    return {f"refused_{stage}": col(STAGE) == stage for stage in stages}


def _get_rejection_stages(store: Store) -> dict[str, DataFrame]:
    """Return the rejection stage of every row, by table. The stage is null for accepted rows."""
    return {
        name: store[quarantine_table_name(name)]
        .select(STAGE)
        .union(store[name].select(lit(None)))
        for name in CLINIC.names
    }


def load_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Validate and load all tables in dependency order, and return accepted and rejected row counts.

    A row is quarantined at the first stage it fails: 'type', 'row', 'parent' or 'key'. Rejections
    cascade: the children of a quarantined parent become orphans and are also quarantined.
    """
    store = ensure_tables_loaded(
        Extracts(spark, input_dir), output_dir, clock, CLINIC.names
    )
    conditions = {
        "rows_read": lit(True),
        "rows_accepted": is_valid(),
    } | rejection_conditions("type", "row", "parent", "key")
    return count_by_condition(_get_rejection_stages(store), conditions)


def resume_model_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Resume an interrupted load and report which attempt completed each table.

    Completed tables are not rewritten, and the result matches that of an uninterrupted load.
    """
    store = ensure_tables_loaded(
        Extracts(spark, input_dir), output_dir, clock, CLINIC.names
    )
    progress = literal_table(
        spark,
        "table_name string, load_level int, finished_in_run int",
        [
            (name, CLINIC.level(name), store.notes[_completion_metadata_key(name)])
            for name in CLINIC.names
        ],
    )
    counts = count_by_condition(
        _get_rejection_stages(store),
        {"rows_accepted": is_valid(), "rows_quarantined": ~is_valid()},
    )
    return progress.join(counts, "table_name")


def audit_loaded_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Audit the stored tables against every rule to confirm they are valid after the load and any later changes."""
    return rule_summary(
        ensure_tables_loaded(
            Extracts(spark, input_dir), output_dir, clock, CLINIC.names
        ),
        CLINIC,
        clock,
    )
