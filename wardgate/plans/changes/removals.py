"""Apply deletes and key changes to extract data while preserving referential integrity."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardgate.model import Table
from wardgate.model.clinic import CLINIC, FEED_TABLES
from wardgate.operators.cascade import DEPENDENT, mark_dependents
from wardgate.operators.frames import row_counts
from wardgate.operators.keys import distinct_ids
from wardgate.operators.restrict import (
    ALLOWED,
    apply_deletes,
    apply_rekeys,
    validate_deletes,
    validate_key_changes,
)
from wardgate.session import run_children_first
from wardgate.sources.extracts import Extracts
from wardgate.sources.scratch import materialize
from wardgate.sources.store import Files, Store


def _apply_verdicts(
    extracts: Extracts,
    store: Store,
    operation: str,
    verdicts: DataFrame,
    apply_changes: Callable[[DataFrame, Table, DataFrame], DataFrame],
) -> DataFrame:
    """Apply the allowed requests, write the resulting tables and verdicts, and return the written verdicts."""
    accepted_files, rejected_files = store.write_judged(
        operation, verdicts, col("verdict") == ALLOWED
    )
    updated_dfs = {
        f"after_{operation}/{name}": apply_changes(
            extracts[name], CLINIC[name], store.read(accepted_files)
        )
        for name in FEED_TABLES
    }
    store.publish(
        replace=store.write_all(updated_dfs)
        | {
            f"accepted_{operation}": accepted_files,
            f"refused_{operation}": rejected_files,
        }
    )
    return store.read(accepted_files + rejected_files)


def restrict_delete(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply deletes only to unreferenced keys (ON DELETE RESTRICT) and report what blocks the rest.

    Writes ``after_deletes/<table>`` and ``refused_deletes``.
    """
    extracts = Extracts(spark, input_dir)
    verdicts = validate_deletes(
        extracts.requests(FEED_TABLES, ["delete"]), extracts, CLINIC, FEED_TABLES
    )
    return _apply_verdicts(
        extracts, Store(spark, output_dir), "deletes", verdicts, apply_deletes
    )


def restrict_key_update(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply key changes only where the old key is unreferenced and the new key is unused.

    Writes ``after_rekeys/<table>`` and ``refused_rekeys``.
    """
    extracts = Extracts(spark, input_dir)
    requests = extracts.requests(FEED_TABLES, ["rekey"]).select(
        "change_id", "table_name", "row_key", "new_key"
    )
    verdicts = validate_key_changes(requests, extracts, CLINIC, FEED_TABLES)
    return _apply_verdicts(
        extracts, Store(spark, output_dir), "rekeys", verdicts, apply_rekeys
    )


def erase_patients(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply patient delete requests, cascading to all dependent rows.

    Payments are retained without their payer. Writes ``after_erasure/<table>``, child tables first; later
    runs on the same output resume from those tables. The source extracts are not modified.
    """
    extracts = Extracts(spark, input_dir)
    store = Store(spark, output_dir)
    outputs = {
        name: f"after_erasure/{name}" for name in CLINIC.with_descendants("patients")
    }
    source_dfs = {
        name: store[output] if output in store else extracts[name]
        for name, output in outputs.items()
    }
    patient_ids = materialize(
        distinct_ids(extracts.requests(["patients"], ["delete"]), "row_key")
    )
    marked_dfs = mark_dependents(source_dfs, CLINIC, "patients", patient_ids)

    def write_retained_rows(name: str) -> Files:
        return store.write(
            outputs[name], marked_dfs[name].filter(~col(DEPENDENT)).drop(DEPENDENT)
        )

    written_files = run_children_first(spark, CLINIC, outputs, write_retained_rows)
    store.publish(
        replace={outputs[name]: files for name, files in written_files.items()}
    )

    counts_after = row_counts(
        {name: store[output] for name, output in outputs.items()}, "rows_after"
    )
    rows_removed = (col("rows_before") - col("rows_after")).alias("rows_removed")
    counts = row_counts(source_dfs, "rows_before").join(counts_after, "table_name")
    return counts.select("table_name", "rows_before", rows_removed, "rows_after")
