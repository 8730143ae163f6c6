"""History tables built from the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnull, lit, lower, size, struct, when

from wardgate.functions.text import normalise_text
from wardgate.operators.lookup import lookup
from wardgate.operators.running import with_running_values
from wardgate.sources.extracts import Extracts
from wardgate.sources.scratch import materialize
from wardgate.sources.store import Store


def _address_changes(extracts: Extracts, patients: DataFrame) -> DataFrame:
    """Return the updates that change a patient's address, with version numbers starting at 2."""
    address_cells = F.filter("cells", lambda cell: lower(cell["col"]) == "address")
    updates = (
        extracts.requests(["patients"], ["update"])
        .filter(size(address_cells) == 1)
        .withColumns(
            {"patient_id": col("row_key"), "sent": get(address_cells, 0)["raw"]}
        )
        .select("patient_id", "change_id", "changed_at", "sent")
    )
    updates = lookup(updates, patients, "patient_id", "inner")
    # Wrap the address in a struct to distinguish a null previous address from no previous update.
    lagged_df = with_running_values(
        updates, "patient_id", ["change_id"], previous={"before": struct("sent")}
    )
    old_address = when(isnull("before"), col("address")).otherwise(col("before.sent"))
    changes = lagged_df.filter(
        ~normalise_text("sent").eqNullSafe(normalise_text(old_address))
    ).drop("before", "address")
    return with_running_values(
        changes, "patient_id", ["change_id"], totals={"number": lit(1)}
    ).select(
        "patient_id",
        (col("number") + 1).cast("int").alias("version"),
        col("sent").alias("address"),
        col("changed_at").alias("valid_from"),
    )


def patient_address_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 address history from the change log for each patient with a valid key.

    Version 1 is the address in the extract. An update creates a new version unless it only changes
    case or trailing spaces. Only the updates are sorted, not the patients. Writes ``address_history``.
    """
    extracts = Extracts(spark, input_dir)
    patients = extracts.keyed("patients").select("patient_id", "address")
    changes = materialize(_address_changes(extracts, patients))
    versions = changes.unionByName(
        patients.withColumn("version", lit(1)), allowMissingColumns=True
    )
    end_times = changes.select("patient_id", col("version") - 1, "valid_from").toDF(
        "patient_id", "version", "valid_to"
    )
    history = lookup(versions, end_times, ["patient_id", "version"]).withColumn(
        "is_current", isnull("valid_to")
    )
    return Store(spark, output_dir).save("address_history", history)
