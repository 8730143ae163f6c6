"""Views that join the extracts on their foreign keys. Lookups use only keyed parent rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardgate.model.clinic import CLINIC
from wardgate.operators.enrich import enrich
from wardgate.operators.frames import union_all
from wardgate.operators.relations import (
    add_extension,
    add_parent,
    build_parent_lookup,
    resolve_bridge,
)
from wardgate.sources.extracts import Extracts

# Maps each table to the column used as its human-readable row label.
LABEL_COLUMNS = {
    "departments": "department_name",
    "doctors": "last_name",
    "patients": "last_name",
    "insurance_providers": "provider_name",
    "medical_records": "diagnosis",
    "prescriptions": "medication_name",
}


def join_parent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each appointment with its doctor, its patient, the patient's nurse and that nurse's department.

    Departments, nurses and patients are joined first, so the largest table needs two joins instead of four.
    """
    extracts = Extracts(spark, input_dir)
    nurse_cols = ["name_nurse", "department_id", "department_name"]
    departments, nurses, patients, doctors = map(
        extracts.keyed, ("departments", "nurse", "patients", "doctors")
    )
    nurses = add_parent(
        nurses, "department_id", departments, "dept_id", ["department_name"]
    )
    patients = add_parent(
        patients, "nurse_id", nurses, "id_nurse", nurse_cols
    ).withColumnsRenamed({"last_name": "patient_last_name", "dob": "patient_dob"})
    appointments = extracts["appointments"].select(
        "appointment_id", "appointment_date", "patient_id", "doctor_id"
    )
    patient_cols = ["patient_last_name", "patient_dob", "nurse_id", *nurse_cols]
    return enrich(
        appointments,
        build_parent_lookup(
            appointments, "doctor_id", doctors, "doctor_id", ["specialization"]
        ),
        build_parent_lookup(
            appointments, "patient_id", patients, "patient_id", patient_cols
        ),
    )


def join_bridge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve the many-to-many bridge tables into one row per pair, with a label column from each parent."""
    extracts = Extracts(spark, input_dir)
    return union_all(
        resolve_bridge(extracts, CLINIC, table, LABEL_COLUMNS).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in CLINIC
        if table.is_bridge
    )


def join_extension(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each payment to its payer if it has exactly one, retaining payments with zero or multiple payers."""
    extracts = Extracts(spark, input_dir)
    payments = extracts["payment_methods"].select(
        "payment_id", "transaction_date", "amount"
    )
    with_payer = add_extension(
        payments, extracts["patient_payment"], CLINIC["patient_payment"], "payer_rows"
    )
    return add_parent(
        with_payer,
        "patient_id",
        extracts.keyed("patients"),
        "patient_id",
        ["first_name", "last_name"],
    )
