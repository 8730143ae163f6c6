"""Views that reshape the extracts: nested child rows, decoded flags and patient timelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, get, isnull, lit

from wardgate.functions.flags import flag_label
from wardgate.model.clinic import (
    APPOINTMENT_STATUSES,
    CLINIC,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    STAFF_ROLES,
)
from wardgate.operators.frames import ITEM, stack_projections, union_all
from wardgate.operators.keys import normalized_key_columns, select_key_values
from wardgate.operators.lookup import flag_matches
from wardgate.operators.relations import nest, unnest
from wardgate.operators.row_rules import length_violations
from wardgate.operators.running import with_running_values
from wardgate.session import run_concurrently
from wardgate.sources.extracts import Extracts

# Maps each flag group to its (table, flags).
FLAG_GROUPS = {
    "staff_role": ("staff", STAFF_ROLES),
    "appointment_status": ("appointments", APPOINTMENT_STATUSES),
    "payment_status": ("payment_methods", PAYMENT_STATUSES),
    "payment_method": ("payment_methods", PAYMENT_METHODS),
}

# Maps each event kind to its (table, date column). Entry order breaks ties between same-day events.
EVENT_KINDS = {
    "appointment": ("appointments", "appointment_date"),
    "visit": ("medical_records", "visit_date"),
    "prescription": ("prescriptions", "date_prescribed"),
    "payment": ("payment_methods", "transaction_date"),
    "review": ("reviews", "date_submitted"),
}


def nest_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collect department sites, patient phone numbers and review comments into one sorted list per parent."""
    extracts = Extracts(spark, input_dir)
    return union_all(
        nest(extracts, CLINIC, table).select(
            lit(table.parents[0]).alias("parent_table"), "*"
        )
        for table in CLINIC
        if table.is_value_list
    )


def unnest_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode registration form phone lists into ``patient_phone`` rows, flagging those not already in the table."""
    extracts = Extracts(spark, input_dir)
    table = CLINIC["patient_phone"]
    form_phones = unnest(extracts["patients"], "form_phones", table)
    existing_keys = select_key_values(
        extracts[table.name], table.primary_key
    ).distinct()
    return flag_matches(
        form_phones,
        existing_keys,
        normalized_key_columns(table.primary_key),
        "is_stored",
    ).select(
        *table.columns,
        length_violations(table)["len_phone_number"].alias("too_long"),
        isnull("is_stored").alias("is_new")
    )


def decode_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode each flag group into a readable label, including conflicting and unknown states."""
    projections = [
        (
            table,
            {
                "flag_group": lit(group),
                "row_key": col(CLINIC[table].id_column),
                "label": flag_label(flags),
            },
        )
        for group, (table, flags) in FLAG_GROUPS.items()
    ]
    return stack_projections(Extracts(spark, input_dir), projections).drop(ITEM)


def patient_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union each patient's keyed appointments, visits, prescriptions, payments and reviews into a numbered timeline."""
    extracts = Extracts(spark, input_dir)

    def load_events(kind_index: int) -> DataFrame:
        table, date_col = list(EVENT_KINDS.values())[kind_index]
        df = (
            extracts.payments_with_payer()
            if table == "payment_methods"
            else extracts.keyed(table)
        )
        return df.select(
            lit(kind_index), CLINIC[table].id_column, "patient_id", date_col
        ).toDF("place", "event_id", "patient_id", "event_date")

    numbered_events = with_running_values(
        union_all(
            run_concurrently(spark, load_events, range(len(EVENT_KINDS))).values()
        ).dropna(),
        "patient_id",
        ["event_date", "place", "event_id"],
        totals={"event_number": lit(1)},
        previous={"previous_date": col("event_date")},
    )
    return numbered_events.select(
        get(lit(list(EVENT_KINDS)), "place").alias("kind"),
        "event_id",
        "patient_id",
        "event_date",
        "event_number",
        datediff("event_date", "previous_date").alias("days_since_previous"),
    )
