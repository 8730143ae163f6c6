"""The clinic data model: 20 tables with their declared types, widths, keys, checks and defaults."""

from datetime import datetime

from wardgate.model.checks import (
    AtMostOne,
    BeforeNow,
    Between,
    ColumnOrder,
    ExactlyOne,
    InSet,
    LengthOrNull,
    Like,
    Positive,
)
from wardgate.model.schema import Field, Model, Table

# Default value of "now" unless a job overrides it; fixed so that reruns are reproducible.
REFERENCE_TIME = datetime(2025, 1, 1, 12)
TODAY = REFERENCE_TIME.date()

# Groups of boolean columns that each encode one categorical attribute.
STAFF_ROLES = ("accountant", "admin", "receptionist")
APPOINTMENT_STATUSES = ("confirmed", "completed", "canceled")
PAYMENT_STATUSES = ("pending", "failed", "completed")
PAYMENT_METHODS = ("cash", "insurance")

# The tables that the change log may write to.
FEED_TABLES = (
    "doctors",
    "staff",
    "patients",
    "appointments",
    "payment_methods",
    "reviews",
)

# Check constraints shared by several tables or jobs.
ONE_ROLE = ExactlyOne("ck_role", STAFF_ROLES)
EMAIL_HAS_AT = Like("ck_email", ("email",), "%@%")
VALID_GENDER = InSet("ck_gender", ("gender",), ("Male", "Female"))
DOB_IN_PAST = BeforeNow("ck_dob", ("dob",))
RATING_RANGE = Between("ck_rating", ("rating",), 1, 5)
CARD_LENGTH = LengthOrNull("chk_credit_card_length", ("credit_card",), 16)


def _id_field(name: str, parent: str | None = None) -> Field:
    return Field(name, "bigint", required=True, parent=parent)


def _optional_id_field(name: str, parent: str) -> Field:
    return Field(name, "bigint", parent=parent)


def _pair_table(name: str, first: Field, second: Field) -> Table:
    return Table(name, (first, second), key_size=2)


_PEOPLE_AND_ORGANISATIONS = (
    Table(
        "departments", (_id_field("dept_id"), Field("department_name", "string", 100))
    ),
    Table(
        "doctors",
        (
            _id_field("doctor_id"),
            Field("first_name", "string", 100, required=True),
            Field("last_name", "string", 100, required=True),
            Field("specialization", "string", 100, required=True),
            Field("phone_number", "bigint", required=True, unique=True),
            Field("email", "string", 100, required=True, unique=True),
        ),
        (EMAIL_HAS_AT,),
    ),
    Table(
        "insurance_providers",
        (
            _id_field("provider_id"),
            Field("provider_name", "string", 100, required=True),
            Field("email", "string", 100, required=True, unique=True),
            Field("insurance_type", "string", 50, required=True),
            Field("phone_number", "string", 20, required=True, unique=True),
        ),
        (EMAIL_HAS_AT,),
    ),
    Table(
        "staff",
        (
            _id_field("staff_id"),
            Field("staff_name", "string", 100, required=True),
            *(Field(role, "boolean", default=False) for role in STAFF_ROLES),
            Field("phone_number", "string", 20, unique=True),
            _optional_id_field("dept_id", "departments"),
        ),
        (ONE_ROLE,),
    ),
    Table(
        "nurse",
        (
            _id_field("id_nurse"),
            Field("name_nurse", "string", 100, required=True),
            Field("email", "string", 100, required=True, unique=True),
            Field("phone_number", "string", 20, required=True, unique=True),
            Field("gender", "string", 10, required=True),
            Field("dob", "date", required=True),
            _id_field("department_id", "departments"),
        ),
        (VALID_GENDER, DOB_IN_PAST),
    ),
    Table(
        "patients",
        (
            _id_field("patient_id"),
            Field("first_name", "string", 100, required=True),
            Field("last_name", "string", 100, required=True),
            Field("dob", "date", required=True),
            Field("gender", "string", 10, required=True),
            Field("address", "string", 200),
            _optional_id_field("nurse_id", "nurse"),
        ),
        (VALID_GENDER, DOB_IN_PAST),
    ),
)

_ACTIVITY_TABLES = (
    Table(
        "appointments",
        (
            _id_field("appointment_id"),
            Field("appointment_time", "time"),
            Field("appointment_date", "date"),
            _optional_id_field("patient_id", "patients"),
            _optional_id_field("doctor_id", "doctors"),
            *(Field(status, "boolean") for status in APPOINTMENT_STATUSES),
        ),
        (AtMostOne("chk_status", APPOINTMENT_STATUSES),),
    ),
    Table(
        "medical_records",
        (
            _id_field("medical_record_id"),
            _id_field("patient_id", "patients"),
            Field("visit_date", "date", required=True),
            Field("symptoms", "string"),
            Field("diagnosis", "string", 255),
        ),
    ),
    Table(
        "prescriptions",
        (
            _id_field("prescription_id"),
            _optional_id_field("doctor_id", "doctors"),
            _optional_id_field("patient_id", "patients"),
            Field("date_prescribed", "date"),
            Field("medication_name", "string", 255),
            Field("expiry_date", "date"),
            Field("dosage", "string", 100),
            Field("instructions", "string"),
        ),
        (ColumnOrder("chk_expiry_date", ("date_prescribed", "expiry_date")),),
    ),
    Table(
        "payment_methods",
        (
            _id_field("payment_id"),
            Field("credit_card", "string", 20),
            Field("transaction_date", "date"),
            Field("amount", "decimal(10,2)"),
            *(Field(flag, "boolean") for flag in PAYMENT_STATUSES + PAYMENT_METHODS),
        ),
        (Positive("chk_amount", ("amount",)), CARD_LENGTH),
    ),
    Table(
        "reviews",
        (
            _id_field("review_id"),
            Field("date_submitted", "date"),
            Field("rating", "int"),
            _optional_id_field("patient_id", "patients"),
        ),
        (RATING_RANGE,),
    ),
    Table(
        "patient_payment",
        (
            _id_field("payment_id", "payment_methods"),
            _optional_id_field("patient_id", "patients"),
        ),
    ),
)

_BRIDGE_TABLES = (
    _pair_table(
        "department_doctor",
        _id_field("dept_id", "departments"),
        _id_field("doctor_id", "doctors"),
    ),
    _pair_table(
        "patients_doctors",
        _id_field("patient_id", "patients"),
        _id_field("doctor_id", "doctors"),
    ),
    _pair_table(
        "insurance_providers_patient",
        _id_field("patient_id", "patients"),
        _id_field("provider_id", "insurance_providers"),
    ),
    _pair_table(
        "medic_doctors",
        _id_field("medic_record_id", "medical_records"),
        _id_field("doctor_id", "doctors"),
    ),
    _pair_table(
        "prescriptions_patient",
        _id_field("prescription_id", "prescriptions"),
        _id_field("patient_id", "patients"),
    ),
)

_MULTIVALUE_TABLES = (
    _pair_table(
        "department_location",
        _id_field("dept_id", "departments"),
        Field("location_name", "string", 100, required=True),
    ),
    _pair_table(
        "patient_phone",
        _id_field("patient_id", "patients"),
        Field("phone_number", "string", 20, required=True),
    ),
    _pair_table(
        "reviews_comment",
        _id_field("review_id", "reviews"),
        Field("comment_text", "string", 1000, required=True),
    ),
)

CLINIC = Model(
    _PEOPLE_AND_ORGANISATIONS + _ACTIVITY_TABLES + _BRIDGE_TABLES + _MULTIVALUE_TABLES
)
