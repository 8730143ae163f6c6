"""Group patients into households by shared phone numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wardgate.functions.text import normalise_or_null
from wardgate.operators.graph import connected_components
from wardgate.operators.lookup import lookup
from wardgate.sources.extracts import Extracts

# Numbers shared by more patients than this are treated as placeholders, which imply no relationship.
MAX_PATIENTS_PER_PHONE = 20


def get_valid_phones(extracts: Extracts) -> DataFrame:
    """Return each known patient's distinct normalised phone numbers, excluding placeholders.

    ``holders`` is the number of patients sharing the phone number, and ``first_holder`` is their smallest id.
    """
    normalised = extracts["patient_phone"].select(
        "patient_id", normalise_or_null("phone_number").alias("phone")
    )
    phones = lookup(
        normalised.dropna().distinct(), extracts.ids("patients"), "patient_id", "inner"
    )
    valid_numbers = (
        phones.groupBy("phone")
        .agg(count("*").alias("holders"), F.min("patient_id").alias("first_holder"))
        .filter(col("holders") <= MAX_PATIENTS_PER_PHONE)
    )
    return lookup(phones, valid_numbers, "phone", "inner")


def patient_households(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find households as connected components over shared phone numbers, identified by their smallest patient id."""
    extracts = Extracts(spark, input_dir)
    # An edge from each patient to the number's smallest patient id gives the same components as all pairwise edges.
    edges = get_valid_phones(extracts).select("patient_id", "first_holder")
    return connected_components(
        extracts.ids("patients"), edges, "patient_id", "household_id", "household_size"
    )
