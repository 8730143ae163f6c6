"""Detect and merge duplicate patient registrations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from wardgate.functions.flags import is_true
from wardgate.functions.text import normalise_text, normalise_or_null
from wardgate.model.clinic import CLINIC
from wardgate.operators.cascade import remap_foreign_key
from wardgate.operators.frames import ITEM, label_items, row_counts, stack_projections
from wardgate.operators.ids import repeated
from wardgate.operators.lookup import lookup
from wardgate.operators.pairs import expand_group_pairs, find_fuzzy_pairs
from wardgate.sources.extracts import Extracts
from wardgate.sources.scratch import materialize
from wardgate.sources.store import Store

MAX_NAME_EDITS = 2

NAME_DOB_COLUMNS = ("dob", "first_name", "last_name")


def find_similar_names(patients: DataFrame) -> DataFrame:
    """Find pairs of full names with the same birth date, an exact match on one name and a fuzzy match on the other.

    ``patients`` must contain the normalised ``NAME_DOB_COLUMNS``. Returns ``spelling_a`` and ``spelling_b``
    (structs of those columns, with ``spelling_a < spelling_b``) and their edit distance, ``name_edits``.
    """
    name_variants = array(
        struct(
            lit(True).alias("in_first"),
            col("last_name").alias("equal"),
            col("first_name").alias("name"),
        ),
        struct(
            lit(False).alias("in_first"),
            col("first_name").alias("equal"),
            col("last_name").alias("name"),
        ),
    )
    names = patients.select("dob", inline(name_variants))
    fuzzy_pairs = find_fuzzy_pairs(
        names, ["dob", "in_first", "equal"], "name", MAX_NAME_EDITS
    )

    def build_name_key(side: str) -> Column:
        fuzzy_name = col(f"text_{side}")
        exact_name = col("equal")
        in_first = col("in_first")
        first = when(in_first, fuzzy_name).otherwise(exact_name)
        last = when(in_first, exact_name).otherwise(fuzzy_name)
        return struct("dob", first.alias("first_name"), last.alias("last_name")).alias(
            f"spelling_{side}"
        )

    return fuzzy_pairs.select(
        build_name_key("a"), build_name_key("b"), col("edits").alias("name_edits")
    )


def duplicate_patient_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of keyed patients with the same birth date and names, allowing a typo in one of the names.

    Fuzzy matching runs on distinct name and birth date keys. Matches are expanded to patient pairs last,
    so every generated pair is part of the result.
    """
    member = struct("patient_id", normalise_text("address").alias("address"))
    patients = materialize(
        Extracts(spark, input_dir)
        .keyed("patients")
        .withColumns(
            {name: normalise_or_null(name) for name in ("first_name", "last_name")}
        )
        .dropna(subset=NAME_DOB_COLUMNS)
        .select(struct(*NAME_DOB_COLUMNS).alias("group"), member.alias("member"))
    )
    fuzzy_matches = find_similar_names(patients.select("group.*"))
    exact_matches = repeated(patients.select("group")).select("group", "group", lit(0))
    group_pairs = materialize(
        fuzzy_matches.union(exact_matches).toDF("group_a", "group_b", "name_edits")
    )
    matched_groups = group_pairs.select(
        explode(array("group_a", "group_b")).alias("group")
    ).distinct()
    return expand_group_pairs(
        group_pairs, materialize(lookup(patients, matched_groups, "group", "semi"))
    ).select(
        least("a.patient_id", "b.patient_id").alias("patient_id_a"),
        greatest("a.patient_id", "b.patient_id").alias("patient_id_b"),
        "group_a.dob",
        "name_edits",
        is_true(col("a.address") == col("b.address")).alias("same_address"),
    )


def _map_to_survivor_ids(patients: DataFrame) -> DataFrame:
    """Map each patient with an exact duplicate (``merged_id``) to the smallest id in its group (``survivor_id``)."""
    match_key = {"dob": col("dob")} | {
        name: normalise_text(name) for name in ("first_name", "last_name", "address")
    }
    normalised = (
        patients.withColumns(match_key)
        .select(col("patient_id").alias("merged_id"), *match_key)
        .dropna()
    )
    duplicate_groups = (
        normalised.groupBy(*match_key)
        .agg(F.min("merged_id").alias("survivor_id"), count("*").alias("registrations"))
        .filter(col("registrations") > 1)
    )
    return lookup(normalised, duplicate_groups, list(match_key), "inner").select(
        "merged_id", "survivor_id"
    )


def merge_duplicate_patients(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate keyed patients on birth date, names and address, keeping the record with the smallest id.

    Foreign keys are remapped to the surviving id, and links that collide as a result are deduplicated. Writes
    ``patient_merges`` and ``after_merge/<table>``.
    """
    extracts = Extracts(spark, input_dir)
    store = Store(spark, output_dir)
    mapping_files = store.write(
        "patient_merges", _map_to_survivor_ids(extracts.keyed("patients"))
    )
    id_mapping = store.read(mapping_files)
    duplicates = id_mapping.filter(col("merged_id") != col("survivor_id"))
    links = CLINIC.links_to("patients")
    merged_tables = {
        "patients": lookup(
            extracts["patients"], duplicates, {"merged_id": col("patient_id")}, "anti"
        )
    } | {
        link.table: remap_foreign_key(
            extracts[link.table], CLINIC[link.table], link.column, id_mapping
        )
        for link in links
    }
    merged_files = store.write_all(
        {f"after_merge/{name}": df for name, df in merged_tables.items()}
    )
    store.publish(replace=merged_files | {"patient_merges": mapping_files})

    references = [("patients", {"merged_id": lit(None).cast("bigint")})]
    references += [(link.table, {"merged_id": col(link.column)}) for link in links]
    counts = (
        lookup(stack_projections(extracts, references), duplicates, "merged_id")
        .groupBy(ITEM)
        .agg(
            count("*").alias("rows_before"),
            count("survivor_id").alias("rows_repointed"),
        )
    )
    report = label_items(
        counts, "table_name string", [[name] for name, _ in references], keep_all=True
    ).fillna(0)
    return report.join(
        row_counts(
            {name: store[f"after_merge/{name}"] for name in merged_tables}, "rows_after"
        ),
        "table_name",
    )
