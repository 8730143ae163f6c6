"""Tests for the physical plan properties that performance at scale depends on."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support.results import configured, get_query_plan, collect_rows
from wardgate.model.clinic import CLINIC, REFERENCE_TIME
from wardgate.operators.conform import conform_to_schema
from wardgate.operators.ids import filter_unique_ids
from wardgate.operators.lookup import lookup
from wardgate.operators.periods import find_overlaps
from wardgate.operators.relations import AGGREGATE_IN_ORDER, nest_in_parts
from wardgate.operators.running import with_running_values
from wardgate.operators.validate import validate_table
from wardgate.plans import auditing, reports
from wardgate.streaming.copies import first_deliveries

NUM_ROWS = 240_000


def create_skewed_df(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(NUM_ROWS, numPartitions=12).select(
        "id", key.alias("key"), xxhash64("id").alias("payload")
    )


def max_partition_size(df) -> int:
    return max(
        size
        for _, size, _ in collect_rows(
            df.groupBy(spark_partition_id()).agg(count("*"), F.max("payload"))
        )
    )


def test_lookup_splits_hot_key_unlike_plain_join(cluster):
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with configured(cluster, scaled_down_conf):
        df = create_skewed_df(cluster)
        counts_df = df.groupBy("key").count().filter("count > 1")
        assert max_partition_size(lookup(df, counts_df, "key", "inner")) < NUM_ROWS / 20
        assert max_partition_size(df.join(counts_df, "key")) >= NUM_ROWS / 3


def test_running_totals_split_hot_key(cluster):
    with configured(cluster, {"spark.sql.shuffle.partitions": "32"}):
        numbered_df = with_running_values(
            create_skewed_df(cluster), "key", ["id"], {"number": lit(1)}
        )
        assert max_partition_size(numbered_df.filter("number > 0")) < NUM_ROWS / 6


def test_find_overlaps_spreads_single_key_across_partitions(cluster):
    dates = ("DATE '2024-01-01' AS start_date", "DATE '2024-01-09' AS end_date")
    periods_df = cluster.range(1500).selectExpr("1 AS owner", "id AS payload", *dates)
    with configured(cluster, {"spark.sql.shuffle.partitions": "32"}):
        overlaps_df = find_overlaps(periods_df, "owner", "payload")
        assert overlaps_df.count() == 1500 * 1499 > 6 * max_partition_size(overlaps_df)


def test_heavily_duplicated_id_is_filtered_before_shuffle(spark):
    skewed_id = when(col("id") % 3 == 0, 0).otherwise(xxhash64(floor(col("id") / 2)))
    df = spark.range(NUM_ROWS).select(skewed_id.alias("row_id"), "id")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        unique_df = filter_unique_ids(df, "row_id")
        plan = get_query_plan(unique_df)
        assert (
            plan.index("SortMergeJoin")
            < plan.index("Exchange")
            < plan.index("BroadcastHashJoin")
        )
        assert unique_df.count() == NUM_ROWS / 3


def test_stream_is_deduplicated_before_shuffle(spark):
    plan = get_query_plan(first_deliveries(create_skewed_df(spark).select("key")))
    assert plan.index("Exchange") < plan.index("MapInArrow")


def test_large_table_with_few_violations_is_validated_without_shuffle(spark, tmp_path):
    appointment_id = (
        when(col("id") == 5, 6).otherwise(col("id")).alias("appointment_id")
    )
    spark.range(NUM_ROWS).select(
        appointment_id, col("id").alias("patient_id")
    ).write.parquet(str(tmp_path / "rows"))
    spark.range(1, NUM_ROWS).write.parquet(str(tmp_path / "parents"))
    df, parent_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("rows", "parents")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        table = CLINIC["appointments"]
        validated_df = validate_table(
            conform_to_schema(df, table),
            table,
            dict.fromkeys(table.parents, parent_df),
            REFERENCE_TIME,
        )
        assert "SortMergeJoin" not in get_query_plan(validated_df)
        assert validated_df.filter("size(violations) > 0").count() == 3


def test_check_predicates_are_pushed_down(spark, sample_clinic):
    assert "LessThanOrEqual(amount,0.00)" in get_query_plan(
        auditing.check_positive(spark, sample_clinic), "formatted"
    )
    assert "GreaterThan(dob,2025-01-01)" in get_query_plan(
        auditing.check_before_now(spark, sample_clinic), "formatted"
    )


def test_unused_long_text_columns_are_pruned(spark, sample_clinic):
    for job in (
        auditing.orphan_references,
        auditing.check_max_length,
        reports.prescription_last_visit,
    ):
        read_schemas = " ".join(
            re.findall(
                "ReadSchema: (.*)",
                get_query_plan(job(spark, sample_clinic), "formatted"),
            )
        )
        assert "patient_id" in read_schemas or "diagnosis" in read_schemas
        assert "symptoms" not in read_schemas and "instructions" not in read_schemas


def test_nest_in_parts_avoids_partial_collect_list(spark):
    parent_df = spark.range(5000).toDF("key")
    children = {"children": create_skewed_df(spark)}
    with configured(spark, {AGGREGATE_IN_ORDER: "true"}):
        plan = get_query_plan(nest_in_parts(parent_df, "key", children, 1000))
    assert "collect_list" in plan and "partial_collect_list" not in plan
