"""Segment patients by healthcare usage."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, count, count_if, lit, log1p

from wardgate.operators.frames import literal_table
from wardgate.operators.lookup import lookup
from wardgate.plans.learning.models import best_kmeans
from wardgate.sources.extracts import Extracts
from wardgate.sources.scratch import materialize
from wardgate.sources.store import Store

USAGE_COLUMNS = ["appointments", "cancellations", "visits", "prescriptions"]


def _usage_features(extracts: Extracts) -> DataFrame:
    aggregations_by_table = {
        "appointments": [
            count("*").alias("appointments"),
            count_if("canceled").alias("cancellations"),
        ],
        "medical_records": [count("*").alias("visits")],
        "prescriptions": [count("*").alias("prescriptions")],
    }
    usage = extracts.keyed_ids("patients")
    for table, aggregations in aggregations_by_table.items():
        usage = usage.join(
            extracts.keyed(table).groupBy("patient_id").agg(*aggregations),
            "patient_id",
            "left",
        )
    return usage.fillna(0, USAGE_COLUMNS)


def patient_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster keyed patients on their log-transformed appointment, cancellation, visit and prescription counts.

    Segments are numbered from lowest to highest usage. k-means runs on the distinct combinations
    of counts, weighted by number of patients, which gives the same centres from far fewer
    points. Writes ``segment_centres`` on the log scale.
    """
    usage = materialize(_usage_features(Extracts(spark, input_dir)))
    features = array_to_vector(array([log1p(name) for name in USAGE_COLUMNS]))
    points = materialize(usage.groupBy(USAGE_COLUMNS).count()).withColumn(
        "features", features
    )
    if points.isEmpty():
        return usage.withColumn("segment", lit(1))
    model = best_kmeans(points, segments)
    sorted_clusters = sorted(
        enumerate(model.clusterCenters()), key=lambda cluster: cluster[1].sum()
    )
    centres = literal_table(
        spark,
        "prediction int, segment int, "
        + ", ".join(f"log_{name} double" for name in USAGE_COLUMNS),
        [
            (cluster, segment, *centre.tolist())
            for segment, (cluster, centre) in enumerate(sorted_clusters, start=1)
        ],
    )
    Store(spark, output_dir).save("segment_centres", centres.drop("prediction"))
    assignments = (
        model.transform(points)
        .join(broadcast(centres), "prediction")
        .select(*USAGE_COLUMNS, "segment")
    )
    return lookup(usage, assignments, USAGE_COLUMNS)
