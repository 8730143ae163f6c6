"""The clinic's batch jobs.

Each job takes a SparkSession and the extracts directory, and returns a DataFrame. Jobs that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

A *keyed* row has a non-null, unique id. *Folded* text is normalized to lowercase with trailing
spaces removed.
"""
