"""Deduplicate redelivered rows in a stream."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch. Requires no shuffle or streaming state."""

    def drop_batch_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(drop_batch_duplicates, rows.schema.toNullable())


def first_deliveries(
    rows: DataFrame, identified_by: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream. If ``identified_by`` is given, only those key columns are kept in state.

    Unlike an aggregation, Spark's streaming deduplication has no map-side combine, so all duplicates
    of a repeatedly resent row would be shuffled to one task. To limit this skew, each task first
    deduplicates its own Arrow batches.
    """
    return deduplicate_within_batches(rows).dropDuplicates(identified_by)
