"""Helpers for running NumPy code over a DataFrame in Arrow batches of bounded text size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**21

# Number of elements per vector slice. Each slice is summed by a single task.
_SLICE_SIZE = 2**11


def split_by_weight(
    batch: pa.RecordBatch, weights: pa.Array, target_weight: int
) -> list[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks of about ``target_weight``. A single heavy row can exceed it."""
    cumulative_weights = np.cumsum(weights.to_numpy() + 1, dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(cumulative_weights // target_weight)) + 1
    return [
        batch[start:end]
        for start, end in pairwise([0, *boundaries, len(batch)])
        if end > start
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows that each hold about ``chunk_bytes`` bytes of ``text``."""
    for batch in batches:
        yield from split_by_weight(batch, pc.binary_length(batch["text"]), chunk_bytes)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    columns_ddl: str,
    keep_text: bool = False,
) -> DataFrame:
    """Add the columns in ``columns_ddl`` by applying ``func`` to chunks of the non-null ``text`` column."""
    passthrough = [field for field in df.schema if keep_text or field.name != "text"]
    schema = StructType(
        passthrough + StructType.fromDDL(columns_ddl).fields
    ).toNullable()

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                [*(chunk[field.name] for field in passthrough), *func(chunk["text"])],
                schema.names,
            )

    return df.mapInArrow(add_columns, schema)


def aggregate_vector(
    df: DataFrame, size: int, accumulate: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """Aggregate a DataFrame into a fixed-size vector, with ``accumulate(vector, batch)`` adding each batch in place.

    Each task builds a partial vector. These are summed on the executors, so only the total is collected to the driver.
    """

    def encode_slices(
        slices: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        if nonzero_slices := [
            {"start": start, "values": values.tobytes()}
            for start, values in slices
            if values.any()
        ]:
            yield pa.RecordBatch.from_pylist(nonzero_slices)

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(size)
        for batch in batches:
            accumulate(vector, batch)
        yield from encode_slices(
            (start, vector[start : start + _SLICE_SIZE])
            for start in range(0, size, _SLICE_SIZE)
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(
                batch["start"].to_pylist(), batch["values"], strict=True
            ):
                sums[start] = sums.get(start, 0) + np.frombuffer(values.as_py())
        yield from encode_slices(sums.items())

    schema = "start bigint, values binary"
    total = np.zeros(size)
    for start, values in (
        df.mapInArrow(partial_sum, schema)
        .repartition("start")
        .mapInArrow(merge, schema)
        .collect()
    ):
        total[start : start + _SLICE_SIZE] = np.frombuffer(values)
    return total
