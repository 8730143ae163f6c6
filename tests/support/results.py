"""Helpers for comparing results and inspecting query plans."""

import contextlib
import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support.by_hand import REFERENCE_JOBS, Database
from tests.support.extracts import EXTRACT_FILES, arrow_schema
from wardgate.sql import sql_for, with_shared_ctes


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema), schema)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _exact_part(row: tuple) -> tuple:
    return tuple(
        tuple(v) if isinstance(v, list) else "a float" if isinstance(v, float) else v
        for v in row
    )


def _extract_floats(rows: list[tuple]) -> list[float]:
    ordered = sorted(
        (repr(_exact_part(row)), [v for v in row if isinstance(v, float)])
        for row in rows
    )
    return [value for _, values in ordered for value in values]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    actual_counts = Counter(map(_exact_part, actual))
    expected_counts = Counter(map(_exact_part, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:5]}\nmissing: {list(expected_counts - actual_counts)[:5]}"
    if any("a float" in row for row in actual_counts):
        assert _extract_floats(actual) == pytest.approx(
            _extract_floats(expected), rel=1e-9, abs=1e-12
        )


def _run_query(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect(config={"threads": 1}) as connection:
        for file in EXTRACT_FILES:
            connection.read_parquet(f"{folder}/{file}.parquet").create_view(file)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def sql_rows(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the extracts in a folder. The query may reference the shared CTEs."""
    return _run_query(folder, with_shared_ctes(query))[1]


def has_reference_result(job: Callable) -> bool:
    return job.__name__ in REFERENCE_JOBS or sql_for(job) is not None


def assert_matches_reference(result_df: DataFrame, job: Callable, folder: str) -> int:
    """Assert that a job's result matches its Python or SQL reference implementation, and return the row count."""
    if job.__name__ in REFERENCE_JOBS:
        expected_rows = REFERENCE_JOBS[job.__name__](Database(folder))
    else:
        expected_columns, expected_rows = _run_query(folder, sql_for(job))
        assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)
    return len(expected_rows)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextlib.contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark runtime settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
