"""Test helpers for comparing results and reading tables without Spark."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    """Raise ``SimulatedCrash``. Tests patch this over the step at which the job should fail."""
    raise SimulatedCrash


def run_sql(sql: str, tables_dir: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in ``tables_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result of ``sql``."""
    duckdb_schema = [
        (name, data_type.lower())
        for name, data_type, *_ in run_sql(f"DESCRIBE {sql}", tables_dir)
    ]
    assert df.dtypes == [
        (name, _DUCKDB_TO_SPARK_TYPES.get(data_type, data_type))
        for name, data_type in duckdb_schema
    ]
    assert_rows(df, run_sql(sql, tables_dir))


def assert_rows(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual = sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive query execution (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_data_file_mtimes(path: str | Path) -> dict[str, int]:
    """Return the modification time of each data file under a local directory, keyed by relative path."""
    return {
        str(file.relative_to(path)): file.stat().st_mtime_ns
        for file in Path(path).rglob("part-*")
    }


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
