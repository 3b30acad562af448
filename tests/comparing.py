"""Test helpers for comparing Spark results with each other and with DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(tuple(row) for row in df.collect())


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the columns and rows match the DuckDB query result, with a small tolerance for floats."""
    columns, expected_rows = run_sql(data_dir, sql)
    assert actual_df.columns == columns
    exact_indices = [
        index for index, (_, dtype) in enumerate(actual_df.dtypes) if dtype != "double"
    ]
    float_indices = [
        index for index in range(len(columns)) if index not in exact_indices
    ]
    actual_rows = [tuple(row) for row in actual_df.collect()]

    def get_exact_values(row: tuple) -> tuple:
        return tuple(row[index] for index in exact_indices)

    actual_counts = Counter(map(get_exact_values, actual_rows))
    expected_counts = Counter(map(get_exact_values, expected_rows))
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert not (
        extra or missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"

    def get_float_values(rows: list[tuple]) -> list:
        sorted_rows = sorted(rows, key=lambda row: repr(get_exact_values(row)))
        return [
            math.nan if row[index] is None else row[index]
            for row in sorted_rows
            for index in float_indices
        ]

    if float_indices:
        assert get_float_values(actual_rows) == pytest.approx(
            get_float_values(expected_rows), rel=1e-12, nan_ok=True
        )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_ancestors(plan: str, line: str) -> list[str]:
    """Return the ancestors of the given line in a printed query plan, nearest first."""

    def get_depth(text: str) -> int:
        return len(text) - len(text.lstrip(" :+-"))

    path_to_root = [line]
    for previous_line in reversed(plan[: plan.index(line)].splitlines()):
        if get_depth(previous_line) < get_depth(path_to_root[-1]):
            path_to_root.append(previous_line)
    return path_to_root[1:]
