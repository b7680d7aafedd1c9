"""Helpers for comparing Spark results with DuckDB SQL over the same exports and for inspecting query plans."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.queries.sql import statement


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def expected_frame(query_name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's SQL files in DuckDB and return the result as a pandas DataFrame."""
    return run_sql(statement(query_name), data_dir).to_pandas()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows with timestamps as microseconds. Float sort keys are rounded to tolerate precision noise."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [
            f"{v + 0:.6e}" if isinstance(v, float) else repr(v) for v in row
        ],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-14) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def describe_first_mismatch(actual: pa.Table, sql: str, data_dir: str) -> str:
    """Describe the first mismatch between ``actual`` and the SQL result, or return an empty string if they match."""
    expected = run_sql(sql, data_dir)
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    row_count_message = f"{actual.num_rows} rows, {expected.num_rows} expected"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        if not all(map(_values_match, actual_row, expected_row)):
            return f"{row_count_message}; {actual_row} instead of {expected_row}"
    return "" if actual.num_rows == expected.num_rows else row_count_message


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    mismatch = describe_first_mismatch(actual_df.toArrow(), sql, data_dir)
    assert not mismatch, mismatch


def get_query_plan(df: DataFrame, mode: str = "extended") -> str:
    """Return the output of ``explain``. Once the DataFrame has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
