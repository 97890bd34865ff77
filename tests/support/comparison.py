"""Compare Spark results with the SQL specifications."""

from __future__ import annotations

import math
from collections import Counter
from contextlib import redirect_stdout
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.sources.schemas import SCHEMAS
from orderloom.specifications import load_specifications

SPECIFICATIONS = load_specifications()


@cache
def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
    return connection


def _rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> int:
    """Assert that ``df`` matches the SQL result, ignoring order and rounding error in doubles; return the row count."""
    actual = df.toArrow()
    expected = connect(source_dir).sql(sql).to_arrow_table()
    assert sorted(actual.column_names) == sorted(expected.column_names)
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    exact_columns = [name for name in df.columns if name not in double_columns]

    actual_keys, expected_keys = (
        list(map(repr, _rows(table, exact_columns))) for table in (actual, expected)
    )
    extra = Counter(actual_keys) - Counter(expected_keys)
    missing = Counter(expected_keys) - Counter(actual_keys)
    assert (
        not extra and not missing
    ), f"{exact_columns}\nextra: {sorted(extra)[:3]}\nmissing: {sorted(missing)[:3]}"

    for name in double_columns:
        actual_pairs, expected_pairs = (
            sorted(zip(keys, table[name].fill_null(math.inf).to_pylist(), strict=True))
            for keys, table in ((actual_keys, actual), (expected_keys, expected))
        )
        for (key, value), (_, reference) in zip(
            actual_pairs, expected_pairs, strict=True
        ):
            assert math.isclose(
                value, reference, rel_tol=1e-9, abs_tol=1e-12
            ), f"{name}: {value}, {reference} in {key}"
    return actual.num_rows


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final adaptive plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or several as sorted tuples, with nulls last."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls last."""
    return values(df, *df.columns)


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of each file under a directory, to detect writes by a job."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
