"""Helpers for comparing query results regardless of row order."""

import contextlib
import io
import math
from collections.abc import Callable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from gamelake.queries.statements import build_statement


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


@cache
def stated(data_dir: str, job: str) -> list[dict]:
    """Run a job's reference SQL in DuckDB and return the rows as dictionaries."""
    return run_duckdb_query(data_dir, build_statement(job)).to_pylist()


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    results = records(df.select("place", column_fn(col("value")).alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["place"])]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and allowing a float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _columns(actual) == _columns(expected), (
        _columns(actual),
        _columns(expected),
    )
    for got, wanted in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert all(map(_values_match, got, wanted)), f"got {got}, wanted {wanted}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def _columns(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_key(value) -> tuple:
    return (
        ()
        if value is None
        else (round(value, 6) if isinstance(value, float) else value,)
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
