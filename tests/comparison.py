"""Helpers for comparing a DataFrame with DuckDB's reference result on the same tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.queries import sql


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql.statement(name)).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that each row occurs the same number of times."""
    actual_table = actual.toArrow()
    assert (actual_table.schema.names, actual_table.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = _row_counts(actual_table)
    expected_rows = _row_counts(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as tuples, in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def _row_counts(table: pa.Table) -> Counter:
    columns = (map(_normalize_nan, column.to_pylist()) for column in table.columns)
    return Counter(zip(*columns, strict=True))


def _normalize_nan(value):
    return "not a number" if isinstance(value, float) and math.isnan(value) else value
