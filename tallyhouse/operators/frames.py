"""General-purpose DataFrame helpers."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_json, inline, lit

# Spark assigns at least 4 MB of Parquet per scan task, which takes seconds to clean, so smaller tasks still pay off.
_SCAN_TASK_BYTES = 4 * 2**20
_CLEANING_TASK_BYTES = 2**19


class DataValidationError(ValueError):
    """Raised when rows fail validation in strict mode."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def literal_structs(rows: Iterable[Sequence], **types: str) -> Column:
    """Build a literal array of structs from a few rows of settings or counts. `types` maps field names to types."""
    records_json = json.dumps([dict(zip(types, row, strict=True)) for row in rows])
    fields_ddl = ", ".join(f"{name}: {data_type}" for name, data_type in types.items())
    return from_json(lit(records_json), f"array<struct<{fields_ddl}>>")


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], **types: str
) -> DataFrame:
    """Build a DataFrame from `literal_structs`. Unlike `createDataFrame`, reading it starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_structs(rows, **types))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping only the left side's join keys."""
    right_keys = {name: f"_right_{name}" for name in on}
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(alias)) for name, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in an expression that blocks predicate pushdown.

    Pushing a filter down would duplicate the value's expression everywhere the filter references it.
    """
    return explode(array(value))


def parameterized_literal(constant: Column) -> Column:
    """Wrap a constant so that it is passed to Spark's generated code rather than inlined.

    A job rerun with only a different timestamp or version can then reuse already compiled, warmed-up code.
    """
    return pushdown_barrier(constant)


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a scan, this is the selected columns' share of the file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def has_enough_parallelism(df: DataFrame) -> bool:
    """Return whether a scan is large enough for Spark to run tasks on at least half of the cores."""
    return (
        estimate_scan_bytes(df)
        >= df.sparkSession.sparkContext.defaultParallelism * _SCAN_TASK_BYTES / 2
    )


def repartition_small_scan(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan that is too small to use half of the cores. Larger scans are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    scan_bytes = estimate_scan_bytes(df)
    num_partitions = min(num_cores, scan_bytes // _CLEANING_TASK_BYTES)
    return (
        df.repartition(num_partitions, unique_column)
        if num_partitions > 2 and scan_bytes < num_cores * _SCAN_TASK_BYTES / 2
        else df
    )


def raise_if_any_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise `DataValidationError` with a few sample rows if `invalid_df` is not empty."""
    sample_rows = invalid_df.take(3)
    if sample_rows:
        raise DataValidationError(
            f"{message}, for example {[row.asDict() for row in sample_rows]}"
        )
