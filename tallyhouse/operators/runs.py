"""Find runs of consecutive equal values (gaps and islands) in ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    when,
)

from tallyhouse.operators.merge import MAX_BROADCAST_KEYS
from tallyhouse.storage.scratch import stage

# Groups with more rows than this are range-partitioned instead of being sorted in a single task.
MAX_TASK_ROWS = 50_000


def find_consecutive_runs(
    rows: DataFrame,
    group: str,
    order: Sequence[str],
    value: str,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same `value` within a group.

    Each run has a `run_no` (1-based within the group), `value`, `starts_at` (the first `order` column of its first
    row), `ends_at` (the start of the next run, or null for the last run) and `row_count`. The input columns must
    not be null, and `order` must be unique within a group.
    """
    rows = rows.select(group, *order, value)
    large_groups = stage(
        rows.groupBy(group).count().filter(col("count") > max_task_rows)
    )
    large_group_count = large_groups.count()
    if not large_group_count:
        return _runs_within_partitions(rows, [group], order, value)
    if large_group_count > MAX_BROADCAST_KEYS:
        return _runs_across_ranges(rows, group, order, value)
    unskewed, skewed = (
        rows.join(broadcast(large_groups), group, how)
        for how in ("left_anti", "left_semi")
    )
    return _runs_within_partitions(unskewed, [group], order, value).unionByName(
        _runs_across_ranges(skewed, group, order, value)
    )


def _runs_within_partitions(
    rows: DataFrame, partition_by: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Find runs with one shuffle and one sort. Each window partition must fit in a single task."""
    ordered_window = Window.partitionBy(*partition_by).orderBy(*order)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "opens": ~col(value).eqNullSafe(lag(value).over(ordered_window)),
        "place": row_number().over(ordered_window),
        "size": count("*").over(full_window),
    }
    return (
        rows.withColumns(window_columns)
        .filter("opens")
        .select(
            *partition_by,
            row_number().over(ordered_window).cast("bigint").alias("run_no"),
            value,
            col(order[0]).alias("starts_at"),
            lead(order[0]).over(ordered_window).alias("ends_at"),
            (
                coalesce(lead("place").over(ordered_window), col("size") + 1)
                - col("place")
            ).alias("row_count"),
        )
    )


def _runs_across_ranges(
    rows: DataFrame, group: str, order: Sequence[str], value: str
) -> DataFrame:
    """Range-partition the rows evenly, find the runs in each partition, and merge runs that cross a boundary."""
    partitioned = rows.repartitionByRange(group, *order).withColumn(
        "slice", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the result to give both consumers the same boundaries.
    partial_runs = stage(
        _runs_within_partitions(partitioned, [group, "slice"], order, value)
    )

    # Each partial run is also emitted under the previous run number, to supply that run's `ends_at`.
    is_current_run = col("step") == 0
    return (
        partial_runs.join(
            _slice_run_offsets(partial_runs, group, value), [group, "slice"]
        )
        .withColumn("step", explode(lit([0, -1])))
        .withColumn("run_no", col("runs_before") + col("run_no") + col("step"))
        .filter("run_no > 0")
        .groupBy(group, "run_no")
        .agg(
            F.min(when(is_current_run, col(value))).alias(value),
            F.min(when(is_current_run, col("starts_at"))).alias("starts_at"),
            F.min(when(~is_current_run, col("starts_at"))).alias("ends_at"),
            F.sum(when(is_current_run, col("row_count"))).alias("row_count"),
        )
    )


def _slice_run_offsets(partial_runs: DataFrame, group: str, value: str) -> DataFrame:
    """For each group and slice, count the group's runs that end before the slice begins."""
    ordered_window = Window.partitionBy(group).orderBy("slice")
    is_continuation = (
        col("first_value")
        .eqNullSafe(lag("last_value").over(ordered_window))
        .cast("int")
    )
    return (
        partial_runs.groupBy(group, "slice")
        .agg(
            count("*").alias("pieces"),
            min_by(value, "run_no").alias("first_value"),
            max_by(value, "run_no").alias("last_value"),
        )
        .withColumn("opened", col("pieces") - is_continuation)
        .select(
            group,
            "slice",
            (F.sum("opened").over(ordered_window) - col("pieces")).alias("runs_before"),
        )
    )
