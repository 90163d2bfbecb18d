"""Window aggregations for groups that are too large for one task.

A window function processes each group in a single task. These operators split each group into slices, run the window
over per-slice aggregates only, and join the result back on group and slice, so skewed groups stay distributed.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, xxhash64

from tallyhouse.operators.frames import join_null_safe
from tallyhouse.session import shuffle_partitions

# An aggregate function that can merge its own partial results (min, max or sum), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def slice_index(column: str) -> Column:
    """Map an integer column to an order-preserving slice index. Each slice spans 16,384 consecutive values."""
    return shiftright(column, 14)


def summarize_slices(
    sliced: DataFrame,
    group_by: Sequence[str],
    totals: Mapping[str, AggregateSpec] | None = None,
    offsets: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Return one row per group and `slice`, with group-level `totals` and `offsets` summed over preceding slices."""
    totals, offsets = totals or {}, offsets or {}
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_slice = sliced.groupBy(*group_by, "slice").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in totals.items()),
        *(F.sum(column).alias(name) for name, column in offsets.items()),
    )
    return per_slice.select(
        *group_by,
        "slice",
        *(
            agg_fn(name).over(group_window).alias(name)
            for name, (agg_fn, _) in totals.items()
        ),
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in offsets
        ),
    )


def with_group_totals(
    rows: DataFrame, group_by: Sequence[str], salt_by: str, **totals: AggregateSpec
) -> DataFrame:
    """Add group-level aggregates to each row. `salt_by` should vary within a group. The input is read twice."""
    salted = rows.withColumn(
        "slice", pmod(xxhash64(salt_by), lit(shuffle_partitions(rows.sparkSession)))
    )
    return join_null_safe(
        salted, summarize_slices(salted, group_by, totals), [*group_by, "slice"]
    ).drop("slice")


def exact_percentile(
    histogram: DataFrame, group_by: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Return the exact nearest-rank percentile of the integer column `value_col` for each group.

    `histogram` must have one row per group and non-null value, with its frequency in `count`.
    """
    sliced = histogram.withColumn("slice", slice_index(value_col))
    summaries = summarize_slices(
        sliced,
        group_by,
        totals={"in_group": (F.sum, "count")},
        offsets={"below_slice": "count"},
    )
    window = Window.partitionBy(*group_by, "slice").orderBy(value_col)
    return (
        join_null_safe(
            sliced.withColumn("in_slice", F.sum("count").over(window)),
            summaries,
            [*group_by, "slice"],
        )
        .filter(
            (col("below_slice") + col("in_slice")) * 100 >= col("in_group") * percent
        )
        .groupBy(*group_by)
        .agg(F.min(value_col).alias(value_col))
    )
