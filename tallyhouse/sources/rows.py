"""Row-level validation for the landing table, and deduplication of feed rows."""

from collections.abc import Sequence
from functools import cache, partial, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, length, lit, when

from tallyhouse.operators.merge import latest_per_key, deduplicate_by_key
from tallyhouse.schemas import SOURCE_COLUMNS, TEXT_COLUMNS, TRANSACTIONS, TableLayout

# Placeholders that exports use for missing values.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

# Ordering columns for the versions of a transaction; higher values are newer.
DELIVERY_ORDER = ("delivered_at", "feed_id")


def null_placeholders(
    df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace empty strings and exact `tokens` matches with null, counting replacements per row in `nulled_cells`."""
    is_placeholder = {name: col(name).isin("", *tokens) for name in TEXT_COLUMNS}
    nulled_cells = reduce(
        add, (when(condition, 1).otherwise(0) for condition in is_placeholder.values())
    )
    cleaned_columns = {
        name: when(~condition, col(name)) for name, condition in is_placeholder.items()
    }
    return df.withColumns({**cleaned_columns, "nulled_cells": nulled_cells})


@cache
def unloadable_reason(layout: TableLayout = TRANSACTIONS) -> Column:
    """Return a row's rejection reason: 'null_key', 'too_long', or null if the row is valid."""
    too_long = reduce(
        or_,
        (length(name) > bound for name, bound in layout.length_bounds.items()),
        lit(False),
    )
    return when(reduce(or_, map(isnull, layout.key)), "null_key").when(
        too_long, "too_long"
    )


def loadable_rows(feed: DataFrame) -> DataFrame:
    return feed.filter(unloadable_reason().isNull())


def unloadable_rows(feed: DataFrame) -> DataFrame:
    """Return the distinct rejected rows with their `reason`."""
    return (
        feed.withColumn("reason", unloadable_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def get_latest_rows(feed: DataFrame) -> DataFrame:
    """Return the latest loadable row for each transaction, in the landing schema plus `feed_id`.

    `load_timestamp` is the row's delivery time.
    """
    keep_latest = partial(latest_per_key, key=TRANSACTIONS.key, order=DELIVERY_ORDER)
    latest_rows = deduplicate_by_key(loadable_rows(feed), TRANSACTIONS.key, keep_latest)
    return latest_rows.select(
        *SOURCE_COLUMNS, col("delivered_at").alias("load_timestamp"), "feed_id"
    )
