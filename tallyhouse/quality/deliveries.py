"""Audits of an incoming feed and the effects of merging it into the landing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    floor,
    inline,
    length,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import truncate_to_hour, timestamp_ntz_literal
from tallyhouse.operators.merge import KeyLookup, latest_per_key
from tallyhouse.schemas import LENGTH_BOUNDS, VALUE_COLUMNS
from tallyhouse.sources.rows import DELIVERY_ORDER, loadable_rows, get_latest_rows


def find_overlong_values(feed: DataFrame) -> DataFrame:
    """Report feed values that exceed their landing column's maximum length, deduplicating the results."""
    length_structs = (
        struct(
            lit(name).alias("field_name"),
            length(name).alias("text_length"),
            lit(limit).alias("max_length"),
        )
        for name, limit in LENGTH_BOUNDS.items()
    )
    return (
        feed.select("feed_id", "transaction_id", inline(array(*length_structs)))
        .filter("text_length > max_length")
        .select("feed_id", "field_name", "transaction_id", "text_length", "max_length")
        .distinct()
    )


def find_key_conflicts(feed: DataFrame) -> DataFrame:
    """Return ids delivered more than once within a clock hour. A `version_count` of 1 means harmless duplicates."""
    versions = (
        feed.filter("transaction_id IS NOT NULL")
        .groupBy(
            "transaction_id",
            truncate_to_hour(col("delivered_at")).alias("delivery_hour"),
            *VALUE_COLUMNS,
        )
        .agg(count("*").alias("copies"), F.max(struct(*DELIVERY_ORDER)).alias("newest"))
    )
    return (
        versions.groupBy("transaction_id", "delivery_hour")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            F.max("newest")["feed_id"].alias("winning_feed_id"),
        )
        .filter("row_count > 1")
        .select(
            "delivery_hour",
            "transaction_id",
            "row_count",
            "version_count",
            "winning_feed_id",
        )
    )


def build_change_log(landing: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify each transaction the feed upserts as 'inserted', 'changed' or 'unchanged', and list changed columns."""
    changed_columns = concat_ws(
        ",",
        *(
            when(~col(f"new.{name}").eqNullSafe(col(f"old.{name}")), name)
            for name in VALUE_COLUMNS
        ),
    )
    key_exists = col("old.load_timestamp").isNotNull()
    change_kind = (
        when(~key_exists, "inserted")
        .when(changed_columns != "", "changed")
        .otherwise("unchanged")
    )
    return (
        get_latest_rows(feed)
        .alias("new")
        .join(
            KeyLookup(loadable_rows(feed), ["transaction_id"])
            .narrow(landing)
            .alias("old"),
            "transaction_id",
            "left",
        )
        .select(
            "transaction_id",
            change_kind.alias("change_kind"),
            when(key_exists & (changed_columns != ""), changed_columns).alias(
                "changed_columns"
            ),
            col("old.load_timestamp").alias("previous_load_timestamp"),
            col("new.load_timestamp").alias("load_timestamp"),
        )
    )


def find_late_rows(
    landing: DataFrame, feed: DataFrame, watermark: str | None
) -> DataFrame:
    """Return feed rows that land with a timestamp at or before the watermark. Only a full refresh picks them up."""
    deliveries = loadable_rows(feed).select("transaction_id", *DELIVERY_ORDER)
    seconds_behind = (timestamp_ntz_literal(watermark) - col("delivered_at")).cast(
        "decimal(24,6)"
    )
    is_late = col("delivered_at") <= timestamp_ntz_literal(watermark)
    existing = KeyLookup(deliveries.filter(is_late), ["transaction_id"]).narrow(landing)
    return (
        latest_per_key(deliveries, ["transaction_id"], DELIVERY_ORDER)
        .filter(is_late)
        .join(
            existing.select("transaction_id", lit(True).alias("was_stored")),
            "transaction_id",
            "left",
        )
        .select(
            "transaction_id",
            "feed_id",
            "delivered_at",
            col("was_stored").isNull().alias("is_new"),
            floor(seconds_behind).cast("bigint").alias("seconds_behind"),
        )
    )
