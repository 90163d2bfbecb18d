"""Streaming jobs that keep dimensions and the monthly mart up to date between builds."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import to_utc_timestamp_ntz
from tallyhouse.functions.money import sale_value, round_to_cents
from tallyhouse.models.gold import DIMENSIONS, Dimension, date_dim
from tallyhouse.models.marts import MONTHLY, with_calendar_month
from tallyhouse.models.silver import (
    NATURAL_KEYS,
    clean_source_rows,
    key_of,
    trim_source_columns,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.merge import KeyLookup
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.rows import loadable_rows
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.totals import RunningTotals
from tallyhouse.streaming.batches import MicroBatch
from tallyhouse.streaming.ingest import UpsertLanding
from tallyhouse.streaming.job import StreamJob


class AddDimensionMembers(StreamJob):
    """Insert new customers, products and locations into the warehouse's existing dimensions as their rows arrive.

    `newcomers` records which batch added each member, and when and how often it has been seen.
    """

    name = "dimensions"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.newcomers = self.table("newcomers", ["model_name", "id"])
        self.seen = self.table("seen", cluster_by="delivered_at")

    def handle(self, batch: MicroBatch) -> None:
        key_columns = [
            column
            for dimension in DIMENSIONS
            for column in NATURAL_KEYS[dimension.foreign_key]
        ]
        df = trim_source_columns(loadable_rows(batch.rows)).select(
            "feed_id", "delivered_at", *key_columns
        )
        df = batch.first_copies(self.seen, df)
        # Record new members before updating the dimensions, so a restart between the two steps adds the same members.
        new_members = self._record_newcomers(batch, df).filter(
            col("added_in_batch") == batch.number
        )
        run_concurrently(
            self.spark,
            (partial(self._add, batch, dim, df, new_members) for dim in DIMENSIONS),
        )

    def read(self) -> DataFrame:
        return self.newcomers.read().drop("added_in_batch")

    def _record_newcomers(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        key = list(self.newcomers.key)
        members = union_all(
            self.warehouse.read(dim.name).select(
                lit(dim.name).alias("model_name"), "id"
            )
            for dim in DIMENSIONS
        )
        agg_exprs = [
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("feed_rows").alias("feed_rows"),
            F.min("added_in_batch").alias("added_in_batch"),
        ]
        with Scratch(self.spark) as scratch:
            occurrences = scratch.stage(
                _aggregate_member_occurrences(df).withColumn(
                    "added_in_batch", lit(batch.number).cast("bigint")
                )
            )
            lookup = KeyLookup(occurrences, key)
            existing_members = lookup.matching(members)
            if snapshot := self.newcomers.snapshot():
                existing_members = existing_members.join(
                    lookup.narrow(snapshot.read()), key, "left_anti"
                )
            new_member_occurrences = occurrences.join(
                existing_members, key, "left_anti"
            )
            return batch.accumulate(
                self.newcomers, new_member_occurrences, agg_exprs
            ).last_written()

    def _add(
        self,
        batch: MicroBatch,
        dimension: Dimension,
        df: DataFrame,
        new_members: DataFrame,
    ) -> None:
        members = dimension.members(df).join(
            new_members.filter(col("model_name") == dimension.name), "id", "left_semi"
        )
        timestamped_members = members.withColumn(
            "load_timestamp", to_utc_timestamp_ntz(current_timestamp())
        )
        batch.merge_once(
            self.warehouse.table(dimension.name), lambda _: timestamped_members
        )


class MaintainMonthlyRevenue(StreamJob):
    """Upsert the feed into the landing table and update the monthly `totals` incrementally.

    The totals track which landing table version they reflect. Rows written since that version are added, and the rows
    they replaced are retracted, even if those belong to a different month.
    """

    name = "monthly_revenue"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        measures = ("fact_rows", "valued_rows", "exact_revenue")
        self.totals = RunningTotals(
            warehouse.landing.table, self.table("totals"), _monthly_sums, measures
        )

    def handle(self, batch: MicroBatch) -> None:
        UpsertLanding(self.warehouse).handle(batch)
        self.totals.catch_up()

    def read(self) -> DataFrame:
        """Return the months that still have transactions. Revenue is null if none has both a quantity and a price."""
        revenue = when(col("valued_rows") > 0, round_to_cents("exact_revenue")).alias(
            MONTHLY.measure
        )
        return self.totals.store.read().select(*MONTHLY.groups, "fact_rows", revenue)


def _aggregate_member_occurrences(df: DataFrame) -> DataFrame:
    members = (
        struct(lit(dim.name).alias("model_name"), key_of(dim.foreign_key).alias("id"))
        for dim in DIMENSIONS
    )
    return (
        df.select("delivered_at", inline(array(*members)))
        .groupBy("model_name", "id")
        .agg(
            F.min("delivered_at").alias("first_seen"),
            F.max("delivered_at").alias("last_seen"),
            count("*").alias("feed_rows"),
        )
    )


def _monthly_sums(landed: DataFrame) -> DataFrame:
    sales = with_calendar_month(
        clean_source_rows(landed), date_dim(landed.sparkSession)
    ).withColumn("value", sale_value())
    return sales.groupBy(*MONTHLY.groups).agg(
        count("*").alias("fact_rows"),
        count("value").alias("valued_rows"),
        F.sum("value").alias("exact_revenue"),
    )
