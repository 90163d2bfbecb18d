"""Streaming jobs that ingest data into a log, the landing table or directly into silver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallyhouse.models.silver import SILVER_COLUMNS, clean_source_rows
from tallyhouse.operators.merge import Sieve, latest_per_key, should_prefilter
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import SOURCE_COLUMNS
from tallyhouse.sources.csv_lines import accepted_lines, validate_lines, rejected_lines
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.rows import (
    DELIVERY_ORDER,
    loadable_rows,
    unloadable_rows,
    get_latest_rows,
)
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.table import Snapshot
from tallyhouse.streaming.batches import MicroBatch
from tallyhouse.streaming.job import StreamJob


class AppendExports(StreamJob):
    """Append valid rows from the files in an `exports.arrivals` stream, and quarantine invalid lines."""

    name = "exports"

    def __init__(self, warehouse: Warehouse, exports: Exports):
        super().__init__(warehouse)
        self.exports = exports
        self.accepted = self.table("accepted_rows")
        self.rejected = self.table("rejected_lines")

    def handle(self, batch: MicroBatch) -> None:
        with Scratch(self.spark) as scratch:
            validated_df = scratch.stage(
                validate_lines(*self.exports.unpack(batch.rows, scratch))
            )
            accepted_df = accepted_lines(validated_df).selectExpr(
                "file_id", *SOURCE_COLUMNS, "received_at AS load_timestamp"
            )
            batch.merge_once(self.rejected, lambda _: rejected_lines(validated_df))
            batch.merge_once(self.accepted, lambda _: accepted_df)

    def read(self) -> DataFrame:
        return self.accepted.read()


class AppendDeduplicatedLog(StreamJob):
    """Maintain a deduplicated log of feed rows, no matter how late a duplicate arrives."""

    name = "log"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.log = self.table("feed_rows", cluster_by="delivered_at")

    def handle(self, batch: MicroBatch) -> None:
        batch.first_copies(self.log, batch.rows)

    def read(self) -> DataFrame:
        return self.log.read()


class UpsertLanding(StreamJob):
    """Upsert feed rows into the landing table. A late-arriving older feed row never replaces a newer one."""

    name = "landing"

    def handle(self, batch: MicroBatch) -> None:
        landing = self.warehouse.landing
        valid_df = loadable_rows(batch.rows)
        latest_df = get_latest_rows(batch.rows)
        order = ("load_timestamp", "feed_id")
        batch.merge_once(landing.rejected_rows, lambda _: unloadable_rows(batch.rows))
        batch.merge_once(
            landing.table,
            lambda snapshot: _filter_newer_than_stored(
                latest_df, valid_df, snapshot, order, split=True
            ),
        )

    def read(self) -> DataFrame:
        return self.warehouse.landing.read()


class MergeSilver(StreamJob):
    """Clean incoming feed rows, assign surrogate keys and upsert the latest row per key into a silver table."""

    name = "silver"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.silver = self.table(
            "transaction", ["transaction_id"], cluster_by="transaction_date"
        )
        self.rejected = self.table("rejected_feed_rows", ["feed_id"])

    def handle(self, batch: MicroBatch) -> None:
        cleaned_df = clean_source_rows(loadable_rows(batch.rows)).select(
            *SILVER_COLUMNS, "feed_id", "delivered_at"
        )
        latest_df = latest_per_key(cleaned_df, self.silver.key, DELIVERY_ORDER)
        batch.merge_once(self.rejected, lambda _: unloadable_rows(batch.rows))
        batch.merge_once(
            self.silver,
            lambda snapshot: _filter_newer_than_stored(
                latest_df, cleaned_df, snapshot, DELIVERY_ORDER
            ),
        )

    def read(self) -> DataFrame:
        return self.silver.read()


def _filter_newer_than_stored(
    latest_df: DataFrame,
    keys_df: DataFrame,
    snapshot: Snapshot | None,
    order: Sequence[str],
    split: bool = False,
) -> DataFrame:
    """Keep rows that are new or newer than the stored feed row. Stored rows from other sources are always replaced.

    If `latest_df` isn't already partitioned by key, set `split` to avoid shuffling rows that have no stored match.
    """
    if snapshot is None or "feed_id" not in snapshot.schema.names:
        return latest_df
    lookup = snapshot.keys_of(keys_df)
    existing_df = lookup.narrow(snapshot.read().filter("feed_id IS NOT NULL"))

    def filter_newer(df: DataFrame) -> DataFrame:
        return (
            df.join(
                existing_df.select(*snapshot.key, struct(*order).alias("rival")),
                list(snapshot.key),
                "left",
            )
            .filter(col("rival").isNull() | (struct(*order) > col("rival")))
            .drop("rival")
        )

    if not (split and should_prefilter(keys_df)):
        return filter_newer(latest_df)
    key_filter = Sieve.of_keys(existing_df.select(*snapshot.key), lookup.count)
    return filter_newer(key_filter.passed(latest_df)).unionByName(
        key_filter.stopped(latest_df)
    )
