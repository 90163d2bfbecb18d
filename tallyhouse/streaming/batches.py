"""Read files in micro-batches and write each batch to a table exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.operators.merge import KeyLookup
from tallyhouse.schemas import FEED_SCHEMA
from tallyhouse.sources.parquet import stream_parquet
from tallyhouse.storage.table import Snapshot, Table

# Process a backlog in batches of about this many input bytes, so that an interruption loses little work.
BATCH_BYTES = 64 * 2**30

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After an interruption, Spark replays the last one with the same batch number and rows."""

    rows: DataFrame
    stream_id: str
    number: int

    def merge_once(
        self,
        table: Table,
        build_updates: Callable[[Snapshot | None], DataFrame],
        **progress
    ) -> Snapshot:
        """Merge the rows `build_updates` returns for the current snapshot, unless this batch is already committed."""
        snapshot = table.snapshot()
        if snapshot and snapshot.progress.get(self.stream_id, -1) >= self.number:
            return snapshot
        return table.merge(
            build_updates(snapshot), {**progress, self.stream_id: self.number}
        )

    def accumulate(
        self, table: Table, partials: DataFrame, agg_exprs: Sequence[Column], **progress
    ) -> Snapshot:
        """Merge partial aggregates into the stored aggregates by key, applying `agg_exprs` to the union of both."""

        def merge_aggregates(snapshot: Snapshot | None) -> DataFrame:
            df = partials
            if snapshot:
                df = df.unionByName(
                    snapshot.keys_of(partials)
                    .matching(snapshot.read())
                    .select(partials.columns)
                )
            return df.groupBy(*table.key).agg(*agg_exprs)

        return self.merge_once(table, merge_aggregates, **progress)

    def first_copies(self, log: Table, df: DataFrame) -> DataFrame:
        """Deduplicate the feed rows, then append and return those whose `feed_id` is not yet in the log."""

        def deduplicate(snapshot: Snapshot | None) -> DataFrame:
            if snapshot is None:
                return df.distinct()
            # Duplicates share the same `delivered_at`, so the log scan can prune row groups on that column.
            existing_df = KeyLookup(df, ["feed_id"], cluster_by="delivered_at").narrow(
                snapshot.read()
            )
            return df.distinct().join(existing_df, "feed_id", "left_anti")

        return self.merge_once(log, deduplicate).last_written()


def bounded_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits each batch to `files_per_batch` files if given, or else to `BATCH_BYTES`."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def feed_stream(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed's Parquet files as a stream."""
    return stream_parquet(bounded_reader(spark, files_per_batch), location, FEED_SCHEMA)
