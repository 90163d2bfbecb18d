"""Streaming jobs, each run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.gold import DIMENSIONS
from tallyhouse.queries.inputs import Inputs
from tallyhouse.streaming.batches import bounded_reader, feed_stream
from tallyhouse.streaming.ingest import (
    AppendExports,
    AppendDeduplicatedLog,
    MergeSilver,
    UpsertLanding,
)
from tallyhouse.streaming.monitors import GradeHours, TrackMissingQuantities
from tallyhouse.streaming.serving import AddDimensionMembers, MaintainMonthlyRevenue


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports as they arrive, and append their valid rows exactly once."""
    inputs = Inputs(spark, data_dir)
    return AppendExports(inputs.empty_warehouse(), inputs.exports).drain(
        inputs.exports.arrivals(bounded_reader(spark))
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once feed into a log that contains each row exactly once."""
    inputs = Inputs(spark, data_dir)
    return AppendDeduplicatedLog(inputs.empty_warehouse()).drain(
        _read_feed_stream(inputs)
    )


def stream_landing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed stream into the landing table.

    The result matches `landing_upsert` regardless of how the rows are batched or ordered.
    """
    inputs = Inputs(spark, data_dir)
    return UpsertLanding(inputs.new_warehouse()).drain(_read_feed_stream(inputs))


def stream_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed stream, add surrogate keys and merge it into a silver table with one row per key."""
    inputs = Inputs(spark, data_dir)
    return MergeSilver(inputs.empty_warehouse()).drain(_read_feed_stream(inputs))


def stream_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimensions, then insert and return the new members from the feed stream."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    warehouse.build([dimension.name for dimension in DIMENSIONS], checks=())
    return AddDimensionMembers(warehouse).drain(_read_feed_stream(inputs))


def stream_missing_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track streamed transactions with a missing quantity until one is supplied.

    Returns one row per transaction that ever lacked a quantity. A case is open while its latest row has none.
    """
    inputs = Inputs(spark, data_dir)
    return TrackMissingQuantities(inputs.empty_warehouse()).drain(
        _read_feed_stream(inputs)
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly revenue from the feed stream, retracting the previous amounts of corrected sales."""
    inputs = Inputs(spark, data_dir)
    job = MaintainMonthlyRevenue(inputs.new_warehouse())
    job.totals.catch_up()
    return job.drain(_read_feed_stream(inputs))


def stream_hourly_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze not-null checks on each hour of the feed stream.

    Returns one row per hour and required field, showing when the source started dropping values.
    """
    inputs = Inputs(spark, data_dir)
    return GradeHours(inputs.empty_warehouse()).drain(_read_feed_stream(inputs))


def _read_feed_stream(inputs: Inputs) -> DataFrame:
    return feed_stream(inputs.spark, inputs.location("transaction_feed"))
