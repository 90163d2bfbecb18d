"""Streaming jobs that monitor the feed's data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when

from tallyhouse.functions.dates import truncate_to_hour
from tallyhouse.models.registry import BRONZE
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.checks import check_status
from tallyhouse.quality.suite import REQUIRED_FIELDS, NULL_ERROR_THRESHOLD
from tallyhouse.sources.rows import loadable_rows
from tallyhouse.streaming.batches import MicroBatch
from tallyhouse.streaming.job import StreamJob


class GradeHours(StreamJob):
    """Run the bronze not-null checks on each clock hour of the raw feed.

    Spark's state is one row of counts per hour, which is small enough to keep indefinitely. There is therefore no
    watermark, and a row updates the status of its hour no matter how late it arrives.
    """

    name = "hourly_checks"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.grades = self.table(
            "grades", ["hour_start", "field_name"], cluster_by="hour_start"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        fields = list(REQUIRED_FIELDS[BRONZE])
        return (
            source.groupBy(truncate_to_hour(col("delivered_at")).alias("hour_start"))
            .agg(
                count("*").alias("row_count"),
                *(count_if(isnull(name)).alias(name) for name in fields)
            )
            .unpivot(["hour_start", "row_count"], fields, "field_name", "failures")
            .select(*self.grades.key, "row_count", "failures")
            .withColumn("status", check_status(col("failures"), NULL_ERROR_THRESHOLD))
        )

    def handle(self, batch: MicroBatch) -> None:
        """Upsert the hours that changed. The batch contains their full totals, so the merge is idempotent."""
        self.grades.merge(batch.rows)

    def read(self) -> DataFrame:
        return self.grades.read()


class TrackMissingQuantities(StreamJob):
    """Open a case for each transaction delivered with a null quantity, and close it when a quantity arrives.

    `states` covers all transactions, because a row with a null quantity may arrive after the newer row that fixes it.
    """

    name = "missing_quantity"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.states = self.table("states", ["transaction_id"])
        self.seen = self.table("seen", cluster_by="delivered_at")

    def handle(self, batch: MicroBatch) -> None:
        valid_df = loadable_rows(batch.rows).select(
            "feed_id", "delivered_at", "transaction_id", "quantity"
        )
        is_missing = col("quantity").isNull()
        versions = batch.first_copies(self.seen, valid_df).select(
            "transaction_id",
            is_missing.cast("bigint").alias("missing_versions"),
            when(is_missing, col("delivered_at")).alias("first_missing_at"),
            struct("delivered_at", "feed_id", "quantity").alias("latest"),
        )
        agg_exprs = [
            F.sum("missing_versions").alias("missing_versions"),
            F.min("first_missing_at").alias("first_missing_at"),
            F.max("latest").alias("latest"),
        ]
        batch.accumulate(self.states, versions, agg_exprs)

    def read(self) -> DataFrame:
        """Return transactions that ever had a null quantity. `is_open` is true while the latest quantity is null."""
        return (
            self.states.read()
            .filter("missing_versions > 0")
            .selectExpr(
                "transaction_id",
                "missing_versions",
                "first_missing_at",
                "latest.delivered_at AS latest_at",
                "latest.quantity AS latest_quantity",
                "latest.quantity IS NULL AS is_open",
            )
        )
