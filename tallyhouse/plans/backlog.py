"""Backfill the fact table from unprocessed hourly batches."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, greatest

from tallyhouse.functions.dates import (
    truncate_to_hour,
    timestamp_ntz_literal,
    to_utc_timestamp_ntz,
)
from tallyhouse.models.gold import FACT_COLUMNS
from tallyhouse.models.silver import transaction_changes
from tallyhouse.operators.merge import latest_per_key, filter_after_watermark
from tallyhouse.plans.increments import get_cursor
from tallyhouse.sources.rows import DELIVERY_ORDER, loadable_rows
from tallyhouse.storage.table import Table

log = logging.getLogger(__name__)


def replay_backlog(
    facts: Table, feed: DataFrame, through_hour: str | None = None
) -> None:
    """Backfill the facts as if each clock hour of the feed after their watermark were cleaned and merged in order.

    Later hours always overwrite earlier ones, so a single merge is enough: deduplicate transactions within each
    hour, then keep the latest row per key. Written rows get a `last_run_hour`. The last processed hour is committed
    with them as a checkpoint, and the next call resumes after it. Use `through_hour` to defer hours that may still
    receive data. Late-arriving rows for an hour that was already processed are skipped and logged.
    """
    snapshot = facts.current()
    checkpoint = snapshot.progress.get("last_run_hour")
    backlog = filter_after_watermark(
        loadable_rows(feed), get_cursor(snapshot).mark, "delivered_at"
    )
    backlog = backlog.withColumn("hour", truncate_to_hour(col("delivered_at")))
    if through_hour is not None:
        backlog = backlog.filter(
            col("hour")
            <= greatest(
                timestamp_ntz_literal(through_hour), timestamp_ntz_literal(checkpoint)
            )
        )
    in_closed_hour = col("hour") <= timestamp_ntz_literal(checkpoint)
    last_hour, total_rows, closed_hour_rows = backlog.agg(
        F.max("hour").cast("string"), count("*"), count_if(in_closed_hour)
    ).first()
    if (late_rows := closed_hour_rows - snapshot.progress.get("replayed_rows", 0)) > 0:
        log.warning(
            "%d new rows of the feed are of hours up to %s, and are passed over",
            late_rows,
            checkpoint,
        )
    backlog = filter_after_watermark(backlog, checkpoint, "hour")

    latest_per_hour = latest_per_key(
        backlog, ["transaction_id", "hour"], DELIVERY_ORDER
    )
    changes = transaction_changes(
        latest_per_hour.withColumnRenamed("delivered_at", "load_timestamp")
    ).select(
        *FACT_COLUMNS,
        to_utc_timestamp_ntz(current_timestamp()).alias("load_timestamp"),
        truncate_to_hour(col("landed_at")).alias("last_run_hour"),
    )
    facts.merge(
        changes,
        {
            "last_run_hour": last_hour if total_rows > closed_hour_rows else checkpoint,
            "replayed_rows": total_rows,
        },
    )
