"""Incremental reads that use high-water marks to find the rows a consumer hasn't processed yet."""

import logging
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.merge import filter_after_watermark
from tallyhouse.storage.files import Journal
from tallyhouse.storage.table import Snapshot, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Cursor:
    """A consumer's read position: a `version` of the `source` table and its maximum load timestamp (`mark`).

    The watermark comes from the consumed rows rather than the run time, so clocks don't need to be synchronized.
    """

    source: str
    version: int
    mark: str | None


class Increment(NamedTuple):
    """A batch of unprocessed rows and the cursor to commit after processing them."""

    rows: DataFrame
    reached: Cursor


def get_cursor(snapshot: Snapshot | None) -> Cursor | None:
    """Return the cursor that an incremental table was published with, or None if it was never built."""
    return Cursor(**snapshot.progress["cursor"]) if snapshot else None


def read_since_cursor(
    source: str,
    snapshot: Snapshot,
    cursor: Cursor | None,
    stamp: str = "load_timestamp",
) -> DataFrame:
    """Return the rows written since the cursor, using its watermark if it has no valid version of this table."""
    if cursor is None:
        return snapshot.read()
    if cursor.source != source or not 0 < cursor.version <= snapshot.version:
        return filter_after_watermark(snapshot.read(), cursor.mark, stamp)
    return snapshot.read(since_version=cursor.version)


def next_increment(
    source: str,
    snapshot: Snapshot,
    cursor: Cursor | None,
    include_late_rows: bool = False,
) -> Increment:
    """Return the increment since the cursor. Rows at or before its watermark are skipped unless `include_late_rows`."""
    df = read_since_cursor(source, snapshot, cursor)
    watermark = cursor.mark if cursor else None
    load_ts = col("load_timestamp")
    watermark_ts = timestamp_ntz_literal(watermark)
    new_watermark, late_count = df.agg(
        greatest(F.max(load_ts), watermark_ts).cast("string"),
        count_if(load_ts <= watermark_ts),
    ).first()
    if late_count and not include_late_rows:
        log.warning(
            "%d new rows of %s are stamped at or before the mark %s, and are passed over",
            late_count,
            source,
            watermark,
        )
    return Increment(
        df if include_late_rows else filter_after_watermark(df, watermark),
        Cursor(source, snapshot.version, new_watermark),
    )


class Subscription:
    """An external consumer that reads a table incrementally, checkpointing its cursor in `folder` between runs."""

    def __init__(self, table: Table, folder: str):
        self.table = table
        self.cursors = Journal(table.spark, folder)

    def pending(self) -> Increment:
        """Return the new rows since the last `acknowledge`, and the cursor to acknowledge after processing them."""
        record = self.cursors.latest()
        return next_increment(
            self.table.folder,
            self.table.current(),
            Cursor(**record) if record else None,
        )

    def acknowledge(self, cursor: Cursor) -> None:
        self.cursors.append(asdict(cursor))
