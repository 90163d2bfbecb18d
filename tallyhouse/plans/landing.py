"""The landing zone: the latest delivered row for each source transaction, plus rejected records."""

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, expr, lit, struct

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.models import bronze
from tallyhouse.operators.frames import raise_if_any_rows
from tallyhouse.operators.merge import Sieve, latest_per_key, should_prefilter
from tallyhouse.quality.deliveries import find_key_conflicts
from tallyhouse.quality.exports import grade_files
from tallyhouse.schemas import TRANSACTIONS, TableLayout
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_lines import (
    accepted_lines,
    validate_headers,
    validate_lines,
    rejected_lines,
)
from tallyhouse.sources.exports import ExportSource
from tallyhouse.sources.rows import unloadable_reason, unloadable_rows, get_latest_rows
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.table import Table

LINE_KEY = ("file_id", "line_no")


class UpsertTarget:
    """A table in `folder` that CSV exports are upserted into, with audit tables for loaded files and rejected lines."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: TableLayout,
        on_publish: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self.tables: list[Table] = []
        self.table = self._add_table(layout.name, layout.key, on_publish=on_publish)
        self.rejected_lines = self._add_table(
            "rejected_csv_lines", LINE_KEY, cluster_by="file_id"
        )
        self.loaded_files = self._add_table("loaded_files")

    def read(self) -> DataFrame:
        return self.table.read().select(*self.layout.schema.names, "load_timestamp")

    def load_exports(
        self,
        exports: ExportSource,
        through_file: tuple[str, int] | None = None,
        missing_tokens: Sequence[str] = (),
        hold_back: bool = False,
    ) -> int:
        """Load new files and return the number still pending after the `through_file` cutoff.

        Files are applied in (`received_at`, `file_id`) order, up to and including `through_file`.
        A file updates only the columns in its header. With `hold_back` (landing table only), files are
        quality-checked first, and no rows are loaded from those with an error.

        Files are recorded as loaded last. All earlier writes are idempotent, so an interrupted load is safe to rerun.
        """
        snapshot = self.table.snapshot()
        if snapshot and snapshot.key != self.layout.key:
            raise ValueError(
                f"the key of {self.layout.name} is {', '.join(snapshot.key)}"
            )
        pending_df = exports.files()
        if loaded_snapshot := self.loaded_files.snapshot():
            pending_df = pending_df.join(loaded_snapshot.read(), "file_id", "left_anti")
        within_cutoff = lit(True)
        if through_file is not None:
            received_at = col("received_at")
            cutoff = timestamp_ntz_literal(through_file[0])
            within_cutoff = (received_at < cutoff) | (
                (received_at == cutoff) & (col("file_id") <= through_file[1])
            )
        min_received_at, eligible_count, remaining_count = pending_df.agg(
            F.min("received_at").cast("string"),
            count_if(within_cutoff),
            count_if(~within_cutoff),
        ).first()
        if eligible_count or snapshot is None:
            files_df = pending_df.filter(within_cutoff)
            with Scratch(self.spark) as scratch:
                lines_df = exports.lines(scratch, received_since=min_received_at)
                validated_df = scratch.stage(
                    validate_lines(lines_df, files_df, missing_tokens, self.layout),
                    compression="zstd",
                )
                accepted_df = (
                    self._pass_gate(files_df, lines_df, validated_df)
                    if hold_back
                    else accepted_lines(validated_df)
                )
                rejected_df = rejected_lines(validated_df)
                run_concurrently(
                    self.spark,
                    [
                        lambda: self.rejected_lines.merge(rejected_df),
                        lambda: self._apply(accepted_df),
                    ],
                )
            self.loaded_files.merge(files_df)
        return remaining_count

    def _add_table(self, name: str, key: Sequence[str] = (), **options) -> Table:
        self.tables.append(
            Table(self.spark, posixpath.join(self.folder, name), key, **options)
        )
        return self.tables[-1]

    def _pass_gate(
        self, files_df: DataFrame, lines_df: DataFrame, validated_df: DataFrame
    ) -> DataFrame:
        raise ValueError(
            f"there are no checks by which to hold back the files of {self.layout.name}"
        )

    def _apply(self, accepted_df: DataFrame) -> None:
        snapshot = self.table.snapshot()
        existing_df = (
            snapshot.keys_of(accepted_df.filter(_is_partial())).matching(
                snapshot.read()
            )
            if snapshot
            else None
        )
        self.table.merge(apply_line_updates(accepted_df, existing_df, self.layout))


class Landing(UpsertTarget):
    """The landing table and its auxiliary tables in `folder`. Loads never delete or clean rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        on_publish: Callable[[], None] | None = None,
    ):
        super().__init__(spark, folder, TRANSACTIONS, on_publish)
        self.rejected_rows = self._add_table("rejected_feed_rows", ["feed_id"])
        self.file_grades = self._add_table("file_grades", ["file_id"])
        self.screened_lines = self._add_table(
            "screened_csv_lines", LINE_KEY, cluster_by="file_id"
        )
        self.declared_folder = posixpath.join(folder, "declared")

    def declared(self, layout: TableLayout) -> UpsertTarget:
        """Return the upsert target for a user-defined table. The table is created on its first load."""
        return UpsertTarget(
            self.spark, posixpath.join(self.declared_folder, layout.name), layout
        )

    def import_rows(self, source_df: DataFrame) -> None:
        """Import rows from an external landing table, such as one in a database, preserving their load timestamps.

        Each row must have the landing columns, a load timestamp, a unique id and no text over the length limit.
        """
        with Scratch(self.spark) as scratch:
            staged_df = scratch.stage(bronze.customer_transactions(source_df))
            invalid_df = staged_df.filter(
                unloadable_reason().isNotNull() | col("load_timestamp").isNull()
            )
            raise_if_any_rows(
                invalid_df.select(*self.layout.key),
                "some rows lack their id or stamp, or hold over-long text",
            )
            raise_if_any_rows(
                staged_df.groupBy(*self.layout.key).count().filter("count > 1"),
                "some ids come more than once",
            )
            self.table.merge(staged_df)

    def upsert_feed(self, feed_df: DataFrame, strict: bool = False) -> None:
        """Upsert the latest loadable row for each transaction, and write unloadable rows to `rejected_rows`.

        In strict mode, a feed with duplicate ids within an hour is rejected and nothing is written.
        """
        if strict:
            raise_if_any_rows(
                find_key_conflicts(feed_df),
                "some ids come more than once in an hourly delivery",
            )
        rejected_df = unloadable_rows(feed_df)
        latest_df = get_latest_rows(feed_df)
        run_concurrently(
            self.spark,
            [
                lambda: self.rejected_rows.merge(rejected_df),
                lambda: self.table.merge(latest_df),
            ],
        )

    def screen_exports(self, exports: ExportSource) -> DataFrame:
        """Check all files before loading, store the accepted lines of error-free files, and return the file grades."""
        with Scratch(self.spark) as scratch:
            files_df = exports.files()
            lines_df = exports.lines(scratch)
            self.screened_lines.merge(
                self._pass_gate(
                    files_df,
                    lines_df,
                    scratch.stage(validate_lines(lines_df, files_df)),
                )
            )
        return self.file_grades.read()

    def _pass_gate(
        self, files_df: DataFrame, lines_df: DataFrame, validated_df: DataFrame
    ) -> DataFrame:
        grades_df = self.file_grades.merge(
            grade_files(files_df, validate_headers(lines_df), validated_df)
        ).last_written()
        return accepted_lines(validated_df).join(
            grades_df.filter("status = 'error'"), "file_id", "left_anti"
        )


def apply_line_updates(
    accepted_df: DataFrame, existing_df: DataFrame | None, layout: TableLayout
) -> DataFrame:
    """Return one row per key, equivalent to applying the accepted lines in order.

    Each key starts from its latest complete line, and later lines from partial files overwrite individual columns.
    `existing_df` holds the stored rows for the keys in partial files, which are treated as the earliest complete lines.
    A complete line whose key appears only once skips the shuffle.
    """
    if not should_prefilter(accepted_df):
        return _merge_partial_lines(accepted_df, existing_df, layout)
    duplicate_filter = Sieve.of_repeats(accepted_df, layout.key)
    complete_df = accepted_df.filter(~_is_partial())
    merged_df = _merge_partial_lines(
        duplicate_filter.passed(complete_df).unionByName(
            accepted_df.filter(_is_partial())
        ),
        existing_df,
        layout,
    )
    unique_df = duplicate_filter.stopped(complete_df).withColumn(
        "load_timestamp", col("received_at")
    )
    return merged_df.unionByName(unique_df.select(merged_df.columns))


def _merge_partial_lines(
    accepted_df: DataFrame, existing_df: DataFrame | None, layout: TableLayout
) -> DataFrame:
    columns = layout.schema.names
    value_columns = layout.value_columns
    lines_df = accepted_df.withColumn(
        "turn", struct("received_at", "file_id", "line_no")
    )
    complete_df = lines_df.filter(~_is_partial()).select(*columns, "turn")
    if existing_df is not None:
        complete_df = complete_df.unionByName(
            existing_df.drop(*set(existing_df.columns) - set(columns)),
            allowMissingColumns=True,
        )
    latest_value_exprs = (
        expr(
            f"max((turn, {name} AS cell)) FILTER (WHERE NOT array_contains(absent_columns, '{name}')) AS new_{name}"
        )
        for name in value_columns
    )
    patched_at = F.max("received_at").alias("patched_at")
    patches_df = (
        lines_df.filter(_is_partial())
        .groupBy(*layout.key)
        .agg(patched_at, *latest_value_exprs)
    )
    merged_value_exprs = (
        f"if(new_{name} IS NULL OR new_{name}.turn < turn, {name}, new_{name}.cell) AS {name}"
        for name in value_columns
    )
    return (
        latest_per_key(complete_df, layout.key, ["turn"])
        .join(patches_df, list(layout.key), "full")
        .selectExpr(
            *layout.key,
            *merged_value_exprs,
            "greatest(turn.received_at, patched_at) AS load_timestamp",
        )
    )


def _is_partial() -> Column:
    return array_size("absent_columns") > 0
