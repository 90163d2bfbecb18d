"""CSV export sources: a folder of `*.csv` files, or tables of files and their lines."""

import posixpath
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    timestamp_millis,
    url_decode,
    xxhash64,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.functions.dates import timestamp_ntz_literal, to_utc_timestamp_ntz
from tallyhouse.operators.frames import literal_rows
from tallyhouse.operators.merge import KeyLookup
from tallyhouse.operators.slices import summarize_slices
from tallyhouse.schemas import EXPORT_FILES_SCHEMA, EXPORT_LINES_SCHEMA
from tallyhouse.sources.csv_lines import CHUNK_LINES, reassemble_chunks
from tallyhouse.sources.parquet import read_parquet, stream_parquet
from tallyhouse.storage.files import list_empty_files, exists
from tallyhouse.storage.scratch import Scratch

FILES_TABLE = "csv_files.parquet"
LINES_TABLE = "csv_lines.parquet"

_EXPORT_GLOB = "[!._]*.[cC][sS][vV]"


class ExportSource(Protocol):
    """The interface that batch loads use to read exports."""

    def files(self) -> DataFrame:
        """Return one row per file: `file_id`, `file_name` and `received_at`."""

    def lines(
        self, scratch: Scratch | None = None, received_since: str | None = None
    ) -> DataFrame:
        """Return `file_id`, `line_no` and `line_text` for files received at or after `received_since`.

        Earlier files may be included too, and the lines may be staged in `scratch`.
        """


@dataclass(frozen=True)
class ChunkedExports:
    """An export source backed by the output of `split_into_chunks`."""

    listed: DataFrame
    chunks: DataFrame
    chunk_lines: int = CHUNK_LINES

    def files(self) -> DataFrame:
        return self.listed

    def lines(
        self, scratch: Scratch | None = None, received_since: str | None = None
    ) -> DataFrame:
        return reassemble_chunks(self.chunks, self.chunk_lines)


@dataclass(frozen=True)
class ExportTables:
    """An export source backed by a files table and a lines table."""

    spark: SparkSession
    folder: str

    def files(self) -> DataFrame:
        return read_parquet(
            self.spark, posixpath.join(self.folder, FILES_TABLE), EXPORT_FILES_SCHEMA
        )

    def lines(
        self, scratch: Scratch | None = None, received_since: str | None = None
    ) -> DataFrame:
        """Read the lines, filtering out files received before `received_since` ahead of any shuffle."""
        lines = read_parquet(
            self.spark, posixpath.join(self.folder, LINES_TABLE), EXPORT_LINES_SCHEMA
        )
        if received_since is None:
            return lines
        return KeyLookup(
            _filter_received_since(self.files(), received_since), ["file_id"]
        ).narrow(lines)

    def arrivals(self, reader: DataStreamReader) -> DataFrame:
        """Read the files table as a stream. A file is listed there only after all its lines are stored."""
        return stream_parquet(
            reader, posixpath.join(self.folder, FILES_TABLE), EXPORT_FILES_SCHEMA
        )

    def unpack(self, batch: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
        """Return the lines and the files for a batch of `arrivals`."""
        return KeyLookup(batch, ["file_id"]).narrow(self.lines()), batch


@dataclass(frozen=True)
class ExportFolder:
    """An export source backed by UTF-8 `*.csv` or `*.CSV` files, each moved into the folder once fully written.

    A file's `received_at` is its modification time. `folder` may also be a single file. Spark ignores names that
    start with '.' or '_', which is useful for in-progress uploads.
    """

    spark: SparkSession
    folder: str

    def files(self) -> DataFrame:
        """Return file metadata using only the directory listing."""
        listing = self.spark.read.format("binaryFile").load(
            self.folder, pathGlobFilter=_EXPORT_GLOB
        )
        # No content is read, so coalesce to avoid the one task per block that Spark would plan.
        files = listing.select(*_file_identity_columns()).coalesce(
            self.spark.sparkContext.defaultParallelism
        )
        # Spark's readers skip empty files, but an empty export must be validated like any other.
        empty = literal_rows(
            self.spark,
            list_empty_files(self.spark, self.folder, _EXPORT_GLOB),
            name="string",
            at="long",
        )
        return files.union(
            empty.select(
                xxhash64("name", "at"),
                "name",
                to_utc_timestamp_ntz(timestamp_millis("at")),
            )
        )

    def lines(
        self, scratch: Scratch | None = None, received_since: str | None = None
    ) -> DataFrame:
        """Read and number the lines. Files received before `received_since` aren't opened."""
        raw_lines = self.arrivals(self.spark.read)
        if received_since is not None:
            raw_lines = _filter_received_since(raw_lines, received_since)
        return self.unpack(raw_lines, scratch or Scratch(self.spark))[0]

    def arrivals(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the files as text. Spark splits them into blocks, so a large file is spread across tasks."""
        return reader.text(
            self.folder, lineSep="\n", pathGlobFilter=_EXPORT_GLOB
        ).select(
            *_file_identity_columns(),
            col("_metadata.file_block_start").alias("slice"),
            regexp_replace("value", r"\r\z", "").alias("line_text"),
        )

    def unpack(self, batch: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
        """Return the lines and the files for a batch of `arrivals`."""
        # IDs are consecutive within a block. Staging materializes them so that both readers see the same values.
        staged = scratch.stage(
            batch.withColumn("serial", monotonically_increasing_id())
        )
        blocks = staged.groupBy("file_id", "slice").agg(
            F.min("serial").alias("first"), count("*").alias("lines")
        )
        offsets = blocks.join(
            summarize_slices(blocks, ["file_id"], offsets={"before": "lines"}),
            ["file_id", "slice"],
        )
        lines = staged.join(offsets, ["file_id", "slice"]).select(
            "file_id",
            (col("before") + col("serial") - col("first") + 1).alias("line_no"),
            "line_text",
        )
        return lines, staged.select(EXPORT_FILES_SCHEMA.names).distinct()


Exports = ExportTables | ExportFolder


def open_exports(spark: SparkSession, folder: str) -> Exports:
    """Return the export source for a folder: its files and lines tables if present, otherwise its `*.csv` files."""
    has_lines_table = exists(spark, posixpath.join(folder, LINES_TABLE))
    return (
        ExportTables(spark, folder) if has_lines_table else ExportFolder(spark, folder)
    )


def _filter_received_since(df: DataFrame, received_since: str) -> DataFrame:
    return df.filter(col("received_at") >= timestamp_ntz_literal(received_since))


def _file_identity_columns() -> tuple[Column, ...]:
    """Derive `file_id`, `file_name` and `received_at` from the file metadata.

    A file redelivered under the same name has a new modification time, so it gets a new `file_id`.
    """
    modified_at = col("_metadata.file_modification_time")
    return (
        xxhash64("_metadata.file_name", "_metadata.file_size", modified_at).alias(
            "file_id"
        ),
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        to_utc_timestamp_ntz(modified_at).alias("received_at"),
    )
