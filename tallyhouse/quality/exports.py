"""File-level audits of CSV exports, for review before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.models.registry import BRONZE
from tallyhouse.operators.slices import with_group_totals
from tallyhouse.quality.suite import REQUIRED_FIELDS, NULL_ERROR_THRESHOLD
from tallyhouse.sources.csv_lines import header_has_column
from tallyhouse.storage.scratch import stage


def grade_files(
    files: DataFrame, headers: DataFrame, validated_lines: DataFrame
) -> DataFrame:
    """Derive each file's status from `validate_headers`, its rejected lines and the bronze checks on its columns."""
    is_valid = col("reason").isNull()
    null_counts = (
        count_if(is_valid & header_has_column(name) & col(name).isNull())
        for name in REQUIRED_FIELDS[BRONZE]
    )
    counts = validated_lines.groupBy("file_id").agg(
        count_if(is_valid).alias("accepted_rows"),
        count("reason").alias("rejected_rows"),
        greatest(*null_counts).alias("worst_nulls"),
    )
    status = (
        when(
            ~col("valid_header") | (col("worst_nulls") > NULL_ERROR_THRESHOLD), "error"
        )
        .when(col("worst_nulls") + col("rejected_rows") > 0, "warn")
        .otherwise("pass")
    )
    return (
        files.join(headers, "file_id", "left")
        .join(counts, "file_id", "left")
        .fillna(
            {
                "valid_header": False,
                "accepted_rows": 0,
                "rejected_rows": 0,
                "worst_nulls": 0,
            }
        )
        .select(
            "file_id",
            "file_name",
            "accepted_rows",
            "rejected_rows",
            "worst_nulls",
            status.alias("status"),
        )
    )


def summarize_header_layouts(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each distinct header from `validate_headers` with its file count and first and last arrival times."""
    return (
        files.join(headers, "file_id")
        .groupBy("header_text", "valid_header")
        .agg(
            count("*").alias("file_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def find_duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file line for line. Loading one reverts corrections made in between.

    The fingerprint XORs 128 hash bits per numbered line. It is order-independent, so no file has to be reassembled.
    """
    hash_cols = ("left_half", "right_half")
    fingerprints = lines.groupBy("file_id").agg(
        count("*").alias("line_count"),
        *(
            bit_xor(xxhash64(lit(name), "line_no", "line_text")).alias(name)
            for name in hash_cols
        ),
    )
    earliest = (F.min, struct("received_at", "file_id"))
    return (
        with_group_totals(
            stage(files.join(fingerprints, "file_id")),
            hash_cols,
            salt_by="file_id",
            original=earliest,
        )
        .filter("file_id <> original.file_id")
        .selectExpr(
            "file_id",
            "file_name",
            "received_at",
            "line_count",
            "original.file_id AS original_file_id",
            "original.received_at AS original_received_at",
        )
    )
