"""Convert CSV export lines (`file_id`, `line_no`, `line_text`) into typed rows, rejects and chunks."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_position,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, NumericType

from tallyhouse.functions.csv_cells import extract_cell, split_cells
from tallyhouse.functions.numbers import parse_double
from tallyhouse.operators.frames import pushdown_barrier, raise_if_any_rows
from tallyhouse.operators.slices import slice_index, summarize_slices
from tallyhouse.schemas import SOURCE_COLUMNS, TRANSACTIONS, TableLayout
from tallyhouse.sources.rows import unloadable_reason

CHUNK_LINES = 10

# Lines rejected for these reasons produce no row. Other rejected lines parse into rows that can't be loaded.
PARSE_ERROR_REASONS = ("bad_header", "malformed", "bad_number")

# Column names used internally during a load, which a target table therefore can't use.
_RESERVED_NAMES = {
    *(
        "file_id",
        "line_no",
        "line_text",
        "received_at",
        "reason",
        "absent_columns",
        "load_timestamp",
    ),
    *(
        "slice",
        "header_text",
        "header_line_no",
        "width",
        "positions",
        "cells",
        "numbers",
        "turn",
        "patched_at",
    ),
}


def validate_lines(
    lines: DataFrame,
    files: DataFrame | None = None,
    missing_tokens: Sequence[str] = (),
    layout: TableLayout = TRANSACTIONS,
) -> DataFrame:
    """Parse and validate each data line against its file's header (the first non-empty line).

    The result has `file_id`, `line_no` and the table's typed columns, plus `reason` and `line_text` for rejected
    lines. `absent_columns` lists the columns missing from the file. If `files` is given, only those files are
    parsed, and each line gets its file's `received_at`. Cells matching `missing_tokens` are treated as empty.

    A header must include the table's key. It may also include source columns not in the table, which are dropped.
    """
    if conflicts := _RESERVED_NAMES.intersection(map(str.lower, layout.schema.names)):
        raise ValueError(
            f"a loaded table can't have columns named {', '.join(sorted(conflicts))}"
        )
    sliced = _partition_by_slice(lines)
    headers = _parse_headers(
        summarize_slices(
            sliced, ["file_id"], totals={"header": (F.min, _numbered_line())}
        ),
        layout,
    )
    if files is not None:
        headers = headers.join(files.select("file_id", "received_at"), "file_id")
    numeric_columns = {
        name: col(f"numbers.{name}") for name in _parse_numeric_columns(layout)
    }
    return (
        # Each slice has one small header row, so use a shuffle hash join to avoid sorting the lines.
        sliced.join(headers.hint("shuffle_hash"), ["file_id", "slice"])
        .filter("line_no > header_line_no")
        .withColumn("cells", pushdown_barrier(split_cells(col("line_text"))))
        .withColumns(_cells_by_name(layout, tuple(missing_tokens)))
        .withColumn(
            "numbers",
            struct(
                *(
                    expr.alias(name)
                    for name, expr in _parse_numeric_columns(layout).items()
                )
            ),
        )
        .withColumn("reason", pushdown_barrier(_rejection_reason(layout)))
        .withColumns(
            {
                **numeric_columns,
                "line_text": when(col("reason").isNotNull(), col("line_text")),
            }
        )
        .drop(
            "slice",
            "header_text",
            "header_line_no",
            "width",
            "positions",
            "cells",
            "numbers",
        )
    )


def header_has_column(column: str) -> Column:
    """Return a predicate on validated lines that is true if the file's header includes the source column."""
    return ~array_contains("absent_columns", column)


def accepted_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.filter("reason IS NULL").drop("reason", "line_text")


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line_text"
    )


def read_records(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return a typed row for each parseable line. In strict mode, raise on an invalid header or a parse error."""
    validated_lines = validate_lines(lines)
    is_parse_error = col("reason").isin(*PARSE_ERROR_REASONS)
    if strict:
        raise_if_any_rows(
            validate_headers(lines).filter("NOT valid_header"),
            "some files have an invalid header",
        )
        raise_if_any_rows(
            rejected_lines(validated_lines).filter(is_parse_error),
            "some lines can't be read",
        )
    return validated_lines.filter(col("reason").isNull() | ~is_parse_error).select(
        "file_id", *SOURCE_COLUMNS
    )


def validate_headers(lines: DataFrame) -> DataFrame:
    """Return `header_text` and a `valid_header` flag for each file that has a non-empty line."""
    headers = _parse_headers(
        _drop_empty_lines(lines)
        .groupBy("file_id")
        .agg(F.min(_numbered_line()).alias("header"))
    )
    return headers.select(
        "file_id", "header_text", col("width").isNotNull().alias("valid_header")
    )


def split_into_chunks(
    lines: DataFrame, files: DataFrame, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Split each file's non-empty data lines, unparsed, into numbered chunks that each start with the header."""
    if chunk_lines < 1:
        raise ValueError("a chunk holds at least one line")
    sliced = _partition_by_slice(lines)
    slice_summaries = summarize_slices(
        sliced,
        ["file_id"],
        totals={"header": (F.min, _numbered_line())},
        offsets={"lines_before": lit(1)},
    )
    slice_window = Window.partitionBy("file_id", "slice").orderBy("line_no")
    chunks = (
        sliced.withColumn("place", row_number().over(slice_window))
        .join(slice_summaries.join(files, "file_id"), ["file_id", "slice"])
        .filter("line_no > header.line_no")
        .withColumn(
            "chunk_no", F.expr(f"(lines_before + place - 2) DIV {chunk_lines:d} + 1")
        )
        .groupBy(
            "file_id", "chunk_no", "file_name", col("header.line_text").alias("header")
        )
        .agg(sort_array(collect_list(_numbered_line())).alias("lines"))
    )
    stem = regexp_replace("file_name", r"\.csv\z", "")
    return chunks.select(
        "file_id",
        "chunk_no",
        concat(
            stem, lit("__chunk_"), col("chunk_no").cast("string"), lit(".csv")
        ).alias("chunk_name"),
        array_size("lines").alias("row_count"),
        concat_ws("\n", "header", "lines.line_text").alias("chunk_text"),
    )


def reassemble_chunks(chunks: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Reverse `split_into_chunks`, returning each file's header and non-empty data lines, numbered sequentially."""
    return (
        chunks.select(
            "file_id",
            "chunk_no",
            posexplode(split("chunk_text", "\n")).alias("place", "line_text"),
        )
        .filter("place > 0 OR chunk_no = 1")
        .select(
            "file_id",
            ((col("chunk_no") - 1) * chunk_lines + col("place") + 1).alias("line_no"),
            "line_text",
        )
    )


def _drop_empty_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(
        "line_text <> '' AND file_id IS NOT NULL AND line_no IS NOT NULL"
    )


def _partition_by_slice(lines: DataFrame) -> DataFrame:
    """Repartition the non-empty lines by file and slice, so that a large file is spread across tasks.

    The header aggregation and the join back to the lines share this shuffle. To allow that exchange reuse, the
    not-null filters that Spark would infer for only one branch are applied explicitly.
    """
    sliced = (
        _drop_empty_lines(lines)
        .withColumn("slice", slice_index("line_no"))
        .filter("slice IS NOT NULL")
    )
    return sliced.repartition("file_id", "slice")


def _numbered_line() -> Column:
    return struct("line_no", "line_text")


def _parse_headers(headers: DataFrame, layout: TableLayout = TRANSACTIONS) -> DataFrame:
    """Replace `header` with its text, line number, `width` (null if the header is invalid) and column positions.

    `positions` are zero-based, with -1 for the `absent_columns`.
    """
    header_names = col("names")
    columns = lit(layout.schema.names)
    allowed_names = split(lit(",".join([*SOURCE_COLUMNS, *layout.schema.names])), ",")
    all_allowed_and_unique = array_size(
        array_intersect(header_names, allowed_names)
    ) == array_size(header_names)
    has_key = array_size(array_except(lit(list(layout.key)), header_names)) == 0
    return (
        headers.withColumn(
            "header_text", regexp_replace("header.line_text", r"\A\uFEFF", "")
        )
        .withColumn("names", pushdown_barrier(split_cells(col("header_text"))))
        .withColumns(
            {
                "header_line_no": col("header.line_no"),
                "width": when(
                    has_key & all_allowed_and_unique, array_size(header_names)
                ),
                "positions": transform(
                    columns,
                    lambda name: array_position(header_names, name).cast("int") - 1,
                ),
                "absent_columns": array_except(columns, header_names),
            }
        )
        .drop("header", "names")
    )


@cache
def _cells_by_name(
    layout: TableLayout, missing_tokens: tuple[str, ...]
) -> dict[str, Column]:
    cells = {
        name: extract_cell(col("cells"), get("positions", i))
        for i, name in enumerate(layout.schema.names)
    }
    if missing_tokens:
        return {
            name: when(~text.isin(*missing_tokens), text)
            for name, text in cells.items()
        }
    return cells


@cache
def _parse_numeric_columns(layout: TableLayout) -> dict[str, Column]:
    """Parse each numeric column from text, yielding null unless it is a plain number that fits the column's type."""
    numeric_columns = {}
    for field in layout.schema:
        if isinstance(field.dataType, NumericType):
            text = col(field.name)
            double_value = parse_double(col(field.name))
            cast_value = when(double_value.isNotNull(), text.try_cast(field.dataType))
            numeric_columns[field.name] = (
                double_value if field.dataType == DoubleType() else cast_value
            )
    return numeric_columns


@cache
def _rejection_reason(layout: TableLayout) -> Column:
    reason = when(col("width").isNull(), "bad_header")
    reason = reason.when(~array_size("cells").eqNullSafe(col("width")), "malformed")
    for name in _parse_numeric_columns(layout):
        reason = reason.when(
            col(name).isNotNull() & col(f"numbers.{name}").isNull(), "bad_number"
        )
    return reason.otherwise(unloadable_reason(layout))
