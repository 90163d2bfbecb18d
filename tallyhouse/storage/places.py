"""Bitmasks of Parquet row positions, which let a scan exclude rows without a shuffle, like deletion vectors.

Each mask covers one block of a file, with one bit per row in the block. That takes about a fifth of a byte per stored
row, regardless of row or key width.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr

# Row position columns, mapped to the scan metadata fields they come from.
POSITION_COLUMNS = {"_file": "_metadata.file_name", "_row": "_metadata.row_index"}

MASKS_SCHEMA = (
    "_mask_file string, _mask_block long, _mask_words array<long>, _mask_rows long"
)

_ROWS_PER_WORD = 64
_BLOCK_WORDS = 64
ROWS_PER_MASK = _ROWS_PER_WORD * _BLOCK_WORDS

# Join condition that matches a row position to the mask in which its bit is set.
IS_MASKED = (
    f"_file = _mask_file AND _row DIV {ROWS_PER_MASK} = _mask_block "
    f"AND getbit(_mask_words[int(_row DIV {_ROWS_PER_WORD} % {_BLOCK_WORDS})], int(_row % {_ROWS_PER_WORD})) = 1"
)


def with_row_positions(scan: DataFrame) -> DataFrame:
    return scan.withColumns(
        {name: col(source) for name, source in POSITION_COLUMNS.items()}
    )


def build_masks(positions: DataFrame) -> DataFrame:
    """Build bitmasks from row positions. `_mask_rows` is the number of bits set in each mask."""
    words = positions.groupBy("_file", expr(f"_row DIV {_ROWS_PER_WORD} AS word")).agg(
        expr(f"bit_or(shiftleft(1L, int(_row % {_ROWS_PER_WORD}))) AS bits")
    )
    blocks = words.groupBy(
        "_file", expr(f"word DIV {_BLOCK_WORDS} AS _mask_block")
    ).agg(
        expr(
            f"map_from_entries(collect_list(struct(int(word % {_BLOCK_WORDS}), bits))) AS words"
        ),
        F.sum(bit_count("bits")).alias("_mask_rows"),
    )
    words_sql = f"transform(sequence(0, {_BLOCK_WORDS - 1}), n -> coalesce(try_element_at(words, n), 0L)) AS _mask_words"
    return blocks.selectExpr(
        "_file AS _mask_file", "_mask_block", words_sql, "_mask_rows"
    )


def get_masked_positions(scan: DataFrame, masks: DataFrame) -> DataFrame:
    """Return the positions of the masked rows in `scan`."""
    return (
        with_row_positions(scan)
        .select(*POSITION_COLUMNS)
        .join(masks, expr(IS_MASKED), "left_semi")
    )


def unmasked(scan: DataFrame, masks: DataFrame) -> DataFrame:
    """Return the rows in `scan` that are not masked."""
    return (
        with_row_positions(scan)
        .join(masks, expr(IS_MASKED), "left_anti")
        .drop(*POSITION_COLUMNS)
    )


def flag_masked_rows(df: DataFrame, masks: DataFrame, flag_col: str) -> DataFrame:
    """Replace the position columns of `df` with a boolean `flag_col` that is true for masked rows."""
    columns = df.drop(*POSITION_COLUMNS).columns
    return df.join(masks, expr(IS_MASKED), "left").select(
        *columns, col("_mask_file").isNotNull().alias(flag_col)
    )
