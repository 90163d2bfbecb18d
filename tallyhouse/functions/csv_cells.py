"""Strict parsing of a single CSV line.

Spark's CSV reader silently repairs malformed quoting and maps cells by position, with one schema for all files.
Exports instead need every line validated and cells mapped by each file's own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from tallyhouse.functions.text import full_match

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_UNQUOTED_CONTENT = r'[^",]*+'
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_CELL = rf'(?>"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'
_CELL_CONTENT = rf'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})"?,'


def split_cells(line: Column) -> Column:
    """Split a CSV line into an array of cell values. Return null if the quoting is malformed."""
    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_CONTENT))
    unescaped = transform(raw_cells, lambda cell: replace(cell, lit('""'), lit('"')))
    is_well_formed = full_match(line, rf"{_CELL}(?:,{_CELL})*+")
    quoted_cells = when(line.contains('""'), unescaped).otherwise(raw_cells)
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, quoted_cells
    )


def extract_cell(cells: Column, index: Column) -> Column:
    """Return the cell value at a zero-based index, or null if the cell is empty or missing."""
    return nullif(get(cells, index), lit(""))
