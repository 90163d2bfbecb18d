"""String normalization and matching."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, translate, trim


def blank_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the whole string matches the pattern. Unlike `$`, the end anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)
