"""Surrogate keys hashed from natural keys, so they stay stable when source IDs change."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    md5,
    octet_length,
    substr,
    substring,
    unhex,
    when,
)

# Separator and null placeholder for key parts. Changing either invalidates stored keys.
KEY_SEPARATOR = "-"
NULL_MARKER = "_dbt_utils_surrogate_key_null_"

_KEY_DIGITS = 32
_KEY_TAG, _TEXT_TAG = b"k", b"t"


def surrogate_key(
    *parts: Column, separator: str = KEY_SEPARATOR, null_marker: str = NULL_MARKER
) -> Column:
    """Return the MD5 hex digest of the concatenated parts. The result is never null; separators are not escaped."""
    marker = lit(null_marker)
    return md5(
        concat_ws(separator, *(coalesce(part.cast("string"), marker) for part in parts))
    )


def pack_key(key: Column) -> Column:
    """Losslessly encode a string key as binary, preserving equality. Halves the shuffle size of a surrogate key."""
    is_surrogate_key = (octet_length(key) == _KEY_DIGITS) & (
        lower(F.hex(unhex(key))) == key
    )
    tagged_text = concat(lit(_TEXT_TAG), key.cast("binary"))
    return when(is_surrogate_key, concat(lit(_KEY_TAG), unhex(key))).otherwise(
        tagged_text
    )


def unpack_key(packed_key: Column) -> Column:
    """Decode the output of `pack_key` back to the original string."""
    tag = substring(packed_key, 1, 1)
    payload = substr(packed_key, lit(2))
    return when(tag == lit(_KEY_TAG), lower(F.hex(payload))).otherwise(
        payload.cast("string")
    )
