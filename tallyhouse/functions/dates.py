"""Mixed-format date parsing, and timestamp arithmetic that is independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    hour,
    lit,
    make_dt_interval,
    substring,
    timestamp_add,
    unix_micros,
    weekday,
    when,
)

from tallyhouse.functions.text import full_match

# Transaction date formats used by the source. None is month-first.
DATE_FORMATS = (
    "YYYY-MM-DD",
    "DD-MM-YYYY",
    "DD/MM/YYYY",
    "YYYY/MM/DD",
    "DD-MM-YY",
    "YYYY-MM-DD HH:MI:SS",
)

# Two-digit years at or above the pivot map to the 1900s, the rest to the 2000s.
CENTURY_PIVOT = "70"

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_FIELD_PATTERNS = {
    "YYYY": "(?!0000)[0-9]{4}",
    "YY": "[0-9]{2}",
    "MM": "(?:0[1-9]|1[0-2])",
    "DD": "(?:0[1-9]|[12][0-9]|3[01])",
    "HH": "(?:[01][0-9]|2[0-3])",
    "MI": "[0-5][0-9]",
    "SS": "[0-5][0-9]",
}


def detect_date_format(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the first format that matches the whole string, or null. Does not check that the date is valid."""
    return coalesce(
        *(when(full_match(text, re.sub("[A-Z]", "[0-9]", fmt)), fmt) for fmt in layouts)
    )


def parse_date(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date in any of the given formats. Return null if none matches or the date is invalid."""
    candidates = (
        when(
            full_match(text, _format_to_strict_regex(fmt)),
            _to_iso_date_string(text, fmt),
        )
        for fmt in layouts
    )
    return coalesce(*candidates).try_cast("date")


def date_parse_status(text: Column, parsed: Column) -> Column:
    """Return the parse status: 'ok', 'missing', 'unknown' (unrecognized format) or 'invalid' (nonexistent date)."""
    return (
        when(parsed.isNotNull(), "ok")
        .when(text.isNull(), "missing")
        .when(detect_date_format(text).isNull(), "unknown")
        .otherwise("invalid")
    )


def day_name(date: Column) -> Column:
    return get(lit(list(DAY_NAMES)), weekday(date))


def format_year_month(date: Column) -> Column:
    """Format a date as YYYY-MM."""
    return substring(date.cast("string"), 1, 7)


def timestamp_ntz_literal(text: str | None) -> Column:
    """Build a TIMESTAMP_NTZ literal from a string. Watermarks are stored as strings to avoid time zone conversion."""
    return lit(text).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal("1970-01-01")
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour.

    `date_trunc` would convert through the session time zone and shift hours that fall in a daylight saving gap.
    """
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def _format_to_strict_regex(fmt: str) -> str:
    return re.sub("[A-Z]+", lambda match: _FIELD_PATTERNS[match.group()], fmt)


def _to_iso_date_string(text: Column, fmt: str) -> Column:
    def extract_field(name: str) -> Column:
        return substring(text, fmt.index(name) + 1, len(name))

    if "YYYY-MM-DD" in fmt:
        return extract_field("YYYY-MM-DD")
    if "YYYY" in fmt:
        year = extract_field("YYYY")
    else:
        year = concat(
            when(extract_field("YY") >= CENTURY_PIVOT, "19").otherwise("20"),
            extract_field("YY"),
        )
    return concat_ws("-", year, extract_field("MM"), extract_field("DD"))
