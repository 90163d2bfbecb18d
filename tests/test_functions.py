"""Edge-case tests for column expressions. All malformed values are synthetic."""

import csv
import hashlib
import itertools
import re
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, when

from tallyhouse.functions.csv_cells import split_cells
from tallyhouse.functions.dates import date_parse_status, truncate_to_hour, parse_date
from tallyhouse.functions.keys import NULL_MARKER, surrogate_key
from tallyhouse.functions.money import round_to_cents
from tallyhouse.functions.number_words import (
    LARGEST_SPELLED_NUMBER,
    number_to_words,
    words_to_number,
)
from tallyhouse.functions.numbers import parse_amount, parse_double, round_to_int
from tallyhouse.functions.text import blank_to_null
from tallyhouse.operators.frames import literal_rows


def assert_maps(spark, column_fn, expected: dict) -> None:
    """Assert that `column_fn` maps each key of `expected` to its value."""
    input_df = literal_rows(spark, [(text,) for text in expected], text="string")
    assert dict(input_df.select("text", column_fn(F.col("text"))).collect()) == expected


def test_blank_to_null_trims_only_ascii_spaces(spark):
    expected = {
        "": None,
        "   ": None,
        None: None,
        " a  b ": "a  b",
        "\t": "\t",
        "\u00a0a ": "\u00a0a",
    }
    assert_maps(spark, blank_to_null, expected)


def test_parse_date_supports_six_formats_and_assumes_day_first(spark):
    date_strings = (
        "2023-06-05",
        "05-06-2023",
        "05/06/2023",
        "2023/06/05",
        "05-06-23",
        "2023-06-05 23:59:59",
    )
    assert_maps(spark, parse_date, dict.fromkeys(date_strings, date(2023, 6, 5)))


def test_two_digit_years_pivot_at_70(spark):
    assert_maps(
        spark,
        parse_date,
        {"15-07-69": date(2069, 7, 15), "15-07-70": date(1970, 7, 15)},
    )


def test_date_parse_status_reports_failure_reason(spark):
    invalid_dates = (
        "07-18-2023",
        "31-02-2023",
        "2100-02-29",
        "0000-01-01",
        "2023-06-05 24:00:00",
    )
    unknown_formats = ("11 July 2023", "2023-07-11\n", "2023-7-1", "٢٠٢٣-٠٧-١١")
    expected = {None: "missing", "2000-02-29": "ok"}
    expected |= dict.fromkeys(invalid_dates, "invalid") | dict.fromkeys(
        unknown_formats, "unknown"
    )
    assert_maps(spark, lambda col: date_parse_status(col, parse_date(col)), expected)


def test_truncate_to_hour_ignores_session_time_zone_dst_gap(spark):
    expected = {
        "2025-03-09 02:30:00.5": "2025-03-09 02:00:00",
        "1969-12-31 23:59:59": "1969-12-31 23:00:00",
    }
    assert_maps(
        spark,
        lambda col: truncate_to_hour(col.cast("timestamp_ntz")).cast("string"),
        expected,
    )


def test_number_words_round_trip_over_supported_range(spark):
    words_df = spark.range(LARGEST_SPELLED_NUMBER + 3).select(
        "id", number_to_words(F.col("id")).alias("words")
    )
    parsed_df = words_df.repartition(4).select(
        "id", words_to_number(F.col("words")).alias("number")
    )
    mismatches = parsed_df.agg(
        collect_list(when(~F.col("id").eqNullSafe(F.col("number")), F.col("id")))
    ).first()[0]
    assert sorted(mismatches) == [
        LARGEST_SPELLED_NUMBER + 1,
        LARGEST_SPELLED_NUMBER + 2,
    ]


def test_words_to_number_handles_case_hyphens_and_sign(spark):
    expected = {
        "Two Hundred": 200,
        "one hundred and five": 105,
        "twenty-one": 21,
        "Minus-six": -6,
        "-six": 6,
    }
    invalid_phrases = (
        "NaN",
        "-",
        "a hundred",
        "twenty  one",
        "eleven hundred",
        "five twenty",
        "thousand",
        "minus",
    )
    assert_maps(spark, words_to_number, expected | dict.fromkeys(invalid_phrases))


def test_parse_amount_is_exact_to_four_decimals(spark):
    valid_amounts = {
        ".5": "0.5",
        "7.": "7",
        "+1E2": "100",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "1e-999999999": "0",
    }
    valid_amounts |= {"99999999999999.9999": "99999999999999.9999", "Fifteen": "15"}
    invalid_amounts = (
        "$12",
        "1,5",
        "1.5d",
        "12\n",
        "1e14",
        "99999999999999.99995",
        "1e999999999",
        "１２",
        ".",
    )
    assert_maps(
        spark,
        parse_amount,
        {text: Decimal(value) for text, value in valid_amounts.items()}
        | dict.fromkeys(invalid_amounts),
    )


def test_parse_double_accepts_only_finite_decimal_literals(spark):
    assert_maps(
        spark,
        parse_double,
        {"+.5e1": 5.0, "007": 7.0}
        | dict.fromkeys(("NaN", "1e999", " 1", "1d", "0x1p3")),
    )


def test_round_to_int_rounds_half_to_even(spark):
    expected = {
        "2.5": 2,
        "3.5": 4,
        "-2.5": -2,
        "2147483647.4": 2**31 - 1,
        "-2147483648.5": -(2**31),
    }
    expected_nulls = dict.fromkeys(("2147483647.5", "NaN", "Infinity", None))
    assert_maps(
        spark, lambda col: round_to_int(col.cast("double")), expected | expected_nulls
    )


def test_round_to_cents_rounds_half_away_from_zero(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.0049": Decimal("1.00"),
    }
    assert_maps(spark, lambda col: round_to_cents(col.cast("decimal(38,4)")), expected)


def test_surrogate_key_hashes_null_parts_as_marker(spark):
    hash_inputs = {"Zoë": "a-Zoë", "": "a-", None: f"a-{NULL_MARKER}"}
    expected = {
        part: hashlib.md5(text.encode()).hexdigest()
        for part, text in hash_inputs.items()
    }
    assert_maps(spark, lambda col: surrogate_key(lit("a"), col), expected)


def test_split_cells_matches_stdlib_csv_and_rejects_malformed_lines(spark):
    cell_pattern = r'(?:"(?:[^"]|"")*"|[^",]*)'
    lines = (
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a,"\\', repeat=length)
    )
    expected = {
        line: (
            next(csv.reader([line]))
            if re.fullmatch(f"{cell_pattern}(?:,{cell_pattern})*", line)
            else None
        )
        for line in lines
    }
    assert_maps(spark, split_cells, expected)


def test_split_cells_handles_very_long_quoted_field(spark):
    assert_maps(
        spark,
        split_cells,
        {'"' + 'ab"",' * 100_000 + '",end': ['ab",' * 100_000, "end"]},
    )
