"""Parsing and classification of quantities, and of amounts written as numerals or in words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, when

from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.functions.number_words import is_phrase, words_to_number
from tallyhouse.functions.text import full_match

# Spark's casts also accept '1.5d', 'NaN' and padded strings, so numerals are validated by regex before casting.
_PLAIN_NUMERAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMERAL = rf"{_PLAIN_NUMERAL}(?:[eE][+-]?[0-9]++)?"


def parse_double(text: Column) -> Column:
    """Parse an ASCII numeral with optional sign, decimal point and exponent. Return null if invalid or not finite."""
    value = text.try_cast("double")
    return when(full_match(text, _NUMERAL) & (F.abs(value) < float("inf")), value)


def parse_amount(text: Column) -> Column:
    """Parse a numeral or English number words as a decimal amount. Return null if parsing fails."""
    decimal_value = text.try_cast(AMOUNT_TYPE)
    # Casting a value such as 1e-999999999 to decimal would take minutes, so check its magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = when(magnitude < 1e-5, lit(0).cast(AMOUNT_TYPE)).when(
        magnitude < 1e15, decimal_value
    )
    return (
        when(full_match(text, _PLAIN_NUMERAL), decimal_value)
        .when(is_phrase(text), words_to_number(text).cast(AMOUNT_TYPE))
        .when(full_match(text, _NUMERAL), scientific_value)
    )


def classify_amount(text: Column, amount: Column) -> Column:
    """Classify a raw amount as 'missing', 'words' (parseable or not), 'numeral' or 'invalid'."""
    return (
        when(text.isNull(), "missing")
        .when(is_phrase(text), "words")
        .when(amount.isNotNull(), "numeral")
        .otherwise("invalid")
    )


def round_to_int(number: Column) -> Column:
    """Round half to even and cast to a 32-bit integer. Return null for NaN or on overflow."""
    rounded = rint(number)
    return when(rounded.between(-(2**31), 2**31 - 1), rounded.cast("int"))


def quantity_kind(raw_quantity: Column, quantity: Column) -> Column:
    """Classify a raw quantity as 'missing', 'numeral' (valid) or 'invalid'."""
    return (
        when(raw_quantity.isNull(), "missing")
        .when(quantity.isNotNull(), "numeral")
        .otherwise("invalid")
    )
