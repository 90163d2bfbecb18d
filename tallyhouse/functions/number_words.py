"""Conversion between integers and English number words.

A phrase is validated against the number-word grammar and then accumulated word by word, so parsing
needs no lookup table or join.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    expr,
    floor,
    lit,
    regexp_extract,
    replace,
    split,
    trim,
    try_element_at,
    when,
)

from tallyhouse.functions.text import ascii_lower, full_match

# The largest amount that is accepted in words.
LARGEST_SPELLED_NUMBER = 200_000

# English words for 1 to 9, 10 to 19 and the tens from 20 to 90.
UNITS = "one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()

_WORD_VALUES = dict(
    zip(["zero", *UNITS, *TEENS, *TENS], [*range(20), *range(20, 100, 10)], strict=True)
)

_UNIT, _TEEN, _TEN = (f"(?:{'|'.join(words)})" for words in (UNITS, TEENS, TENS))
_BELOW_HUNDRED = f"(?:{_TEN}(?: {_UNIT})?|{_TEEN}|{_UNIT})"
_BELOW_THOUSAND = f"(?:{_UNIT} hundred(?: {_BELOW_HUNDRED})?|{_BELOW_HUNDRED})"
_NUMBER_WORDS_PATTERN = f"zero|{_BELOW_THOUSAND}(?: thousand(?: {_BELOW_THOUSAND})?)?"


def is_phrase(text: Column) -> Column:
    """Check whether the string contains only ASCII letters, spaces and hyphens, and so is treated as words."""
    return full_match(text, "[A-Za-z -]+")


def words_to_number(phrase: Column, largest: int = LARGEST_SPELLED_NUMBER) -> Column:
    """Parse a phrase such as 'Minus one hundred and twenty-one' as an integer, or null if invalid or out of range.

    Case, 'and' and hyphens are ignored. Only a leading 'minus' negates: '-six' is 6.
    """
    lowered = ascii_lower(phrase)
    space_separated = replace(replace(lowered, lit(" and")), lit("-"), lit(" "))
    normalized = trim(replace(space_separated, lit("minus ")))
    words = split(
        regexp_extract(normalized, rf"\A(?:{_NUMBER_WORDS_PATTERN})\z", 0), " "
    )
    magnitude = aggregate(
        words, lit(0), _accumulate_word, lambda total: when(total <= largest, total)
    )
    return (magnitude * when(phrase.rlike(r"(?i)\Aminus"), -1).otherwise(1)).cast(
        "bigint"
    )


def number_to_words(number: Column) -> Column:
    """Spell out an integer in lowercase, without 'and' or hyphens. Return null outside the range 0 to 999,999."""
    thousands = when(
        number >= 1000,
        concat(_spell_below_thousand(floor(number / 1000)), lit(" thousand")),
    )
    phrase = concat_ws(" ", thousands, _spell_below_thousand(number % 1000))
    return when(number == 0, "zero").when(number.between(1, 999_999), phrase)


def _accumulate_word(total: Column, word: Column) -> Column:
    last_digit = total % 10
    return (
        when(word == "thousand", total * 1000)
        .when(word == "hundred", total - last_digit + last_digit * 100)
        .otherwise(total + try_element_at(_literal_map(_WORD_VALUES), word))
    )


def _spell_below_thousand(number: Column) -> Column:
    words_by_value = _literal_map(
        {value: word for word, value in _WORD_VALUES.items() if value}
    )

    def to_word(value: Column) -> Column:
        return try_element_at(words_by_value, value.cast("int"))

    remainder = number % 100
    hundreds = concat(to_word(floor(number / 100)), lit(" hundred"))
    below_hundred = coalesce(
        to_word(remainder),
        concat(to_word(remainder - remainder % 10), lit(" "), to_word(remainder % 10)),
    )
    return when(number > 0, concat_ws(" ", hundreds, below_hundred))


def _literal_map(entries: dict) -> Column:
    return expr(
        "map({})".format(
            ", ".join(f"{key!r}, {value!r}" for key, value in entries.items())
        )
    )
