"""Profiling of raw landing values, for review before defining checks and cleaning rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    datediff,
    explode,
    length,
    struct,
    trim,
    when,
)

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.number_words import (
    is_phrase,
    number_to_words,
    words_to_number,
)
from tallyhouse.functions.numbers import round_to_int
from tallyhouse.operators.frames import pushdown_barrier, literal_rows


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile text columns in one scan: nulls, blanks, padding, maximum length, exact distinct count and mode."""
    value, count = col("value"), col("count")
    histogram = (
        df.unpivot([], list(columns), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    zero_counts = literal_rows(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        field_name="string",
        value="string",
        count="bigint",
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value))
    )
    return (
        histogram.unionByName(zero_counts)
        .groupBy("field_name")
        .agg(
            F.sum(count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(trim(value) == "").alias("blank_count"),
            count_rows_where((trim(value) != "") & (trim(value) != value)).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rank"]).alias("top_count"),
        )
    )


def find_spelled_amounts(df: DataFrame) -> DataFrame:
    """Return each distinct `phrase` in raw prices and taxes, its `amount` (null if unparseable) and `occurrences`."""
    phrase = col("phrase")
    return (
        df.select(explode(array(trim("price"), trim("tax"))).alias("phrase"))
        .filter(is_phrase(phrase))
        .groupBy(phrase)
        .agg(F.count("*").alias("occurrences"))
        .select(
            phrase,
            pushdown_barrier(words_to_number(phrase)).alias("amount"),
            "occurrences",
        )
    )


def spellings_by_amount(phrases: DataFrame) -> DataFrame:
    """Return each amount from `find_spelled_amounts` with its canonical `reading` and number of source spellings."""
    amount = col("amount")
    canonical = concat_ws(
        " ", when(amount < 0, "minus"), number_to_words(F.abs(amount))
    )
    return (
        phrases.groupBy(amount)
        .agg(
            canonical.alias("reading"),
            F.count("*").alias("spellings"),
            F.sum("occurrences").alias("occurrences"),
        )
        .filter(amount.isNotNull())
    )


def find_altered_quantities(landing: DataFrame) -> DataFrame:
    """Return each `raw_quantity` changed by integer conversion, with the result (null on failure) and row count."""
    raw_quantity = col("raw_quantity")
    return (
        landing.select(
            col("quantity").alias("raw_quantity"),
            round_to_int(col("quantity")).alias("quantity"),
        )
        .filter(~raw_quantity.eqNullSafe(col("quantity")))
        .groupBy(raw_quantity, "quantity")
        .agg(F.count("*").alias("row_count"))
    )


def find_ambiguous_dates(landing: DataFrame) -> DataFrame:
    """Return dates that parse differently month-first and day-first. `likely_date` is the one nearer the load date."""
    date_text = trim("transaction_date")
    day_first = col("day_first")
    month_first = col("month_first")
    load_date = col("load_timestamp").cast("date")
    day_first_is_nearer = F.abs(datediff(day_first, load_date)) <= F.abs(
        datediff(month_first, load_date)
    )
    return (
        landing.withColumn(
            "month_first",
            pushdown_barrier(parse_date(date_text, ("MM-DD-YYYY", "MM/DD/YYYY"))),
        )
        .withColumn("day_first", parse_date(date_text, ("DD-MM-YYYY", "DD/MM/YYYY")))
        .filter(month_first.isNotNull() & ~month_first.eqNullSafe(day_first))
        .select(
            "transaction_id",
            day_first,
            month_first,
            when(day_first_is_nearer, day_first)
            .otherwise(month_first)
            .alias("likely_date"),
        )
    )
