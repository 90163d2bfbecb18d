"""Gold layer: a star schema with one fact table, three dimensions derived from silver, and a date dimension."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    dayofmonth,
    dayofyear,
    lit,
    month,
    quarter,
    struct,
    weekofyear,
    when,
    year,
)

from tallyhouse.functions.dates import day_name
from tallyhouse.models.silver import NATURAL_KEYS, key_of
from tallyhouse.operators.frames import pushdown_barrier
from tallyhouse.operators.merge import deduplicate_by_key

FACT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "customer_location_id",
    "transaction_date",
    "quantity",
    "price",
    "tax",
)

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2050, 12, 31)


def transaction_fct(silver: DataFrame) -> DataFrame:
    """Return one fact row per silver row."""
    return silver.select(*FACT_COLUMNS)


def distinct_facts(silver: DataFrame) -> DataFrame:
    """Return a deduplicated fact table, treating identical rows as repeated submissions of the same sale."""
    return deduplicate_by_key(
        transaction_fct(silver), FACT_COLUMNS, lambda facts: facts.distinct()
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension whose `attributes` form the natural key from which the fact table's `foreign_key` is derived."""

    name: str
    foreign_key: str
    attributes: tuple[str, ...]

    def members(self, silver: DataFrame) -> DataFrame:
        """Return one row per id. If natural keys collide on an id, keep the one that sorts first.

        Rows are deduplicated before the id is hashed, which reduces a hot key to one row per task. Without the
        `repartition`, the optimizer would combine the two aggregations and hash and sort every silver row.
        For large tables, only members with a potentially duplicate id are shuffled again.
        """
        key_cols = NATURAL_KEYS[self.foreign_key]
        member = struct(
            *(
                col(column).alias(name)
                for column, name in zip(key_cols, self.attributes, strict=True)
            )
        )

        def get_first_per_id(df: DataFrame) -> DataFrame:
            return (
                df.repartition("id").groupBy("id").agg(F.min("member").alias("member"))
            )

        distinct_df = silver.select(*key_cols).distinct()
        keyed_df = distinct_df.select(
            pushdown_barrier(key_of(self.foreign_key)).alias("id"),
            member.alias("member"),
        )
        return deduplicate_by_key(keyed_df, ["id"], get_first_per_id).select(
            "id", "member.*"
        )


CUSTOMERS = Dimension(
    "customer_dim", "customer_id", ("first_name", "last_name", "email", "phone")
)
LOCATIONS = Dimension("location_dim", "customer_location_id", ("city", "country"))
PRODUCTS = Dimension("product_dim", "product_id", ("name",))
DIMENSIONS = (CUSTOMERS, LOCATIONS, PRODUCTS)


def date_dim(
    spark: SparkSession,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    iso_weeks: bool = False,
) -> DataFrame:
    """Build the date dimension from `start` through `end`, plus an all-null row for the unknown date.

    Week 1 is January 1 to 7, unless `iso_weeks` is set.
    """
    num_days = (end - start).days + 1
    offset = col("id").cast("int")
    date_col = col("date")
    week = (
        weekofyear(date_col) if iso_weeks else ceil(dayofyear(date_col) / 7).cast("int")
    )
    return (
        spark.range(num_days + 1, numPartitions=1)
        .select(
            when(
                offset < num_days, date_add(lit(start.isoformat()).cast("date"), offset)
            ).alias("date")
        )
        .select(
            date_col,
            dayofmonth(date_col).alias("day_of_month"),
            month(date_col).alias("month_of_year"),
            year(date_col).alias("year_number"),
            day_name(date_col).alias("day_of_week"),
            week.alias("week_of_year"),
            quarter(date_col).alias("quarter_of_year"),
        )
    )
