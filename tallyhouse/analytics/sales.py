"""Sales reports over the star schema. Facts are pre-aggregated before dimension joins where the measure allows."""

from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import sale_value, round_to_cents
from tallyhouse.models.marts import BY_COUNTRY, MONTHLY, with_calendar_month
from tallyhouse.operators.frames import join_null_safe
from tallyhouse.operators.skew import look_up
from tallyhouse.storage.scratch import stage

TOP_CUSTOMERS = 10


def aggregate_by_product(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the fact row count, exact distinct customer count, units and revenue for each product."""
    totals = facts.groupBy("product_id").agg(
        count("*").alias("fact_rows"),
        count_distinct("customer_id").alias("customers"),
        F.sum("quantity").alias("units"),
        round_to_cents(F.sum(sale_value())).alias("revenue"),
    )
    return _product_names(products).join(totals, "product_id")


def build_sales_rollup(
    facts: DataFrame, calendar: DataFrame, locations: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up fact row counts, exact distinct customer counts and revenue by year, quarter, country and product.

    `depth` is the number of levels a row is grouped by, which distinguishes a subtotal from a null grouping key.

    A distinct count in a rollup would shuffle the facts once per depth. Instead, facts are pre-aggregated and
    sorted per customer, and only the customer's first row in each group is counted. Each window partition has
    at most as many rows as the result.
    """
    levels = ("year", "quarter", "country", "product_name")
    depths = range(len(levels) + 1)
    previous = lag(struct(*levels)).over(
        Window.partitionBy("customer_id").orderBy(*levels)
    )
    level_changes = (
        ~col(level).eqNullSafe(col(f"previous.{level}")) for level in levels
    )
    is_first_in_group = list(
        accumulate(level_changes, or_, initial=col("previous").isNull())
    )
    leaf_totals = (
        with_calendar_month(facts, calendar)
        .transform(look_up, BY_COUNTRY.members(locations), "customer_location_id")
        .transform(look_up, _product_names(products), "product_id")
        .groupBy(*levels, "customer_id")
        .agg(count("*").alias("rows"), F.sum(sale_value()).alias("exact"))
        .withColumn("previous", previous)
        .groupBy(*levels)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("exact").alias("exact"),
            *(
                count_if(is_first_in_group[depth]).alias(f"buyers_{depth}")
                for depth in depths
            ),
        )
    )
    depth = len(levels) - bit_count(grouping_id())
    totals = leaf_totals.rollup(*levels).agg(
        depth.alias("depth"),
        F.sum("rows").alias("fact_rows"),
        get(array(*(F.sum(f"buyers_{i}") for i in depths)), depth).alias("customers"),
        round_to_cents(F.sum("exact")).alias("revenue"),
    )
    return totals.select("depth", *levels, "fact_rows", "customers", "revenue")


def aggregate_by_month_with_unknown(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate revenue by month, grouping facts with no matching calendar date under a null month."""
    return (
        _aggregate_by_day(facts)
        .join(MONTHLY.members(calendar), "transaction_date", "left")
        .groupBy(*MONTHLY.groups)
        .agg(
            F.sum("rows").alias("fact_rows"),
            round_to_cents(F.sum("exact")).alias("monthly_revenue"),
        )
    )


def count_facts_by_calendar_day(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each calendar row with its fact row count. Unmatched facts are assigned to the unknown member."""
    daily_totals = _aggregate_by_day(facts).join(
        calendar.select("date"), col("transaction_date") == col("date"), "left"
    )
    fact_counts = daily_totals.groupBy("date").agg(F.sum("rows").alias("fact_rows"))
    return join_null_safe(calendar, fact_counts, ["date"], "left").fillna(
        0, ["fact_rows"]
    )


def build_daily_series(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return daily, rolling 7-day and year-to-date revenue for every calendar date from the first sale to the last."""
    daily_sales = stage(
        with_calendar_month(_aggregate_by_day(facts), calendar).withColumnRenamed(
            "transaction_date", "date"
        )
    )
    date_bounds = daily_sales.agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    day_offsets = date_bounds.select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("offset")
    )

    is_same_day = col("days_later") == 0
    rolling_totals = (
        daily_sales.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("date", "days_later").alias("date"))
        .agg(
            F.sum(when(is_same_day, col("rows"))).alias("rows"),
            F.sum(when(is_same_day, col("exact"))).alias("exact"),
            F.sum("exact").alias("exact_7_days"),
        )
    )
    year_to_date = F.sum("exact").over(
        Window.partitionBy("year_number").orderBy("date")
    )
    return (
        day_offsets.select(date_add("first", "offset").alias("date"))
        .join(calendar, "date")
        .join(rolling_totals, "date", "left")
        .select(
            "date",
            "day_of_week",
            "week_of_year",
            zeroifnull("rows").alias("fact_rows"),
            round_to_cents(zeroifnull("exact")).alias("revenue"),
            round_to_cents(zeroifnull("exact_7_days")).alias("revenue_7_days"),
            round_to_cents(zeroifnull(year_to_date)).alias("revenue_year_to_date"),
        )
    )


def aggregate_by_country_and_month(
    facts: DataFrame, calendar: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate revenue and tax by country and month, with the revenue from one month and one year earlier."""
    month_window = Window.partitionBy("country").orderBy(
        col("year") * 12 + col("month")
    )
    return (
        with_calendar_month(facts, calendar)
        .groupBy("customer_location_id", "year", "month")
        .agg(F.sum(sale_value()).alias("exact"), F.sum("tax").alias("tax"))
        .join(BY_COUNTRY.members(locations), "customer_location_id")
        .groupBy("country", "year", "month")
        .agg(
            round_to_cents(F.sum("exact")).alias("revenue"),
            round_to_cents(F.sum("tax")).alias("tax_total"),
        )
        .withColumns(
            {
                "previous_month_revenue": F.max("revenue").over(
                    month_window.rangeBetween(-1, -1)
                ),
                "previous_year_revenue": F.max("revenue").over(
                    month_window.rangeBetween(-12, -12)
                ),
            }
        )
    )


def get_top_customers(
    facts: DataFrame,
    locations: DataFrame,
    customers: DataFrame,
    top_n: int = TOP_CUSTOMERS,
) -> DataFrame:
    """Return each country's top customers by revenue, with contact details. Ties are broken by lowest customer ID.

    Spark applies the rank filter in every task before the shuffle, so only the top-N candidates are shuffled.
    """
    rank_window = Window.partitionBy("country").orderBy(desc("revenue"), "customer_id")
    return (
        look_up(facts, BY_COUNTRY.members(locations), "customer_location_id")
        .groupBy("country", "customer_id")
        .agg(round_to_cents(F.sum(sale_value())).alias("revenue"))
        .filter("revenue IS NOT NULL")
        .withColumn("revenue_rank", row_number().over(rank_window))
        .filter(col("revenue_rank") <= top_n)
        .join(customers.withColumnRenamed("id", "customer_id"), "customer_id")
        .select(
            "country",
            "revenue_rank",
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "revenue",
        )
    )


def _aggregate_by_day(facts: DataFrame) -> DataFrame:
    return facts.groupBy("transaction_date").agg(
        count("*").alias("rows"), F.sum(sale_value()).alias("exact")
    )


def _product_names(products: DataFrame) -> DataFrame:
    return products.selectExpr("id AS product_id", "name AS product_name")
