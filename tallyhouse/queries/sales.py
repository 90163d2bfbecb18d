"""Sales reports and estimates."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import prices, sales, sketches
from tallyhouse.analytics.lateness import lateness_by_month
from tallyhouse.models import silver
from tallyhouse.models.gold import CUSTOMERS, DIMENSIONS, LOCATIONS, PRODUCTS
from tallyhouse.operators.merge import high_water_mark, filter_after_watermark
from tallyhouse.operators.skew import find_heavy_hitters
from tallyhouse.queries.inputs import Inputs


def agg_sales_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, buyers and revenue by product."""
    inputs = Inputs(spark, data_dir)
    return sales.aggregate_by_product(inputs.facts, inputs.members(PRODUCTS))


def sales_star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and buyers by year, quarter, country and product, with subtotals.

    A row's `depth` is its number of grouping columns, from 0 (the grand total) to 4.
    """
    inputs = Inputs(spark, data_dir)
    locations, products = inputs.staged_members(LOCATIONS, PRODUCTS)
    return sales.build_sales_rollup(inputs.facts, inputs.calendar, locations, products)


def sales_monthly_unknown_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, with an extra row for facts that have no match in the date dimension.

    Unlike the monthly mart, the result reconciles with the full fact table.
    """
    inputs = Inputs(spark, data_dir)
    return sales.aggregate_by_month_with_unknown(inputs.facts, inputs.calendar)


def calendar_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with a fact count per day, to check that its date range still covers the sales."""
    inputs = Inputs(spark, data_dir)
    return sales.count_facts_by_calendar_day(inputs.facts, inputs.calendar)


def sales_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series with trailing-week and year-to-date totals."""
    inputs = Inputs(spark, data_dir)
    return sales.build_daily_series(inputs.facts, inputs.calendar)


def sales_country_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and tax by country and month, with prior-month and prior-year comparisons."""
    inputs = Inputs(spark, data_dir)
    return sales.aggregate_by_country_and_month(
        inputs.facts, inputs.calendar, inputs.members(LOCATIONS)
    )


def top_customers_by_country(
    spark: SparkSession, data_dir: str, top: int = sales.TOP_CUSTOMERS
) -> DataFrame:
    """Return the top customers in each country, with their contact details."""
    inputs = Inputs(spark, data_dir)
    return sales.get_top_customers(
        inputs.facts, *inputs.staged_members(LOCATIONS), inputs.members(CUSTOMERS), top
    )


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days between transaction date and load date, by load month.

    This indicates how long to wait before treating a month's revenue as final.
    """
    return lateness_by_month(Inputs(spark, data_dir).silver)


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain customer sketches by month and country in `store`, and estimate active customers at four grains.

    Unlike exact distinct counts, sketches are mergeable, so later runs read only newly landed rows and append their
    sketches. Sketches don't support deletes, so a sale that is corrected later counts as an additional fact.
    """
    inputs = Inputs(spark, data_dir, store)
    table = inputs.output_table("customer_sketches")
    snapshot = table.snapshot()
    new_rows = filter_after_watermark(
        inputs.landed, snapshot.progress["mark"] if snapshot else None
    )
    if (watermark := high_water_mark(new_rows)) or snapshot is None:
        locations = inputs.scratch.stage(
            LOCATIONS.members(silver.trim_source_columns(new_rows))
        )
        new_sketches = sketches.build_customer_sketches(
            silver.transaction(new_rows), inputs.calendar, locations
        )
        snapshot = table.merge(new_sketches, {"mark": watermark})
    return sketches.estimate_distinct_customers(snapshot.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per product, to help spot mistyped and misparsed prices."""
    return sketches.estimate_price_quantiles(Inputs(spark, data_dir).facts)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and location keys that account for at least 1% of the fact rows.

    These hot keys dominate the marts and would cause data skew in a regular join.
    """
    return find_heavy_hitters(
        Inputs(spark, data_dir).facts,
        [dimension.foreign_key for dimension in DIMENSIONS],
        share=0.01,
    )


def price_outliers(
    spark: SparkSession, data_dir: str, factor: int = prices.OUTLIER_FACTOR
) -> DataFrame:
    """Find sales priced far from their product's median, with the revenue they contribute to the marts."""
    return prices.find_price_outliers(Inputs(spark, data_dir).silver, factor)
