"""Approximate aggregations using bounded-size sketches. Only the sketches are shuffled, never the fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    trunc,
    when,
)

from tallyhouse.functions.money import from_unscaled_long, to_unscaled_long
from tallyhouse.models.marts import BY_COUNTRY, with_calendar_month
from tallyhouse.operators.skew import look_up

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_BITS = 14

PRICE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
QUANTILE_SKETCH_SIZE = 2_000


def build_customer_sketches(
    facts: DataFrame, calendar: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the fact row count and a HyperLogLog sketch of customer IDs for each month and country.

    Sketches of new facts can be appended incrementally, since `estimate_distinct_customers` merges its input rows.
    """
    return (
        look_up(
            with_calendar_month(facts, calendar),
            BY_COUNTRY.members(locations),
            "customer_location_id",
        )
        .groupBy(trunc("transaction_date", "month").alias("month_start"), "country")
        .agg(
            count("*").alias("fact_rows"),
            hll_sketch_agg("customer_id", HLL_BITS).alias("sketch"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers by month and country, by month, by country and overall."""
    grain = get(
        lit(["month_country", "month", "country", "all"]), grouping_id().cast("int")
    )
    return (
        sketches.cube("month_start", "country")
        .agg(
            grain.alias("grain"),
            F.sum("fact_rows").alias("fact_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
        .select("grain", "month_start", "country", "fact_rows", "customers")
    )


def estimate_price_quantiles(facts: DataFrame) -> DataFrame:
    """Count non-null prices and estimate `PRICE_QUANTILES` per product. Each estimate is one of its observed prices."""
    sketch = kll_sketch_agg_bigint(to_unscaled_long(col("price")), QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit(list(PRICE_QUANTILES.values()))
    )
    price_count = count("price")
    quantile_cols = (
        from_unscaled_long(col("quantiles")[i]).alias(name)
        for i, name in enumerate(PRICE_QUANTILES)
    )
    return (
        facts.groupBy("product_id")
        .agg(
            price_count.alias("price_count"),
            when(price_count > 0, quantiles).alias("quantiles"),
        )
        .filter("price_count > 0")
        .select("product_id", "price_count", *quantile_cols)
    )
