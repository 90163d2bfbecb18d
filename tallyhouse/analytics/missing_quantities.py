"""Missing quantity analysis: missing rates, median imputation and estimated revenue impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import day_name, format_year_month
from tallyhouse.functions.money import REPORTED_TYPE, sale_value, round_to_cents
from tallyhouse.models import silver
from tallyhouse.models.marts import with_calendar_month
from tallyhouse.operators.skew import look_up
from tallyhouse.operators.slices import exact_percentile
from tallyhouse.storage.scratch import stage


def flag_missing_quantities(bronze_df: DataFrame) -> DataFrame:
    """Return silver rows with an `is_missing` flag that distinguishes missing source quantities from invalid ones."""
    return silver.transaction(bronze_df, is_missing=col("quantity").isNull())


def compute_missing_rates(sales_df: DataFrame) -> DataFrame:
    """Compute the missing quantity rate by product, country, month and weekday, with `lift` over the overall rate."""
    transaction_date = col("transaction_date")
    attributes = {
        "product": col("product_name"),
        "country": col("customer_country"),
        "month": format_year_month(transaction_date),
        "weekday": day_name(transaction_date),
    }
    overall_rate = sales_df.agg(avg(col("is_missing").cast("double"))).scalar()
    return (
        sales_df.select(
            "is_missing", *(value.alias(name) for name, value in attributes.items())
        )
        .unpivot("is_missing", list(attributes), "attribute", "attribute_value")
        .groupBy("attribute", "attribute_value")
        .agg(
            count("*").alias("row_count"), count_if("is_missing").alias("missing_count")
        )
        .withColumn("missing_rate", col("missing_count") / col("row_count"))
        .withColumn("lift", try_divide("missing_rate", overall_rate))
    )


def median_quantities(sales_df: DataFrame) -> DataFrame:
    """Compute the exact lower `median` of non-null quantities per product, and overall under a null `product_id`."""
    quantity_counts_df = (
        sales_df.groupBy("product_id", "quantity")
        .count()
        .filter("quantity IS NOT NULL")
    )
    histogram_df = (
        quantity_counts_df.withColumn(
            "product_id", explode(array("product_id", lit(None)))
        )
        .groupBy("product_id", "quantity")
        .agg(F.sum("count").alias("count"))
    )
    medians_df = exact_percentile(stage(histogram_df), ["product_id"], "quantity", 50)
    return stage(medians_df.withColumnRenamed("quantity", "median"))


def with_median_quantity(df: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Add `imputed_quantity` from the product median, falling back to the overall median; `basis` records which."""
    overall_median = (
        medians_df.filter("product_id IS NULL").agg(F.max("median")).scalar()
    )
    basis = when(col("median").isNotNull(), "product").when(
        col("imputed_quantity").isNotNull(), "overall"
    )
    return (
        look_up(df, medians_df, "product_id", "left")
        .withColumn("imputed_quantity", coalesce("median", overall_median))
        .withColumn("basis", basis)
        .drop("median")
    )


def revenue_with_imputed(
    sales_df: DataFrame, medians_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Return monthly reported revenue, the additional revenue from median imputation, and their sum."""
    missing_quantity_price = when(col("is_missing"), col("price"))
    product_totals_df = (
        with_calendar_month(sales_df, calendar_df)
        .groupBy("year", "month", "product_id")
        .agg(
            F.sum(sale_value()).alias("reported"),
            count(missing_quantity_price).alias("open_rows"),
            F.sum(missing_quantity_price).alias("open_prices"),
        )
    )
    imputed_quantity = col("imputed_quantity")
    return (
        with_median_quantity(product_totals_df, medians_df)
        .groupBy("year", "month")
        .agg(
            round_to_cents(zeroifnull(F.sum("reported"))).alias("reported_revenue"),
            F.sum(
                when(imputed_quantity.isNotNull(), col("open_rows")).otherwise(0)
            ).alias("imputed_rows"),
            round_to_cents(
                zeroifnull(F.sum(imputed_quantity * col("open_prices")))
            ).alias("imputed_revenue"),
        )
        .withColumn(
            "estimated_revenue",
            (col("reported_revenue") + col("imputed_revenue")).cast(REPORTED_TYPE),
        )
    )
