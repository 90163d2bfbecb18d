"""Detect price outliers that are likely data entry or parsing errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.money import (
    from_unscaled_long,
    sale_value,
    round_to_cents,
    to_unscaled_long,
)
from tallyhouse.operators.skew import look_up
from tallyhouse.operators.slices import exact_percentile
from tallyhouse.storage.scratch import stage

# A misplaced decimal point changes a price by a factor of ten; a discount changes it by much less.
OUTLIER_FACTOR = 5


def find_price_outliers(
    silver_df: DataFrame, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Return sales priced more than `factor` times above or below their product's `usual_price`.

    `usual_price` is the exact lower median. Refunds use their absolute price, and zero prices are excluded.
    """
    sales_df = stage(
        silver_df.selectExpr(
            "source_transaction_id AS transaction_id",
            "product_name",
            "quantity",
            "price",
        )
    )
    sales_df = sales_df.filter("price <> 0")
    abs_price = F.abs("price")
    median_price = col("usual_price")
    histogram_df = stage(
        sales_df.groupBy(
            "product_name", to_unscaled_long(abs_price).alias("steps")
        ).count()
    )
    medians_df = exact_percentile(histogram_df, ["product_name"], "steps", 50)
    median_prices_df = stage(
        medians_df.select(
            "product_name", from_unscaled_long(col("steps")).alias("usual_price")
        )
    )
    return (
        look_up(sales_df, median_prices_df, "product_name")
        .filter(
            (abs_price > median_price * factor) | (abs_price * factor < median_price)
        )
        .select(
            "transaction_id",
            "product_name",
            "price",
            median_price,
            round_to_cents(sale_value()).alias("revenue"),
        )
    )
