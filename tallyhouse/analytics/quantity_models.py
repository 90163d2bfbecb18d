"""Models that impute the missing quantities of quarantined rows and explain their missingness."""

import posixpath
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    md5,
    percentile_approx,
    rint,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.analytics.effects import EffectsModel
from tallyhouse.functions.dates import day_name, format_year_month
from tallyhouse.operators.frames import literal_rows
from tallyhouse.operators.skew import look_up
from tallyhouse.session import run_concurrently
from tallyhouse.storage.files import Journal
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.table import MissingTableError

QUANTITY_ATTRIBUTES = ("product_id", "customer_id")
MISSINGNESS_ATTRIBUTES = (
    "customer_country",
    "customer_city",
    "customer_id",
    "product_name",
    "month",
    "weekday",
)

# Scale of the Cauchy weights applied to all training rows. A quantity this many times the typical value for its
# product or customer gets weight 0.5, so wholesale orders still contribute but a barcode scanned as a quantity
# has almost no influence.
ROBUST_SCALE = 20


def is_held_out() -> Column:
    """Flag 3/16 of rows as the holdout set. Hashing only the source id keeps the split stable as data grows."""
    return md5("source_transaction_id") < "3"


@dataclass(frozen=True)
class QuantityModel:
    """Predicts quantity from the product, customer and tax.

    Tax is charged on the transaction total, so the country's median tax rate gives a close estimate of the quantity.
    """

    INPUTS = (
        "source_transaction_id",
        *QUANTITY_ATTRIBUTES,
        "customer_country",
        "quantity",
        "price",
        "tax",
    )

    effects: EffectsModel
    tax_rates: DataFrame
    products: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, folder: str) -> "QuantityModel":
        """Fit on silver rows that have a quantity and save the model as the latest version in `folder`."""
        spark = train_df.sparkSession
        model_name = f"model-{uuid4().hex[:12]}"
        model_path = posixpath.join(folder, model_name)
        label = col("quantity").cast("double")
        median_tax_rate = percentile_approx(
            try_divide(_tax_to_price_ratio(), label), 0.5, 1000
        ).alias("tax_rate")
        p95_quantity = percentile_approx(F.abs(label), 0.95, 1000).alias("usual")
        volume_aggs = count("*").alias("sales"), F.sum(label).alias("units")
        summaries = {
            "tax_rates": train_df.groupBy("customer_country").agg(median_tax_rate),
            "products": train_df.groupBy("product_id").agg(p95_quantity, *volume_aggs),
        }
        run_concurrently(
            spark,
            (
                partial(df.write.parquet, f"{model_path}/{table}")
                for table, df in summaries.items()
            ),
        )
        tax_rates_df, products_df = _read_summaries(spark, model_path)
        with Scratch(spark) as scratch:
            df = scratch.stage(
                _with_implied_quantity(
                    _with_label_and_weight(train_df, products_df, scratch), tax_rates_df
                )
            )
            effects = EffectsModel.fit(
                df,
                QUANTITY_ATTRIBUTES,
                "source_transaction_id",
                model_path,
                "implied_quantity",
            )
        Journal(spark, folder).append({"model": model_name})
        return cls(effects, tax_rates_df, products_df)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QuantityModel":
        """Load the latest model saved in `folder`."""
        latest_entry = Journal(spark, folder).latest()
        if latest_entry is None:
            raise MissingTableError(f"no model is stored in {folder}")
        model_path = posixpath.join(folder, latest_entry["model"])
        return cls(
            EffectsModel.load(spark, model_path), *_read_summaries(spark, model_path)
        )

    def predict(self, sales_df: DataFrame) -> DataFrame:
        """Add `predicted_quantity` to silver rows without using their `quantity` column."""
        predictions_df = self.effects.predict(
            _with_implied_quantity(sales_df, self.tax_rates)
        )
        return predictions_df.select(
            *sales_df.columns, col("prediction").alias("predicted_quantity")
        )

    def errors(self, predictions_df: DataFrame) -> DataFrame:
        """Compute RMSE on rows with a known quantity, for the model and a per-product training mean baseline."""
        overall_mean = self.products.agg(F.sum("units") / F.sum("sales")).scalar()
        baseline = coalesce(col("units") / col("sales"), overall_mean)
        quantity = col("quantity")
        return (
            predictions_df.filter(quantity.isNotNull())
            .groupBy("product_id", "quantity")
            .agg(
                count("*").alias("rows"),
                F.sum(F.pow(quantity - col("predicted_quantity"), 2)).alias("model"),
            )
            .join(self.products, "product_id", "left")
            .withColumn("baseline", col("rows") * F.pow(quantity - baseline, 2))
            .agg(
                zeroifnull(F.sum("rows")).alias("tested_rows"),
                *(
                    sqrt(F.sum(name) / F.sum("rows")).alias(f"{name}_rmse")
                    for name in ("model", "baseline")
                ),
            )
        )


def build_missingness_examples(sales_df: DataFrame) -> DataFrame:
    """Derive `MISSINGNESS_ATTRIBUTES` and a label (1 if missing, else 0) from `flag_missing_quantities` output."""
    transaction_date = col("transaction_date")
    return sales_df.withColumns(
        {
            "month": format_year_month(transaction_date),
            "weekday": day_name(transaction_date),
        }
    ).select(
        "source_transaction_id",
        *MISSINGNESS_ATTRIBUTES,
        "is_missing",
        col("is_missing").cast("double").alias("label"),
    )


def evaluate_missingness_model(
    predictions_df: DataFrame, model: EffectsModel
) -> DataFrame:
    """Compute holdout MSE for the model and for a baseline that always predicts the training missing rate."""
    label = col("is_missing").cast("double")
    return predictions_df.agg(
        count("*").alias("held_out_rows"),
        avg(F.pow(label - col("prediction"), 2)).alias("model_mse"),
        avg(F.pow(label - lit(model.mean), 2)).alias("constant_mse"),
    )


def explain_missingness_model(spark: SparkSession, model: EffectsModel) -> DataFrame:
    """Return each attribute's univariate explained variance and its weight in the joint regression."""
    rows = [
        (name, variance_ratio, model.weights.get(f"{name}_effect", 0.0))
        for name, variance_ratio in model.explained.items()
    ]
    return literal_rows(
        spark, rows, attribute="string", variance_explained="double", weight="double"
    )


def _tax_to_price_ratio() -> Column:
    return try_divide(col("tax").cast("double"), col("price").cast("double"))


def _with_label_and_weight(
    train_df: DataFrame, products_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add `label` and a Cauchy sample `weight` scaled by the typical quantity.

    The typical quantity is the greater of the product's 95th percentile and the geometric mean of the customer's
    other sales.
    """
    label = col("quantity").cast("double")
    log_quantity = log1p(F.abs(label))
    customer_stats_df = train_df.groupBy("customer_id").agg(
        count("*").alias("orders"), F.sum(log_quantity).alias("sizes")
    )
    typical_quantity = greatest(
        col("usual") + 1,
        exp(try_divide(col("sizes") - log_quantity, col("orders") - 1)),
    )
    enriched_df = look_up(
        look_up(train_df, products_df, "product_id"),
        scratch.stage(customer_stats_df),
        "customer_id",
        keys_from=train_df,
    )
    weight = 1 / (1 + F.pow(label / (ROBUST_SCALE * typical_quantity), 2))
    return enriched_df.select(
        *train_df.columns, label.alias("label"), weight.alias("weight")
    )


def _read_summaries(spark: SparkSession, model_path: str) -> list[DataFrame]:
    schemas = {
        "tax_rates": "customer_country string, tax_rate double",
        "products": "product_id string, usual double, sales bigint, units double",
    }
    return [
        spark.read.schema(schema).parquet(f"{model_path}/{table}")
        for table, schema in schemas.items()
    ]


def _with_implied_quantity(sales_df: DataFrame, tax_rates_df: DataFrame) -> DataFrame:
    """Add `implied_quantity`, derived from the tax. It is null unless the estimate is close to an integer."""
    implied_quantity = try_divide(_tax_to_price_ratio(), "tax_rate")
    rounded_quantity = when(
        F.abs(implied_quantity - rint(implied_quantity)) < 0.1, rint(implied_quantity)
    )
    return look_up(sales_df, tax_rates_df, "customer_country", "left").withColumn(
        "implied_quantity", rounded_quantity
    )
