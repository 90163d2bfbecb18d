"""Analysis and imputation of missing quantities."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tallyhouse.analytics import missing_quantities as gaps
from tallyhouse.analytics import quantity_models as models
from tallyhouse.analytics.effects import EffectsModel
from tallyhouse.models.bronze import missing_quantity
from tallyhouse.queries.inputs import Inputs
from tallyhouse.storage.files import Journal
from tallyhouse.storage.scratch import Scratch

log = logging.getLogger(__name__)

_MODEL_NAME = "quantity_model"


def missing_quantity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of missing quantities by product, country, month and weekday.

    A `lift` well above 1 indicates a segment where the source is dropping quantities.
    """
    return gaps.compute_missing_rates(
        gaps.flag_missing_quantities(Inputs(spark, data_dir).landed)
    )


def impute_quantity_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing quantity with the product's median, as a baseline."""
    sales = gaps.flag_missing_quantities(Inputs(spark, data_dir).landed)
    missing = sales.filter("is_missing").selectExpr(
        "source_transaction_id AS transaction_id", "product_id"
    )
    imputed = gaps.with_median_quantity(missing, gaps.median_quantities(sales))
    return imputed.select("transaction_id", "product_id", "imputed_quantity", "basis")


def imputed_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue that the monthly mart omits because of missing quantities.

    Missing quantities are imputed with the product's median. Known quantities are never replaced.
    """
    inputs = Inputs(spark, data_dir)
    sales = gaps.flag_missing_quantities(inputs.landed)
    return gaps.revenue_with_imputed(
        sales, gaps.median_quantities(sales), inputs.calendar
    )


def impute_quantity_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Train a quantity model, save it to `store`, and predict the holdout and missing quantities.

    Predictions are written to a separate table. The model and baseline holdout errors are saved and logged.
    """
    inputs = Inputs(spark, data_dir, store)
    sales = _sales_by_role(inputs)
    model = models.QuantityModel.fit(
        sales.filter("row_role = 'training'"), inputs.output_folder(_MODEL_NAME)
    )
    return _impute(
        inputs, model, sales.filter("row_role IN ('holdout', 'missing')"), "landed"
    )


def impute_new_loads(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Impute the feed's missing quantities using the model in `store`, training one first if none exists.

    Quarantined transactions whose quantity the feed has 'supplied' are also scored. The model and baseline errors on
    those rows are saved and logged, to measure performance on the model's target population.
    """
    inputs = Inputs(spark, data_dir, store)
    model_dir = inputs.output_folder(_MODEL_NAME)
    if not Journal(spark, model_dir):
        models.QuantityModel.fit(
            _sales_by_role(inputs).filter("row_role = 'training'"), model_dir
        )
    quarantined = missing_quantity(inputs.landed).selectExpr(
        "transaction_id AS source_transaction_id", "true AS known"
    )
    role = when(col("is_missing"), "missing").when(
        col("known") & isnotnull("quantity"), "supplied"
    )
    sales = gaps.flag_missing_quantities(inputs.new_rows()).join(
        quarantined, "source_transaction_id", "left"
    )
    sales = inputs.scratch.stage(
        sales.select(*models.QuantityModel.INPUTS, role.alias("row_role"))
    )
    return _impute(
        inputs,
        models.QuantityModel.load(spark, model_dir),
        sales.filter("row_role IS NOT NULL"),
        "new",
    )


def missing_quantity_propensity(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Model the probability that a transaction's quantity is missing, and score the holdout set.

    The holdout error and the attributes that explain the missingness are saved to `store` and logged.
    """
    inputs = Inputs(spark, data_dir, store)
    examples = models.build_missingness_examples(
        gaps.flag_missing_quantities(inputs.landed)
    ).withColumn("held_out", models.is_held_out())
    examples = inputs.scratch.stage(examples)
    model_dir = Scratch(spark).folder
    model = EffectsModel.fit(
        examples.filter("NOT held_out"),
        models.MISSINGNESS_ATTRIBUTES,
        "source_transaction_id",
        model_dir,
    )
    scored = model.predict(examples.filter("held_out")).select(
        "source_transaction_id", "is_missing", "prediction"
    )
    scored = inputs.output_table("gap_scores").replace(scored).read()
    _save_summary(
        inputs, "gap_errors", models.evaluate_missingness_model(scored, model)
    )
    _save_summary(
        inputs, "gap_explanations", models.explain_missingness_model(spark, model)
    )
    return scored.toDF("transaction_id", "is_missing", "missing_probability")


def _sales_by_role(inputs: Inputs) -> DataFrame:
    role = when(col("is_missing"), "missing").when(col("quantity").isNull(), "invalid")
    role = (
        role.when(models.is_held_out(), "holdout")
        .otherwise("training")
        .alias("row_role")
    )
    return inputs.scratch.stage(
        gaps.flag_missing_quantities(inputs.landed).select(
            *models.QuantityModel.INPUTS, role
        )
    )


def _impute(
    inputs: Inputs, model: models.QuantityModel, sales: DataFrame, dataset_name: str
) -> DataFrame:
    predictions = model.predict(sales).selectExpr(
        "source_transaction_id AS transaction_id",
        "row_role",
        "quantity",
        "predicted_quantity",
        "product_id",
    )
    predictions = (
        inputs.output_table(f"imputed_{dataset_name}_quantities")
        .replace(predictions)
        .read()
    )
    _save_summary(inputs, f"{dataset_name}_quantity_errors", model.errors(predictions))
    return predictions.drop("product_id").withColumnRenamed(
        "quantity", "actual_quantity"
    )


def _save_summary(inputs: Inputs, name: str, summary: DataFrame) -> None:
    """Save and log a small summary (a single row, or one row per attribute)."""
    for row in inputs.output_table(name).replace(summary).read().collect():
        log.info("%s: %s", name, row.asDict())
