"""Map source system customer numbers, which the silver layer drops, to surrogate customer keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, lit, when

from tallyhouse.models import silver
from tallyhouse.operators.runs import find_consecutive_runs
from tallyhouse.operators.slices import with_group_totals
from tallyhouse.storage.scratch import stage


def customer_number() -> Column:
    """Return the bronze customer number, or null if it is NaN. Adding zero normalizes -0.0 to 0.0."""
    number = col("customer_id")
    return when(~isnan(number), number + 0.0)


def build_crosswalk(bronze_df: DataFrame) -> DataFrame:
    """Return each (customer number, surrogate key) pair with its match count in each direction (1 if one-to-one)."""
    pairs_df = stage(
        _get_rows_with_customer_number(bronze_df)
        .groupBy("source_customer_id", "customer_id")
        .agg(
            count("*").alias("row_count"),
            F.min("landed_at").alias("first_loaded"),
            F.max("landed_at").alias("last_loaded"),
        )
    )
    count_agg = (F.sum, lit(1))
    pairs_df = with_group_totals(
        pairs_df,
        ["source_customer_id"],
        salt_by="customer_id",
        keys_for_source_id=count_agg,
    )
    return with_group_totals(
        stage(pairs_df),
        ["customer_id"],
        salt_by="source_customer_id",
        source_ids_for_key=count_agg,
    )


def build_key_history(bronze_df: DataFrame) -> DataFrame:
    """Build each customer number's history, with one version per run of rows sharing a key in landing order."""
    runs_df = find_consecutive_runs(
        _get_rows_with_customer_number(bronze_df),
        "source_customer_id",
        silver.LANDING_ORDER,
        "customer_id",
    )
    return runs_df.withColumnsRenamed(
        {"run_no": "version_no", "starts_at": "valid_from", "ends_at": "valid_to"}
    )


def _get_rows_with_customer_number(bronze_df: DataFrame) -> DataFrame:
    """Return the silver rows that have a customer number."""
    return silver.transaction(bronze_df, source_customer_id=customer_number()).filter(
        "source_customer_id IS NOT NULL"
    )
