"""Audits that detect surrogate key collisions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tallyhouse.functions.money import sale_value, round_to_cents
from tallyhouse.models.silver import LANDING_ORDER, NATURAL_KEYS, key_of
from tallyhouse.operators.frames import union_all


def find_transaction_collisions(silver: DataFrame) -> DataFrame:
    """Return keys shared by multiple transactions, with the transaction a merge keeps and the revenue it drops."""
    variants = silver.groupBy(
        "transaction_id", "customer_location_id", "quantity", "price", "tax"
    ).agg(
        count("*").alias("rows"),
        F.sum(sale_value()).alias("revenue"),
        F.max(struct(*LANDING_ORDER)).alias("last_landed"),
    )
    key_totals = variants.groupBy("transaction_id").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("variant_count"),
        F.sum(when(col("revenue").isNotNull(), col("rows"))).alias("valued_rows"),
        F.sum("revenue").alias("revenue"),
        F.max(struct("last_landed.*", sale_value().alias("value"))).alias("kept"),
    )
    has_dropped_revenue = col("valued_rows") > col("kept.value").isNotNull().cast("int")
    revenue_at_risk = when(
        has_dropped_revenue, col("revenue") - coalesce("kept.value", lit(0))
    )
    return key_totals.filter("row_count > 1").select(
        "transaction_id",
        "row_count",
        "variant_count",
        col("kept.source_transaction_id").alias("kept_source_id"),
        round_to_cents(revenue_at_risk).alias("revenue_at_risk"),
    )


def find_ambiguous_keys(silver: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Return ids whose distinct natural keys concatenate to the same string. `keys` maps `key_kind` to key column."""
    variants = (
        silver.groupBy(*NATURAL_KEYS[key])
        .count()
        .select(lit(kind).alias("key_kind"), key_of(key).alias("id"), "count")
        for kind, key in keys.items()
    )
    return (
        union_all(variants)
        .groupBy("key_kind", "id")
        .agg(count("*").alias("variant_count"), F.sum("count").alias("row_count"))
        .filter("variant_count > 1")
    )
