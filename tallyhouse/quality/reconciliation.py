"""Audits that reconcile two calculations of the same revenue."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import (
    EXACT_SUM_TYPE,
    REPORTED_TYPE,
    sale_value,
    round_to_cents,
)
from tallyhouse.models.gold import FACT_COLUMNS
from tallyhouse.models.marts import MARTS, Mart, totals_per_key, with_calendar_month
from tallyhouse.models.silver import LANDING_ORDER
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.merge import (
    flag_upsert_states,
    latest_per_key,
    filter_after_watermark,
)
from tallyhouse.operators.skew import look_up
from tallyhouse.storage.scratch import stage


def reconcile_marts(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per mart, splitting its revenue difference from the fact table into dropped facts and rounding."""
    totals = stage(totals_per_key(facts))
    return union_all(
        _reconcile_mart(mart, mart.own_totals(totals), dimensions[mart.dimension])
        for mart in MARTS
    )


def _reconcile_mart(
    mart: Mart, key_totals: DataFrame, dimension: DataFrame
) -> DataFrame:
    group_totals = (
        key_totals.join(
            mart.members(dimension).withColumn("matched", lit(True)),
            mart.foreign_key,
            "left",
        )
        .groupBy(*mart.groups, "matched")
        .agg(*(F.sum(name).alias(name) for name in ("rows", "valued_rows", "exact")))
    )
    is_unmatched = col("matched").isNull()
    totals = group_totals.agg(
        lit(mart.name).alias("mart"),
        _sum_or_zero(col("exact")).cast(EXACT_SUM_TYPE).alias("fact_revenue"),
        _sum_or_zero(col("rows") - col("valued_rows")).alias("unvalued_rows"),
        _sum_or_zero(when(is_unmatched, col("rows"))).alias("dropped_rows"),
        _sum_or_zero(when(is_unmatched, col("exact")))
        .cast(EXACT_SUM_TYPE)
        .alias("dropped_revenue"),
        _sum_or_zero(when(~is_unmatched, round_to_cents("exact")))
        .cast(REPORTED_TYPE)
        .alias("mart_revenue"),
    )
    rounding_gap = col("mart_revenue") + col("dropped_revenue") - col("fact_revenue")
    return totals.withColumn("rounding_gap", rounding_gap.cast(EXACT_SUM_TYPE))


def find_fact_drift(
    baseline: DataFrame, updates: DataFrame, watermark: str | None
) -> DataFrame:
    """Return keys whose facts differ between an incremental merge and a rebuild: 'stale', 'missing' or 'different'.

    `baseline` is silver from the initial build, which set the `watermark`. `updates` is silver for rows landed since.
    """
    columns = (*FACT_COLUMNS, *LANDING_ORDER)
    updates = stage(updates.select(*columns))
    upserts = latest_per_key(
        filter_after_watermark(updates, watermark, "landed_at"),
        ["transaction_id"],
        LANDING_ORDER,
    )
    # A rebuild replaces facts by source id. A merge replaces all existing facts for a key, resolved per key below.
    sides = ("built", "merged", "rebuilt")
    key_totals = (
        flag_upsert_states(
            _affected_rows(baseline.select(*columns), updates),
            updates,
            ["source_transaction_id"],
        )
        .withColumnsRenamed({"before": "built", "after": "rebuilt"})
        .unionByName(upserts.withColumn("merged", lit(True)), allowMissingColumns=True)
        .groupBy(*FACT_COLUMNS)
        .agg(*(count_if(side).alias(side) for side in sides))
        .groupBy("transaction_id")
        .agg(*map(_side_totals, sides))
        .withColumn(
            "stored",
            when(col("merged.rows") > 0, col("merged")).otherwise(col("built")),
        )
    )
    kind = (
        when(col("rebuilt.rows") == 0, "stale")
        .when(col("stored.rows") == 0, "missing")
        .otherwise("different")
    )
    return key_totals.filter("stored.differs").select(
        "transaction_id",
        kind.alias("drift_kind"),
        col("stored.rows").alias("stored_rows"),
        col("rebuilt.rows").alias("rebuilt_rows"),
        round_to_cents("stored.exact").alias("stored_revenue"),
        round_to_cents("rebuilt.exact").alias("rebuilt_revenue"),
    )


def _side_totals(side: str) -> Column:
    """Aggregate a key's distinct facts into one side's `rows`, `exact` revenue and `differs` (from a rebuild) flag."""
    return struct(
        F.sum(side).alias("rows"),
        F.sum(sale_value() * nullifzero(side)).alias("exact"),
        bool_or(col(side) != col("rebuilt")).alias("differs"),
    ).alias(side)


def _affected_rows(baseline: DataFrame, updates: DataFrame) -> DataFrame:
    """Return baseline rows matching the current or previous key of an updated transaction. No other key can drift."""
    superseded = baseline.join(updates, "source_transaction_id", "left_semi")
    affected_keys = stage(
        updates.unionByName(superseded).select("transaction_id").distinct()
    )
    return look_up(baseline, affected_keys, "transaction_id", "left_semi")


def find_restated_months(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return months whose fact count or published revenue a merge changes, given facts from `flag_upsert_states`."""
    sides = ("before", "after")
    daily_totals = facts.groupBy("transaction_date", *sides).agg(
        count("*").alias("rows"), F.sum(sale_value()).alias("exact")
    )
    revenue_change = zeroifnull("revenue_after") - zeroifnull("revenue_before")
    return (
        with_calendar_month(daily_totals, calendar)
        .groupBy("year", "month")
        .agg(
            *(
                _sum_or_zero(when(col(side), col("rows"))).alias(f"rows_{side}")
                for side in sides
            ),
            *(
                round_to_cents(F.sum(when(col(side), col("exact")))).alias(
                    f"revenue_{side}"
                )
                for side in sides
            ),
        )
        .filter(
            "rows_before <> rows_after OR revenue_before IS DISTINCT FROM revenue_after"
        )
        .withColumn("revenue_change", revenue_change.cast(REPORTED_TYPE))
    )


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
