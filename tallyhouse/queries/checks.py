"""Data quality checks and reconciliations for the warehouse models and raw tables."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tallyhouse.models import silver
from tallyhouse.models.gold import DIMENSIONS
from tallyhouse.models.marts import MARTS, totals_per_key
from tallyhouse.models.registry import BRONZE, CALENDAR, FACTS, SILVER
from tallyhouse.operators.frames import literal_rows
from tallyhouse.operators.merge import high_water_mark
from tallyhouse.quality import reconciliation, suite
from tallyhouse.quality.checks import find_failing_values, run_checks
from tallyhouse.quality.declared_rules import run_declared_rules
from tallyhouse.queries.inputs import Inputs
from tallyhouse.session import run_concurrently
from tallyhouse.sources.rows import get_latest_rows


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null checks on the required fields of every layer.

    Returns one row per model and field. Up to 20 nulls is a warning; more than 20 is an error.
    """
    results = run_checks(
        _initial_models(Inputs(spark, data_dir)), suite.NOT_NULL_CHECKS
    )
    return results.select("model_name", "field_name", "row_count", "failures", "status")


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in fields that should be unique.

    Returns one row per model, field and value, with its row count.
    """
    return find_failing_values(
        _initial_models(Inputs(spark, data_dir)), suite.UNIQUE_CHECKS
    )


def relationships_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the fact table, after a complete build and after merging only the facts.

    Readers see the second state if a run stops after updating the facts but before updating the dimensions.
    """
    inputs = Inputs(spark, data_dir)
    states = {"complete": col("before"), "facts_ahead": col("after")}
    return suite.find_orphans_by_state(
        inputs.facts_around_feed(), states, _load_dimensions(inputs)
    )


def quality_report(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run all warehouse checks and write the report to `store`.

    Returns one row per check, with its failure count, threshold and status ('pass', 'warn' or 'error').
    """
    inputs = Inputs(spark, data_dir, store)
    models = _initial_models(inputs)

    def run_model_checks(model_name: str) -> list[Row]:
        checks = [
            check for check in suite.WAREHOUSE_CHECKS if check.model_name == model_name
        ]
        return suite.run_warehouse_checks(models, checks).collect()

    model_results = run_concurrently(
        spark, (partial(run_model_checks, name) for name in suite.REQUIRED_FIELDS)
    )
    report = literal_rows(spark, chain(*model_results), **suite.REPORT_COLUMNS)
    return inputs.output_table("quality_report").replace(report).read()


def declared_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run user-defined rules against the landing table and the feed, each with its own threshold.

    Returns one row per rule. A rule with an unknown reference is marked 'invalid' and doesn't block the others.
    """
    inputs = Inputs(spark, data_dir)
    return run_declared_rules(
        inputs.rules,
        {"customer_transactions": inputs.landed, "transaction_feed": inputs.feed},
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's revenue with the fact table.

    Differences come from facts with no match in the mart's dimension and from rounding each group to cents.
    """
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_marts(inputs.facts, _load_dimensions(inputs))


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare facts merged incrementally from the feed with a full rebuild from the same landing table.

    Returns one row per mismatched key. The affected revenue indicates when a full refresh is due.
    """
    inputs = Inputs(spark, data_dir)
    feed_silver = silver.transaction(get_latest_rows(inputs.feed))
    return reconciliation.find_fact_drift(
        inputs.silver, feed_silver, high_water_mark(inputs.landed)
    )


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published months an incremental run over the feed restates, and by how much.

    Late-arriving and corrected sales change months that were already reported, so consumers need to be notified.
    """
    inputs = Inputs(spark, data_dir)
    return reconciliation.find_restated_months(
        inputs.facts_around_feed(), inputs.calendar
    )


def _load_dimensions(inputs: Inputs) -> dict[str, DataFrame]:
    return {dim.name: inputs.members(dim) for dim in DIMENSIONS} | {
        CALENDAR: inputs.calendar
    }


def _initial_models(inputs: Inputs) -> dict[str, DataFrame]:
    """Return the models of an initial build. Rows are cleaned once, and fact checks run on the silver columns."""
    cleaned = inputs.scratch.stage(inputs.silver.select(*silver.SILVER_COLUMNS))
    shared_dfs = [
        totals_per_key(cleaned),
        *(dim.members(cleaned) for dim in DIMENSIONS),
    ]
    totals, *dim_dfs = run_concurrently(
        inputs.spark, (partial(inputs.scratch.stage, df) for df in shared_dfs)
    )
    dimensions = {dim.name: df for dim, df in zip(DIMENSIONS, dim_dfs, strict=True)} | {
        CALENDAR: inputs.calendar
    }
    marts = {
        mart.name: mart.revenue_from_totals(totals, dimensions[mart.dimension])
        for mart in MARTS
    }
    return {BRONZE: inputs.landed, SILVER: cleaned, FACTS: cleaned} | dimensions | marts
