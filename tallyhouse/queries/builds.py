"""End-to-end runs of the ELT job and complete warehouse builds."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, percentile_approx

from tallyhouse.models.gold import FACT_COLUMNS, distinct_facts
from tallyhouse.models.marts import BY_COUNTRY, BY_CUSTOMER, MONTHLY
from tallyhouse.models.registry import (
    CALENDAR,
    FACTS,
    INCREMENTAL_MODELS,
    LAYERS,
    build_empty_models,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.plans import reports
from tallyhouse.plans.backlog import replay_backlog
from tallyhouse.plans.build import QualityGateError
from tallyhouse.plans.elt import (
    BUILD_TIMEOUT_SECONDS,
    RetryPolicy,
    build_with_timeout,
    run_elt,
)
from tallyhouse.plans.trial import TrialBuild
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.declared_rules import rules_to_checks, checks_to_rules
from tallyhouse.quality.suite import RELATIONSHIP_CHECKS
from tallyhouse.queries.inputs import Inputs
from tallyhouse.session import run_concurrently

# Queries run interactively, so retry a failed stage within seconds.
_FAST_RETRY_POLICY = RetryPolicy(first_pause=1)

# The user can cancel an interactive run, so it needs no timeout.
_run_interactive = partial(run_elt, seconds=None, retry=_FAST_RETRY_POLICY)


def elt_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ELT job on an empty warehouse and return the published monthly mart.

    This is the initial load of a new deployment: load every export, then build and check all eleven models.
    """
    warehouse = Inputs(spark, data_dir).empty_warehouse()
    _run_interactive(spark, data_dir, warehouse.location)
    return warehouse.read(MONTHLY.name)


def elt_hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ELT job on an existing warehouse, merging the exports incrementally, and return the union of the marts.

    The result has one row per `mart` and `group_key`, which is a month, a customer id or a country.
    """
    warehouse = _prebuilt_warehouse(Inputs(spark, data_dir))
    _run_interactive(spark, data_dir, warehouse.location)
    return _union_marts(warehouse)


def elt_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split an hourly run into three invocations that share only persisted state, and return the resulting facts.

    The first stops after loading the earlier files, and the second after merging silver but before gold.
    """
    inputs = Inputs(spark, data_dir)
    location = _prebuilt_warehouse(inputs).location
    files = inputs.exports.files()
    median_files = files.filter(
        col("received_at") == files.agg(percentile_approx("received_at", 0.5)).scalar()
    )
    received_at, file_id = median_files.agg(
        F.min("received_at").cast("string"), F.min("file_id")
    ).first()
    run_job = partial(_run_interactive, spark, data_dir, location)
    run_job(through_file=(received_at, file_id), stop_after="bronze")
    run_job(stop_after="silver")
    run_job()
    return Warehouse(spark, location).read(FACTS).select(*FACT_COLUMNS)


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check every model for production, and list the published models.

    The result has one row per model, with the row count obtained by reading it back.
    """
    warehouse = Inputs(spark, data_dir).new_warehouse()
    warehouse.build()
    return reports.model_inventory(warehouse).drop("target_name")


def warehouse_incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into an existing warehouse, run an incremental build, and summarize each merge.

    The result has one row per incremental table. A merge replaces a key's existing duplicates with a single row, so
    a table can grow by less than the number of inserted keys.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _prebuilt_warehouse(inputs)
    warehouse.landing.upsert_feed(inputs.feed)
    return reports.merge_summary(warehouse, warehouse.build())


def increment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into an existing warehouse and check only the rows that the next build ingests and writes.

    In a full-table report, historical failures would obscure those of a single batch.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _prebuilt_warehouse(inputs)
    warehouse.landing.upsert_feed(inputs.feed)
    warehouse.build(check_changes_only=True)
    return warehouse.check_results.read().drop("checked_at")


def warehouse_gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three warehouses with quality gates starting at bronze, silver and gold, and report model statuses.

    The result has one row per setting and model. A model is 'skipped' if an upstream model has an error or was skipped.
    """
    inputs = Inputs(spark, data_dir)

    def run_gated_build(layer: str) -> DataFrame:
        warehouse = inputs.new_warehouse()
        try:
            result = warehouse.build(gate_from=layer)
        except QualityGateError as exc:
            result = exc.result
        return reports.model_statuses(warehouse, result).select(
            lit(layer).alias("gate_from"), "*"
        )

    return union_all(
        run_concurrently(
            spark,
            (partial(run_gated_build, layer) for layer in ("bronze", "silver", "gold")),
        )
    )


def declared_gate_run(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[DataFrame] = (),
    seconds: float | None = BUILD_TIMEOUT_SECONDS,
) -> DataFrame:
    """Upsert the feed into an existing warehouse, build once per table in `rules`, and union the marts after each run.

    A run is 'held' if any rule reports an error, leaving the published marts unchanged. By default, the first run
    requires every fact to match all four dimensions, and the second allows dates missing from the calendar.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _prebuilt_warehouse(inputs)
    warehouse.landing.upsert_feed(inputs.feed)
    lenient_checks = [
        check for check in RELATIONSHIP_CHECKS if check.parent_name != CALENDAR
    ]
    rules = rules or [
        checks_to_rules(spark, checks)
        for checks in (RELATIONSHIP_CHECKS, lenient_checks)
    ]
    empty_models = build_empty_models(spark)
    snapshots = []
    for run_no, rule_set in enumerate(rules, start=1):
        gate_options = {
            "checks": rules_to_checks(rule_set, empty_models),
            "gate_from": LAYERS[0],
        }
        try:
            build_with_timeout(
                warehouse, seconds=seconds, retry=_FAST_RETRY_POLICY, **gate_options
            )
            outcome = "published"
        except QualityGateError:
            outcome = "held"
        run_columns = lit(run_no).alias("run_no"), lit(outcome).alias("outcome")
        snapshots.append(_union_marts(warehouse).select(*run_columns, "*"))
    return union_all(snapshots)


def changed_models_build(
    spark: SparkSession,
    data_dir: str,
    changes: Mapping[str, Callable[..., DataFrame]] | None = None,
    user: str = "analyst",
) -> DataFrame:
    """Build only changed and downstream models, reading other tables from production, and report the differences.

    The default change removes exact duplicates from the fact table.
    """
    trial = TrialBuild(
        _prebuilt_warehouse(Inputs(spark, data_dir)),
        user,
        changes or {FACTS: distinct_facts},
    )
    return trial.differences(trial.build())


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check the warehouse, and return the data dictionary of the published models.

    The result has one row per model field, with model and field descriptions, check kinds and null count.
    """
    warehouse = Inputs(spark, data_dir).new_warehouse()
    warehouse.build()
    return reports.data_dictionary(warehouse)


def warehouse_dev_build(
    spark: SparkSession, data_dir: str, user: str = "analyst"
) -> DataFrame:
    """Upsert the feed, build a user's dev warehouse, and list its models alongside production, which is not rebuilt.

    Both read the same landing table, so the bronze view is the only production model that reflects the feed.
    """
    inputs = Inputs(spark, data_dir)
    production = _prebuilt_warehouse(inputs)
    production.landing.upsert_feed(inputs.feed)
    development = Warehouse(spark, production.location, "dev", user)
    development.build()
    return (
        reports.model_inventory(production)
        .unionByName(reports.model_inventory(development))
        .drop("materialization")
    )


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the incremental tables and report the keys removed and added.

    Merges never delete and they skip late-arriving rows, so a table drifts from its source until it is refreshed.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _prebuilt_warehouse(inputs)
    warehouse.landing.upsert_feed(inputs.feed)
    warehouse.build(INCREMENTAL_MODELS, checks=())
    return reports.refresh_summary(
        warehouse, warehouse.build(INCREMENTAL_MODELS, checks=(), full_refresh=True)
    )


def hourly_backlog_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts as if the feed had been processed in hourly runs, with the hour that last wrote each row."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    warehouse.build([FACTS], checks=())
    replay_backlog(warehouse.table(FACTS), inputs.feed)
    return warehouse.read(FACTS).select(*FACT_COLUMNS, "last_run_hour")


def _union_marts(warehouse: Warehouse) -> DataFrame:
    """Union the currently published snapshots of the three marts. Later builds don't change the result."""
    group_keys = (
        (MONTHLY, format_string("%04d-%02d", "year", "month")),
        (BY_CUSTOMER, col("customer_id")),
        (BY_COUNTRY, col("country")),
    )
    return union_all(
        warehouse.read(mart.name)
        .select(lit(mart.name), key, mart.measure)
        .toDF("mart", "group_key", "revenue")
        for mart, key in group_keys
    )


def _prebuilt_warehouse(inputs: Inputs) -> Warehouse:
    """Build all tables and views from the input landing table, as the starting state for a later run."""
    warehouse = inputs.new_warehouse()
    warehouse.build(checks=())
    return warehouse
