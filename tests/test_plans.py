"""Tests for physical plan properties that matter for performance on large tables."""

import re

import pytest

from tallyhouse.models import gold, silver
from tallyhouse.models.marts import MONTHLY
from tallyhouse.models.registry import BRONZE, CALENDAR, FACTS
from tallyhouse.plans.increments import next_increment
from tallyhouse.quality.checks import run_checks
from tallyhouse.quality.suite import NOT_NULL_CHECKS
from tallyhouse.queries import checks, loading, sales
from tallyhouse.queries.inputs import Inputs


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def inputs(spark, awkward_dir) -> Inputs:
    """Return the input tables in a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    return Inputs(session, awkward_dir)


def test_cleaning_uses_no_shuffles_joins_or_python_udfs(inputs, plan_of):
    assert not re.search(
        "Exchange|Join|Python", plan_of(silver.transaction(inputs.landed))
    )


def test_monthly_revenue_reads_three_columns(inputs, plan_of):
    plan = plan_of(sales.sales_monthly_unknown_date(inputs.spark, inputs.folder))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<transaction_date:string,quantity:double,price:string>"
    ]


def test_dimension_deduplicates_before_hashing_sorting_or_shuffling(inputs, plan_of):
    before_shuffle = plan_of(inputs.members(gold.CUSTOMERS)).rsplit("Exchange", 1)[1]
    assert "HashAggregate" in before_shuffle and not re.search(
        "md5|Sort", before_shuffle
    )


def test_incremental_read_scans_only_new_files_and_pushes_down_high_water_mark(
    inputs, plan_of
):
    landing = inputs.new_warehouse().landing
    cursor = next_increment(BRONZE, landing.table.current(), None).reached
    landing.upsert_feed(inputs.feed)
    snapshot = landing.table.current()
    increment_df = next_increment(BRONZE, snapshot, cursor).rows
    assert set(increment_df.inputFiles()) == set(snapshot.last_written().inputFiles())
    assert re.search(
        r"PushedFilters: .*GreaterThan\(load_timestamp", plan_of(increment_df)
    )


def test_mart_uses_plain_fact_scan_after_ten_merges(inputs, plan_of):
    warehouse = inputs.new_warehouse()
    warehouse.build([FACTS, CALENDAR, MONTHLY.name], checks=())
    fact_table = warehouse.table(FACTS)
    for digit in range(10):
        fact_table.merge(
            fact_table.read()
            .filter(f"transaction_id LIKE '{digit}%'")
            .dropDuplicates(["transaction_id"])
        )
    plan = plan_of(warehouse.read(MONTHLY.name))
    assert "transaction_id" not in plan and plan.count("FileScan") == 2


def test_reading_table_with_pending_merges_does_not_shuffle(inputs, plan_of):
    landing = inputs.new_warehouse().landing
    for _ in range(2):
        landing.upsert_feed(inputs.feed)
    assert landing.table.current().pending and "hashpartitioning" not in plan_of(
        landing.read()
    )


def test_checks_reuse_cleaned_rows_and_count_nulls_without_grouping(inputs, plan_of):
    assert "md5" not in plan_of(checks.not_null_check(inputs.spark, inputs.folder))
    bronze_checks = [check for check in NOT_NULL_CHECKS if check.model_name == BRONZE]
    plan = plan_of(run_checks({BRONZE: inputs.landed}, bronze_checks))
    assert plan.count("FileScan") == 1 and "hashpartitioning" not in plan


def test_csv_lines_are_scanned_and_shuffled_once(inputs, plan_of):
    records_df = loading.land_csv(inputs.spark, inputs.folder)
    records_df.collect()
    plan = plan_of(records_df)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_top_customers_applies_partial_limit_before_shuffling_by_country(
    inputs, plan_of
):
    plan = plan_of(sales.top_customers_by_country(inputs.spark, inputs.folder))
    assert re.search(
        r"Exchange hashpartitioning\(country#\d+, \d+\).*\n.*WindowGroupLimit .* Partial",
        plan,
    )
