"""Tests for quality gates: checks never block an ungated build, and a gated build never exposes failing rows."""

import time
from concurrent.futures import wait

import pytest

from tallyhouse.models.marts import BY_COUNTRY, MARTS
from tallyhouse.models.registry import (
    BRONZE,
    CALENDAR,
    FACTS,
    MODELS,
    SILVER,
    build_empty_models,
)
from tallyhouse.operators.frames import DataValidationError
from tallyhouse.plans import build as build_module
from tallyhouse.plans.build import QualityGateError
from tallyhouse.plans.catalog import publish_to_catalog
from tallyhouse.plans.elt import RetryPolicy, build_with_timeout
from tallyhouse.plans.trial import TrialBuild
from tallyhouse.plans.upkeep import find_obsolete_paths
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.checks import NOT_NULL, RELATIONSHIPS, UNIQUE, Check
from tallyhouse.quality.declared_rules import rules_to_checks, checks_to_rules
from tallyhouse.quality.suite import run_warehouse_checks
from tallyhouse.session import JobPool
from tests.comparison import rows_of
from tests.samples import upsert_feed_rows, make_feed_row, landed, seed_landing


def read_published_marts(warehouse: Warehouse) -> list:
    """Return the rows of all three marts, asserting that the Python API, session views and catalog agree."""
    mart_rows = [rows_of(warehouse.read(mart.name)) for mart in MARTS]
    for get_table_name in (warehouse.views.sql_name, "data_marts.{}".format):
        assert [
            rows_of(warehouse.spark.table(get_table_name(mart.name))) for mart in MARTS
        ] == mart_rows
    return mart_rows


def test_early_check_errors_do_not_block_ungated_build(warehouse, monkeypatch):
    class BlockingJobPool(JobPool):
        """Job pool that waits for each stage's checks to finish before the next stage starts."""

        def submit(self, *args):
            wait([future := super().submit(*args)])
            return future

    monkeypatch.setattr(build_module, "JobPool", BlockingJobPool)
    seed_landing(warehouse, landed("1", quantity=None))
    failing_fields = {
        BRONZE: "quantity",
        SILVER: "quantity",
        FACTS: "quantity",
        CALENDAR: "date",
    }

    build = warehouse.build(
        checks=[Check(*model_field, NOT_NULL) for model_field in failing_fields.items()]
    )

    assert build.status == dict.fromkeys(MODELS, "pass") | dict.fromkeys(
        failing_fields, "error"
    )
    assert warehouse.published() == list(MODELS)


def test_failed_gate_leaves_marts_unchanged_until_next_successful_build(warehouse):
    seed_landing(warehouse, landed("1"))
    warehouse.build(checks=())
    publish_to_catalog(warehouse)
    initial_marts, (initial_fact_part,) = (
        read_published_marts(warehouse),
        warehouse.table(FACTS).current().parts,
    )
    invalid_values = {
        "price": "1000000",
        "transaction_date": "2099-01-01",
        "customer_email": None,
        "customer_country": None,
    }
    upsert_feed_rows(
        warehouse,
        make_feed_row(1, "2", **invalid_values),
        make_feed_row(2, "1", quantity=4.0),
    )

    for check in (
        Check("customer_dim", "email", NOT_NULL),
        Check(
            FACTS,
            "transaction_date",
            RELATIONSHIPS,
            parent_name=CALENDAR,
            parent_field="date",
        ),
        Check(BY_COUNTRY.name, "country", NOT_NULL),
    ):
        with pytest.raises(QualityGateError, match=check.model_name):
            warehouse.build(checks=[check], gate_from="gold")
        assert read_published_marts(warehouse) == initial_marts
    warehouse.table(FACTS).merge(warehouse.read(FACTS))
    assert not any(
        initial_fact_part.location in path
        for path in find_obsolete_paths(warehouse, keep_versions=1)
    )

    warehouse.build(checks=[Check(FACTS, "transaction_id", UNIQUE)], gate_from="gold")
    assert read_published_marts(warehouse)[MARTS.index(BY_COUNTRY)] == [
        ("Norland", 42),
        (None, 2_000_000),
    ]


def test_relationship_check_is_deferred_until_parent_is_built(warehouse):
    seed_landing(warehouse, landed("1"))
    check = Check(
        SILVER,
        "customer_id",
        RELATIONSHIPS,
        parent_name="customer_dim",
        parent_field="id",
    )
    for hour in (1, 2):
        upsert_feed_rows(warehouse, make_feed_row(hour, f"new{hour}", hour))
        build = warehouse.build(
            [SILVER, "customer_dim"], checks=[check], gate_from="bronze"
        )
        assert [row.status for row in build.checks] == ["pass"]


def test_rules_to_checks_keeps_strictest_duplicate_and_rejects_invalid_rules(spark):
    empty_models = build_empty_models(spark)
    strict_check = Check(FACTS, "load_timestamp", NOT_NULL, error_over=3)
    rules_df = checks_to_rules(
        spark, [Check(FACTS, "load_timestamp", NOT_NULL, error_over=9), strict_check]
    )
    assert rules_to_checks(rules_df, empty_models) == [strict_check]
    with pytest.raises(DataValidationError, match="colour"):
        rules_to_checks(
            checks_to_rules(spark, [Check(FACTS, "colour", UNIQUE)]), empty_models
        )


def test_incremental_checks_match_full_table_checks(warehouse):
    shared_contact = {"customer_email": "twice@shop.example", "customer_phone": "555"}
    seed_landing(
        warehouse,
        landed("1", **shared_contact),
        landed("2", **shared_contact, tax=None),
        landed("3", quantity=None),
    )
    warehouse.build()
    batches = [
        [
            make_feed_row(1, "2", **shared_contact),
            make_feed_row(2, "4", transaction_date="2099-01-01", customer_phone="555"),
        ],
        [
            make_feed_row(3, "3", hours=2),
            make_feed_row(
                4, "1", hours=2, **shared_contact, price=None, customer_country=None
            ),
        ],
    ]
    for rows in batches:
        upsert_feed_rows(warehouse, *rows)
        incremental_results = warehouse.build().checks
        full_results = run_warehouse_checks(
            {name: warehouse.read(name) for name in MODELS}
        ).collect()
        assert sorted(incremental_results) == sorted(full_results) and {
            row.status for row in full_results
        } == {"pass", "warn", "error"}


def test_hanging_build_is_cancelled_and_retried(warehouse):
    attempts = []

    def build_hanging_calendar(spark):
        attempts.append(time.monotonic())
        return spark.range(10**15, numPartitions=1).filter("xxhash64(id) = 0")

    hanging_build = TrialBuild(warehouse, "kim", {CALENDAR: build_hanging_calendar})
    with pytest.raises(TimeoutError):
        build_with_timeout(hanging_build, seconds=0.5, retry=RetryPolicy(first_pause=0))
    assert len(attempts) == 4 and hanging_build.published() == []
