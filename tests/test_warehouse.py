"""Test warehouse build outputs, write isolation and failure recovery."""

from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse.models import gold
from tallyhouse.models.marts import MARTS, MONTHLY
from tallyhouse.models.registry import (
    BRONZE,
    CALENDAR,
    FACTS,
    INCREMENTAL_MODELS,
    MODELS,
    QUARANTINE,
    SILVER,
)
from tallyhouse.models.silver import LANDING_ORDER
from tallyhouse.operators.frames import DataValidationError
from tallyhouse.plans.backlog import replay_backlog
from tallyhouse.plans.build import QualityGateError
from tallyhouse.plans.catalog import publish_to_catalog
from tallyhouse.plans.elt import RetryPolicy, run_elt
from tallyhouse.plans.increments import get_cursor
from tallyhouse.plans.inspection import marts_from_totals
from tallyhouse.plans.quarantine import release_resolved
from tallyhouse.plans.reports import data_dictionary
from tallyhouse.plans.trial import TrialBuild
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.suite import WAREHOUSE_CHECKS
from tallyhouse.queries.inputs import Inputs
from tallyhouse.schemas import FEED_SCHEMA, LANDING_SCHEMA, SchemaMismatchError
from tests.comparison import assert_same_rows, rows_of, run_reference_sql
from tests.samples import upsert_feed_rows, make_feed_row, make_df, landed, seed_landing


def table_versions(warehouse: Warehouse) -> dict[str, int]:
    return {
        name: warehouse.table(name).current().version
        for name in (*INCREMENTAL_MODELS, CALENDAR)
    }


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory):
    """Return a warehouse and the results of its initial and incremental builds."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("merged")))
    seed_landing(warehouse, landed("kept"), landed("corrected", quantity=None))
    initial_build = warehouse.build(checks=())
    upsert_feed_rows(
        warehouse,
        make_feed_row(1, "corrected", quantity=3.0),
        make_feed_row(2, "new", quantity=4.0),
    )
    return warehouse, initial_build, warehouse.build()


def test_only_written_rows_get_new_load_timestamp(merged):
    warehouse, *builds = merged
    first_load_time, second_load_time = (
        datetime.fromisoformat(build.load_time) for build in builds
    )
    for name in (SILVER, FACTS):
        assert rows_of(warehouse.read(name), "quantity", "load_timestamp") == [
            (2, first_load_time),
            (3, second_load_time),
            (4, second_load_time),
        ]
    assert sorted(rows_of(warehouse.read("customer_dim"), "load_timestamp")) == [
        (first_load_time,),
        (second_load_time,),
        (second_load_time,),
    ]


def test_every_check_is_recorded(merged):
    warehouse, _, build = merged
    assert (
        warehouse.check_results.read().count()
        == len(build.checks)
        == len(WAREHOUSE_CHECKS)
    )
    assert build.status == dict.fromkeys(MODELS, "pass")


def test_build_without_new_rows_writes_nothing(merged):
    warehouse = merged[0]
    warehouse.build(checks=())
    assert table_versions(warehouse) == dict.fromkeys(INCREMENTAL_MODELS, 2) | {
        CALENDAR: 1
    }


def test_dev_build_writes_only_to_user_schemas(spark, merged):
    root = Path(merged[0].location)
    paths_before = set(root.rglob("*"))
    Warehouse(spark, str(root), "dev", "kim").build(checks=())
    schemas = {
        path.relative_to(root).parts[:2]
        for path in set(root.rglob("*")) - paths_before
        if path.is_file()
    }
    assert schemas == {
        ("dev", f"kim_{layer}") for layer in ("bronze", "silver", "gold", "data_marts")
    }


def test_catalog_views_match_warehouse_reads(spark, merged):
    warehouse = merged[0]
    publish_to_catalog(warehouse)
    for model in MODELS.values():
        assert_same_rows(
            spark.table(f"{model.layer}.{model.name}"),
            warehouse.read(model.name).toArrow(),
        )


def test_marts_from_running_totals_equal_their_views(merged):
    warehouse = merged[0]
    for name, mart_df in marts_from_totals(
        warehouse, [mart.name for mart in MARTS]
    ).items():
        assert_same_rows(mart_df, warehouse.read(name).toArrow())


def test_descriptions_are_published_for_every_model_and_preserved_across_merges(
    spark, merged
):
    warehouse = merged[0]
    publish_to_catalog(warehouse)
    entries = sorted(
        data_dictionary(warehouse).collect(), key=lambda entry: entry.field_no
    )
    for name, model in MODELS.items():
        view = f"{model.layer}.{name}"
        columns = [
            column
            for column in spark.catalog.listColumns(view)
            if column.name not in LANDING_ORDER
        ]
        expected = [
            (spark.catalog.getTable(view).description, position, *column[:2])
            for position, column in enumerate(columns, 1)
        ]
        assert [
            entry[2:6] for entry in entries if entry.model_name == name
        ] == expected and all(map(all, expected))
    column_stats = {
        (entry.model_name, entry.field_name): entry[6:] for entry in entries
    }
    assert column_stats[FACTS, "customer_id"] == ("not_null,relationships", 3, 0)
    assert column_stats[QUARANTINE, "quantity"] == (None, 1, 1) and column_stats[
        CALENDAR, "date"
    ] == (None, 11_324, 1)


@pytest.mark.parametrize("user", [None, "", "../pro"])
def test_dev_target_rejects_missing_or_invalid_user(spark, tmp_path, user):
    with pytest.raises(ValueError, match="user"):
        Warehouse(spark, str(tmp_path), "dev", user)


def test_bronze_view_reflects_landing_table_without_materializing(warehouse):
    seed_landing(warehouse, landed("1"))
    warehouse.build([BRONZE], checks=())
    upsert_feed_rows(warehouse, make_feed_row(1, "2"))
    assert rows_of(warehouse.read(BRONZE), "transaction_id") == [("1",), ("2",)]
    assert not list(Path(warehouse.location, "pro").rglob("*.parquet"))


def test_bronze_view_fails_on_missing_landing_column(spark, warehouse):
    warehouse.landing.table.replace(
        make_df(spark, [landed("1")], LANDING_SCHEMA).drop("tax")
    )
    with pytest.raises(SchemaMismatchError):
        warehouse.build()
    assert warehouse.published() == []


def test_empty_initial_build_does_not_block_incremental_loads(warehouse):
    seed_landing(warehouse)
    warehouse.build([SILVER, FACTS], checks=())
    upsert_feed_rows(warehouse, make_feed_row(1, "1"))
    warehouse.build([SILVER, FACTS], checks=())
    assert warehouse.read(FACTS).count() == 1


def test_strict_build_rejects_invalid_values_but_allows_unrecognized_formats(warehouse):
    seed_landing(warehouse, landed("1", transaction_date="last week", price="plenty"))
    warehouse.build([SILVER], checks=(), strict=True)
    upsert_feed_rows(warehouse, make_feed_row(1, "2", transaction_date="31-02-2024"))
    with pytest.raises(DataValidationError, match="31-02-2024"):
        warehouse.build([SILVER], checks=(), strict=True)
    assert warehouse.read(SILVER).count() == 1
    assert rows_of(warehouse.invalid_values.read()) == [
        ("2", "transaction_date", "31-02-2024", None)
    ]


def test_quality_gate_error_skips_downstream_models(warehouse):
    seed_landing(
        warehouse,
        landed("1", customer_phone="555", tax=None),
        landed("2", customer_phone="555"),
    )
    with pytest.raises(QualityGateError, match=SILVER) as exc_info:
        warehouse.build(gate_from="bronze")
    built_statuses = {
        BRONZE: "warn",
        QUARANTINE: "pass",
        SILVER: "error",
        CALENDAR: "pass",
    }
    assert (
        exc_info.value.result.status
        == dict.fromkeys(MODELS, "skipped") | built_statuses
    )
    assert {path.name for path in Path(warehouse.location, "pro").glob("*/*")} == {
        *built_statuses,
        "check_results",
        "totals",
    }
    assert rows_of(
        warehouse.check_results.read().filter("status = 'error'"), "field_name"
    ) == [("customer_phone",)]


@pytest.mark.parametrize(
    "options", [{"gate_from": "tin"}, {"gate_from": "gold", "check_changes_only": True}]
)
def test_build_rejects_invalid_quality_gate_options(warehouse, options):
    with pytest.raises(ValueError, match="layer|whole tables"):
        warehouse.build(**options)


def test_incremental_builds_match_full_refresh(warehouse):
    seed_landing(warehouse, landed("first"))
    warehouse.build(INCREMENTAL_MODELS, checks=())
    for hour in (1, 2):
        updated_row = make_feed_row(hour, "first", hour, price=f"{hour}.25")
        new_row = make_feed_row(
            10 + hour,
            f"new{hour}",
            hour,
            product_name=f"Item {hour}",
            customer_city=None,
            quantity=None,
        )
        upsert_feed_rows(warehouse, updated_row, new_row)
        warehouse.build(INCREMENTAL_MODELS, checks=())
    refresh = warehouse.build(INCREMENTAL_MODELS, checks=(), full_refresh=True)
    for name in INCREMENTAL_MODELS:
        rebuilt_df = refresh.written_rows(name).drop("load_timestamp")
        assert rows_of(refresh.earlier_rows(name).drop("load_timestamp")) == rows_of(
            rebuilt_df
        )


def test_full_refresh_includes_late_rows_and_keeps_previous_snapshot_readable(
    warehouse,
):
    seed_landing(warehouse, landed("1"))
    warehouse.build([SILVER], checks=())
    upsert_feed_rows(warehouse, make_feed_row(1, "late", hours=-1))
    incremental_df = warehouse.build([SILVER], checks=()).after[SILVER].read()
    warehouse.build([SILVER], checks=(), full_refresh=True)
    assert (incremental_df.count(), warehouse.read(SILVER).count()) == (1, 2)


@pytest.mark.parametrize("take_late_rows", [False, True])
def test_late_rows_are_loaded_or_logged_after_compaction(
    warehouse, caplog, take_late_rows
):
    repeat_customer = {"customer_email": "twice@shop.example", "customer_phone": None}
    seed_landing(
        warehouse, landed("1", **repeat_customer), landed("2", **repeat_customer)
    )
    watermark = get_cursor(
        warehouse.build([SILVER, FACTS], checks=()).after[FACTS]
    ).mark
    upsert_feed_rows(warehouse, make_feed_row(1, "late", hours=-1, quantity=9.0))
    warehouse.landing.table.compact()

    build = warehouse.build([SILVER, FACTS], checks=(), take_late_rows=take_late_rows)

    assert (
        rows_of(warehouse.read(FACTS), "quantity")
        == [(2,), (2,)] + [(9,)] * take_late_rows
    )
    assert ("1 new rows" in caplog.text) != take_late_rows
    assert get_cursor(build.after[FACTS]).mark == watermark


def test_facts_built_without_silver_resume_from_watermark_once_silver_exists(warehouse):
    seed_landing(warehouse, landed("1"))
    warehouse.build([FACTS], checks=())
    upsert_feed_rows(warehouse, make_feed_row(1, "2", quantity=9.0))
    assert rows_of(
        warehouse.build([SILVER, FACTS], checks=()).written_rows(FACTS), "quantity"
    ) == [(9,)]


def test_released_rows_are_not_quarantined_again(warehouse):
    seed_landing(
        warehouse, landed("open", quantity=None), landed("completed", quantity=None)
    )
    warehouse.build([QUARANTINE], checks=())
    upsert_feed_rows(warehouse, make_feed_row(1, "completed"))
    release_resolved(warehouse)
    warehouse.build([QUARANTINE], checks=())
    assert rows_of(warehouse.read(QUARANTINE), "transaction_id") == [("open",)]


def test_resumed_backlog_replay_matches_single_replay(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    warehouse = inputs.new_warehouse()
    warehouse.build([FACTS], checks=())
    for through_hour in ("2025-03-09 03:00:00", None, None):
        replay_backlog(warehouse.table(FACTS), inputs.feed, through_hour)
    assert warehouse.table(FACTS).current().last_written().isEmpty()
    assert_same_rows(
        warehouse.read(FACTS).drop("load_timestamp"),
        run_reference_sql("hourly_backlog_replay", awkward_dir),
    )


def test_late_rows_for_replayed_hours_are_skipped_and_logged(spark, warehouse, caplog):
    seed_landing(warehouse, landed("1"))
    warehouse.build([FACTS], checks=())
    feed_rows = [make_feed_row(1, "2", hours=3), make_feed_row(2, "late", hours=2)]
    for row_count in (1, 1, 2):
        assert "passed over" not in caplog.text
        replay_backlog(
            warehouse.table(FACTS), make_df(spark, feed_rows[:row_count], FEED_SCHEMA)
        )
    assert (
        "1 new rows of the feed" in caplog.text and warehouse.read(FACTS).count() == 2
    )


def test_trial_build_writes_only_modified_and_downstream_models(warehouse):
    repeat_customer = {"customer_email": "twice@shop.example", "customer_phone": "555"}
    seed_landing(
        warehouse,
        landed("1", **repeat_customer),
        landed("2", **repeat_customer),
        landed("3", **repeat_customer),
        landed("4"),
    )
    warehouse.build(checks=())
    root = Path(warehouse.location)
    paths_before = set(root.rglob("*"))

    trial = TrialBuild(warehouse, "kim", {FACTS: gold.distinct_facts})
    diffs_by_model = {
        row.model_name: row[1:] for row in trial.differences(trial.build()).collect()
    }

    assert diffs_by_model[FACTS] == ("built", 4, 2, 2, 0, 0) and diffs_by_model[
        "agg_sales_customer"
    ] == ("built", 2, 2, 1, 1, 0)
    assert diffs_by_model[SILVER] == ("deferred", 4, None, None, None, None)
    written_paths = {
        path.relative_to(root).parts[:3]
        for path in set(root.rglob("*")) - paths_before
        if path.is_file()
    }
    assert {name for *_, name in written_paths} == {
        FACTS,
        *(mart.name for mart in MARTS),
        "check_results",
        "totals",
    }
    assert all(
        target == "dev" and schema.startswith("kim_")
        for target, schema, _ in written_paths
    )


def test_elt_run_recovers_from_failure_at_every_write(
    spark, awkward_dir, flaky_folders
):
    warehouse = Inputs(spark, awkward_dir).new_warehouse()
    warehouse.build(INCREMENTAL_MODELS, checks=())
    flaky_folders.add(warehouse.location)
    run_elt(
        spark,
        awkward_dir,
        warehouse.location,
        stop_after="gold",
        retry=RetryPolicy(retries=5, first_pause=0),
    )
    assert_same_rows(
        warehouse.landing.read(), run_reference_sql("csv_landing_load", awkward_dir)
    )
    assert_same_rows(
        warehouse.read(FACTS).drop("load_timestamp"),
        run_reference_sql("elt_run_resume", awkward_dir),
    )
    assert MONTHLY.name not in warehouse.published()


@pytest.mark.parametrize(
    ("failure", "pauses"), [(OSError, [60, 120, 200]), (DataValidationError, [])]
)
def test_retries_only_transient_failures_with_exponential_backoff(
    monkeypatch, failure, pauses
):
    sleep_durations = []
    monkeypatch.setattr("tallyhouse.plans.elt.sleep", sleep_durations.append)

    def raise_failure():
        raise failure

    with pytest.raises(failure):
        RetryPolicy(longest_pause=200).run("load", raise_failure)
    assert sleep_durations == pauses


def test_date_dim_contains_every_date_and_an_unknown_member(spark, tmp_path):
    assert_same_rows(gold.date_dim(spark), run_reference_sql("date_dim", str(tmp_path)))
    assert rows_of(
        gold.date_dim(spark, iso_weeks=True).filter("date = '2023-01-01'"),
        "week_of_year",
    ) == [(52,)]
