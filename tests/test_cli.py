"""End-to-end CLI tests, from input files to printed output and exit codes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tests.samples import (
    HEADER,
    csv_line,
    make_feed_row,
    landed,
    make_sale,
    write_export,
    write_tables,
)


@pytest.fixture
def command(spark, capsys):
    def run(*args, exit_code: int = 0) -> str:
        assert main(list(map(str, args))) == exit_code
        return "".join(capsys.readouterr())

    return run


@pytest.fixture
def given(tmp_path) -> Path:
    rules = [
        {
            "rule_id": 7,
            "source_name": "transaction_fct",
            "field_name": "quantity",
            "check_kind": "not_null",
        }
    ]
    tables = {
        "customer_transactions": [landed("1", quantity=None)],
        "transaction_feed": [make_feed_row(1, "1")],
    }
    return Path(write_tables(tmp_path / "given", **tables, check_rules=rules))


def test_run_builds_queryable_revenue_mart_from_exports(command, tmp_path):
    warehouse = tmp_path / "warehouse"
    inbox = tmp_path / "inbox"
    write_export(
        inbox / "sales.csv",
        1,
        HEADER,
        csv_line(make_sale("1", price="Two Hundred")),
        csv_line(make_sale("T2")),
    )
    assert "pass    agg_sales_monthly" in command(
        "run", warehouse, inbox, "--gate-from"
    )
    assert "421.00" in command(
        "sql", warehouse, "SELECT * FROM data_marts.agg_sales_monthly"
    )


def test_import_build_check_upsert_and_maintenance_workflow(command, given, tmp_path):
    warehouse = tmp_path / "warehouse"
    feed = given / "transaction_feed.parquet"
    rules = given / "check_rules.parquet"
    command("import", warehouse, given / "customer_transactions.parquet")
    command("build", warehouse, "--select", "missing_quantity", "transaction_fct")
    assert "some rules fail" in command("check", warehouse, rules, exit_code=1)

    command("replay", warehouse, feed)
    assert "pass" in command("check", warehouse, rules)
    command("stream", warehouse, feed)
    command("feed", warehouse, feed, "--null-placeholders")
    assert "resolved" in command("release", warehouse)

    command("compact", warehouse)
    # The check totals still depend on the first fact table version, so it is retained until the next build.
    assert "transaction_fct/v1-" not in command(
        "obsolete", warehouse, "--keep-versions", 1
    )
    command("build", warehouse, "--select", "transaction_fct")
    assert "transaction_fct/v1-" in command("obsolete", warehouse, "--keep-versions", 1)
    command("dump", warehouse, "transaction_fct", tmp_path / "dump")
    assert "2024-01-15,2,10.5000" in "".join(
        path.read_text() for path in (tmp_path / "dump").glob("*.csv")
    )


def test_streams_exports_and_includes_streaming_tables_in_maintenance(
    command, tmp_path
):
    warehouse = tmp_path / "warehouse"
    inbox = tmp_path / "inbox"
    for hour in (1, 2):
        write_export(inbox / f"{hour}.csv", hour, "transaction_id", f"sale{hour}")
        assert f"sale{hour}" in command("stream", warehouse, inbox, "--job", "exports")
    command("compact", warehouse)
    assert "exports/accepted_rows/v2-" in command(
        "obsolete", warehouse, "--keep-versions", 1
    )


def test_external_landing_table_supports_rule_gates_describe_and_trial_builds(
    command, given, tmp_path
):
    warehouse = tmp_path / "warehouse"
    landing = given / "customer_transactions.parquet"
    gate_args = "--gate-from", "--rules", given / "check_rules.parquet"
    assert "error   transaction_fct" in command(
        "build", warehouse, "--landing-table", landing, *gate_args, exit_code=1
    )
    command("rules", "--output", tmp_path / "standard")
    assert "warn    agg_sales_monthly" in command(
        "build", warehouse, "--gate-from", "--rules", tmp_path / "standard"
    )
    assert "The units sold, as delivered." in command("describe", warehouse)
    change_args = "--change", "transaction_fct", "tallyhouse.models.gold:distinct_facts"
    assert "deferred" in command("try", warehouse, "kim", *change_args)


def test_query_persists_side_outputs_in_store_directory(command, tmp_path):
    for hour in (0, 1):
        rows = [landed(str(i), hours=i, price="$1") for i in range(hour + 1)]
        data_dir = write_tables(tmp_path / f"hour{hour}", customer_transactions=rows)
        command(
            "query",
            "approx_distinct_customers",
            data_dir,
            "--store",
            tmp_path,
            "--output",
            tmp_path / f"out{hour}",
        )
    assert set(pq.read_table(tmp_path / "out1")["fact_rows"].to_pylist()) == {2}
    command("query", "strict_cast_failures", data_dir, "--store", tmp_path)
    assert pq.read_table(tmp_path / "invalid_values")["raw_text"].to_pylist() == [
        "$1",
        "$1",
    ]


def test_query_writes_full_result(command, given, tmp_path):
    command("query", "parse_dates", given, "--output", tmp_path / "dates")
    assert pq.read_table(tmp_path / "dates")["outcome"].to_pylist() == ["ok"]


def test_build_without_landing_data_reports_clear_error(command, tmp_path):
    assert "error: nothing is published" in command("build", tmp_path, exit_code=1)
