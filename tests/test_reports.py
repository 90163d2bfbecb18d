"""Test report queries on small synthetic datasets against manually calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.queries import checks, cleaning, loading, sales
from tests.samples import LAST_LOAD, make_feed_row, landed, write_tables

# This customer's sales get the same surrogate key when their product and date match.
REPEAT_CUSTOMER = {"customer_email": "regular@shop.example", "customer_phone": None}


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given tables and return a set of rows with decimals formatted as strings."""

    def run_query(
        query, *landing_rows: dict, drop_column: str = "", **tables
    ) -> set[tuple]:
        data_dir = write_tables(
            tmp_path, customer_transactions=list(landing_rows), **tables
        )
        rows = query(spark, data_dir).drop(drop_column).collect()
        assert len(set(rows)) == len(rows)
        return {
            tuple(
                f"{value:f}" if isinstance(value, Decimal) else value for value in row
            )
            for row in rows
        }

    return run_query


def make_unit_sale(
    transaction_id: str, price: str | None, day: str | None = "2024-01-15", **overrides
) -> dict:
    """Create a landing row for a sale with a quantity of one."""
    return landed(
        transaction_id, quantity=1.0, price=price, transaction_date=day, **overrides
    )


def test_incremental_drift_classifies_stale_missing_and_different_rows(report):
    landing_rows = [
        make_unit_sale("moved", "1.005"),
        make_unit_sale("twin1", "2", **REPEAT_CUSTOMER),
        make_unit_sale("twin2", "3", **REPEAT_CUSTOMER),
        landed("same"),
    ]
    feed_rows = [
        make_feed_row(1, "moved", transaction_date="2024-02-01"),
        make_feed_row(2, "twin2", **REPEAT_CUSTOMER, quantity=1.0, price="4"),
        make_feed_row(3, "late", hours=0, quantity=None),
        make_feed_row(4, "same"),
    ]
    assert report(
        checks.incremental_drift,
        *landing_rows,
        transaction_feed=feed_rows,
        drop_column="transaction_id",
    ) == {
        ("stale", 1, 0, "1.01", None),
        ("different", 1, 2, "4.00", "6.00"),
        ("missing", 0, 1, None, None),
    }


def test_mart_reconciliation_accounts_for_excluded_dates_and_rounding(report):
    rows = [
        make_unit_sale("1", "1.005"),
        make_unit_sale("2", "2.005"),
        make_unit_sale("3", "-0.125", None),
        make_unit_sale("4", None, "2019-12-31"),
    ]
    assert report(checks.mart_reconciliation, *rows) == {
        ("agg_sales_monthly", "2.8850", 1, 2, "-0.1250", "3.01", "0.0000"),
        ("agg_sales_customer", "2.8850", 1, 0, "0.0000", "2.89", "0.0050"),
        ("agg_sales_country", "2.8850", 1, 0, "0.0000", "2.89", "0.0050"),
    }


def test_months_are_restated_when_count_or_rounded_revenue_changes(report):
    landing_rows = [
        make_unit_sale("twin1", "2", **REPEAT_CUSTOMER),
        make_unit_sale("twin2", "3", **REPEAT_CUSTOMER),
        make_unit_sale("slight", "1.001", "2024-03-01"),
    ]
    feed_rows = [
        make_feed_row(1, "twin2", **REPEAT_CUSTOMER, quantity=1.0, price="5"),
        make_feed_row(
            2, "slight", quantity=1.0, price="1.004", transaction_date="2024-03-01"
        ),
        make_feed_row(
            3, "refund", quantity=1.0, price="-0.005", transaction_date="2024-04-30"
        ),
        make_feed_row(4, "unvalued", quantity=None, transaction_date="2024-05-01"),
        make_feed_row(5, "undated", transaction_date=None),
    ]
    assert report(
        checks.monthly_revenue_restatement, *landing_rows, transaction_feed=feed_rows
    ) == {
        (2024, 1, 2, 1, "5.00", "5.00", "0.00"),
        (2024, 4, 0, 1, None, "-0.01", "-0.01"),
        (2024, 5, 0, 1, None, None, "0.00"),
    }


def test_rollup_rounds_revenue_and_counts_distinct_customers_per_level(report):
    rows = [
        make_unit_sale("1", "0.005", **REPEAT_CUSTOMER),
        make_unit_sale("2", "0.005", **REPEAT_CUSTOMER, customer_country=None),
        make_unit_sale("3", None, "2024-04-01", product_name=None),
        make_unit_sale("undated", "9", None),
    ]
    assert report(sales.sales_star_rollup, *rows) == {
        (4, 2024, 1, "Norland", "Lamp", 1, 1, "0.01"),
        (4, 2024, 1, None, "Lamp", 1, 1, "0.01"),
        (4, 2024, 2, "Norland", None, 1, 1, None),
        (3, 2024, 1, "Norland", None, 1, 1, "0.01"),
        (3, 2024, 1, None, None, 1, 1, "0.01"),
        (3, 2024, 2, "Norland", None, 1, 1, None),
        (2, 2024, 1, None, None, 2, 1, "0.01"),
        (2, 2024, 2, None, None, 1, 1, None),
        (1, 2024, None, None, None, 3, 2, "0.01"),
        (0, None, None, None, None, 3, 2, "0.01"),
    }


def test_daily_series_fills_gaps_and_resets_year_to_date_total(report):
    rows = [
        make_unit_sale("1", "1.004", "2023-12-31"),
        make_unit_sale("2", "2.001", "2024-01-01"),
        make_unit_sale("3", None, "2024-01-08"),
    ]
    days_without_sales = enumerate(
        ["Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"], start=2
    )
    assert report(
        sales.sales_daily_calendar,
        *rows,
        make_unit_sale("off the calendar", "9", "2099-01-01"),
    ) == {
        (date(2023, 12, 31), "Sunday", 53, 1, "1.00", "1.00", "1.00"),
        (date(2024, 1, 1), "Monday", 1, 1, "2.00", "3.01", "2.00"),
        *(
            (date(2024, 1, day), day_name, 1, 0, "0.00", "3.01", "2.00")
            for day, day_name in days_without_sales
        ),
        (date(2024, 1, 7), "Sunday", 1, 0, "0.00", "2.00", "2.00"),
        (date(2024, 1, 8), "Monday", 2, 1, "0.00", "0.00", "2.00"),
    }


def test_load_lateness_bucket_boundaries(report):
    dates_by_lag = {
        lag: str(LAST_LOAD.date() - timedelta(lag)) for lag in (-1, 0, 1, 2, 30, 31)
    }
    rows = [make_unit_sale(str(lag), "1", day) for lag, day in dates_by_lag.items()]
    assert report(
        sales.load_lateness,
        *rows,
        make_unit_sale("undated", "1", "soon", hours=-24 * 20),
    ) == {
        (date(2025, 3, 1), 6, 0, 1, 2, 2, 1, 31),
        (date(2025, 2, 1), 1, 1, 0, 0, 0, 0, None),
    }


def test_key_collision_keeps_latest_row_and_breaks_ties_by_greatest_id(report):
    dated_rows = [
        make_unit_sale("9", "1", **REPEAT_CUSTOMER),
        make_unit_sale("10", "0.005", **REPEAT_CUSTOMER),
        make_unit_sale("T1", "1", hours=-1, **REPEAT_CUSTOMER),
    ]
    undated_rows = [
        make_unit_sale(transaction_id, None, None, **REPEAT_CUSTOMER)
        for transaction_id in ("a", "B")
    ]
    assert report(
        cleaning.transaction_key_collisions,
        *dated_rows,
        *undated_rows,
        landed("alone"),
        drop_column="transaction_id",
    ) == {
        (3, 2, "9", "1.01"),
        (2, 1, "a", None),
    }


def test_price_outliers_differ_from_lower_median_by_more_than_a_factor_of_five(report):
    prices = ["1.99", "2", "9", "10", "11", "50", "-50.005", "500", "0", None]
    rows = [
        make_unit_sale(str(i), price, product_name=None)
        for i, price in enumerate(prices)
    ]
    assert report(sales.price_outliers, *rows, make_unit_sale("only lamp", "900")) == {
        ("0", None, "1.9900", "10.0000", "1.99"),
        ("6", None, "-50.0050", "10.0000", "-50.01"),
        ("7", None, "500.0000", "10.0000", "500.00"),
    }


def test_resent_file_detection_requires_same_lines_in_same_order(report):
    next_hour = LAST_LOAD + timedelta(hours=1)
    exports = {
        5: (LAST_LOAD, "ab"),
        7: (LAST_LOAD, "ab"),
        1: (next_hour, "ab"),
        2: (next_hour, "ba"),
        3: (next_hour, ""),
    }
    files = [
        {"file_id": file_id, "file_name": f"{file_id}.csv", "received_at": received_at}
        for file_id, (received_at, _) in exports.items()
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": line_text}
        for file_id, (_, file_lines) in exports.items()
        for line_no, line_text in enumerate(file_lines, start=1)
    ]
    assert report(loading.csv_resent_files, csv_files=files, csv_lines=lines) == {
        (7, "7.csv", LAST_LOAD, 2, 5, LAST_LOAD),
        (1, "1.csv", next_hour, 2, 5, LAST_LOAD),
    }
