"""Compare estimates with exact results, using enough synthetic sales to force every sketch to approximate."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyhouse.analytics import sketches
from tallyhouse.models.gold import CALENDAR_END, CALENDAR_START, DIMENSIONS, LOCATIONS
from tallyhouse.queries import sales
from tallyhouse.queries.inputs import Inputs
from tests.comparison import run_reference_sql
from tests.samples import make_edge_case_tables, landed, write_tables

NUM_ROWS = 40_000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write skewed sales data: one customer has a third of the rows and another has exactly 1%."""
    rng = random.Random(5)
    rows = make_edge_case_tables()["customer_transactions"]
    rows += [landed("unpriced", product_name="Gift", price=None)]
    rows += [landed("dearest", product_name="Island", price="99999999999999.9999")]
    for i in range(NUM_ROWS - len(rows)):
        customer = (
            "borderline"
            if i < NUM_ROWS // 100
            else "hot" if i % 3 == 0 else rng.randrange(30_000)
        )
        overrides = {
            "customer_email": f"{customer}@shop.example",
            "customer_phone": None,
            "customer_country": rng.choice(["Norland", "Norland", "Sudmark", None]),
            "customer_city": f"Town {int(rng.paretovariate(0.5))}",
            "product_name": f"Item {int(rng.paretovariate(1))}",
            "transaction_date": f"2024-0{rng.randrange(1, 4)}-15",
            "price": f"{rng.lognormvariate(3, 2) - 5:.4f}",
        }
        rows.append(landed(f"n{i}", **overrides))
    return write_tables(tmp_path_factory.mktemp("sales"), customer_transactions=rows)


@pytest.fixture(scope="module")
def facts(data_dir) -> list[dict]:
    country_by_location_id = {
        location["id"]: location["country"]
        for location in run_reference_sql("location_dim", data_dir).to_pylist()
    }
    rows = run_reference_sql("transaction_fct", data_dir).to_pylist()
    return [
        fact | {"country": country_by_location_id[fact["customer_location_id"]]}
        for fact in rows
    ]


def assert_customers_are_close(estimates: list, facts: list[dict]) -> None:
    customer_ids_by_group = defaultdict(list)
    for fact in facts:
        day = fact["transaction_date"]
        country = fact["country"]
        if day and CALENDAR_START <= day <= CALENDAR_END:
            month = day.replace(day=1)
            groups = [
                ("month_country", month, country),
                ("month", month, None),
                ("country", None, country),
            ]
            for group in (*groups, ("all", None, None)):
                customer_ids_by_group[group].append(fact["customer_id"])
    assert len(estimates) == len(customer_ids_by_group)
    for row in estimates:
        customer_ids = customer_ids_by_group[row.grain, row.month_start, row.country]
        assert row.fact_rows == len(customer_ids)
        assert row.customers == pytest.approx(len(set(customer_ids)), rel=0.05)


def test_distinct_customers_are_within_five_percent(spark, data_dir, facts):
    assert_customers_are_close(
        sales.approx_distinct_customers(spark, data_dir).collect(), facts
    )


def test_merged_sketches_count_returning_customers_once(spark, data_dir, facts):
    inputs = Inputs(spark, data_dir)
    sketch_table = inputs.output_table("sketches")
    for batch_filter in ("transaction_id < '8'", "transaction_id >= '8'"):
        sketch_table.merge(
            sketches.build_customer_sketches(
                inputs.facts.filter(batch_filter),
                inputs.calendar,
                inputs.members(LOCATIONS),
            )
        )
    assert_customers_are_close(
        sketches.estimate_distinct_customers(sketch_table.read()).collect(), facts
    )


def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark, data_dir, facts):
    exact_counts = Counter(
        (dim.foreign_key, fact[dim.foreign_key]) for fact in facts for dim in DIMENSIONS
    )
    rows = sales.approx_heavy_keys(spark, data_dir).collect()
    estimated_counts = {
        (row.field_name, row.field_value): row.row_estimate for row in rows
    }
    assert (
        len(estimated_counts) == len(rows) and NUM_ROWS // 100 in exact_counts.values()
    )
    assert {
        key for key, count in exact_counts.items() if count >= NUM_ROWS / 100
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert (
            exact_counts[key] >= 0.009 * NUM_ROWS
            and 0 <= estimate - exact_counts[key] <= 0.001 * NUM_ROWS
        )


def test_price_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir, facts
):
    prices_by_product = defaultdict(list)
    for fact in facts:
        if fact["price"] is not None:
            prices_by_product[fact["product_id"]].append(fact["price"])
    rows = sales.approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row.product_id for row in rows) == sorted(prices_by_product)
    for row in rows:
        prices = sorted(prices_by_product[row.product_id])
        assert (
            row.price_count == len(prices) and row.p01 <= row.p50 <= row.p90 <= row.p99
        )
        for name, quantile in sketches.PRICE_QUANTILES.items():
            ranks = range(
                bisect_left(prices, row[name]) + 1, bisect_right(prices, row[name]) + 1
            )
            assert min(
                abs(rank - quantile * len(prices)) for rank in ranks
            ) <= 1 + 0.005 * len(prices)
