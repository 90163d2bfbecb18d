"""Tests that building a dimension from a large table shuffles its members once and prunes unused columns."""

import pytest

from tallyhouse.models.gold import LOCATIONS, PRODUCTS
from tallyhouse.models.silver import transaction_changes
from tallyhouse.queries.inputs import Inputs
from tests.comparison import rows_of
from tests.samples import landed, long_names, write_tables
from tests.traffic import measure_shuffle

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_MEMBERS = 3_000


def test_only_members_with_colliding_ids_are_shuffled_twice(spark, tmp_path):
    city_sql = "CASE id WHEN 0 THEN 'a-b' WHEN 1 THEN 'a' WHEN 2 THEN NULL ELSE sha2(string(id), 512) END AS customer_city"
    locations_df = spark.range(NUM_MEMBERS + 1).selectExpr(
        city_sql, "if(id = 1, 'b-c', 'c') AS customer_country"
    )
    locations_df.write.parquet(str(tmp_path / "silver"))
    members_df = LOCATIONS.members(spark.read.parquet(str(tmp_path / "silver")))

    assert measure_shuffle(spark, members_df.collect).bytes < 200 * NUM_MEMBERS
    assert rows_of(members_df, "city", "country") == rows_of(
        locations_df.filter("NOT customer_city <=> 'a-b'")
    )


def test_product_dimension_from_duplicate_sales_does_not_shuffle_customer_columns(
    spark, tmp_path
):
    sales = [
        landed(str(i), product_name=f"Lamp {i % 3}", **long_names(i))
        for i in range(NUM_MEMBERS)
    ]
    rows = sales + [sale | {"transaction_id": f"T{i}"} for i, sale in enumerate(sales)]
    bronze_df = Inputs(spark, write_tables(tmp_path, customer_transactions=rows)).landed
    products_df = PRODUCTS.members(transaction_changes(bronze_df))

    assert measure_shuffle(spark, products_df.collect).bytes < 100 * NUM_MEMBERS
    assert rows_of(products_df, "name") == [("Lamp 0",), ("Lamp 1",), ("Lamp 2",)]
