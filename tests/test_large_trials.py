"""A trial run of a change on a large fact table counts every difference while shuffling little data."""

import pytest

from tallyhouse.models.gold import FACT_COLUMNS, distinct_facts
from tallyhouse.plans.trial import _diff_counts
from tests.comparison import rows_of
from tests.traffic import measure_shuffle

NUM_SALES = 20_000


@pytest.fixture
def facts(spark, tmp_path):
    """Return a Parquet-backed fact table with 50 duplicate rows."""
    key_exprs = (
        f"md5(concat('{name}', id % {NUM_SALES})) AS {name}"
        for name in FACT_COLUMNS[:4]
    )
    value_exprs = (
        "DATE '2024-01-31' AS transaction_date",
        "int(NULL) AS quantity",
        "2.5 AS price",
        "0.5 AS tax",
    )
    spark.range(NUM_SALES + 50).selectExpr(*key_exprs, *value_exprs).write.parquet(
        str(tmp_path / "facts")
    )
    return spark.read.parquet(str(tmp_path / "facts"))


def test_deduplicating_facts_does_not_shuffle_unique_rows(spark, facts, as_if_large):
    assert measure_shuffle(spark, distinct_facts(facts).collect).bytes < 32 * NUM_SALES
    assert rows_of(distinct_facts(facts)) == rows_of(facts.distinct())


def test_fact_diff_shuffles_fewer_bytes_than_hex_encoded_keys(spark, facts):
    diff_df = _diff_counts(facts, facts.unionByName(facts.limit(2)))
    assert measure_shuffle(spark, diff_df.collect).bytes < 2 * NUM_SALES * 4 * 28
    assert rows_of(diff_df) == [(NUM_SALES + 50, NUM_SALES + 52, 0, 2)]


def test_diff_compares_keys_case_sensitively(facts):
    keys_df = facts.select("transaction_id").filter("transaction_id RLIKE '[a-f]'")
    uppercase_df = keys_df.selectExpr("upper(transaction_id) AS transaction_id")
    assert rows_of(_diff_counts(keys_df, uppercase_df)) == [(keys_df.count(),) * 4]
