"""Deduplication shuffles only rows with duplicate keys and returns the same result as a full shuffle."""

import pytest

from tallyhouse.models import silver
from tallyhouse.operators import merge
from tallyhouse.queries.inputs import Inputs
from tests.comparison import assert_same_rows, rows_of
from tests.samples import landed, long_names, write_tables
from tests.traffic import measure_shuffle

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("words", [1, 1_000])
def test_deduplicates_null_hot_and_repeated_keys_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(merge, "_MAX_SIEVE_WORDS", words)
    key_expr = "CASE WHEN id < 3 THEN NULL WHEN id % 3 = 0 THEN -1 WHEN id < 99 THEN id DIV 2 ELSE id END AS id"
    input_df = spark.range(3_000, numPartitions=5).selectExpr(
        key_expr, "string(NULL) AS shop"
    )
    assert rows_of(
        merge.deduplicate_by_key(input_df, ["shop", "id"], lambda df: df.distinct())
    ) == rows_of(input_df.distinct())


def test_large_batch_deduplication_matches_latest_per_key_on_edge_cases_and_ties(
    spark, awkward_dir
):
    bronze_df = Inputs(spark, awkward_dir).landed
    expected_df = merge.latest_per_key(
        silver.transaction(bronze_df), ["transaction_id"], silver.LANDING_ORDER
    )
    assert_same_rows(silver.transaction_changes(bronze_df), expected_df.toArrow())


def test_silver_changes_do_not_shuffle_rows_with_unique_keys(spark, tmp_path):
    rows = [landed(str(i), **long_names(i)) for i in range(3_000)]
    duplicates = [
        row | {"transaction_id": f"T{row['transaction_id']}"} for row in rows[:30]
    ]
    bronze_df = Inputs(
        spark, write_tables(tmp_path, customer_transactions=rows + duplicates)
    ).landed
    changes_df = silver.transaction_changes(bronze_df)

    assert measure_shuffle(spark, changes_df.collect).bytes < 50 * len(rows)
    assert rows_of(changes_df, "source_transaction_id") == sorted(
        (row["transaction_id"],) for row in rows[30:] + duplicates
    )
