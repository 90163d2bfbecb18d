"""Tests that large export loads only shuffle lines that need to be merged with another."""

import pytest

from tallyhouse.plans.landing import apply_line_updates
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.loading import csv_landing_load, declared_table_load
from tallyhouse.schemas import SOURCE_COLUMNS, TRANSACTIONS
from tests.comparison import assert_same_rows, rows_of, run_reference_sql
from tests.samples import make_feed_row, long_names, write_tables
from tests.traffic import measure_shuffle

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_complete_line_with_unique_id_is_not_shuffled(spark, tmp_path):
    rows = [make_feed_row(i, str(i), **long_names(i)) for i in range(3_000)]
    rows.append(make_feed_row(3_000, "7", hours=2, price="99", tax=None))
    lines_df = Inputs(
        spark, write_tables(tmp_path, transaction_feed=rows)
    ).feed.selectExpr(
        *SOURCE_COLUMNS,
        "delivered_at AS received_at",
        "feed_id DIV 3000 AS file_id",
        "feed_id AS line_no",
        "if(tax IS NULL, array('tax'), array()) AS absent_columns",
    )
    loaded_df = apply_line_updates(lines_df, None, TRANSACTIONS)

    assert measure_shuffle(spark, loaded_df.collect).bytes < 50 * len(rows)
    expected = sorted(
        (str(i), "99" if i == 7 else "10.50", "1.25") for i in range(3_000)
    )
    assert rows_of(loaded_df, "transaction_id", "price", "tax") == expected


@pytest.mark.parametrize("query", [csv_landing_load, declared_table_load])
def test_large_load_applies_partial_and_duplicate_lines_in_order(
    spark, awkward_dir, query
):
    assert_same_rows(
        query(spark, awkward_dir), run_reference_sql(query.__name__, awkward_dir)
    )
