"""Ingesting and processing a large feed does not shuffle rows whose ID appears only once."""

import pytest
from tallyhouse.queries.inputs import Inputs
from tallyhouse.sources.rows import get_latest_rows
from tallyhouse.streaming.batches import MicroBatch
from tallyhouse.streaming.ingest import UpsertLanding
from tests.comparison import assert_same_rows, run_reference_sql
from tests.samples import make_feed_row, landed, long_names, write_tables
from tests.traffic import measure_shuffle

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_SALES = 3_000

FEED_QUERIES = [
    "fct_with_late_rows",
    "fct_incremental",
    "stream_monthly_revenue",
    "high_water_mark",
    "missing_quantity_incremental",
    "landing_upsert",
    "stream_landing_upsert",
    "product_dim_incremental",
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write input tables whose feed has corrections, duplicates, late data, an oversized value and updates."""
    feed = [make_feed_row(i, str(i), **long_names(i)) for i in range(NUM_SALES)]
    feed += [
        make_feed_row(NUM_SALES + i, str(i), hours=2, quantity=None) for i in range(20)
    ]
    feed += [
        *feed[20:30],
        make_feed_row(-1, None),
        make_feed_row(-2, "40", 3, price="9" * 21),
        make_feed_row(-3, "late", -1),
    ]
    existing_rows = [landed(str(i), **long_names(i)) for i in range(-20, 50)]
    return write_tables(
        tmp_path_factory.mktemp("feed"),
        customer_transactions=existing_rows,
        transaction_feed=feed,
    )


def test_get_latest_rows_shuffles_only_duplicate_ids(spark, tables):
    latest_df = get_latest_rows(Inputs(spark, tables).feed)
    assert measure_shuffle(spark, latest_df.collect).bytes < 50 * NUM_SALES
    assert sorted(row.feed_id for row in latest_df.collect()) == [
        -3,
        *range(20, NUM_SALES + 20),
    ]


def test_later_batch_shuffles_only_rows_that_may_conflict_with_earlier_batch(
    spark, tables
):
    inputs = Inputs(spark, tables)
    job = UpsertLanding(inputs.new_warehouse())
    first_batch_filter = f"feed_id BETWEEN 0 AND 9 OR feed_id >= {NUM_SALES + 10}"
    job.handle(MicroBatch(inputs.feed.filter(first_batch_filter), "feed", 0))
    second_batch = MicroBatch(
        inputs.feed.filter(f"NOT ({first_batch_filter})"), "feed", 1
    )

    assert (
        measure_shuffle(spark, lambda: job.handle(second_batch)).bytes < 100 * NUM_SALES
    )
    assert_same_rows(job.read(), run_reference_sql("stream_landing_upsert", tables))
