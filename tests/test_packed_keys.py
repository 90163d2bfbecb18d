"""Surrogate keys are packed as binary for shuffles, without colliding with other strings."""

from types import SimpleNamespace

from pyspark.sql.functions import col

from tallyhouse.functions import keys
from tallyhouse.models.registry import FACTS
from tallyhouse.operators.frames import literal_rows
from tallyhouse.plans.reports import refresh_summary
from tests.comparison import rows_of
from tests.traffic import measure_shuffle


def test_key_packing_round_trips_without_collisions(spark):
    values = [
        "61" * 16,
        "a" * 16,
        "ab" * 16,
        "AB" * 16,
        "ab" * 15 + "ag",
        "é" * 16,
        "0" * 32,
        "0" * 31,
        "k",
        "",
        None,
    ]
    packed_df = literal_rows(
        spark, [(value,) for value in values], text="string"
    ).select(keys.pack_key(col("text")).alias("p"))
    assert [
        value for (value,) in packed_df.select(keys.unpack_key(col("p"))).collect()
    ] == values
    assert packed_df.distinct().count() == len(values)


def test_refresh_summary_shuffles_fewer_bytes_than_hex_encoded_keys(spark, warehouse):
    before, after = (
        warehouse.table(FACTS).replace(
            spark.range(*id_bounds).selectExpr("md5(string(id)) AS transaction_id")
        )
        for id_bounds in ((0, 50_000), (10, 50_020))
    )
    summary_df = refresh_summary(
        warehouse, SimpleNamespace(before={FACTS: before}, after={FACTS: after})
    )
    assert measure_shuffle(spark, summary_df.collect).bytes < 100_000 * 32
    assert rows_of(summary_df) == [(FACTS, 50_000, 50_010, 10, 20)]
