"""Tests that repartitioning by day only shuffles rows not already co-located with the rest of their day."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.models.silver import repartition_by_day
from tallyhouse.operators import frames
from tests.traffic import measure_shuffle

NUM_ROWS = 16_000


@pytest.mark.parametrize(
    ("landing_day", "most_moved"),
    [("id DIV 200", NUM_ROWS / 4), ("id % 80", NUM_ROWS * 1.25)],
)
def test_each_day_spans_at_most_two_partitions_and_colocated_rows_skip_shuffle(
    spark, monkeypatch, landing_day, most_moved
):
    monkeypatch.setattr(frames, "_SCAN_TASK_BYTES", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    load_date_sql = f"date_add(DATE '2024-03-01', int({landing_day}))"
    bronze_df = session.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id",
        f"if(id % 101 = 0, NULL, string(date_sub({load_date_sql}, if(id % 23 = 0, 30, 0)))) AS transaction_date",
        f"if(id % 997 = 0, NULL, CAST({load_date_sql} AS timestamp_ntz)) AS load_timestamp",
    )
    result_rows = []

    def repartition_and_collect() -> None:
        result_rows.extend(
            repartition_by_day(bronze_df)
            .withColumn("task", spark_partition_id())
            .collect()
        )

    assert measure_shuffle(session, repartition_and_collect).rows < most_moved
    assert sorted(row[:3] for row in result_rows) == [
        tuple(row) for row in bronze_df.collect()
    ]
    days = [day for day, _ in {(row.transaction_date, row.task) for row in result_rows}]
    assert max(map(days.count, days)) <= 2
