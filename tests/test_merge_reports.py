"""The shuffle volume of a merge report scales with the size of the merge, not the table."""

from tallyhouse.models.registry import FACTS
from tallyhouse.operators import merge, skew
from tallyhouse.plans.build import BuildResult
from tallyhouse.plans.reports import with_merge_action
from tallyhouse.plans.warehouse import Warehouse
from tests.comparison import rows_of
from tests.traffic import measure_shuffle


def test_large_merge_report_does_not_shuffle_unchanged_keys(
    spark, tmp_path, monkeypatch
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    warehouse = Warehouse(spark, str(tmp_path))
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(merge, "MAX_UNSIEVED_BYTES", 0, raising=False)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    columns = (
        "md5(string(id)) AS transaction_id",
        "DATE '2024-01-31' transaction_date",
    )
    table = warehouse.table(FACTS)
    before = table.replace(spark.range(30_000).selectExpr(*columns))
    after = table.merge(spark.range(29_800, 30_100).selectExpr(*columns))

    build = BuildResult(before={FACTS: before}, after={FACTS: after})
    action_counts_df = with_merge_action(build, FACTS).groupBy("merge_action").count()

    assert measure_shuffle(spark, action_counts_df.collect).rows < 5_000
    assert rows_of(action_counts_df) == [
        ("inserted", 100),
        ("kept", 29_800),
        ("updated", 200),
    ]


def test_large_merge_report_does_not_shuffle_inserted_rows(
    spark, warehouse, as_if_large
):
    columns = (
        "md5(string(id)) AS transaction_id",
        "DATE '2024-01-31' transaction_date",
        "sha2(string(id), 512) AS note",
    )
    before = warehouse.table(FACTS).replace(spark.range(200).selectExpr(*columns))
    after = warehouse.table(FACTS).merge(spark.range(100, 10_100).selectExpr(*columns))

    report_df = with_merge_action(
        BuildResult(before={FACTS: before}, after={FACTS: after}), FACTS
    )

    assert measure_shuffle(spark, report_df.collect).rows < 1_000
    assert rows_of(report_df.groupBy("merge_action").count()) == [
        ("inserted", 9_900),
        ("kept", 100),
        ("updated", 100),
    ]


def test_large_merge_report_shuffles_only_keys_of_updated_rows(
    spark, warehouse, as_if_large
):
    columns = (
        "md5(string(id)) AS transaction_id",
        "DATE '2024-01-31' transaction_date",
        "sha2(string(id), 512) AS note",
    )
    before = warehouse.table(FACTS).replace(
        spark.range(10_000).selectExpr("id", *columns)
    )
    after = warehouse.table(FACTS).merge(
        spark.range(100, 10_100).selectExpr("id", *columns)
    )

    report_df = with_merge_action(
        BuildResult(before={FACTS: before}, after={FACTS: after}), FACTS
    )

    assert measure_shuffle(spark, report_df.collect).bytes < 100 * 10_000
    expected_actions = ["kept"] * 100 + ["updated"] * 9_900 + ["inserted"] * 100
    assert sorted(rows_of(report_df, "id", "merge_action")) == list(
        enumerate(expected_actions)
    )
