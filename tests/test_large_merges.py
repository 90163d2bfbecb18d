"""Merges with too many keys to broadcast neither shuffle nor needlessly rewrite unchanged rows."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators import merge
from tallyhouse.plans.catalog import _table_sql
from tallyhouse.storage import table as table_module
from tallyhouse.storage.files import size_in_bytes
from tallyhouse.storage.table import Table
from tallyhouse.storage.totals import RunningTotals
from tests.comparison import rows_of
from tests.traffic import measure_shuffle

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(merge, "MAX_UNSIEVED_BYTES", 0, raising=False)


def make_entries(spark, ids: range, batch_id: int):
    """Build rows with a poorly compressible `note` column. ID 7 becomes null and ID 8 a duplicate of ID 0."""
    key_expr = "CASE id WHEN 7 THEN NULL WHEN 8 THEN 0 ELSE id END AS id"
    df = spark.range(ids.start, ids.stop, ids.step, 4)
    return df.selectExpr(
        key_expr, f"{batch_id} AS turn", "sha2(string(id), 512) AS note"
    )


def expected_merge_result(existing_rows: list[tuple], changes_df) -> list[tuple]:
    new_rows = rows_of(changes_df, "id", "turn")
    keys = {key for key, _ in new_rows} - {None}
    return sorted(
        [row for row in existing_rows if row[0] not in keys] + new_rows, key=repr
    )


@pytest.mark.parametrize("max_pending", [0, 10])
def test_large_merge_shuffle_is_proportional_to_changed_rows(
    spark, tmp_path, max_pending
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = Table(spark, str(tmp_path), ["id"], max_pending=max_pending)
    existing_rows = rows_of(
        table.replace(make_entries(spark, range(NUM_ROWS), 0)).read(), "id", "turn"
    )
    initial_bytes = size_in_bytes(spark, table.folder)
    changes_df = make_entries(spark, range(0, NUM_ROWS + 500, 50), 1)

    shuffle_metrics = measure_shuffle(spark, lambda: table.merge(changes_df))

    assert rows_of(table.read(), "id", "turn") == expected_merge_result(
        existing_rows, changes_df
    )
    assert (
        shuffle_metrics.rows < NUM_ROWS / 4
        and shuffle_metrics.bytes < initial_bytes / 10
    )
    assert size_in_bytes(spark, table.folder) < initial_bytes * (
        1.1 if max_pending else 2.1
    )


def test_all_read_paths_apply_deletion_masks_until_files_are_rewritten(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ["id"], max_pending=10)
    expected = rows_of(
        table.replace(make_entries(spark, range(20_000), 0)).read(), "id", "turn"
    )
    merges = [
        (range(0, 21_000, 63), True),
        (range(7, 900, 7), True),
        (range(62, 65), True),
        (range(9, 15_000), False),
    ]
    for batch_id, (ids, expect_masks) in enumerate(merges, start=1):
        expected = expected_merge_result(expected, make_entries(spark, ids, batch_id))
        table.merge(make_entries(spark, ids, batch_id))
        snapshot = table.current()
        assert any(part.masks for part in snapshot.parts) == expect_masks
        assert rows_of(snapshot.read(), "id", "turn") == expected
        assert rows_of(spark.sql(_table_sql(snapshot)), "id", "turn") == expected
        assert rows_of(snapshot.read(since_version=1), "id", "turn") == [
            row for row in expected if row[1]
        ]
        assert {part.masks for part in snapshot.parts}.isdisjoint(
            table.obsolete_parts(keep_versions=1)
        )
    assert table.snapshot(2).parts[0].masks in table.obsolete_parts(keep_versions=1)


def test_table_with_deletion_masks_on_adopted_files_can_be_copied_and_compacted(
    spark, tmp_path
):
    make_entries(spark, range(1_000), 0).coalesce(1).write.parquet(
        str(tmp_path / "given")
    )
    external_file = shutil.copy(
        next((tmp_path / "given").glob("*.parquet")), tmp_path / "old sales.parquet"
    )
    table = Table(spark, str(tmp_path / "table"), ["id"], max_pending=10)
    changes_df = make_entries(spark, range(50), 1)
    expected = expected_merge_result(
        rows_of(table.adopt(str(external_file)).read(), "id", "turn"), changes_df
    )
    table.merge(changes_df)

    table_copy = Table(spark, str(shutil.copytree(table.folder, tmp_path / "copy")))

    assert (
        "/copy/" in table_copy.current().parts[0].masks
        and rows_of(table_copy.read(), "id", "turn") == expected
    )
    assert (
        rows_of(table_copy.compact().read(), "id", "turn") == expected
        and not table_copy.current().parts[0].masks
    )


def test_deletion_masks_over_broadcast_limit_are_applied_on_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_BROADCAST_MASKS", 1)
    table = Table(spark, str(tmp_path), ["id"], max_pending=10)
    changes_df = make_entries(spark, range(0, 1_000, 20), 1)
    expected = expected_merge_result(
        rows_of(
            table.replace(make_entries(spark, range(1_000), 0)).read(), "id", "turn"
        ),
        changes_df,
    )
    snapshot = table.merge(changes_df)
    assert rows_of(snapshot.scan(snapshot.parts), "id", "turn") == expected


def test_reads_journal_record_without_masks_field(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["id"])
    table.replace(make_entries(spark, range(3), 0))
    record = json.loads(next(Path(table.journal.folder).glob("record-*")).read_text())
    table.journal.append(record | {"parts": [part[:4] for part in record["parts"]]})
    assert table.read().count() == 3


@pytest.mark.parametrize("kind", ["int", "bigint"])
def test_large_lookup_matches_composite_keys_across_integer_types(spark, kind):
    target_df = spark.range(5_000).selectExpr("string(id % 3) AS shop", "id")
    lookup = merge.KeyLookup(
        target_df.filter("id % 5 = 0").withColumn("id", col("id").cast(kind)),
        ["shop", "id"],
    )
    assert sorted(row.id for row in lookup.matching(target_df).collect()) == list(
        range(0, 5_000, 5)
    )


def test_large_lookup_shuffles_skewed_string_keys_once_and_preserves_values(
    spark, as_if_large
):
    edge_cases = "WHEN id = 1 THEN NULL WHEN id = 2 THEN '' WHEN id = 3 THEN upper(md5('4')) WHEN id >= 10000 THEN 'hot'"
    sales_df = spark.range(12_000).selectExpr(
        "id", f"CASE {edge_cases} ELSE md5(string(id)) END AS sale"
    )
    target_df = sales_df.filter("id < 10 OR id >= 10000")
    lookup = merge.KeyLookup(sales_df.filter("id NOT IN (0, 4)"), ["sale"])

    assert (
        measure_shuffle(spark, lambda: lookup.lacking(target_df).collect()).bytes
        < 35 * 10_000
    )
    assert rows_of(lookup.lacking(target_df)) == rows_of(
        target_df.filter("id IN (0, 1, 4)")
    )
    assert rows_of(lookup.matching(target_df)) == rows_of(
        target_df.filter("id NOT IN (0, 1, 4)")
    )


def test_running_totals_retract_masked_rows_without_repeating_key_lookup(
    spark, tmp_path, as_if_large
):
    table = Table(spark, str(tmp_path / "table"), ["id"], max_pending=10)
    totals_table = Table(spark, str(tmp_path / "sums"))
    totals = RunningTotals(
        table, totals_table, lambda df: df.groupBy("turn").count(), ["count"]
    )
    table.replace(make_entries(spark, range(20_000), 0))
    totals.catch_up()
    masking_batches = [
        range(20_000, 21_000),
        range(0, 22_000, 20),
        range(0, 22_000, 30),
    ]
    pending_batch = range(58, 63)
    rewrite_batch = range(9, 15_000)
    for batch_id, ids in enumerate(
        [*masking_batches, pending_batch, rewrite_batch], start=1
    ):
        table.merge(make_entries(spark, ids, batch_id))
        if ids in masking_batches:
            assert measure_shuffle(spark, totals.catch_up).rows < 100
        assert rows_of(totals.catch_up()) == rows_of(
            table.read().groupBy("turn").count()
        )


def test_hot_key_detection_does_not_shuffle_lookup_keys(spark, as_if_large):
    target_df = spark.range(1_000)
    lookup = merge.KeyLookup(spark.range(500, NUM_ROWS), ["id"])
    assert measure_shuffle(spark, lambda: lookup.matching(target_df)).bytes < 5_000
    assert sorted(row.id for row in lookup.matching(target_df).collect()) == list(
        range(500, 1_000)
    )


def test_building_bloom_filter_shuffles_few_bytes_per_key(spark):
    bloom_filter = merge.Sieve.of_keys(spark.range(NUM_ROWS, numPartitions=8), NUM_ROWS)
    false_positives_df = bloom_filter.passed(spark.range(NUM_ROWS, 2 * NUM_ROWS))
    assert measure_shuffle(spark, false_positives_df.collect).bytes < 6 * NUM_ROWS
    assert (
        false_positives_df.count() < NUM_ROWS / 100
        and bloom_filter.stopped(spark.range(NUM_ROWS)).isEmpty()
    )


def test_lookup_does_not_shuffle_keys_known_to_be_new(spark, as_if_large):
    target_df = spark.range(1_000)
    lookup = merge.KeyLookup(spark.range(500, NUM_ROWS), ["id"])
    assert (
        measure_shuffle(spark, lambda: lookup.matching(target_df).collect()).rows
        < NUM_ROWS / 10
    )
    assert sorted(row.id for row in lookup.matching(target_df).collect()) == list(
        range(500, 1_000)
    )
