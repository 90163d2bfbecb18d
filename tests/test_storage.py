"""Test table storage, journals and scratch space."""

import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tallyhouse.operators import merge
from tallyhouse.operators.frames import literal_rows
from tallyhouse.schemas import SchemaMismatchError
from tallyhouse.storage import table as table_module
from tallyhouse.storage.files import ConcurrentWriteError, Journal
from tallyhouse.storage.scratch import Scratch
from tallyhouse.storage.table import MissingTableError, Table
from tallyhouse.storage.totals import RunningTotals
from tests.comparison import rows_of


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), ["id"])


def make_entries(spark, *rows):
    return literal_rows(spark, rows, id="string", value="int")


def test_reading_unpublished_table_raises(table):
    with pytest.raises(MissingTableError):
        table.read()


@pytest.mark.parametrize("max_pending", [0, 10])
def test_merge_replaces_all_matching_rows_and_never_matches_null_keys(
    spark, tmp_path, max_pending
):
    table = Table(spark, str(tmp_path), ["id"], max_pending=max_pending)
    table.replace(
        make_entries(spark, ("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4))
    )
    table.merge(make_entries(spark, ("a", None), ("c", 5), (None, 6)))
    assert rows_of(table.read()) == [
        ("a", None),
        ("b", 3),
        ("b", 3),
        ("c", 5),
        (None, 4),
        (None, 6),
    ]


@pytest.mark.parametrize("max_pending", [0, 12, 1_000])
def test_repeated_merges_match_dict_updates_without_rewriting_base_files(
    spark, tmp_path, monkeypatch, max_pending
):
    monkeypatch.setattr(table_module, "MAX_PARTS", 4)
    rng = random.Random(4)
    table = Table(spark, str(tmp_path), ["id"], max_pending=max_pending)
    expected = {str(i): rng.randrange(10**9) for i in range(5_000)}
    table.replace(
        make_entries(spark, *expected.items()).repartitionByRange(
            20, col("id").cast("int")
        )
    )
    base_files = set(table.read().inputFiles())
    for batch_id in range(8):
        updates = {str(rng.randrange(4_990, 5_010)): batch_id for _ in range(6)}
        expected |= updates
        snapshot = table.merge(make_entries(spark, *updates.items()))
        assert (
            len(snapshot.settled) <= 4
            and sum(part.pending for part in snapshot.pending) <= max_pending
        )
    assert rows_of(table.read()) == sorted(expected.items(), key=repr)
    assert (
        base_files <= set(snapshot.read().inputFiles())
        and len(snapshot.parts[0].dropped) <= 1
    )
    for version in (1, 4, 8):
        expected_changes = [
            (key, batch_id)
            for key, batch_id in expected.items()
            if version - 1 <= batch_id < 8
        ]
        assert rows_of(snapshot.read(since_version=version)) == sorted(
            expected_changes, key=repr
        )


def test_merge_above_broadcast_threshold_distributes_skewed_key_across_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = Table(session, str(tmp_path), ["id"], max_pending=0)
    table.replace(
        session.range(30_000).selectExpr(
            "if(id % 3 = 0, 'hot', string(id)) AS id", "int(id) AS value"
        )
    )

    snapshot = table.merge(
        session.range(1, 30_000, 300).selectExpr("string(id) AS id", "-1 AS value")
    )

    assert tuple(
        snapshot.read().selectExpr("count(*)", "count_if(value = -1)").first()
    ) == (30_000, 100)
    hot_key_counts_df = (
        snapshot.scan(snapshot.parts)
        .filter("id = 'hot'")
        .groupBy("_metadata.file_name")
        .count()
    )
    assert hot_key_counts_df.agg(F.max("count")).first()[0] < 10_000 / 3


@pytest.mark.parametrize("wanted", [[7, 20_007, 39_999], range(10_000, 11_000)])
def test_small_batch_key_lookup_skips_most_files(spark, table, wanted):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    table = Table(session, table.folder, ["id"])
    for offset in (0, 1):
        table.merge(
            session.range(offset, 40_000, 2).selectExpr(
                "format_string('%05d', id) AS id", "1 AS value"
            )
        )
    snapshot = table.compact()

    matched_df = snapshot.keys_of(
        make_entries(session, *((f"{key:05}", 2) for key in wanted))
    ).matching(snapshot.read())

    assert (
        len(matched_df.collect()) == len(wanted)
        and len(snapshot.read().inputFiles()) == 40
    )
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 40_000 / 8


def test_running_totals_stay_correct_after_merge_compaction_and_replace(
    spark, table, tmp_path
):
    input_row_counts = []

    def count_by_value(df):
        input_row_counts.append(df.count())
        return df.groupBy("value").count()

    totals = RunningTotals(
        table, Table(spark, str(tmp_path / "totals")), count_by_value, ["count"]
    )
    table.replace(
        make_entries(spark, ("a", 1), ("a", None), ("b", 1), ("c", 1), ("d", 2))
    )
    totals.catch_up()
    table.merge(make_entries(spark, ("a", 3)))
    table.merge(make_entries(spark, ("a", 2), ("e", 2)))
    table.compact()
    assert rows_of(totals.catch_up()) == [(1, 2), (2, 3)]
    assert input_row_counts == [5, 2, 2]
    table.replace(make_entries(spark, ("z", 9)))
    assert rows_of(totals.catch_up()) == [(9, 1)]


def test_snapshot_read_is_isolated_from_later_writes(spark, table):
    snapshot_df = table.replace(make_entries(spark, ("a", 1))).read()
    table.merge(make_entries(spark, ("a", 2)))
    table.replace(make_entries(spark, ("b", 3)))
    assert rows_of(snapshot_df) == [("a", 1)]


def test_failed_write_leaves_rows_and_progress_unchanged(spark, table):
    table.replace(make_entries(spark, ("a", 1)), {"mark": 1})
    failing_df = make_entries(spark, ("a", 2)).withColumn(
        "value", raise_error("no value").cast("int")
    )
    with pytest.raises(SparkRuntimeException):
        table.merge(failing_df, {"mark": 2})
    assert (rows_of(table.read()), table.current().progress) == (
        [("a", 1)],
        {"mark": 1},
    )


def test_merge_rejects_column_type_change(spark, table):
    table.replace(make_entries(spark, ("a", 1)))
    with pytest.raises(SchemaMismatchError, match="value should be int but is string"):
        table.merge(make_entries(spark, ("a", 2)).withColumn("value", lit("two")))


def test_compaction_preserves_rows_and_progress_and_makes_old_parts_obsolete(
    spark, table
):
    table.replace(make_entries(spark, ("a", 1), ("b", 1)), {"mark": 1})
    merged = table.merge(
        make_entries(spark, ("a", 2)).withColumn("note", lit("new")), {"batch": 7}
    )

    compacted = Table(spark, table.folder).compact()

    assert (len(compacted.parts), compacted.progress) == (1, {"mark": 1, "batch": 7})
    assert rows_of(table.read()) == [("a", 2, "new"), ("b", 1, None)]
    assert compacted.read(since_version=merged.version).isEmpty()
    assert rows_of(compacted.last_written()) == [("a", 2, "new")]
    assert table.obsolete_parts(keep_versions=2) == []
    assert table.obsolete_parts(keep_versions=1) == [
        part.location for part in merged.parts
    ]


def test_copied_table_reads_its_own_files(spark, table, tmp_path):
    table.replace(make_entries(spark, ("a", 1)))
    copied_df = Table(
        spark, str(shutil.copytree(table.folder, tmp_path / "copy")), ["id"]
    ).read()
    assert rows_of(copied_df) == [("a", 1)] and all(
        "/copy/" in path for path in copied_df.inputFiles()
    )


def test_journal_counts_records_and_rejects_concurrent_writes(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert (bool(journal), len(journal), journal.latest()) == (False, 0, None)
    for number in range(1, 10):
        journal.append({"number": number})
        assert (len(journal), journal.latest()) == (number, {"number": number})
    with pytest.raises(ConcurrentWriteError):
        journal.write(9, {})


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_directory(spark):
    other_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        assert rows_of(scratch.stage(spark.range(2))) == [(0,), (1,)]
        assert Path(scratch.folder).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not Path(scratch.folder).exists() and Path(other_scratch.folder).exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(sparkContext=spark_context, conf={}))
