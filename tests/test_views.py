"""Test that SQL views return current data after every type of write without manual republishing."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.models.marts import MONTHLY
from tallyhouse.models.registry import BRONZE, CALENDAR, FACTS, QUARANTINE, SILVER
from tallyhouse.plans.backlog import replay_backlog
from tallyhouse.plans.catalog import publish_to_catalog
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import FEED_SCHEMA, LANDING_SCHEMA, SchemaMismatchError
from tallyhouse.sources.exports import ExportFolder
from tallyhouse.streaming.batches import feed_stream
from tallyhouse.streaming.ingest import UpsertLanding
from tests.comparison import rows_of
from tests.samples import (
    make_arrow_table,
    upsert_feed_rows,
    make_feed_row,
    make_df,
    landed,
    seed_landing,
    write_export,
)


def read_view_column(warehouse: Warehouse, model_name: str, column: str) -> list:
    """Return a column's values, asserting that the session view and catalog view agree."""
    view_names = (
        warehouse.views.sql_name(model_name),
        f"{warehouse.schema_name(warehouse.models[model_name].layer)}.{model_name}",
    )
    session_rows, catalog_rows = (
        rows_of(warehouse.spark.sql(f"SELECT {column} FROM {view}"))
        for view in view_names
    )
    assert session_rows == catalog_rows
    return [value for (value,) in session_rows]


def test_bronze_views_reflect_every_load_in_all_targets(spark, warehouse, tmp_path):
    seed_landing(warehouse, landed("a"))
    targets = [warehouse, Warehouse(spark, warehouse.location, "dev", "kim")]
    for target in targets:
        target.build([BRONZE], checks=())
        publish_to_catalog(target)
    write_export(tmp_path / "inbox" / "sales.csv", 1, "transaction_id", "c")
    pq.write_table(
        make_arrow_table([make_feed_row(2, "d")], FEED_SCHEMA),
        tmp_path / "feed.parquet",
    )
    writer = Warehouse(spark, warehouse.location)
    load_steps = {
        "ab": lambda: upsert_feed_rows(
            writer, make_feed_row(1, "b"), make_feed_row(0, "a")
        ),
        "abc": lambda: writer.landing.load_exports(
            ExportFolder(spark, str(tmp_path / "inbox"))
        ),
        "abcd": lambda: UpsertLanding(writer).drain(
            feed_stream(spark, str(tmp_path / "feed.parquet"))
        ),
    }
    for expected_ids, run_load in load_steps.items():
        run_load()
        assert [
            read_view_column(target, BRONZE, "transaction_id") for target in targets
        ] == [list(expected_ids)] * 2

    compacted = writer.landing.table.compact()
    assert set(spark.table("bronze.customer_transactions").inputFiles()) == set(
        compacted.read().inputFiles()
    )


def test_mart_view_reflects_backlog_replay(spark, warehouse):
    seed_landing(warehouse, landed("1"), landed("2"))
    warehouse.build([FACTS, CALENDAR, MONTHLY.name], checks=())
    publish_to_catalog(warehouse)
    replay_backlog(
        warehouse.table(FACTS),
        make_df(spark, [make_feed_row(1, "1", quantity=10.0)], FEED_SCHEMA),
    )
    assert read_view_column(warehouse, MONTHLY.name, MONTHLY.measure) == [126]


def test_warehouses_in_same_session_have_isolated_views(spark, tmp_path):
    first, second = (
        Warehouse(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    for warehouse, name in ((first, "first"), (second, "second")):
        seed_landing(warehouse, landed(name))
        warehouse.build([BRONZE], checks=())
        publish_to_catalog(warehouse)
    upsert_feed_rows(first, make_feed_row(1, "more"))
    assert spark.table(first.views.sql_name(BRONZE)).count() == 2
    assert read_view_column(second, BRONZE, "transaction_id") == ["second"]


def test_external_landing_table_is_read_in_place_after_overwrite(spark, tmp_path):
    external_path = str(tmp_path / "theirs")
    warehouse_path = str(tmp_path / "ours")
    make_df(spark, [landed("1")], LANDING_SCHEMA).write.parquet(external_path)
    Warehouse(spark, warehouse_path, landing_table=external_path).build(
        [BRONZE, QUARANTINE, SILVER], checks=()
    )
    warehouse = Warehouse(spark, warehouse_path)
    publish_to_catalog(warehouse)

    replacement_df = make_df(
        spark, [landed("1"), landed("2", hours=1, quantity=None)], LANDING_SCHEMA
    )
    replacement_df.write.mode("overwrite").parquet(external_path)
    files_before = set(Path(external_path).rglob("*"))
    assert (
        read_view_column(warehouse, BRONZE, "transaction_id") == ["1", "2"]
        and warehouse.read(SILVER).count() == 1
    )

    build = warehouse.build([BRONZE, QUARANTINE, SILVER])
    assert rows_of(build.written_rows(SILVER), "source_transaction_id") == [("2",)]
    assert rows_of(warehouse.read(QUARANTINE), "transaction_id") == [("2",)]
    assert (
        set(Path(external_path).rglob("*")) == files_before
        and not Path(warehouse_path, "landing").exists()
    )

    replacement_df.withColumn("tax", replacement_df.quantity).write.mode(
        "overwrite"
    ).parquet(external_path)
    with pytest.raises(SchemaMismatchError, match="tax"):
        warehouse.build()
