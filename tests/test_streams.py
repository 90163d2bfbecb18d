"""Test each streaming job against reference SQL, using multiple micro-batches and a failure at every write."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyhouse.models.gold import CUSTOMERS, DIMENSIONS
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import FEED_SCHEMA
from tallyhouse.sources.exports import ExportFolder, ExportTables
from tallyhouse.streaming.batches import bounded_reader, feed_stream
from tallyhouse.streaming.ingest import (
    AppendExports,
    AppendDeduplicatedLog,
    MergeSilver,
    UpsertLanding,
)
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.monitors import GradeHours, TrackMissingQuantities
from tallyhouse.streaming.serving import AddDimensionMembers, MaintainMonthlyRevenue
from tests.comparison import assert_same_rows, rows_of, run_reference_sql
from tests.parallel import side_by_side
from tests.samples import (
    make_arrow_table,
    make_feed_row,
    landed,
    write_export,
    write_tables,
)

NUM_BATCHES = 3

REFERENCE_SQL_NAMES = {
    AddDimensionMembers: "stream_dimension_members",
    MaintainMonthlyRevenue: "stream_monthly_revenue",
    AppendExports: "stream_csv_ingest",
    MergeSilver: "stream_silver_merge",
    UpsertLanding: "stream_landing_upsert",
    TrackMissingQuantities: "stream_missing_quantity",
    AppendDeduplicatedLog: "stream_drop_redeliveries",
    GradeHours: "stream_hourly_checks",
}


class StreamHarness:
    """A test warehouse whose feed and export tables are split into one file per micro-batch."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark = spark
        self.folder = folder
        self.warehouse = Warehouse(spark, str(folder / "warehouse"))
        self.warehouse.landing.table.adopt(f"{data_dir}/customer_transactions.parquet")
        for name in (
            "transaction_feed.parquet",
            "csv_files.parquet",
            "csv_lines.parquet",
        ):
            arrow_table = pq.read_table(Path(data_dir, name))
            (folder / name).mkdir()
            for batch_index in range(NUM_BATCHES):
                pq.write_table(
                    arrow_table[batch_index::NUM_BATCHES],
                    folder / name / f"{batch_index}.parquet",
                )

    def build_dimensions(self) -> None:
        self.warehouse.build([dimension.name for dimension in DIMENSIONS], checks=())

    def drain(self, job_class: type[StreamJob]) -> DataFrame:
        """Process all available input with a new job instance, so only persisted state carries over."""
        if job_class is AppendExports:
            exports = ExportTables(self.spark, str(self.folder))
            return job_class(self.warehouse, exports).drain(
                exports.arrivals(bounded_reader(self.spark, files_per_batch=1))
            )
        feed_df = feed_stream(
            self.spark, str(self.folder / "transaction_feed.parquet"), files_per_batch=1
        )
        return job_class(self.warehouse).drain(feed_df)


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_dir, flaky_folders, tmp_path_factory):
    job_dirs = {job: tmp_path_factory.mktemp(job.name) for job in REFERENCE_SQL_NAMES}

    def run_with_restarts(job: type[StreamJob]) -> tuple[int, DataFrame]:
        """Restart the job after each injected failure and return the restart count and final result."""
        harness = StreamHarness(spark, awkward_dir, job_dirs[job])
        if job is AddDimensionMembers:
            harness.build_dimensions()
        flaky_folders.add(harness.warehouse.location)
        for restart_count in range(30):
            try:
                return restart_count, harness.drain(job)
            except (OSError, StreamingQueryException) as exc:
                if "storage went away" not in str(exc):
                    raise
        raise AssertionError("the stream makes no progress")

    with side_by_side(request, run_with_restarts) as get_result:
        yield get_result


@pytest.mark.parametrize("job", REFERENCE_SQL_NAMES)
def test_exactly_once_output_across_batches_and_restarts(
    interrupted_runs, awkward_dir, job
):
    restart_count, result_df = interrupted_runs(job=job)
    assert restart_count >= NUM_BATCHES
    assert_same_rows(
        result_df, run_reference_sql(REFERENCE_SQL_NAMES[job], awkward_dir)
    )


@pytest.fixture
def rig(spark, tmp_path) -> StreamHarness:
    """Create a harness with one landing row and a feed that repeats the same new customer in every batch."""
    feed_rows = [
        make_feed_row(feed_id, "2", customer_first_name=" Noor ")
        for feed_id in range(NUM_BATCHES)
    ]
    data_dir = write_tables(
        tmp_path / "given",
        customer_transactions=[landed("1")],
        transaction_feed=feed_rows,
    )
    return StreamHarness(spark, data_dir, tmp_path)


def test_new_dimension_member_is_inserted_once_with_attributes(rig):
    rig.build_dimensions()
    rig.drain(AddDimensionMembers)
    assert rows_of(rig.warehouse.read(CUSTOMERS.name), "first_name") == [
        ("Ada",),
        ("Noor",),
    ]


def test_month_is_removed_from_mart_when_corrections_move_all_its_sales(rig):
    corrections = [
        make_feed_row(
            10 + i, str(i), hours=5, transaction_date="2024-02-01", quantity=None
        )
        for i in (1, 2)
    ]
    pq.write_table(
        make_arrow_table(corrections, FEED_SCHEMA),
        rig.folder / "transaction_feed.parquet" / "later.parquet",
    )
    assert rows_of(rig.drain(MaintainMonthlyRevenue)) == [(2024, 2, 1, 2, None)]


@pytest.mark.parametrize("job", [GradeHours, TrackMissingQuantities])
def test_empty_feed_directory_returns_empty_result(spark, rig, job):
    (rig.folder / "quiet").mkdir()
    assert (
        job(rig.warehouse)
        .drain(feed_stream(spark, str(rig.folder / "quiet")))
        .isEmpty()
    )


def test_long_running_job_processes_files_added_after_start(spark, rig):
    feed_dir = rig.folder / "transaction_feed.parquet"
    job = AppendDeduplicatedLog(rig.warehouse)
    query = job.start(feed_stream(spark, str(feed_dir)), every="100 milliseconds")
    try:
        query.processAllAvailable()
        rows = [
            make_feed_row(0, "2", customer_first_name=" Noor "),
            make_feed_row(9, "9"),
        ]
        pq.write_table(make_arrow_table(rows, FEED_SCHEMA), rig.folder / "upload")
        (rig.folder / "upload").rename(feed_dir / "later.parquet")
        # The first call may return after a trigger that listed the directory just before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(job.read(), "feed_id") == [(0,), (1,), (2,), (9,)]


def test_csv_files_are_ingested_incrementally(spark, rig):
    inbox = rig.folder / "inbox"
    job = AppendExports(rig.warehouse, ExportFolder(spark, str(inbox)))
    for hour, header in enumerate(["transaction_id,price", "price,transaction_id"]):
        write_export(inbox / f"{hour}.csv", hour, header, "1,2", "cut short")
        job.drain(job.exports.arrivals(bounded_reader(spark)))
    assert rows_of(job.read(), "transaction_id", "price") == [("1", "2"), ("2", "1")]
    assert rows_of(job.rejected.read(), "line_no", "reason") == [(3, "malformed")] * 2


def test_file_arriving_weeks_late_is_not_dropped(spark, rig):
    inbox = rig.folder / "inbox"
    job = AppendExports(rig.warehouse, ExportFolder(spark, str(inbox)))
    for name, hours in (("prompt", 1_000), ("late", 0)):
        write_export(inbox / f"{name}.csv", hours, "transaction_id", name)
        job.drain(job.exports.arrivals(bounded_reader(spark)))
    assert rows_of(job.read(), "transaction_id") == [("late",), ("prompt",)]
