"""Tests for loading exports and feeds into the landing table. All malformed files are synthetic."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import DataValidationError
from tallyhouse.plans.increments import Subscription
from tallyhouse.plans.landing import Landing
from tallyhouse.queries import loading
from tallyhouse.schemas import (
    FEED_SCHEMA,
    LANDING_SCHEMA,
    SchemaMismatchError,
    TableLayout,
)
from tallyhouse.sources.csv_dump import read_csv_dump, write_csv_dump
from tallyhouse.sources.exports import ExportFolder, open_exports
from tallyhouse.sources.rows import MISSING_TOKENS
from tallyhouse.storage.scratch import Scratch
from tests.comparison import assert_same_rows, rows_of
from tests.samples import (
    HEADER,
    LAST_LOAD,
    make_arrow_table,
    csv_line,
    make_feed_row,
    make_df,
    landed,
    make_sale,
    write_export,
)


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "inbox"


def test_loads_each_file_once_in_arrival_order(spark, landing, inbox):
    write_export(
        inbox / "z first+día.csv",
        1,
        f"\ufeff{HEADER}\r",
        csv_line(make_sale("1")) + "\r",
        csv_line(make_sale("2")),
    )
    write_export(
        inbox / "a second.csv", 2, "quantity,transaction_id", ",1", "5,3", "five,2"
    )
    write_export(inbox / "notes.txt", 3, "transaction_id", "ignored")
    exports = ExportFolder(spark, str(inbox))

    landing.load_exports(exports)
    version = landing.table.current().version
    landing.load_exports(exports)

    assert landing.table.current().version == version
    columns = ("transaction_id", "quantity", "price")
    assert rows_of(landing.read(), *columns) == [
        ("1", None, "10.50"),
        ("2", 2.0, "10.50"),
        ("3", 5.0, None),
    ]
    assert rows_of(landing.rejected_lines.read(), "line_no", "reason", "line_text") == [
        (4, "bad_number", "five,2")
    ]
    assert rows_of(landing.loaded_files.read(), "file_name") == [
        ("a second.csv",),
        ("z first+día.csv",),
    ]

    write_export(inbox / "a second.csv", 4, "transaction_id,price,quantity", "2,N/A,NA")
    landing.load_exports(exports, missing_tokens=MISSING_TOKENS)
    assert rows_of(landing.read(), *columns) == [
        ("1", None, "10.50"),
        ("2", None, None),
        ("3", 5.0, None),
    ]


def test_reloads_single_export_when_overwritten(spark, landing, inbox):
    for hour in (1, 2):
        write_export(inbox / "sales.csv", hour, "transaction_id,quantity", f"1,{hour}")
        landing.load_exports(open_exports(spark, str(inbox / "sales.csv")))
    assert rows_of(landing.read(), "transaction_id", "quantity") == [("1", 2.0)]


def test_empty_inbox_creates_empty_landing_table(spark, landing, inbox):
    inbox.mkdir()
    landing.load_exports(open_exports(spark, str(inbox)))
    assert landing.read().isEmpty()


def test_preserves_line_numbers_across_file_splits(spark, inbox):
    lines = [f"{i},{'é' * (i % 40)}" if i % 7 else "" for i in range(2_000)]
    write_export(inbox / "huge.csv", 1, *lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5_000)
    lines_df = ExportFolder(session, str(inbox)).lines()
    assert dict(lines_df.select("line_no", "line_text").collect()) == dict(
        enumerate(lines, start=1)
    )


def test_does_not_open_files_received_before_cutoff(spark, inbox):
    class FileDeletingScratch(Scratch):
        """Scratch storage that deletes the old file between listing and reading."""

        def stage(self, df):
            (inbox / "old.csv").unlink()
            return super().stage(df)

    write_export(inbox / "old.csv", -48, "old")
    write_export(inbox / "new.csv", 48, "new")
    lines_df = ExportFolder(spark, str(inbox)).lines(
        FileDeletingScratch(spark), received_since=str(LAST_LOAD)
    )
    assert rows_of(lines_df, "line_text") == [("new",)]


def test_quarantines_entire_file_with_too_many_missing_values(spark, landing, inbox):
    write_export(
        inbox / "bad.csv",
        1,
        "transaction_id,price",
        "sound,1",
        *(f"bad{i}," for i in range(21)),
    )
    write_export(
        inbox / "tolerable.csv",
        1,
        "transaction_id,price",
        *(f"kept{i:02}," for i in range(20)),
    )
    landing.load_exports(ExportFolder(spark, str(inbox)), hold_back=True)
    assert rows_of(landing.file_grades.read(), "file_name", "status") == [
        ("bad.csv", "error"),
        ("tolerable.csv", "warn"),
    ]
    assert rows_of(landing.read(), "transaction_id") == [
        (f"kept{i:02}",) for i in range(20)
    ]

    landing.screen_exports(ExportFolder(spark, str(inbox)))
    assert rows_of(landing.screened_lines.read(), "transaction_id") == rows_of(
        landing.read(), "transaction_id"
    )


def test_loads_uppercase_extensions_and_flags_empty_export_as_error(
    spark, landing, inbox
):
    for name in ("a.csv", "B.CSV", "_uploading.csv"):
        write_export(inbox / name, 1, "transaction_id", name)
    write_export(inbox / "empty.csv", 1)
    exports = ExportFolder(spark, str(inbox))
    landing.load_exports(exports)
    assert rows_of(landing.read(), "transaction_id") == [("B.CSV",), ("a.csv",)]
    file_statuses = rows_of(landing.screen_exports(exports), "file_name", "status")
    assert file_statuses == [
        ("B.CSV", "pass"),
        ("a.csv", "pass"),
        ("empty.csv", "error"),
    ]


def test_load_can_stop_between_files_with_same_arrival_time(spark, landing, inbox):
    for name in "abc":
        write_export(inbox / f"{name}.csv", 1, "transaction_id", name)
    exports = ExportFolder(spark, str(inbox))
    first_file = min(
        exports.files().selectExpr("string(received_at)", "file_id").collect()
    )
    assert (
        landing.load_exports(exports, through_file=first_file),
        landing.read().count(),
    ) == (2, 1)


def test_loads_declared_table_with_its_own_key_and_schema(spark, landing, inbox):
    schema = StructType.fromDDL("depot string, shelf int, price decimal(6,2)")
    stock = landing.declared(
        TableLayout("stock", schema, key=("depot", "shelf"), length_bounds={"depot": 5})
    )
    lines = ["a,1,9.5,many", "a,2,1,", "a,1.5,1,", "a,,1,", "far away,1,1,"]
    write_export(inbox / "1.csv", 1, "depot,shelf,price,quantity", *lines)
    write_export(inbox / "2.csv", 2, "depot,price", "a,3")
    stock.load_exports(ExportFolder(spark, str(inbox)))
    write_export(inbox / "3.csv", 3, "shelf,depot", "+01,a", "1,b")
    stock.load_exports(ExportFolder(spark, str(inbox)))

    assert rows_of(stock.read(), *schema.names) == [
        ("a", 1, 9.5),
        ("a", 2, 1),
        ("b", 1, None),
    ]
    reasons = [reason for (reason,) in rows_of(stock.rejected_lines.read(), "reason")]
    assert reasons == ["bad_header", "bad_number", "null_key", "too_long"]


@pytest.mark.parametrize("lines", [["id,price"], ["transaction_id,price", '1,"open']])
def test_strict_read_fails_on_malformed_header_or_line(spark, inbox, lines):
    write_export(inbox / "export.csv", 1, *lines)
    with pytest.raises(DataValidationError):
        loading.land_csv(spark, str(inbox), strict=True)


def test_quarantines_invalid_feed_rows_once(spark, landing):
    rows = [
        make_feed_row(1, "1"),
        make_feed_row(2, None),
        make_feed_row(2, None),
        make_feed_row(3, "1", hours=2, price="9" * 21),
    ]
    for _ in range(2):
        landing.upsert_feed(make_df(spark, rows, FEED_SCHEMA))
    assert rows_of(landing.read(), "transaction_id", "price") == [("1", "10.50")]
    assert rows_of(landing.rejected_rows.read(), "feed_id", "reason") == [
        (2, "null_key"),
        (3, "too_long"),
    ]


def test_strict_upsert_rejects_duplicate_id_and_writes_nothing(spark, landing):
    with pytest.raises(DataValidationError):
        landing.upsert_feed(
            make_df(spark, [make_feed_row(1, "1"), make_feed_row(2, "1")], FEED_SCHEMA),
            strict=True,
        )
    assert not any(table.snapshot() for table in landing.tables)


@pytest.mark.parametrize(
    "second",
    [landed("1"), landed("2", tax="1" * 21), landed("2") | {"load_timestamp": None}],
)
def test_import_rejects_constraint_violations(spark, landing, second):
    with pytest.raises(DataValidationError):
        landing.import_rows(make_df(spark, [landed("1"), second], LANDING_SCHEMA))
    assert landing.table.snapshot() is None


def test_import_rejects_schema_mismatch(spark, landing):
    df = make_df(spark, [landed("1")], LANDING_SCHEMA)
    with pytest.raises(
        SchemaMismatchError,
        match="quantity should be double but is int; tax should be string",
    ):
        landing.import_rows(
            df.withColumn("quantity", df.quantity.cast("int")).drop("tax")
        )


def test_subscription_redelivers_rows_until_acknowledged(spark, landing, tmp_path):
    def open_subscription() -> Subscription:
        return Subscription(landing.table, str(tmp_path / "cursor"))

    landing.import_rows(make_df(spark, [landed("old")], LANDING_SCHEMA))
    open_subscription().acknowledge(open_subscription().pending().reached)
    landing.upsert_feed(
        make_df(
            spark,
            [make_feed_row(1, "new"), make_feed_row(2, "late", hours=0)],
            FEED_SCHEMA,
        )
    )
    for _ in range(2):
        pending_df, cursor = open_subscription().pending()
        assert rows_of(pending_df, "transaction_id") == [("new",)]
    open_subscription().acknowledge(cursor)
    assert open_subscription().pending().rows.isEmpty()


def test_csv_dump_round_trips_losslessly_and_limits_rows_per_file(spark, tmp_path):
    special_strings = [
        " padded ",
        "  ",
        '"',
        '""',
        "a,b",
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
    ]
    special_strings += ["NULL", "#1", "\0", "🧰"]
    rows = [
        landed(text, product_name=text, customer_city=text, quantity=0.1 + 0.2)
        for text in special_strings
    ]
    rows += [
        landed("007", quantity=float("nan"), customer_id=float("-inf")),
        landed("\ufeff8", quantity=5e-324),
    ]
    write_csv_dump(
        make_df(spark, rows, LANDING_SCHEMA).coalesce(1),
        str(tmp_path / "dump"),
        rows_per_file=4,
    )

    assert_same_rows(
        read_csv_dump(spark, str(tmp_path / "dump"), LANDING_SCHEMA),
        make_arrow_table(rows, LANDING_SCHEMA),
    )
    for path in (tmp_path / "dump").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == LANDING_SCHEMA.names and len(records) <= 4
