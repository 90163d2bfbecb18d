"""Tests for the failure counts and statuses of data quality checks."""

from tallyhouse.operators.frames import literal_rows
from tallyhouse.quality.checks import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    find_failing_values,
    run_checks,
)
from tallyhouse.quality.suite import NULL_ERROR_THRESHOLD
from tests.comparison import rows_of
from tests.traffic import measure_shuffle


def test_not_null_check_warns_up_to_error_threshold(spark):
    relations = {
        f"{null_count:02}": literal_rows(
            spark, [(None,)] * null_count + [(1,)], id="int"
        )
        for null_count in (0, 1, 20, 21)
    }
    report_df = run_checks(
        relations,
        [Check(name, "id", NOT_NULL, NULL_ERROR_THRESHOLD) for name in relations],
    )
    assert rows_of(report_df, "model_name", "row_count", "failures", "status") == [
        ("00", 1, 0, "pass"),
        ("01", 2, 1, "warn"),
        ("20", 21, 20, "warn"),
        ("21", 22, 21, "error"),
    ]


def test_counts_duplicates_by_value_and_orphans_by_row_ignoring_nulls(spark):
    buyers = [("a",), ("a",), ("a",), ("A",), ("b",), ("",), (None,), (None,)]
    relations = {
        "sales": literal_rows(spark, buyers, buyer="string").toDF("buyer's `id`"),
        "buyers": literal_rows(spark, [("b",), ("b",), ("c",), (None,)], id="string"),
    }
    unique_check = Check("sales", "buyer's `id`", UNIQUE)
    relationship_check = Check(
        "sales", "buyer's `id`", RELATIONSHIPS, parent_name="buyers", parent_field="id"
    )

    assert rows_of(
        run_checks(relations, [unique_check, relationship_check]),
        "check_kind",
        "failures",
    ) == [
        (RELATIONSHIPS, 5),
        (UNIQUE, 1),
    ]
    columns = ("field_value", "row_count")
    assert rows_of(find_failing_values(relations, [unique_check]), *columns) == [
        ("a", 3)
    ]
    assert rows_of(find_failing_values(relations, [relationship_check]), *columns) == [
        ("", 1),
        ("A", 1),
        ("a", 3),
    ]


def test_surrogate_key_check_shuffles_fewer_bytes_than_hex_keys(spark):
    sales_df = spark.range(50_001).selectExpr("md5(string(id % 50000)) AS id")
    duplicates_df = find_failing_values(
        {"sales": sales_df}, [Check("sales", "id", UNIQUE)]
    )
    assert measure_shuffle(spark, duplicates_df.collect).bytes < 50_000 * 32
    assert rows_of(duplicates_df, "field_value", "row_count") == [
        (sales_df.first().id, 2)
    ]
