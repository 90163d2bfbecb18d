"""Tests that uniqueness checks on large tables only shuffle the key values of potential duplicates."""

from tallyhouse.quality.checks import NOT_NULL, UNIQUE, Check, run_checks, tally
from tests.comparison import rows_of
from tests.traffic import measure_shuffle


def test_unique_keys_are_counted_by_fingerprint(spark, tmp_path, as_if_large):
    key_sql = "sha2(string(if(id < 20, id DIV 2, id)), 512) AS id"
    source_df = spark.range(10_000).selectExpr(
        key_sql, "id % 4 AS shop", "if(id < 3, NULL, 1) AS tax"
    )
    source_df.write.parquet(str(tmp_path / "sales"))
    sales_df = spark.read.parquet(str(tmp_path / "sales"))
    checks = [
        Check("sales", "tax", NOT_NULL),
        Check("sales", "id", UNIQUE),
        Check("sales", "shop", UNIQUE),
    ]
    counts_df = tally(sales_df, checks, ["id"])

    assert measure_shuffle(spark, counts_df.collect).bytes < 40 * 10_000
    report_rows = rows_of(
        run_checks({"sales": sales_df}, checks, counts_df),
        "field_name",
        "check_kind",
        "failures",
    )
    assert report_rows == [
        ("id", UNIQUE, 10),
        ("shop", UNIQUE, 4),
        ("tax", NOT_NULL, 3),
    ]


def test_unique_check_on_stored_counts_does_not_shuffle_values(spark, tmp_path):
    buyers_df = spark.range(10_000).selectExpr("md5(string(id % 9990)) AS email")
    checks = [Check("buyers", "email", UNIQUE)]
    tally(buyers_df, checks).write.parquet(str(tmp_path / "tally"))
    report_df = run_checks(
        {"buyers": buyers_df}, checks, spark.read.parquet(str(tmp_path / "tally"))
    )

    assert measure_shuffle(spark, report_df.collect).rows < 100
    assert rows_of(report_df, "row_count", "failures") == [(10_000, 10)]
