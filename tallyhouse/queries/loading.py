"""Ingestion of exports and feeds into the landing table, and ingestion audits."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.models.silver import CUSTOMER_DETAILS
from tallyhouse.operators import merge
from tallyhouse.plans.increments import Subscription
from tallyhouse.plans.landing import UpsertTarget
from tallyhouse.quality import deliveries
from tallyhouse.quality.exports import summarize_header_layouts, find_duplicate_files
from tallyhouse.queries.inputs import Inputs
from tallyhouse.schemas import LANDING_COLUMNS, LANDING_SCHEMA, TableLayout
from tallyhouse.session import run_concurrently
from tallyhouse.sources import csv_lines
from tallyhouse.sources.csv_dump import ROWS_PER_FILE, read_csv_dump, write_csv_dump
from tallyhouse.sources.csv_lines import CHUNK_LINES
from tallyhouse.sources.exports import ChunkedExports
from tallyhouse.sources.rows import MISSING_TOKENS, null_placeholders

MASTER_TABLES = (
    TableLayout.of_source(
        "customers",
        "customer_id",
        *CUSTOMER_DETAILS,
        "customer_country",
        "customer_city"
    ),
    TableLayout.of_source("products", "product_id", "product_name", "price"),
)


def extract_chunks(
    spark: SparkSession,
    data_dir: str,
    chunk_lines: int = CHUNK_LINES,
    store: str | None = None,
) -> DataFrame:
    """Split each export into numbered chunks, each with a header, and store them to be loaded independently."""
    inputs = Inputs(spark, data_dir, store)
    chunks = csv_lines.split_into_chunks(
        inputs.exports.lines(), inputs.exports.files(), chunk_lines
    )
    return inputs.output_table("chunks").replace(chunks).read()


def land_csv(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse the exports into the landing schema, mapping columns by header. `strict` fails on a bad header or line.

    Returns one row per parseable line, with its source file. No merging, trimming or length validation is done yet.
    """
    return csv_lines.read_records(Inputs(spark, data_dir).exports.lines(), strict)


def csv_rejects(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Quarantine rejected lines in `store`, each with its location and rejection reason."""
    inputs = Inputs(spark, data_dir, store)
    rejected = csv_lines.rejected_lines(
        csv_lines.validate_lines(inputs.exports.lines())
    )
    return inputs.output_table("rejected_lines").replace(rejected).read()


def csv_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze checks on each export, and accept only error-free files for loading.

    A file has an error if its header is missing or invalid, or a required column has more than 20 nulls.
    """
    inputs = Inputs(spark, data_dir)
    return inputs.empty_warehouse().landing.screen_exports(inputs.exports)


def csv_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exports' header layouts and when each first appeared, to detect schema drift."""
    exports = Inputs(spark, data_dir).exports
    return summarize_header_layouts(
        exports.files(), csv_lines.validate_headers(exports.lines())
    )


def csv_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports that duplicate an earlier file, regardless of name. Loading them would revert later corrections."""
    exports = Inputs(spark, data_dir).exports
    return find_duplicate_files(exports.files(), exports.lines())


def csv_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports and return the landing table. Each export updates only the columns it contains.

    Lines are applied in order of file arrival time, which becomes their load timestamp. Rejected lines are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    landing = inputs.new_warehouse().landing
    landing.load_exports(inputs.exports)
    return landing.read()


def chunked_landing_load(
    spark: SparkSession, data_dir: str, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Stage the exports as chunks, then load them. The result matches `csv_landing_load` for any chunk size."""
    inputs = Inputs(spark, data_dir)
    chunks = extract_chunks(spark, data_dir, chunk_lines)
    landing = inputs.new_warehouse().landing
    landing.load_exports(ChunkedExports(inputs.exports.files(), chunks, chunk_lines))
    return landing.read()


def declared_table_load(
    spark: SparkSession,
    data_dir: str,
    layouts: Sequence[TableLayout] = MASTER_TABLES,
    store: str | None = None,
) -> DataFrame:
    """Load the exports into tables that the caller defines by name, columns and key, and return their union.

    Defaults to the source's customers and products. Rejected lines are tracked per table because the keys differ.
    """
    inputs = Inputs(spark, data_dir, store)
    tables = [
        UpsertTarget(spark, inputs.output_folder(layout.name), layout)
        for layout in layouts
    ]
    run_concurrently(
        spark, [partial(table.load_exports, inputs.exports) for table in tables]
    )
    tagged_dfs = (
        table.read().select(lit(table.layout.name).alias("table_name"), "*")
        for table in tables
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return combined.select(*combined.drop("load_timestamp").columns, "load_timestamp")


def landing_upsert(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Upsert the feed and return the landing table. `strict` rejects a feed with duplicate IDs within an hour.

    The latest delivery per ID replaces the entire existing row. Rows with no ID or overlong text are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    landing = inputs.new_warehouse().landing
    landing.upsert_feed(inputs.feed, strict)
    return landing.read()


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that exceed the maximum length of their landing column.

    A single violation rejects the whole row, so these should be reported back to the source.
    """
    return deliveries.find_overlong_values(Inputs(spark, data_dir).feed)


def missing_to_null(
    spark: SparkSession, data_dir: str, tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Replace the feed's empty strings and placeholders such as 'N/A' with null."""
    return null_placeholders(Inputs(spark, data_dir).feed, tokens)


def chunked_roundtrip(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Dump the landing table as CSV files of bounded size, and read them back.

    The round trip is lossless, except that empty strings become null.
    """
    inputs = Inputs(spark, data_dir)
    dump_dir = inputs.output_folder("dump")
    write_csv_dump(inputs.landed, dump_dir, rows_per_file)
    return read_csv_dump(spark, dump_dir, LANDING_SCHEMA)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return the landing rows after a consumer's previously committed high-water mark."""
    inputs = Inputs(spark, data_dir)
    landing = inputs.new_warehouse().landing
    consumer = Subscription(landing.table, inputs.output_folder("cursor"))
    _, cursor = consumer.pending()
    consumer.acknowledge(cursor)
    landing.upsert_feed(inputs.feed)
    new_rows, cursor = consumer.pending()
    consumer.acknowledge(cursor)
    return new_rows.select(*LANDING_COLUMNS)


def watermark_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving feed rows that reach the landing table but are skipped by incremental builds.

    Their timestamps are at or before the high-water mark, so only a build with `take_late_rows` picks them up.
    """
    inputs = Inputs(spark, data_dir)
    return deliveries.find_late_rows(
        inputs.landed, inputs.feed, merge.high_water_mark(inputs.landed)
    )


def landing_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the feed's transactions as inserts, updates (with the changed columns) or timestamp-only updates."""
    inputs = Inputs(spark, data_dir)
    return deliveries.build_change_log(inputs.landed, inputs.feed)


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs duplicated within an hourly delivery, which cause a strict `landing_upsert` to fail."""
    return deliveries.find_key_conflicts(Inputs(spark, data_dir).feed)
