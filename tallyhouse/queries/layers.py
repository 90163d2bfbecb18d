"""Initial builds of individual warehouse models, and incremental merges after the feed has landed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.gold import CUSTOMERS, LOCATIONS, PRODUCTS
from tallyhouse.models.marts import BY_COUNTRY, BY_CUSTOMER, MONTHLY, Mart
from tallyhouse.models.registry import BRONZE, FACTS, QUARANTINE, SILVER
from tallyhouse.models.silver import LANDING_ORDER
from tallyhouse.plans.build import BuildResult
from tallyhouse.plans.quarantine import release_resolved
from tallyhouse.plans.reports import with_merge_action
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.queries.inputs import Inputs

# Stored only to support incremental builds; these columns hold no business data.
_METADATA_COLUMNS = ("load_timestamp", *LANDING_ORDER)


def bronze_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landing table's schema and publish the table as the bronze view."""
    return _build_model(spark, data_dir, BRONZE)


def missing_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of landed transactions with a missing quantity.

    They contribute no revenue until the source supplies a quantity. The rows are copied, so they still reach silver.
    """
    return _build_model(spark, data_dir, QUARANTINE)


def silver_transaction(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build silver: clean and cast landed transactions and add surrogate keys. `strict` fails on an invalid value.

    No rows are dropped. Unparseable values become null, and sales with the same natural key share an ID.
    """
    return _build_model(spark, data_dir, SILVER, strict=strict).drop(*_METADATA_COLUMNS)


def transaction_fct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table.

    Returns one row per silver row, with the four surrogate keys, the date and the amounts.
    """
    return _build_model(spark, data_dir, FACTS).drop(*_METADATA_COLUMNS)


def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension.

    Returns one row per key, so any difference in name, email or phone creates a separate customer.
    """
    return _build_model(spark, data_dir, CUSTOMERS.name).drop(*_METADATA_COLUMNS)


def location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension.

    Returns one row per (city, country) key. An unknown location is also a member, so every fact has a match.
    """
    return _build_model(spark, data_dir, LOCATIONS.name).drop(*_METADATA_COLUMNS)


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension.

    Returns one row per product name. The source product codes are too inconsistent to use as a key.
    """
    return _build_model(spark, data_dir, PRODUCTS.name).drop(*_METADATA_COLUMNS)


def agg_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue by calendar month. Facts with no match in the date dimension are excluded."""
    return _build_mart(spark, data_dir, MONTHLY)


def agg_sales_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue by customer.

    Revenue is quantity times price, summed over all dates. It is null if none of a customer's sales has both values.
    """
    return _build_mart(spark, data_dir, BY_CUSTOMER)


def agg_sales_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue by customer country.

    The column is named `monthly_revenue` for compatibility with downstream consumers, but it covers all dates.
    """
    return _build_mart(spark, data_dir, BY_COUNTRY)


def silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly landed rows into the silver table, and report each row's merge action.

    Only rows after the high-water mark are cleaned. The latest one per key replaces all existing rows with that key.
    """
    return _build_with_merge_actions(spark, data_dir, SILVER)


def fct_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and corrected silver rows into the fact table, and report each row's merge action."""
    return _build_with_merge_actions(spark, data_dir, FACTS)


def fct_with_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all newly landed rows into the fact table, including late-arriving rows not past the high-water mark."""
    return _build_with_merge_actions(spark, data_dir, FACTS, take_late_rows=True)


def customer_dim_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customers from new silver rows into the customer dimension. Changed details insert a new member."""
    return _build_with_merge_actions(spark, data_dir, CUSTOMERS.name)


def location_dim_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge locations from new silver rows into the location dimension."""
    return _build_with_merge_actions(spark, data_dir, LOCATIONS.name)


def product_dim_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge products from new silver rows into the product dimension."""
    return _build_with_merge_actions(spark, data_dir, PRODUCTS.name)


def missing_quantity_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the quarantine table from the feed. Rows whose quantity has since been supplied are not removed."""
    warehouse, _ = _build_incrementally(spark, data_dir, QUARANTINE)
    return warehouse.read(QUARANTINE)


def missing_quantity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release quarantined transactions whose quantity the feed supplies, and report each case as resolved or open."""
    warehouse, _ = _build_incrementally(spark, data_dir, QUARANTINE)
    return release_resolved(warehouse)


def _build_model(
    spark: SparkSession, data_dir: str, name: str, *upstream: str, strict: bool = False
) -> DataFrame:
    warehouse = Inputs(spark, data_dir).new_warehouse()
    warehouse.build([name, *upstream], checks=(), strict=strict)
    return warehouse.read(name)


def _build_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    return _build_model(spark, data_dir, mart.name, FACTS, mart.dimension)


def _build_incrementally(
    spark: SparkSession, data_dir: str, name: str, **options
) -> tuple[Warehouse, BuildResult]:
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    warehouse.build([name], checks=())
    warehouse.landing.upsert_feed(inputs.feed)
    return warehouse, warehouse.build([name], checks=(), **options)


def _build_with_merge_actions(
    spark: SparkSession, data_dir: str, name: str, **options
) -> DataFrame:
    _, build_result = _build_incrementally(spark, data_dir, name, **options)
    return with_merge_action(build_result, name).drop(*_METADATA_COLUMNS)
