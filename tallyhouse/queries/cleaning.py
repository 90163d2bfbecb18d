"""Individual bronze-to-silver transformations, and audits of their effect on the landed values."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import silver
from tallyhouse.quality import keys, values
from tallyhouse.queries.inputs import Inputs
from tallyhouse.schemas import TEXT_COLUMNS


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the landed string columns and convert blanks to null."""
    return silver.trim_source_columns(Inputs(spark, data_dir).landed).select(
        "transaction_id", *silver.TRIMMED_COLUMNS
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each transaction's date, and report its format or the reason parsing failed.

    The `outcome` is 'ok', 'missing', 'unknown' for an unrecognized format, or 'invalid' for a date that doesn't
    exist.
    """
    converted = silver.build_conversion_audit(Inputs(spark, data_dir).landed)
    return converted.select("transaction_id", "layout", "outcome", "parsed_date")


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each transaction's quantity, price and tax as exact numbers, and classify the raw values.

    A value's kind is 'numeral', 'words', 'missing' or 'invalid'.
    """
    converted = silver.build_conversion_audit(Inputs(spark, data_dir).landed)
    return converted.select(
        "transaction_id",
        "quantity",
        "quantity_kind",
        "price",
        "price_kind",
        "tax",
        "tax_kind",
    )


def words_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelled-out amounts in the landing table and the feed, with their values where parseable.

    Unparseable phrases cause missing revenue; use `occurrences` to prioritize them.
    """
    inputs = Inputs(spark, data_dir)
    return values.find_spelled_amounts(
        inputs.landed.select("price", "tax").unionByName(
            inputs.feed.select("price", "tax")
        )
    )


def amount_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each spelled-out amount with its canonical English spelling and its number of variants in the source."""
    return values.spellings_by_amount(words_to_number(spark, data_dir))


def round_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed quantities that the integer cast changes or rejects."""
    return values.find_altered_quantities(Inputs(spark, data_dir).landed)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four hashed surrogate keys for each source transaction.

    Use this to map source system IDs to warehouse rows.
    """
    return Inputs(spark, data_dir).silver.select(
        "source_transaction_id", *silver.NATURAL_KEYS
    )


def strict_cast_failures(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Quarantine in `store` all values that would fail a strict build, so they can be fixed upstream in one pass."""
    inputs = Inputs(spark, data_dir, store)
    return (
        inputs.output_table("invalid_values")
        .replace(silver.invalid_values(inputs.landed))
        .read()
    )


def transaction_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surrogate keys shared by multiple source transactions, and the revenue that deduplication would drop."""
    return keys.find_transaction_collisions(Inputs(spark, data_dir).silver)


def surrogate_key_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and location surrogate keys that map to more than one natural key.

    Key parts are concatenated with hyphens, so ('Ann-Lee', 'Ray') and ('Ann', 'Lee-Ray') collide.
    """
    key_columns = {"customer": "customer_id", "location": "customer_location_id"}
    return keys.find_ambiguous_keys(Inputs(spark, data_dir).silver, key_columns)


def ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates that could be day-first or month-first, with both interpretations and the more likely one."""
    return values.find_ambiguous_dates(Inputs(spark, data_dir).landed)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed string columns for missing values, padding, length and most frequent values."""
    return values.profile_text(Inputs(spark, data_dir).landed, TEXT_COLUMNS)
