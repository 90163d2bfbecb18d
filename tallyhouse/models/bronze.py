"""Bronze layer: the unmodified landing table and a quarantine table for rows with a missing quantity."""

from pyspark.sql import DataFrame

from tallyhouse.schemas import LANDING_COLUMNS, LANDING_SCHEMA, require_columns


def customer_transactions(landed: DataFrame) -> DataFrame:
    """Select the landing columns unchanged. Fails if a column is missing or has the wrong type."""
    require_columns(landed.schema, LANDING_SCHEMA)
    return landed.select(*LANDING_COLUMNS)


def missing_quantity(bronze: DataFrame) -> DataFrame:
    """Return copies of the rows with a null quantity, for follow-up with the source or for imputation."""
    return bronze.filter("quantity IS NULL")
