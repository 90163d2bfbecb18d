"""Exact money arithmetic. Decimals make a sum independent of row order and partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

AMOUNT_TYPE = "decimal(18,4)"
EXACT_SUM_TYPE = "decimal(38,4)"
REPORTED_TYPE = "decimal(38,2)"

_MINOR_UNIT_FACTOR = 10_000


def sale_value() -> Column:
    """Return quantity times unit price, before tax, or null if either is null."""
    return col("quantity") * col("price")


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places for reporting, with ties rounded away from zero."""
    return F.round(amount, 2).cast(REPORTED_TYPE)


def to_unscaled_long(amount: Column) -> Column:
    """Convert an amount to its unscaled value for operators that require integers. `AMOUNT_TYPE` always fits a long."""
    return (amount * _MINOR_UNIT_FACTOR).cast("bigint")


def from_unscaled_long(unscaled: Column) -> Column:
    return (unscaled * lit(1 / Decimal(_MINOR_UNIT_FACTOR))).cast(AMOUNT_TYPE)
