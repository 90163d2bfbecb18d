"""Explicit schemas for the raw inputs. The library never infers types from the data."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SOURCE_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("customer_id", DoubleType()),
        StructField("transaction_date", StringType()),
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("quantity", DoubleType()),
        StructField("price", StringType()),
        StructField("tax", StringType()),
        StructField("customer_first_name", StringType()),
        StructField("customer_last_name", StringType()),
        StructField("customer_email", StringType()),
        StructField("customer_phone", StringType()),
        StructField("customer_country", StringType()),
        StructField("customer_city", StringType()),
    ]
)

SOURCE_COLUMNS = tuple(SOURCE_SCHEMA.names)
VALUE_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name != "transaction_id")
TEXT_COLUMNS = tuple(
    field.name for field in SOURCE_SCHEMA if field.dataType == StringType()
)

# Maximum length, in code points, of each string column in the landing table.
LENGTH_BOUNDS = {
    name: (
        20
        if name in ("transaction_id", "transaction_date", "product_id", "price", "tax")
        else 100
    )
    for name in TEXT_COLUMNS
}

LANDING_SCHEMA = StructType(
    [*SOURCE_SCHEMA, StructField("load_timestamp", TimestampNTZType())]
)
LANDING_COLUMNS = tuple(LANDING_SCHEMA.names)

FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("delivered_at", TimestampNTZType()),
        *SOURCE_SCHEMA,
    ]
)

EXPORT_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

RULES_SCHEMA = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("source_name", StringType()),
        StructField("field_name", StringType()),
        StructField("check_kind", StringType()),
        StructField("parent_source", StringType()),
        StructField("parent_field", StringType()),
        StructField("error_over", LongType()),
    ]
)


@dataclass(frozen=True, eq=False)
class TableLayout:
    """A target table for exports: its string and numeric columns, primary key and maximum string lengths."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    length_bounds: Mapping[str, int]

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)
            for name in (self.name, *self.schema.names)
        ):
            raise ValueError(
                "names begin with a letter, and consist of letters, digits and underscores"
            )
        if not all(
            isinstance(field.dataType, StringType | NumericType)
            for field in self.schema
        ):
            raise ValueError("a column holds text or numbers")
        if not self.key or not {*self.key, *self.length_bounds} <= set(
            self.schema.names
        ):
            raise ValueError(
                f"{self.name} needs a key, and its key and length bounds must name its columns"
            )

    @classmethod
    def of_source(cls, name: str, key: str, *columns: str) -> "TableLayout":
        """Build a layout from a subset of the source columns, using the landing table's types and length limits."""
        bounds = {
            column: LENGTH_BOUNDS[column]
            for column in (key, *columns)
            if column in LENGTH_BOUNDS
        }
        return cls(
            name,
            StructType([SOURCE_SCHEMA[column] for column in (key, *columns)]),
            (key,),
            bounds,
        )

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.key]


TRANSACTIONS = TableLayout.of_source("customer_transactions", *SOURCE_COLUMNS)


class SchemaMismatchError(ValueError):
    """An expected column is missing or has the wrong type."""


def require_columns(actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatchError` unless `actual` contains every expected column with a matching type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
