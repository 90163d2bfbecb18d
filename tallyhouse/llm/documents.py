"""The document schema and input handling rules shared by all operators.

A document has an integer `doc_id` and a `text`. Other columns are ignored, regardless of their names.

* Rows with a null `doc_id` are dropped from all results.
* Rows with the same `doc_id` are deduplicated, keeping the one whose text sorts last.
* A null text counts as empty.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, to_json


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `content_col` value for each non-null key, preserving all columns.

    The key column is checked first, so full rows are only shuffled when there are duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    window = Window.partitionBy(col("row")[key]).orderBy(
        col("row")[content_col].desc(), to_json("row")
    )
    ranked = df.select(struct("*").alias("row")).withColumn(
        "place", row_number().over(window)
    )
    return ranked.filter("place = 1").select("row.*")


def to_utf8_bytes(text: str | Column = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with `doc_id` as a long, `text` as UTF-8 bytes, and any `extra_cols`."""
    deduplicated = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"), *extra_cols)
    )
    return deduplicated.withColumn("text", to_utf8_bytes())
