"""Table dumps as CSV files with a per-file row limit, for tools that only accept CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROWS_PER_FILE = 10_000

# Spark's defaults trim whitespace, escape with backslashes and truncate timestamps to milliseconds.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv_dump(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write `df` as CSV to a new folder. Each task rolls over to a new file at the row limit, avoiding a shuffle."""
    if rows_per_file < 1:
        raise ValueError("a file holds at least one row")
    df.write.options(**_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV dump. Empty strings become null; a mismatched header or malformed row raises an error."""
    reader = spark.read.options(
        **_LOSSLESS_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)
