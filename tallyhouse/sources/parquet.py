"""Batch and streaming Parquet readers with explicit schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(location)


def stream_parquet(
    reader: DataStreamReader, location: str, schema: StructType
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    parent, name = posixpath.split(location.rstrip("/"))
    # The file source treats a plain path as a folder. A glob matching only that path works for a file too.
    return reader.schema(schema).parquet(posixpath.join(parent, f"{{{name}}}"))
