"""Exact deduplication against a persistent digest index, using only Spark SQL functions.

The index is a Parquet table bucketed and sorted by digest. Each incoming batch is reduced to its distinct digests,
which are merged with the index bucket by bucket. Neither the index nor the document text is shuffled.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_replace, sha2

from tallyhouse.llm.documents import deduplicate_by_key
from tallyhouse.operators.skew import salted_join
from tallyhouse.storage.files import Journal, hadoop_path, qualify_path
from tallyhouse.storage.scratch import Scratch, stage

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_digest(text: str | Column = "text") -> Column:
    """Return the hex SHA-256 of the text with ASCII whitespace runs collapsed to one space. Null counts as empty."""
    return sha2(
        regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE, " "), 256
    )


class DigestIndex:
    """Maps the `text_sha256` of every text seen so far to the `keep_id` of its canonical document.

    The number of `buckets` is fixed when the index is created; allow one per ten million expected texts.
    Only one application may write to an index at a time.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 1024):
        self.spark = spark
        self._folder = qualify_path(spark, posixpath.join(location, "digests"))
        layout = Journal(spark, posixpath.join(location, "layout"))
        if not layout:
            fs, path = hadoop_path(spark, self._folder)
            fs.mkdirs(path)
            layout.append({"buckets": buckets})
        self.buckets = layout.latest()["buckets"]

    def add(self, docs: DataFrame) -> DataFrame:
        """Insert unseen digests into the index and flag which documents to keep.

        Returns `doc_id`, `keep_id`, `group_size` (documents in this batch with the same text), `kept` and
        `text_sha256`. An already indexed text retains its canonical document; for a new text, the smallest `doc_id`
        is kept. Idempotent: replaying a batch, e.g. after a failure, returns the same rows and inserts no duplicates.

        Nulls and duplicate ids are handled as described in `documents`, so null and empty texts form one group.
        """
        docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"))
        digests = stage(docs.select("doc_id", text_digest().alias("text_sha256")))
        with Scratch(self.spark) as scratch, self.as_table() as table_name:
            agg_exprs = F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
            groups = scratch.stage(
                digests.groupBy("text_sha256").agg(*agg_exprs)
            ).repartition(self.buckets, "text_sha256")
            writer = (
                filter_unseen_digests(
                    groups.drop("group_size"), self.spark.table(table_name)
                )
                .write.format("parquet")
                .mode("append")
            )
            writer.bucketBy(self.buckets, "text_sha256").sortBy(
                "text_sha256"
            ).saveAsTable(table_name)
            canonical_ids = stage(
                groups.drop("keep_id").join(
                    self.spark.table(table_name).hint("merge"), "text_sha256"
                )
            )
        is_kept = (col("doc_id") == col("keep_id")).alias("kept")
        joined = salted_join(digests, canonical_ids, "text_sha256")
        return joined.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Register the index in the catalog so Spark can use its bucketing, and yield the table name.

        The table is dropped on exit, but its data files are preserved.
        """
        table_name = f"digest_index_{uuid4().hex}"
        escaped_path = self._folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def filter_unseen_digests(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Return the rows whose `text_sha256` is not in the index, using a sort-merge anti-join."""
    return digests.join(index.hint("merge"), "text_sha256", "left_anti")
