"""ORC storage for a tokenized corpus.

    <location>/tokens   one file per shard: doc_id, shard, offset (within the shard), n_tokens, ids
    <location>/shards   one row per shard: shard, first_doc_id, last_doc_id, n_documents, n_tokens, start

Shards are range-partitioned and sorted by `doc_id`. Token ids are stored in an integer column, which ORC run-length
encodes. Stripes are small so that many tasks can read one file in parallel. Stripe and row group statistics, along
with Bloom filters on `doc_id`, let selective reads skip most of the data.
"""

import math
import posixpath
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    octet_length,
    spark_partition_id,
)

from tallyhouse.llm.arrays import to_list_array
from tallyhouse.llm.byte_bpe import DocumentEncoder
from tallyhouse.llm.documents import select_texts
from tallyhouse.llm.tasks import Batches, map_partitions

# Bounds the shards table, which is summed in a single task and broadcast. Larger corpora get larger shards.
MAX_SHARDS = 2**20

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"


class TokenStore:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.tokens_folder = posixpath.join(location, "tokens")
        self.shards_folder = posixpath.join(location, "shards")

    def write(
        self,
        docs: DataFrame,
        encoder: DocumentEncoder,
        shard_text_bytes: int = 32 * 2**20,
        stripe_bytes: int = 8 * 2**20,
        row_group_documents: int = 1000,
    ) -> None:
        """Tokenize the documents into a new store, which is readable once the shards table (written last) exists.

        See `documents` for how irregular rows are handled. An empty text is stored as just the end token id, and
        empty input produces an empty store. Fails if the store already exists.
        """
        texts_df = select_texts(docs)
        text_bytes = texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
        num_shards = min(math.ceil(text_bytes / shard_text_bytes), MAX_SHARDS)
        sorted_df = texts_df.repartitionByRange(
            num_shards, "doc_id"
        ).sortWithinPartitions("doc_id")
        sorted_df = sorted_df.withColumn("shard", spark_partition_id())
        orc_options = {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": row_group_documents,
            "orc.create.index": True,
            "orc.row.index.stride": row_group_documents,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }
        encoded_df = map_partitions(
            sorted_df, partial(_encode_shard, encoder=encoder), _TOKENS_SCHEMA
        )
        encoded_df.write.options(**orc_options).orc(self.tokens_folder)

        shard_stats_df = (
            self._tokens()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                count("*").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
        start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        shard_stats_df.withColumn("start", start_offset).write.orc(self.shards_folder)

    def shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).orc(self.shards_folder)

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Read all or selected documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

        Filters on `doc_id` are pushed down to the ORC reader.
        """
        tokens_df = (
            self._tokens()
            if doc_ids is None
            else self._tokens().filter(col("doc_id").isin(list(doc_ids)))
        )
        joined_df = tokens_df.join(
            broadcast(self.shards().select("shard", "start")), "shard"
        )
        return joined_df.select(
            "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).orc(self.tokens_folder)


def _encode_shard(batches: Batches, encoder: DocumentEncoder) -> Batches:
    tokens_written = 0
    for batch in batches:
        token_ids, offsets = encoder.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(token_ids.astype(np.int32), offsets),
            }
        )
        tokens_written += len(token_ids)
