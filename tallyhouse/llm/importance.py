"""Select documents that resemble a target set using importance resampling.

Two generative models, bags of hashed unigrams and bigrams, are fitted: one to the target documents and one to the
whole corpus. A document's importance weight is its likelihood ratio under these models. Adding Gumbel noise to the
log weights and taking the top k is equivalent to weighted sampling without replacement.

See Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling" (2023).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import from_binary, offsets_to_parent_indices, window_hashes
from tallyhouse.llm.documents import select_texts
from tallyhouse.llm.sampling import bottom_k_sample
from tallyhouse.llm.tasks import Batches, map_batches, map_partitions
from tallyhouse.llm.words import Words, is_whitespace
from tallyhouse.operators.skew import look_up
from tallyhouse.storage.scratch import stage

BUCKETS = 2**14

# Maximum number of documents used to fit the target model. They are sampled by hash and their ids are broadcast.
MAX_TARGET_DOCUMENTS = 200_000

# The default sample size is the number of documents with at least this weight.
MIN_WEIGHT = 0.01

# The target model differs from the corpus model only where a count is off by this many standard deviations. Otherwise
# it would overfit a small target and penalize good documents for n-grams the target lacks by chance.
_SIGNIFICANCE = 3

# Word counts are overdispersed by document and language. This is their relative deviation on top of sampling error.
_BURSTINESS = 0.2

# Sentinel for a token that repeats the previous one. Without it, repeating a common word would score as good text.
_REPEAT_MARKER = np.uint64(1)

# Byte classes: 0 for whitespace, 1 for ASCII punctuation and control characters, 2 for word characters.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTE_CLASSES = np.select(
    [is_whitespace(_BYTES), (_BYTES > 0x7F) | np.char.isalnum(_BYTES.view("S1"))],
    [0, 2],
    1,
).astype(np.uint8)


@dataclass(frozen=True)
class ImportanceModel:
    """Holds the target-to-corpus log probability ratio for each n-gram bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        max_target_docs: int = MAX_TARGET_DOCUMENTS,
    ) -> "ImportanceModel":
        """Fit the model in one pass, counting n-grams in all documents and in those whose `doc_id` is in `target`.

        If there is no target text, the two models are identical and every weight is 1.
        """
        target_ids = bottom_k_sample(
            target.select(col("doc_id").cast("long")).distinct(),
            "doc_id",
            max_target_docs,
        )
        flagged = select_texts(docs).join(
            broadcast(target_ids.withColumn("is_target", lit(True))), "doc_id", "left"
        )
        counts = map_partitions(
            flagged, _count_ngrams, "bucket long, target long, corpus long"
        )
        totals = counts.groupBy("bucket").sum("target", "corpus").toArrow()
        target_counts, corpus_counts = (
            np.bincount(totals[0].to_numpy(), totals[i].to_numpy(), BUCKETS)
            for i in (1, 2)
        )
        corpus_model = (corpus_counts + 1) / (corpus_counts.sum() + BUCKETS)
        expected = corpus_model * target_counts.sum()
        stddev = np.sqrt(1 + expected + (_BURSTINESS * expected) ** 2)
        is_significant = np.abs(target_counts - expected) > _SIGNIFICANCE * stddev
        target_model = corpus_model * np.where(
            is_significant, (target_counts + 1) / (expected + 1), 1
        )
        return cls(np.log(target_model / target_model.sum() / corpus_model))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Compute `n_grams` and `log_weight` for each `doc_id`. The weight is null for texts with no tokens."""
        return map_batches(
            select_texts(docs),
            self._weigh,
            "doc_id long, n_grams long, log_weight double",
        )

    def _weigh(self, batch: pa.RecordBatch) -> dict:
        buckets, doc_indices = _hash_ngrams(batch["text"])
        n_grams = np.bincount(doc_indices, minlength=batch.num_rows)
        log_weights = np.bincount(
            doc_indices, self.log_ratios[buckets], batch.num_rows
        ).astype(np.float64)
        return {
            "doc_id": batch["doc_id"],
            "n_grams": n_grams,
            "log_weight": pa.array(log_weights, mask=n_grams == 0),
        }


def select_by_quality(
    docs: DataFrame, labels: DataFrame, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Resample documents, targeting those with `quality` = 1 in `labels`. Returns the same columns as `resample`.

    Nulls and duplicate ids are handled as described in `documents`. Null or unmatched labels are ignored. Null, empty
    and whitespace-only texts are never kept.
    """
    return resample(
        ImportanceModel.fit(docs, labels.filter("quality = 1")).weigh(docs),
        size,
        seed=seed,
    )


def resample(
    weighted_docs: DataFrame,
    size: int | None = None,
    min_weight: float = MIN_WEIGHT,
    seed: int = 0,
) -> DataFrame:
    """Add each document's Gumbel `sampling_key`, its 1-based `rank` by that key, and a `kept` flag.

    The top `size` documents are kept. `size` defaults to the number with a weight of at least `min_weight`, so the
    number dropped roughly matches the number of low-quality documents. The noise is a hash of the seed and `doc_id`,
    so the sample is deterministic across retries and partitionings. Ties are broken by smallest id. Rows with a null
    weight get a null key and rank.
    """
    weighted_docs = stage(
        weighted_docs.withColumn(
            "sampling_key", col("log_weight") + _gumbel_noise(seed)
        )
    )
    if size is None:
        size = weighted_docs.filter(col("log_weight") >= math.log(min_weight)).count()
    order = desc("sampling_key"), asc("doc_id")
    # Range boundaries are sampled, so stage the result to keep them stable. The low 33 bits of
    # monotonically_increasing_id are the row index within the partition.
    position_cols = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id() % 2**33 + 1,
    }
    sorted_docs = stage(
        weighted_docs.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(position_cols)
    )
    row_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = stage(
        sorted_docs.groupBy("range").count().select("range", row_offset.alias("before"))
    )
    rank = when(col("sampling_key").isNotNull(), col("before") + col("place"))
    is_kept = coalesce(rank <= size, lit(False))
    return look_up(sorted_docs, partition_offsets, "range").select(
        *weighted_docs.columns, rank.alias("rank"), is_kept.alias("kept")
    )


def _gumbel_noise(seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12).cast("double") + 0.5
    ) / 2.0**52
    return -log(-log(uniform))


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and document index of every unigram and bigram. Tokens are words and runs of punctuation."""
    data, offsets = from_binary(texts)
    tokens = Words.by_kind(data, offsets, _BYTE_CLASSES[data])
    hashes, (bigram_starts, bigram_doc_indices) = tokens.hashes.copy(), tokens.windows(
        2
    )
    hashes[bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]] + 1] = (
        _REPEAT_MARKER
    )
    ngram_hashes = np.concatenate([hashes, window_hashes(hashes, bigram_starts, 2)])
    return (ngram_hashes % BUCKETS).astype(np.int64), np.concatenate(
        [offsets_to_parent_indices(tokens.offsets), bigram_doc_indices]
    )


def _count_ngrams(batches: Batches) -> Batches:
    target_counts = np.zeros(BUCKETS, np.int64)
    corpus_counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        buckets, doc_indices = _hash_ngrams(batch["text"])
        is_target = batch["is_target"].is_valid().to_numpy(zero_copy_only=False)
        target_counts += np.bincount(buckets[is_target[doc_indices]], minlength=BUCKETS)
        corpus_counts += np.bincount(buckets, minlength=BUCKETS)
    seen_buckets = np.flatnonzero(corpus_counts)
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "target": target_counts[seen_buckets],
            "corpus": corpus_counts[seen_buckets],
        }
    )
