"""Corpus preparation pipeline: quality filtering, deduplication, repeated substring removal and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the input columns. Rows with a null `doc_id` are dropped and the rest are deduplicated by `doc_id`, as
described in `tallyhouse.llm.documents`. Empty input produces empty output.
"""

import posixpath
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from tallyhouse.llm.digest_index import DigestIndex
from tallyhouse.llm.documents import deduplicate_by_key
from tallyhouse.llm.importance import select_by_quality
from tallyhouse.llm.near_duplicates import group_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.queries import read_table, standard_encoder
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.session import shuffle_partitions
from tallyhouse.storage.files import Journal, qualify_path
from tallyhouse.storage.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling towards those labelled high quality. Drop null, empty or blank text."""
    return _filter_kept_documents(
        docs, select_by_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the lowest id. Null text is treated as empty."""
    return _filter_kept_documents(
        docs,
        DigestIndex(
            spark, Scratch(spark).folder, buckets=shuffle_partitions(spark)
        ).add(docs),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Documents without words never match."""
    return _filter_kept_documents(docs, group_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document, on character boundaries, and recompute `n_chars`.

    Documents whose entire text is removed are dropped. Those with no repeats, including null text, are unchanged.
    """
    trimmed_df = remove_repeats(docs, whole_characters=True).filter(size("removed") > 0)
    # Nest the document columns in a struct to avoid name collisions in the join.
    nested_df = deduplicate_by_key(docs).select("doc_id", struct("*").alias("document"))
    text = col("kept").cast("string")
    updated_doc = col("document").withField("text", text)
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return (
        nested_df.join(trimmed_df.select("doc_id", "kept"), "doc_id", "left")
        .filter("kept IS NULL OR length(kept) > 0")
        .select(
            when(col("kept").isNull(), col("document"))
            .otherwise(updated_doc)
            .alias("document")
        )
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token id chunks with their positions in packed 1,024-token sequences. Null text is treated as empty."""
    return pack_documents(docs, standard_encoder()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, checkpointing each stage as Parquet under its name for the next stage to read.

    Without a `store`, checkpoints live in the shared scratch directory until the application ends. With a `store`,
    they persist and a rerun resumes after the last completed stage. A store is tied to one input directory, whose
    contents must not change; using it with a different directory raises `ValueError`.
    """
    store = store or Scratch(spark).folder
    source = qualify_path(spark, sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        journal = Journal(spark, posixpath.join(store, stage_name, "_journal"))
        if not journal:
            attempt_id = uuid4().hex
            stage_fn(spark, docs, sf_dir).write.parquet(
                posixpath.join(store, stage_name, attempt_id)
            )
            journal.append({"source": source, "attempt": attempt_id})
        checkpoint = journal.latest()
        if checkpoint["source"] != source:
            raise ValueError(f"{store} holds the results for {checkpoint['source']}")
        docs = spark.read.parquet(
            posixpath.join(store, stage_name, checkpoint["attempt"])
        )
    return docs


def _filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    kept_ids_df = decisions_df.filter("kept").select("doc_id").alias("chosen")
    return (
        deduplicate_by_key(docs)
        .alias("docs")
        .join(kept_ids_df, col("docs.doc_id") == col("chosen.doc_id"), "left_semi")
    )
