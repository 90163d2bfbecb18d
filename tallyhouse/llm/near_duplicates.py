"""Near-duplicate document grouping using MinHash LSH buckets and star-graph candidate edges.

1. Collapse documents with identical shingle sets, using the minimum id as their representative.
2. Hash each signature band to a bucket. Compare each member only with the bucket's minimum-id member (the centre),
   so the cost is linear in bucket size. Verify edges on the full shingle sets and compute connected components.
3. A star can miss an edge between two members if one is not similar to the centre. This only matters in buckets that
   still span multiple components. Prune the members that share too few shingles with other components to reach the
   threshold, which eliminates buckets caused by shared boilerplate.
4. Resolve the remaining candidates with further star comparisons inside tasks, in tiles of bounded size.

The resulting components match those of an all-pairs comparison within every bucket.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.documents import select_texts
from tallyhouse.llm.minhash import ShingleSets
from tallyhouse.llm.tally import Block, Blocks, KeyAggregator
from tallyhouse.llm.tasks import map_batches, map_groups, stage_and_clean_shuffle
from tallyhouse.operators.components import connected_components, relabel
from tallyhouse.operators.skew import salted_join
from tallyhouse.storage.scratch import Scratch, stage

# Approximate number of shingles on each side of a tile.
TILE_SHINGLES = 2**17


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH banding parameters.

    With the default bands, the probability that a pair shares no bucket is about 5e-6 at the threshold and about
    5e-8 at a similarity of 0.8.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    bands: int = 32
    rows_per_band: int = 4

    def reached(self, intersections: np.ndarray, unions: np.ndarray) -> np.ndarray:
        return (
            intersections * self.threshold.denominator
            >= unions * self.threshold.numerator
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group documents into connected components, linking pairs whose shingle sets meet the Jaccard threshold.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the component) and `kept` (true for the document
    with that id). Words are split on ASCII whitespace, and shingles are identified by 64-bit hashes.

    See `documents` for how irregular rows are handled. A text shorter than the shingle size yields one shingle. A
    text with no words yields none and matches no other document.
    """
    texts = select_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
        signatures = scratch.stage(
            map_batches(
                texts, partial(_compute_signatures, similarity=similarity), schema
            )
        )
        duplicates = scratch.stage(_find_identical_shingle_sets(signatures))
        representatives = signatures.filter("n_shingles > 0").join(
            duplicates.selectExpr("a AS doc_id"), "doc_id", "left_anti"
        )
        members = stage_and_clean_shuffle(
            scratch,
            _find_candidate_buckets(scratch.stage(representatives.drop("digest"))),
        )
        candidates = stage_and_clean_shuffle(
            scratch,
            texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"),
        )

        star_labels = connected_components(
            _build_star_edges(members, candidates, similarity, scratch)
        )
        unresolved = scratch.stage(
            _filter_mixed_buckets(scratch.stage(_with_component(members, star_labels)))
        )
        eligible = scratch.stage(
            _prune_candidates(unresolved, candidates, similarity, scratch)
        )
        tile_labels = connected_components(
            _build_tile_edges(eligible, candidates, similarity, tile_shingles, scratch)
        )

        duplicate_labels = duplicates.selectExpr("a AS node", "b AS component")
        labelled = _with_component(
            signatures.select("doc_id", "n_shingles"), duplicate_labels
        )
        for labels in (star_labels, tile_labels):
            labelled = relabel(scratch.stage(labelled), labels, "component")
        labelled = stage(labelled)
    min_ids = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    is_kept = (col("doc_id") == col("component_id")).alias("kept")
    return salted_join(labelled, min_ids, "component").select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return relabel(df.withColumn("component", col("doc_id")), labels, "component")


def _find_identical_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Map each duplicate document `a` to `b`, the minimum id with an identical shingle set."""
    digests = signatures.filter("n_shingles > 0").selectExpr("digest", "doc_id AS a")
    duplicates = (
        digests.groupBy("digest")
        .agg(F.min("a").alias("b"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return salted_join(digests, duplicates, "digest").filter("a <> b").select("a", "b")


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of each `bucket` with multiple documents, with the minimum id as `centre`."""
    members = representatives.select(
        explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    centres = members.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), count("*").alias("members")
    )
    return salted_join(members, centres.filter("members > 1").drop("members"), "bucket")


def _build_star_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    edges = scratch.stage(
        members.filter("doc_id <> centre").select("doc_id", "centre").distinct()
    )
    centres = texts.selectExpr("doc_id AS centre", "text AS centre_text")
    pairs = salted_join(edges.join(texts, "doc_id"), centres, "centre", keys_from=edges)
    return map_batches(
        pairs, partial(_verify_pairs, similarity=similarity), "a long, b long"
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_mixed")
    )
    return salted_join(
        members, bucket_flags.filter("is_mixed").select("bucket"), "bucket", "left_semi"
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Keep the members that share enough shingles with other components to possibly meet the threshold."""
    blocks = Blocks(
        scratch.stage(
            texts.join(members.select("doc_id", "component").distinct(), "doc_id")
        )
    )

    def aggregate_shingles(block: Block) -> tuple[ShingleSets, KeyAggregator]:
        shingles = ShingleSets.of(block.rows["text"], similarity.shingle_words)
        components = np.repeat(block.rows["component"].to_numpy(), shingles.sizes)
        return shingles, KeyAggregator(
            shingles.hashes, least=components, greatest=components
        )

    def select_candidates(block: Block, replies: pa.Table) -> dict:
        shingles, aggregator = aggregate_shingles(block)
        is_cross_component = aggregator.total("least", replies) < aggregator.total(
            "greatest", replies
        )
        shared_counts = np.diff(
            arrays.sizes_to_offsets(is_cross_component)[shingles.offsets]
        )
        return {
            "doc_id": block.doc_ids[similarity.reached(shared_counts, shingles.sizes)]
        }

    replies = blocks.exchange(
        lambda block: aggregate_shingles(block)[1],
        ["least", "greatest"],
        bytes_per_key=5,
    )
    return members.join(
        blocks.apply(select_candidates, "doc_id long", replies), "doc_id", "left_semi"
    )


def _build_tile_edges(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
    scratch: Scratch,
) -> DataFrame:
    """Find the edges between components within each bucket.

    Bucket members are hash-partitioned into chunks, with separate chunks for the component with the most shingles.
    A tile is a pair of chunks, at least one of them from outside that component, so a skewed bucket with one large
    duplicate group and a few outliers produces few tiles.
    """
    weights = members.groupBy("bucket", "component").agg(
        F.sum("n_shingles").alias("weight"),
        bit_xor(xxhash64("doc_id")).alias("membership"),
    )
    layouts = weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("heaviest"),
        ceil(F.max("weight") / tile_shingles).alias("heavy_chunks"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("other_chunks"),
        bit_xor("membership").alias("membership"),
    )
    # Deduplicate buckets by membership, since the same documents often collide in several bands.
    layouts = scratch.stage(
        layouts.filter("other_chunks > 0").dropDuplicates(["membership"])
    )

    is_heavy = col("component") == col("heaviest")
    doc_hash = xxhash64("doc_id")
    other_chunks = col("other_chunks")
    chunk = when(is_heavy, other_chunks + pmod(doc_hash, "heavy_chunks")).otherwise(
        pmod(doc_hash, other_chunks)
    )
    n_partners = when(is_heavy, other_chunks).otherwise(
        other_chunks + col("heavy_chunks")
    )
    tiled = (
        salted_join(members, layouts, "bucket")
        .join(texts, "doc_id")
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            "bucket",
            least(chunk, "partner"),
            greatest(chunk, "partner"),
            "component",
            "text",
        )
        .toDF("bucket", "low", "high", "component", "text")
    )
    return map_groups(
        tiled,
        ["bucket", "low", "high"],
        partial(_verify_tile, similarity=similarity),
        "a long, b long",
    )


def _compute_signatures(batch: pa.RecordBatch, similarity: SimilarityConfig) -> dict:
    shingles = ShingleSets.of(batch["text"], similarity.shingle_words)
    buckets = shingles.buckets(similarity.bands, similarity.rows_per_band)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": shingles.sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingles.members(row))
            for row in range(batch.num_rows)
        ],
        "buckets": arrays.to_list_array(
            buckets.ravel(), np.arange(batch.num_rows + 1) * similarity.bands
        ),
    }


def _verify_pairs(pairs: pa.RecordBatch, similarity: SimilarityConfig) -> dict:
    doc_sets, centre_sets = (
        ShingleSets.of(pairs[column], similarity.shingle_words)
        for column in ("text", "centre_text")
    )
    common = (
        np.intersect1d(
            doc_sets.members(row), centre_sets.members(row), assume_unique=True
        )
        for row in range(len(pairs))
    )
    intersections = np.fromiter(map(len, common), np.int64)
    is_match = similarity.reached(
        intersections, doc_sets.sizes + centre_sets.sizes - intersections
    )
    return {
        "a": pairs["doc_id"].filter(is_match),
        "b": pairs["centre"].filter(is_match),
    }


def _verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> dict:
    """Compare each member with later members not yet connected to it, and return the edges that merge components."""
    shingles = ShingleSets.of(tile["text"], similarity.shingle_words)
    sizes = shingles.sizes
    components = tile["component"].to_numpy()
    # The number of shingles a set shares with the rest of the tile is an upper bound on any of its intersections.
    _, inverse, doc_counts = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    shared_counts = np.diff(
        arrays.sizes_to_offsets(doc_counts[inverse] > 1)[shingles.offsets]
    )
    labels = components.copy()
    for centre in range(len(labels) - 1):
        candidates = centre + np.flatnonzero(labels[centre:] != labels[centre])
        upper_bounds = np.minimum(shared_counts[centre], shared_counts[candidates])
        candidates = candidates[
            similarity.reached(
                upper_bounds, sizes[centre] + sizes[candidates] - upper_bounds
            )
        ]
        if len(candidates):
            intersections = shingles.overlaps(centre, candidates)
            matches = candidates[
                similarity.reached(
                    intersections, sizes[centre] + sizes[candidates] - intersections
                )
            ]
            labels_to_merge = labels[[centre, *matches]]
            # Use the minimum label so that a retried task emits the same edges regardless of row order.
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return {"a": components[labels != components], "b": labels[labels != components]}
