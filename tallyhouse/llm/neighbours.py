"""Approximate nearest neighbours by inner product, using an IVF index scanned adaptively in blocks of dimensions.

Each vector is assigned to the inverted list of its nearest centroid. Large lists are hash-partitioned into shards,
each stored as one row holding its rotated vectors in column blocks. Queries are never broadcast: they are batched and
routed to the shards of the lists they probe. The nearest few lists are searched first. Their k-th best score becomes
the threshold that `dimension_scan` uses to prune candidates in the remaining lists.

The number of probes needed for a target recall depends on the data, so it is calibrated against an exact search.

Input rows have an integer `vec_id` and an `embedding`. A vector is excluded if either is null, if it is all zeros, or
if any component is null or non-finite. Rows are deduplicated by id, keeping the greatest embedding. Short vectors are
zero-padded, and other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.clustering import (
    nearest_centroids,
    spherical_k_means,
    normalize_rows,
)
from tallyhouse.llm.dimension_scan import (
    SIGNIFICANCE,
    ListScan,
    Vectors,
    top_k_per_query,
    column_blocks,
)
from tallyhouse.llm.documents import deduplicate_by_key
from tallyhouse.llm.sampling import bottom_k_sample
from tallyhouse.llm.tasks import Batches, map_batches, map_groups, map_partitions
from tallyhouse.storage.scratch import stage

NEIGHBOURS = 20
TARGET_RECALL = 0.97

# Maximum number of values in the hash-based sample used to fit centroids: 131,072 vectors of 64 dimensions.
MAX_SAMPLE_VALUES = 2**23

# Number of queries, sampled by hash, used to calibrate the probe count.
CALIBRATION_QUERIES = 200

# Approximate maximum number of vector components per shard or packed query batch.
SHARD_VALUES = 2**17

_SAMPLE_PER_LIST = 16
_FIRST_PROBES_SHARE = 1 / 16
_ROUTES_PER_BATCH = 2**21
_RESULT_SCHEMA = "query_id long, vec_id long, score double, list long"


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return the `vec_id` and double-precision `embedding` of valid vectors, deduplicated by id."""
    rows = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return deduplicate_by_key(rows, "vec_id", "embedding").filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )


@dataclass(frozen=True)
class IvfMetadata:
    """Index metadata needed by tasks: the `rotation` matrix, and each inverted list's centroid and vector count."""

    rotation: np.ndarray
    centroids: np.ndarray
    sizes: np.ndarray
    shard_values: int

    @property
    def shard_rows(self) -> int:
        return max(self.shard_values // len(self.rotation), 1)

    @property
    def shard_counts(self) -> np.ndarray:
        return -(-self.sizes // self.shard_rows)

    def prepare(self, ids: np.ndarray, originals: np.ndarray) -> Vectors:
        return Vectors(
            ids, originals, column_blocks(normalize_rows(originals) @ self.rotation)
        )

    def nearest_first(self, queries: np.ndarray) -> np.ndarray:
        return np.argsort(-(queries @ self.centroids.T), axis=1, stable=True)


@dataclass(frozen=True)
class VectorIndex:
    lists: IvfMetadata
    shards: DataFrame

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        max_sample_values: int = MAX_SAMPLE_VALUES,
        shard_values: int = SHARD_VALUES,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index all valid vectors in about sqrt(n) lists, limited by the sample size. The index may be empty."""
        vectors = filter_valid_vectors(rows)
        n_vectors, dimensions = vectors.agg(
            count("*"), coalesce(F.max(size("embedding")), lit(1))
        ).first()
        sample_size = min(
            max(max_sample_values // dimensions, 1),
            4 * _SAMPLE_PER_LIST * math.isqrt(n_vectors),
        )
        sample = normalize_rows(
            _to_matrix(
                bottom_k_sample(vectors, "vec_id", sample_size).toArrow()["embedding"],
                dimensions,
            )
        )
        n_clusters = min(
            math.isqrt(n_vectors), math.ceil(len(sample) / _SAMPLE_PER_LIST)
        )
        centroids = (
            spherical_k_means(sample, n_clusters, seed=seed)
            if n_clusters
            else np.ones((1, dimensions))
        )
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((dimensions, dimensions))
        )

        schema = "vec_id long, embedding array<double>, list long"
        assigned = stage(
            map_batches(vectors, partial(_assign_lists, centroids=centroids), schema)
        )
        counts = assigned.groupBy("list").count().toArrow()
        sizes = np.bincount(
            counts[0].to_numpy(), counts[1].to_numpy(), len(centroids)
        ).astype(np.int64)
        lists = IvfMetadata(rotation, centroids, sizes, shard_values)
        shard_counts = from_json(lit(str(lists.shard_counts.tolist())), "array<long>")
        shard = pmod(
            xxhash64("vec_id", "list"), get(shard_counts, col("list").cast("int"))
        )
        schema = "list long, shard long, vec_ids binary, originals binary, blocks array<binary>"
        shards = map_groups(
            assigned.withColumn("shard", shard),
            ["list", "shard"],
            partial(_pack_shard, lists=lists),
            schema,
        )
        return cls(lists, stage(shards))

    def search(
        self,
        queries: DataFrame,
        k: int = NEIGHBOURS,
        probes: int | None = None,
        significance: float = SIGNIFICANCE,
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each query, excluding the vector with the query's id.

        Returns `query_id`, `rank` (1-based), `vec_id` and `score` (the exact double-precision inner product). Ties go
        to the smaller id. Extra lists are probed when needed, so each query gets `k` results if the index has enough
        vectors. If `probes` is omitted, it is calibrated with `probes_for_recall`.
        """
        probes = probes or self.probes_for_recall(queries, k)
        first_probes = math.ceil(probes * _FIRST_PROBES_SHARE)
        route = partial(
            _route_queries,
            lists=self.lists,
            k=k,
            first_probes=first_probes,
            probes=probes,
        )
        schema = "query_id long, embedding array<double>, first array<long>, further array<long>"
        routed = stage(map_partitions(filter_valid_vectors(queries), route, schema))

        def scan_lists(lists_column: str, query_df: DataFrame) -> DataFrame:
            requests = query_df.select(
                "query_id", "embedding", col(lists_column).alias("lists"), "bar"
            )
            schema = (
                "list long, shard long, query_ids binary, queries binary, bars binary"
            )
            packed_queries = map_partitions(
                requests, partial(_pack_queries, lists=self.lists), schema
            )
            # Force a sort-merge join: these wide rows must be streamed, however small their estimated size.
            tiles = packed_queries.join(self.shards.hint("merge"), ["list", "shard"])
            return map_partitions(
                tiles,
                partial(_scan, lists=self.lists, k=k, significance=significance),
                _RESULT_SCHEMA,
            )

        first_pass = stage(
            _keep_top_k(
                scan_lists("first", routed.withColumn("bar", lit(-math.inf))), k
            )
        )
        thresholds = first_pass.filter(col("rank") == k).select(
            "query_id", col("score").alias("bar")
        )
        second_pass = scan_lists("further", routed.join(thresholds, "query_id"))
        return _keep_top_k(first_pass.drop("rank").unionByName(second_pass), k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def probes_for_recall(
        self,
        queries: DataFrame,
        k: int = NEIGHBOURS,
        recall: float = TARGET_RECALL,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> int:
        """Estimate the number of lists to probe for the target `recall`, using a sample of the queries."""
        ids, matrix, ground_truth = self._exact_sample(queries, k, sample_size)
        if not ground_truth.num_rows:
            return 1
        list_ranks = np.argsort(self.lists.nearest_first(matrix), axis=1)
        min_probes = (
            list_ranks[
                np.searchsorted(ids, ground_truth["query_id"].to_numpy()),
                ground_truth["list"].to_numpy(),
            ]
            + 1
        )
        return int(np.quantile(min_probes, recall, method="higher"))

    def recall(
        self,
        queries: DataFrame,
        results: DataFrame,
        k: int = NEIGHBOURS,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> float:
        """Compute recall@k of the search `results` on a sample of the queries."""
        ground_truth = self._exact_sample(queries, k, sample_size)[2].select(
            ["query_id", "vec_id"]
        )
        if not ground_truth.num_rows:
            return 1.0
        true_pairs = broadcast(results.sparkSession.createDataFrame(ground_truth))
        return (
            results.join(true_pairs, ground_truth.column_names, "left_semi").count()
            / ground_truth.num_rows
        )

    def _exact_sample(
        self, queries: DataFrame, k: int, sample_size: int
    ) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """Sample queries and return their sorted ids, vectors and exact neighbours from a scan of every shard."""
        sample = (
            bottom_k_sample(filter_valid_vectors(queries), "vec_id", sample_size)
            .toArrow()
            .sort_by("vec_id")
        )
        ids = sample["vec_id"].to_numpy()
        matrix = _to_matrix(sample["embedding"], len(self.lists.rotation))
        results = map_partitions(
            self.shards.drop("blocks"),
            partial(_scan_exact, ids=ids, queries=matrix, k=k),
            _RESULT_SCHEMA,
        )
        return ids, matrix, _keep_top_k(results, k).toArrow()


def _keep_top_k(results: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.withColumn("rank", rank).filter(col("rank") <= k)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Pad or truncate vectors into a fixed-width matrix. Truncated components would only be multiplied by zero."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(dimensions, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _assign_lists(batch: pa.RecordBatch, centroids: np.ndarray) -> dict:
    list_ids = nearest_centroids(
        _to_matrix(batch["embedding"], centroids.shape[1]), centroids
    )
    return {
        "vec_id": batch["vec_id"],
        "embedding": batch["embedding"],
        "list": list_ids,
    }


def _pack_shard(shard: pa.Table, lists: IvfMetadata) -> dict:
    vectors = lists.prepare(
        shard["vec_id"].to_numpy(), _to_matrix(shard["embedding"], len(lists.rotation))
    )
    return {
        "list": shard["list"][:1],
        "shard": shard["shard"][:1],
        "vec_ids": [vectors.ids.tobytes()],
        "originals": [vectors.originals.tobytes()],
        "blocks": [[block.tobytes() for block in vectors.blocks]],
    }


def _split_query_batches(batches: Batches, lists: IvfMetadata) -> Batches:
    """Split query batches so that memory stays bounded even if every query probes every list."""
    batch_size = max(_ROUTES_PER_BATCH // len(lists.sizes), 1)
    return (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, batch.num_rows, batch_size)
    )


def _route_queries(
    batches: Batches, lists: IvfMetadata, k: int, first_probes: int, probes: int
) -> Batches:
    """Select each query's `first` lists to probe, which together hold over `k` vectors, and its `further` lists."""
    ranks = np.arange(len(lists.sizes))
    for batch in _split_query_batches(batches, lists):
        order = lists.nearest_first(_to_matrix(batch["embedding"], len(lists.rotation)))
        is_first = (ranks < first_probes) | (
            np.cumsum(lists.sizes[order], axis=1) - lists.sizes[order] <= k
        )
        masks = {"first": is_first, "further": ~is_first & (ranks < probes)}
        routes = {
            name: arrays.to_list_array(
                order[mask], arrays.sizes_to_offsets(mask.sum(1))
            )
            for name, mask in masks.items()
        }
        yield pa.record_batch(
            {"query_id": batch["vec_id"], "embedding": batch["embedding"], **routes}
        )


def _pack_queries(batches: Batches, lists: IvfMetadata) -> Batches:
    """Batch queries by probed list, and emit each packed batch as one row per shard of that list."""
    shard_counts = lists.shard_counts
    for batch in _split_query_batches(batches, lists):
        columns = {
            "query_ids": batch["query_id"].to_numpy(),
            "queries": _to_matrix(batch["embedding"], len(lists.rotation)),
            "bars": batch["bar"].to_numpy(),
        }
        list_ids = batch["lists"].flatten().to_numpy()
        order = np.argsort(list_ids, stable=True)
        query_indices = np.repeat(
            np.arange(batch.num_rows), batch["lists"].value_lengths()
        )[order]
        offsets = arrays.run_offsets(
            list_ids[order], np.arange(0, len(order), lists.shard_rows)
        )
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            list_id = list_ids[order[start]]
            payload = {
                name: [values[query_indices[start:end]].tobytes()]
                for name, values in columns.items()
            }
            for shard in range(shard_counts[list_id]):
                yield pa.record_batch({"list": [list_id], "shard": [shard], **payload})


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _unpack_arrays(ids: bytes, *matrices: bytes, dtype=np.float64) -> list[np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return [
        ids,
        *(np.frombuffer(matrix, dtype).reshape(len(ids), -1) for matrix in matrices),
    ]


def _to_result_batch(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, list_id: int
) -> pa.RecordBatch:
    list_ids = np.full(len(scores), list_id)
    return pa.record_batch(
        {"query_id": query_ids, "vec_id": vec_ids, "score": scores, "list": list_ids}
    )


def _scan(batches: Batches, lists: IvfMetadata, k: int, significance: float) -> Batches:
    for tile in _rows(batches):
        blocks = _unpack_arrays(tile["vec_ids"], *tile["blocks"], dtype=np.float32)[1:]
        scanner = ListScan(
            Vectors(*_unpack_arrays(tile["vec_ids"], tile["originals"]), blocks),
            significance,
        )
        queries = lists.prepare(*_unpack_arrays(tile["query_ids"], tile["queries"]))
        yield _to_result_batch(
            *scanner.search(queries, np.frombuffer(tile["bars"]), k), tile["list"]
        )


def _scan_exact(
    batches: Batches, ids: np.ndarray, queries: np.ndarray, k: int
) -> Batches:
    for shard in _rows(batches):
        vec_ids, originals = _unpack_arrays(shard["vec_ids"], shard["originals"])
        scores = np.where(ids[:, None] == vec_ids, -math.inf, queries @ originals.T)
        thresholds = np.sort(scores, axis=1)[:, -min(k, len(vec_ids)), None]
        rows, columns = np.nonzero((scores >= thresholds) & (scores > -math.inf))
        top_k = top_k_per_query(rows, vec_ids[columns], scores[rows, columns], k)
        rows, columns = rows[top_k], columns[top_k]
        yield _to_result_batch(
            ids[rows], vec_ids[columns], scores[rows, columns], shard["list"]
        )
