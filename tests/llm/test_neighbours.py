import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tallyhouse.llm import queries
from tallyhouse.llm.clustering import normalize_rows
from tallyhouse.llm.dimension_scan import ListScan, Vectors, column_blocks
from tallyhouse.llm.neighbours import VectorIndex
from tests.llm.corpora import CLASHING_COLUMNS

SCHEMA = "vec_id long, embedding array<double>"


def nearest_by_brute_force(vectors: dict, query_ids, k: int) -> list[tuple]:
    """Return (query_id, rank, vec_id, score) for each query's exact top-k neighbours by inner product."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float64)
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * np.array(vectors[query_id]), axis=1)[:, -1].tolist()
        top_k = sorted(
            (-score, vec_id) for vec_id, score in zip(ids, scores) if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def recall(actual: list, expected: list) -> float:
    """Compute recall, counting a neighbour only if its score also matches exactly."""
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_nearest_embeddings_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(
        queries.read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = nearest_by_brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        recall(queries.nearest_embeddings(spark, data_dir).collect(), expected) >= 0.95
    )


def test_unnormalized_clustered_vectors_need_few_probes_and_skewed_list_is_sharded(
    spark,
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 40))[rng.integers(30, size=3_000)] + 0.3 * rng.normal(
        size=(3_000, 40)
    )
    matrix *= rng.uniform(0.5, 2, size=(3_000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    queries_df = vectors_df.filter("vec_id < 50")
    index = VectorIndex.build(vectors_df, shard_values=40 * 100)

    probes = index.probes_for_recall(queries_df)
    neighbours_df = index.search(queries_df, probes=probes)

    assert probes < len(index.lists.sizes) / 3
    assert (
        recall(neighbours_df.collect(), nearest_by_brute_force(vectors, range(50), 20))
        >= 0.95
    )
    assert index.recall(queries_df, neighbours_df) >= 0.95
    assert index.shards.agg(F.max(length("vec_ids") / 8)).first()[0] < 150


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_vectors = {
        4: [1.0, 0.0],
        3: [1.0, 0.0],
        2: [1.0, 0.0],
        -1: [-2.0, 1e30],
        7: [0.5, 0.0],
    }
    invalid_rows = [
        (8, None),
        (9, []),
        (10, [0.0, 0.0]),
        (11, [1.0, None]),
        (12, [1.0, math.nan]),
        (13, [math.inf, 1.0]),
    ]
    rows = [
        *list(valid_vectors.items())[:4],
        (7, [0.5]),
        (3, [1.0, 0.0]),
        (None, [1.0, 1.0]),
        *invalid_rows,
    ]
    rows = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit("clash") for name in CLASHING_COLUMNS}
    )
    actual = VectorIndex.build(rows).search(rows, probes=1).collect()
    assert sorted(map(tuple, actual)) == sorted(
        nearest_by_brute_force(valid_vectors, valid_vectors, 20)
    )


@pytest.mark.parametrize(("significance", "most_read"), [(3.0, 0.5), (math.inf, 1.0)])
def test_scan_prunes_candidates_early_and_keeps_those_above_threshold(
    significance, most_read
):
    rng = np.random.default_rng(1)
    matrix = normalize_rows(
        rng.normal(size=(50, 128)).repeat(20, axis=0)
        + 0.7 * rng.normal(size=(1_000, 128))
    )
    vectors = Vectors(np.arange(1_000), matrix, column_blocks(matrix))
    scan = ListScan(vectors, significance)

    query_ids, vec_ids, _ = scan.search(vectors[:100], np.full(100, 0.6), k=20)

    expected = {
        (a, b)
        for a, b in np.argwhere(matrix[:100] @ matrix.T >= 0.6).tolist()
        if a != b
    }
    assert (
        len(expected & set(zip(query_ids.tolist(), vec_ids.tolist())))
        >= 0.99 * len(expected)
        > 1_000
    )
    assert scan.blocks_read < most_read * 100 * 1_000 * len(vectors.blocks)
