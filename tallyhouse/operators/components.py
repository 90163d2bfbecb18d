"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.skew import look_up
from tallyhouse.storage.scratch import Scratch, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another node with a representative of its `component`.

    Each iteration contracts every node into the neighbour with the smallest hash. This removes a constant fraction
    of the nodes, so even a long chain takes a logarithmic number of iterations. Once no edges remain, labels are
    propagated back through the iterations. Every iteration is staged, and the edges of high-degree nodes are
    distributed across many tasks.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.stage(_normalize_edges(edges))
        contractions = []
        while not contractions or not edges.isEmpty():
            # Reusing a seed for two iterations collapses any star graph; reseeding breaks up slow-converging chains.
            representatives = scratch.stage(
                _choose_representatives(edges, seed=len(contractions) // 2)
            )
            edges = scratch.stage(
                _normalize_edges(relabel(edges, representatives, "a", "b"))
            )
            contractions.append(representatives)
        labels = contractions.pop()
        for step, representatives in enumerate(reversed(contractions)):
            labels = relabel(
                representatives, scratch.stage(labels) if step else labels, "component"
            )
        return stage(labels)


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace each node in `columns` with its component in the materialized `labels`. Unmatched nodes are unchanged."""
    relabelled_df = df
    for column in columns:
        lookup_df = labels.select(
            col("node").alias(column), col("component").alias("_label")
        )
        joined_df = look_up(relabelled_df, lookup_df, column, "left", keys_from=df)
        relabelled_df = joined_df.withColumn(column, coalesce("_label", column)).drop(
            "_label"
        )
    return relabelled_df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("component"))
        for name in ("a", "b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("leader")
        )
        .groupBy("node")
        .agg(F.min("leader")["component"].alias("component"))
    )
