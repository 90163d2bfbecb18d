"""Check the generic operators against brute-force results, lowering thresholds to cover large-input code paths."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.operators import merge, runs, skew
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import literal_rows
from tallyhouse.operators.slices import exact_percentile, with_group_totals
from tallyhouse.storage.scratch import stage
from tests.comparison import rows_of


def test_connected_components_of_chain_star_and_sparse_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1_999, node) for node in range(1_000, 1_300)]
    edges += [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(200)
    ]
    degenerate_edges = [(5, 4), (5_000, 5_000), (None, 1), (1_000, None)]
    expected = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [nodes for nodes in expected if nodes & edge]
        expected = [nodes for nodes in expected if nodes not in overlapping] + [
            edge.union(*overlapping)
        ]

    labels_df = connected_components(
        literal_rows(spark, edges + degenerate_edges, a="bigint", b="bigint")
    )

    components = defaultdict(list)
    for row in labels_df.collect():
        components[row.component].append(row.node)
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))
    assert all(label in nodes for label, nodes in components.items())


@pytest.mark.parametrize(
    ("max_task_rows", "max_large_groups"), [(50, 1), (50, 10), (10_000, 10)]
)
def test_consecutive_runs_are_merged_across_range_partitions_of_hot_key(
    spark, monkeypatch, max_task_rows, max_large_groups
):
    monkeypatch.setattr(runs, "MAX_BROADCAST_KEYS", max_large_groups)
    rng = random.Random(2)
    values = {
        "hot": [
            value
            for _ in range(40)
            for value in rng.choice("abc") * rng.choice([1, 1, 2, 150])
        ],
        "steady": ["a"] * 600,
        "small": list("aabba"),
        "single": ["c"],
    }
    rows = [
        (group, i // 2, i, value)
        for group, series in values.items()
        for i, value in enumerate(series)
    ]
    expected = []
    for group, series in values.items():
        start = 0
        for run_no, (value, run) in enumerate(itertools.groupby(series), start=1):
            end = start + len(list(run))
            expected.append(
                (
                    group,
                    run_no,
                    value,
                    start // 2,
                    end // 2 if end < len(series) else None,
                    end - start,
                )
            )
            start = end
    rng.shuffle(rows)

    df = literal_rows(
        spark, rows, owner="string", day="int", serial="int", value="string"
    )
    result_df = runs.find_consecutive_runs(
        df, "owner", ["day", "serial"], "value", max_task_rows
    )

    assert rows_of(result_df) == sorted(expected, key=repr)


def test_group_totals_are_added_to_every_row_including_hot_and_null_keys(spark):
    rows = [(("hot", None, f"own{i}")[i % 3], i) for i in range(300)]
    sizes = Counter(owner for owner, _ in rows)
    minimums = dict(reversed(rows))
    df = literal_rows(spark, rows, owner="string", serial="int")
    result_df = with_group_totals(
        df, ["owner"], "serial", size=(F.sum, lit(1)), least=(F.min, "serial")
    )
    assert rows_of(result_df) == sorted(
        ((owner, i, sizes[owner], minimums[owner]) for owner, i in rows), key=repr
    )


@pytest.mark.parametrize("percent", [50, 99])
def test_percentiles_are_exact_over_full_integer_range(spark, percent):
    rng = random.Random(3)
    values = {
        "wide": [rng.randrange(-(2**31), 2**31) for _ in range(500)],
        "even": [1, 2, 3, 4],
        None: [7] * 99 + [10**9],
    }
    histogram = [
        (owner, *entry)
        for owner, series in values.items()
        for entry in Counter(series).items()
    ]
    df = literal_rows(spark, histogram, owner="string", value="int", count="bigint")
    expected = {
        owner: sorted(series)[math.ceil(len(series) * percent / 100) - 1]
        for owner, series in values.items()
    }
    assert dict(exact_percentile(df, ["owner"], "value", percent).collect()) == expected


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("b", 1, 1, "only"),
        ("b", 1, 1, "only"),
    ]
    df = literal_rows(spark, rows, id="string", day="int", serial="int", note="string")
    assert rows_of(merge.latest_per_key(df, ["id"], ["day", "serial"])) == [
        ("a", 2, 2, None),
        ("b", 1, 1, "only"),
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_lookup_keys_are_broadcast_only_within_limit(
    spark, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", limit)
    monkeypatch.setattr(merge, "MAX_SOUGHT_VALUES", limit)
    lookup = merge.KeyLookup(spark.range(8, 13, 2), ["id"])
    matched_df = lookup.matching(spark.range(11))
    matched_df.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast
    assert rows_of(matched_df) == [(10,), (8,)]
    assert lookup.narrow(spark.range(11)).count() == (2 if is_broadcast else 3)
    assert lookup.lacking(spark.range(11)).count() == 9


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_lookup_join_returns_all_matches_and_spreads_hot_key_across_partitions(
    spark, monkeypatch, how, max_broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(i, ("hot", "hot", None, f"own{i}")[i % 4]) for i in range(4_000)]
    labels = {"hot": 1, None: 2, "own3": 3, "unused": 4}
    df = literal_rows(session, rows, serial="int", owner="string").repartition(
        8, "serial"
    )
    lookup_table = stage(
        literal_rows(session, labels.items(), owner="string", label="int")
    )

    joined_rows = (
        skew.look_up(df, lookup_table, "owner", how)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    expected = [
        (i, owner, labels.get(owner))
        for i, owner in rows
        if how == "left" or owner in labels
    ]
    assert sorted(row[:3] for row in joined_rows) == expected
    assert (
        max(Counter(row.task for row in joined_rows if row.owner == "hot").values())
        < 1_000
    )
