import re
from collections import defaultdict
from hashlib import sha256

from pyarrow import parquet

from tallyhouse.llm import queries
from tallyhouse.llm.digest_index import DigestIndex, text_digest, filter_unseen_digests
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    collect_by_id,
    make_documents_df,
)


def group_by_brute_force(texts: dict) -> set[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        groups[
            sha256(re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()).hexdigest()
        ].append(doc_id)
    return {
        (doc_id, ids[0], len(ids), doc_id == ids[0], digest)
        for digest, ids in groups.items()
        for doc_id in ids
    }


def test_single_batch_matches_brute_force(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a\tb",
        "a \n b",
        "a  b",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
        "a" + " " * 10**6 + "b",
    ]
    texts = dict(enumerate([*texts, *["very common"] * 2_000], start=-5))
    result_df = DigestIndex(spark, str(tmp_path / "it's here"), buckets=4).add(
        make_edge_case_df(spark, texts)
    )
    assert set(map(tuple, collect_by_id(result_df).values())) == group_by_brute_force(
        texts
    )


def test_add_from_new_session_is_incremental_and_idempotent(spark, tmp_path):
    DigestIndex(spark, str(tmp_path), buckets=3).add(
        make_documents_df(spark, [(10 + i, f"old {i}") for i in range(30)])
    )
    new_session = spark.newSession()
    for _ in range(2):
        result_df = DigestIndex(new_session, str(tmp_path)).add(
            make_documents_df(new_session, [(1, "old\n5"), (3, "new"), (2, "new")])
        )
        assert sorted(row[:4] for row in result_df.collect()) == [
            (1, 15, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        ]
    digests_per_file = [
        parquet.read_table(file)["text_sha256"].to_pylist()
        for file in (tmp_path / "digests").glob("*.parquet")
    ]
    assert sum(map(len, digests_per_file)) == 31 and all(
        digests == sorted(digests) for digests in digests_per_file
    )


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    docs_df = make_documents_df(spark, [(1, "one"), (2, "two")])
    index.add(docs_df)
    with index.as_table() as table:
        batch_df = docs_df.select(text_digest().alias("text_sha256")).repartition(
            4, "text_sha256"
        )
        plan = (
            filter_unseen_digests(batch_df, spark.table(table))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_exact_duplicates_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    actual = collect_by_id(queries.exact_duplicates(spark, corpus_dir))
    assert set(map(tuple, actual.values())) == group_by_brute_force(corpus_texts)
