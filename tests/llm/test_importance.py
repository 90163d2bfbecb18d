import math
import random

from pyspark.sql.functions import avg, col

from tallyhouse.llm import queries
from tallyhouse.llm.importance import resample, select_by_quality
from tests.llm.corpora import (
    make_edge_case_df,
    collect_by_id,
    random_text,
    repetitive_texts,
)


def test_selection_agrees_with_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    decisions_df = select_by_quality(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = decisions_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05, keep_rates


def test_documents_are_sampled_in_proportion_to_weight(spark):
    weighted_df = spark.range(40_000).selectExpr(
        "id AS doc_id", f"double(id % 2 * {math.log(3)}) AS log_weight"
    )
    sample_pdf = resample(weighted_df, size=1_000).toPandas().sort_values("rank")
    assert (
        sample_pdf["rank"].tolist() == list(range(1, 40_001))
        and sample_pdf.sampling_key.is_monotonic_decreasing
    )
    assert sample_pdf.kept.tolist() == [True] * 1_000 + [False] * 39_000
    assert 0.70 < (sample_pdf.doc_id[sample_pdf.kept] % 2).mean() < 0.79

    same_seed_pdf, other_seed_pdf = (
        resample(weighted_df.repartition(5), 1_000, seed=seed).where("kept").toPandas()
        for seed in (0, 1)
    )
    assert (
        set(same_seed_pdf.doc_id)
        == set(sample_pdf.doc_id[sample_pdf.kept])
        != set(other_seed_pdf.doc_id)
    )


def test_drops_blank_and_low_quality_texts_and_keeps_prose(spark):
    # The repeated-word and all-caps texts are synthetic low-quality examples.
    rng = random.Random(0)
    good_texts = {doc_id: random_text(rng, 400) for doc_id in range(200)}
    bad_texts = {
        -1: None,
        -2: "",
        -3: " \n",
        -4: "bake " * 3_000,
        -5: random_text(rng, 3_000).upper().replace(" ", "!! "),
    }
    labels = [
        *((doc_id, 1) for doc_id in range(100)),
        (0, 1),
        (None, 1),
        (-4, None),
        (-5, 0),
        (10**9, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    actual = collect_by_id(
        select_by_quality(make_edge_case_df(spark, good_texts | bad_texts), labels)
    )
    assert {doc_id: row.kept for doc_id, row in actual.items()} == dict.fromkeys(
        good_texts, True
    ) | dict.fromkeys(bad_texts, False)
    assert tuple(actual[-1]) == (-1, 0, None, None, None, False)


def test_keeps_all_non_blank_texts_when_labels_are_empty(spark):
    texts = repetitive_texts()
    actual = collect_by_id(
        select_by_quality(
            make_edge_case_df(spark, texts),
            spark.createDataFrame([], "doc_id long, quality int"),
        )
    )
    assert {doc_id: row.kept for doc_id, row in actual.items()} == {
        doc_id: bool((text or "").encode().split()) for doc_id, text in texts.items()
    }
