import random
import zlib

from pyspark.sql.functions import col, expr, get, lit, when

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import LanguageModel
from tests.llm.corpora import (
    make_edge_case_df,
    collect_by_id,
    make_documents_df,
    random_text,
)

# Syllables of synthetic languages. "aa" uses two scripts, and UNSEEN_SYLLABLES is excluded from training.
SYLLABLES = [
    ("aa", "ba ke li mo nu pa"),
    ("aa", "ба ке ли мо ну па"),
    ("bb", "sch ung ter wie gro zäh"),
]
UNSEEN_SYLLABLES = "θα λε ξι ψω φυ"


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    predictions_pdf = (
        queries.predicted_languages(spark, corpus_dir).toPandas().set_index("doc_id")
    )
    labels_pdf = (
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "lang")
        .toPandas()
        .set_index("doc_id")
    )
    assert predictions_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions_pdf.index
    ]
    assert (
        sorted(predictions_pdf.index) == sorted(labels_pdf.index)
        and predictions_pdf.score.between(0, 1).all()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out].join(labels_pdf)
    assert (
        held_out_pdf.lang == held_out_pdf.lang_pred
    ).mean() > 0.98 and held_out_pdf.rejected.mean() < 0.03


def test_handles_multiple_scripts_unseen_languages_and_edge_cases(spark):
    rng = random.Random(0)
    train_texts = {
        doc_id: random_text(rng, 60, SYLLABLES[doc_id % 3][1]) for doc_id in range(150)
    } | {150: None, 151: "12 34"}
    lang = when(
        col("doc_id") > 5,
        get(lit([name for name, _ in SYLLABLES]), expr("int(doc_id % 3)")),
    )
    model = LanguageModel.fit(
        make_edge_case_df(spark, train_texts).withColumn("lang", lang), max_clustered=40
    )

    test_texts = [
        random_text(rng, n_words, syllables)
        for (_, syllables), n_words in zip(SYLLABLES, (200, 200, 300_000))
    ]
    test_texts += [
        test_texts[0].upper(),
        random_text(rng, 200, UNSEEN_SYLLABLES),
        None,
        "",
        "12 + 34 😀",
    ]
    predictions = collect_by_id(
        model.predict(make_edge_case_df(spark, dict(enumerate(test_texts))))
    )
    assert [(predictions[i].lang_pred, predictions[i].rejected) for i in range(3)] == [
        (name, False) for name, _ in SYLLABLES
    ]
    assert (
        min(predictions[i].score for i in range(3)) > 0.9
        and predictions[3][1:] == predictions[0][1:]
    )
    assert predictions[4].rejected and predictions[4].lang_pred in ("aa", "bb")
    assert {predictions[i][1:] for i in (5, 6, 7)} == {("und", 0.0, True)}


def test_predicts_undetermined_when_fit_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some words")]).withColumn(
        "lang", lit(None).cast("string")
    )
    assert LanguageModel.fit(docs_df).predict(docs_df).collect() == [
        (1, "und", 0.0, True)
    ]
