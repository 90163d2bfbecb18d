import random

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.storage.scratch import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    collect_by_id,
    replace_random_words,
    random_text,
)
from tests.parallel import side_by_side

# Expected row count of each query, given two documents with null or empty text and two null or zero vectors.
QUERIES = {
    corpus_pipeline.run: 0,
    queries.near_duplicate_groups: 2,
    queries.stored_token_ids: 2,
    queries.repeated_bytes: 2,
    queries.repeated_words: 2,
    queries.packed_pieces: 2,
    queries.exact_duplicates: 2,
    queries.best_segmentations: 2,
    queries.quality_sample: 2,
    queries.nearest_embeddings: 0,
    queries.predicted_languages: 2,
}


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, tokenizer
):
    rng = random.Random(0)
    clean_texts = {doc_id: random_text(rng, 300) for doc_id in range(100)}
    prefix = f"{random_text(rng, 100)}."
    passage = clean_texts[3][200:700]
    suffix = f",{random_text(rng, 100)}"
    # Synthetic repeated-word spam, a duplicate with different whitespace, a near duplicate and a copied passage.
    dirty_texts = [
        "bake " * 3_000,
        clean_texts[1].replace(" ", "\n"),
        replace_random_words(rng, clean_texts[2], 2),
        prefix + passage + suffix,
        None,
    ]
    docs_df = make_edge_case_df(
        spark, clean_texts | dict(enumerate(dirty_texts, 100))
    ).withColumn("n_chars", length("text"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.range(60).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )

    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == clean_texts | {103: prefix + suffix}


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("exact_dedup", {1, 3, 10, 21}),
        ("minhash_near_dedup", {21}),
        ("suffix_array_dedup", {21}),
    ],
)
def test_stage_handles_edge_cases_and_preserves_schema(spark, name, dropped):
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {
        20: "x" * 70,
        21: "x" * 70,
        22: "é" + "x" * 60,
    }
    docs_df = make_edge_case_df(spark, texts).withColumn(
        "n_chars", length("text").cast("long")
    )
    result_df = stage(dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused"))

    expected = {doc_id: text for doc_id, text in texts.items() if doc_id not in dropped}
    expected |= {22: "é"} if name == "suffix_array_dedup" else {}
    assert result_df.dtypes == docs_df.dtypes
    assert {
        doc_id: (row.text, row.n_chars, row.kept)
        for doc_id, row in collect_by_id(result_df).items()
    } == {
        doc_id: (text, None if text is None else len(text), "clash")
        for doc_id, text in expected.items()
    }


@pytest.fixture(scope="module")
def on_bare_tables(request, spark, tmp_path_factory):
    columns_by_table = {
        "documents": ["id AS doc_id", "if(id = 0, NULL, '') AS text", "'en' AS lang"],
        "labels": ["id AS doc_id", "1 AS quality"],
        "embeddings": ["id AS vec_id", "if(id = 0, NULL, array(0F)) AS embedding"],
    }
    data_dirs = {n_rows: tmp_path_factory.mktemp("bare") for n_rows in (0, 2)}
    for n_rows, data_dir in data_dirs.items():
        for table in columns_by_table:
            spark.range(n_rows).selectExpr(*columns_by_table[table]).write.parquet(
                str(data_dir / f"{table}.parquet")
            )
    with side_by_side(
        request, lambda query, rows: query(spark, str(data_dirs[rows])).collect()
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("rows", [0, 2])
@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_empty_tables_and_empty_values(on_bare_tables, query, rows):
    assert len(on_bare_tables(query=query, rows=rows)) == min(rows, QUERIES[query])


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir, other_input_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("tables", "others", "store")
    )
    for data_dir in (input_dir, other_input_dir):
        spark.range(6).selectExpr("id AS doc_id").write.parquet(
            f"{data_dir}/documents.parquet"
        )

    def run_with_filters(
        first_filter: str, second_filter: str, data_dir: str = input_dir
    ) -> set[int]:
        stages = [
            ("one", lambda _, df, __: df.filter(first_filter)),
            ("two", lambda _, df, __: df.filter(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return set(collect_by_id(corpus_pipeline.run(spark, data_dir, checkpoint_dir)))

    failing_filter = "assert_true(doc_id < 0, 'the disk went away') IS NULL"
    with pytest.raises(Exception, match="the disk went away"):
        run_with_filters("doc_id > 0", failing_filter)
    assert run_with_filters(failing_filter, "doc_id < 4") == {1, 2, 3}
    with pytest.raises(ValueError, match="holds the results"):
        run_with_filters("true", "true", other_input_dir)
