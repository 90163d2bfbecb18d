"""Small synthetic text corpora and DataFrame helpers for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    "block",
    "bucket",
    "count",
    "kept",
    "rank",
    "start",
    "row",
    "place",
    "shard",
    "component",
    "score",
)

EDGE_CASE_TEXTS = [None, "", " ", "\t\n\v\f\r", "a", "é", "\x00", "one  two\tthree"]
EDGE_CASE_TEXTS += ["no\u00a0break ▁ mark", "😀" * 40, None]


def random_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba ke li mo nu pa ré si tö vu xa ze",
) -> str:
    """Generate a text of random words with two to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def repetitive_texts(seed: int = 0) -> dict[int, str | None]:
    """Generate exact and near duplicates, a frequently repeated passage, periodic texts and edge cases.

    Texts are keyed by shuffled document ids, sampled from a range with both negative and positive values.
    """
    rng = random.Random(seed)
    passage = random_text(rng, 30)
    original = random_text(rng, 150)
    long_text = random_text(rng, 6_000)
    texts = [random_text(rng, rng.randint(1, 120)) for _ in range(40)]
    texts += [
        f"{random_text(rng, rng.randint(0, 25))} {passage} {random_text(rng, rng.randint(0, 25))}"
        for _ in range(90)
    ]
    texts += [original] * 5 + [
        replace_random_words(rng, original, n_edits) for n_edits in range(1, 12)
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 3),
        f"{original[:300]}\n{original[:300]}",
        " ".join([random_text(rng, 23)] * 3),
    ]
    texts += [
        "a" * 5_000,
        "a" * 49,
        "a" * 50,
        "ab " * 700,
        "ab " * 21,
        "😀" * 13 + "x",
        *EDGE_CASE_TEXTS,
    ]
    return dict(
        zip(rng.sample(range(-100, 2**40, 2**31 + 7), len(texts)), texts, strict=True)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table, "doc_id long, text string").coalesce(3)


def make_edge_case_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build a documents DataFrame with duplicate rows, nulls and clashing columns that must not affect results."""
    rows = list(texts.items())
    rows += [
        *rows[:3],
        *((doc_id, None) for doc_id, _ in rows[:2]),
        *((None, text) for _, text in rows[:2]),
    ]
    return make_documents_df(spark, rows).withColumns(
        {name: lit("clash") for name in CLASHING_COLUMNS}
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by `doc_id`, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
