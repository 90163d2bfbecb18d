import random
from hashlib import sha256

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.repeated_windows import DIFFERENCE_COVERS, remove_repeated_windows
from tests.llm.corpora import (
    make_edge_case_df,
    collect_by_id,
    make_documents_df,
    random_text,
    repetitive_texts,
)


def deduplicate_by_brute_force(
    texts: dict, window_size: int
) -> dict[int, tuple[int, int, str]]:
    """Return the word count, removed word count and deduplicated text for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, removed = (texts[doc_id] or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        kept_bytes = b" ".join(word for i, word in enumerate(words) if i not in removed)
        result[doc_id] = len(words), len(removed), kept_bytes.decode()
    return result


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 20, 50])
def test_remove_repeated_windows_matches_brute_force(spark, small_blocks, window):
    texts = repetitive_texts()
    actual = {
        doc_id: (row.n_words, sum(end - start for start, end in row.removed), row.text)
        for doc_id, row in collect_by_id(
            remove_repeated_windows(make_edge_case_df(spark, texts), window)
        ).items()
    }
    assert actual == deduplicate_by_brute_force(texts, window)


def test_detects_full_window_match_at_every_alignment_and_ignores_shorter_matches(
    spark,
):
    rng, texts, expected = random.Random(0), [], []
    for length in (19, 20):
        for alignment in range(13 * 13):
            passage = random_text(rng, length)
            texts += [
                "one " * (alignment // 13) + passage,
                "two " * (alignment % 13) + passage,
            ]
            expected += [
                [],
                [(alignment % 13, alignment % 13 + 20)] if length == 20 else [],
            ]
    actual = collect_by_id(
        remove_repeated_windows(make_documents_df(spark, enumerate(texts)))
    )
    assert [
        list(map(tuple, actual[doc_id].removed)) for doc_id in range(len(texts))
    ] == expected


def test_repeated_words_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    expected = {
        (doc_id, n_words, n_removed, sha256(kept_text.encode()).hexdigest())
        for doc_id, (n_words, n_removed, kept_text) in deduplicate_by_brute_force(
            corpus_texts, 20
        ).items()
    }
    assert (
        set(
            map(
                tuple, collect_by_id(queries.repeated_words(spark, corpus_dir)).values()
            )
        )
        == expected
    )
