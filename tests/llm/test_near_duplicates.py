import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.minhash import ShingleSets
from tallyhouse.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tallyhouse.operators import skew
from tests.llm.corpora import (
    make_edge_case_df,
    collect_by_id,
    replace_random_words,
    make_documents_df,
    random_text,
    repetitive_texts,
)


def group_by_brute_force(
    texts: dict, is_candidate_pair=lambda a, b: True
) -> set[tuple]:
    sizes, docs_by_shingle, components = {}, defaultdict(list), {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().lower().split()
        shingles = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        sizes[doc_id], components[doc_id] = len(shingles), doc_id
        overlaps = Counter(
            other for shingle in shingles for other in docs_by_shingle[shingle]
        )
        similar_ids = [
            other
            for other, n in overlaps.items()
            if 100 * n >= 75 * (sizes[other] + len(shingles) - n)
        ]
        merged_labels = {
            doc_id,
            *(
                components[other]
                for other in similar_ids
                if is_candidate_pair(doc_id, other)
            ),
        }
        components = {
            node: min(merged_labels) if label in merged_labels else label
            for node, label in components.items()
        }
        for shingle in shingles:
            docs_by_shingle[shingle].append(doc_id)
    return {
        (doc_id, sizes[doc_id], label, doc_id == label)
        for doc_id, label in components.items()
    }


@pytest.mark.parametrize("size", [4, 40, 2_000])
def test_signatures_estimate_jaccard_similarity_at_any_set_size(size):
    # Each pair has a Jaccard similarity of 0.5.
    spans = range(size * 3 // 4), range(size // 4, size)
    texts = [
        " ".join(f"{pair}-{i}" for i in span) for pair in range(200) for span in spans
    ]
    shingle_sets = ShingleSets.of(pa.array(texts, pa.binary()), width=1)
    signatures = shingle_sets.signatures(128)
    assert all(
        np.isin(signature, shingle_sets.members(i)).all()
        for i, signature in enumerate(signatures)
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.5, abs=0.02)


def test_groups_match_brute_force_with_broadcast_disabled(
    spark, small_blocks, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    words = random_text(random.Random(1), 104).split()
    # Sharing 75 of 100 shingles meets the similarity threshold; sharing 74 does not.
    boundary_texts = [
        " ".join(words),
        " ".join(words[:79]),
        " ".join(words[26:]),
        "Two Words",
        "two\nwords",
        "É",
        "é",
    ]
    texts = repetitive_texts() | dict(
        enumerate([*boundary_texts, *["a very common text of seven words"] * 1_500])
    )
    actual = collect_by_id(group_near_duplicates(make_edge_case_df(spark, texts)))
    assert set(map(tuple, actual.values())) == group_by_brute_force(texts)
    assert [actual[doc_id].component_id for doc_id in range(6)] == [0, 0, 2, 3, 3, 5]


def test_tiled_comparison_finds_pairs_missed_by_bucket_centre(spark):
    # With one LSH band of one row, most documents share a bucket, but few are similar to its centre document.
    rng = random.Random(2)
    config = SimilarityConfig(bands=1, rows_per_band=1)
    original = random_text(rng, 200)
    variants = [replace_random_words(rng, original, 6) for _ in range(12)]
    texts = dict(
        enumerate(replace_random_words(rng, variant, 1) for variant in variants * 3)
    )
    buckets = ShingleSets.of(pa.array(texts.values(), pa.binary()), 5).buckets(1, 1)[
        :, 0
    ]

    actual = collect_by_id(
        group_near_duplicates(
            make_documents_df(spark, texts.items()), config, tile_shingles=1_000
        )
    )

    assert set(map(tuple, actual.values())) == group_by_brute_force(
        texts, lambda a, b: buckets[a] == buckets[b]
    )
    assert len({row.component_id for row in actual.values() if not row.kept}) > len(
        set(buckets)
    )


def test_near_duplicate_groups_query_matches_brute_force(
    spark, corpus_dir, corpus_texts
):
    actual = collect_by_id(queries.near_duplicate_groups(spark, corpus_dir))
    assert set(map(tuple, actual.values())) == group_by_brute_force(corpus_texts)
