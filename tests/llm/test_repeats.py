import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import compress
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import from_binary
from tallyhouse.llm.repeats import maximal_repeats, remove_repeats
from tallyhouse.llm.suffix_array import EnhancedSuffixArray
from tests.llm.corpora import (
    make_edge_case_df,
    collect_by_id,
    make_documents_df,
    random_text,
    repetitive_texts,
)

STRINGS = st.lists(
    st.text("ab", max_size=14).map(str.encode), min_size=1, max_size=4, unique=True
)


def deduplicate_by_brute_force(texts: dict, min_bytes: int) -> dict[int, tuple]:
    """Return the byte count, removed ranges and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, keep_mask = [
            data[i : i + min_bytes] for i in range(len(data) - min_bytes + 1)
        ], bytearray([1] * len(data))
        for i, window in enumerate(windows):
            if window in seen:
                keep_mask[i : i + min_bytes] = bytes(min_bytes)
        seen.update(windows)
        result[doc_id] = (
            len(data),
            [gap.span() for gap in re.finditer(b"\0+", keep_mask)],
            bytes(compress(data, keep_mask)),
        )
    return result


@given(STRINGS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_suffix_and_lcp_arrays_match_brute_force(strings, min_length):
    data, offsets = from_binary(pa.array(strings))
    index = EnhancedSuffixArray(data, offsets, min_length)
    suffixes = [
        data[start : offsets[string_id + 1]].tobytes()
        for start, string_id in zip(index.starts, index.strings)
    ]
    assert suffixes == sorted(
        text[i:] for text in strings for i in range(len(text) - min_length + 1)
    )
    assert index.shared.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


@given(STRINGS, st.integers(1, 4), st.lists(st.integers(1, 2), min_size=4, max_size=4))
@settings(deadline=None, database=None, max_examples=300)
def test_lcp_interval_scan_finds_exactly_the_maximal_repeats(
    strings, min_length, copy_counts
):
    occurrences = defaultdict(set)
    left_contexts = defaultdict(set)
    right_contexts = defaultdict(set)
    for string_id, text in enumerate(strings):
        for copy_id in range(copy_counts[string_id]):
            for start in range(len(text)):
                for end in range(start + min_length, len(text) + 1):
                    occurrences[text[start:end]].add((string_id, start))
                    left_contexts[text[start:end]].add(
                        text[:start][-1:] or (string_id, copy_id)
                    )
                    right_contexts[text[start:end]].add(
                        text[end:][:1] or (string_id, copy_id)
                    )
    expected = [
        (len(substring), sorted(positions))
        for substring, positions in occurrences.items()
        if min(len(left_contexts[substring]), len(right_contexts[substring])) > 1
    ]

    data, offsets = from_binary(pa.array(strings))
    actual = []
    for repeats in EnhancedSuffixArray(data, offsets, min_length).maximal_repeats(
        np.array(copy_counts)
    ):
        positions = list(
            zip(
                repeats.strings.tolist(),
                (repeats.starts - offsets[repeats.strings]).tolist(),
            )
        )
        actual += [
            (length, sorted(positions[a:b]))
            for length, a, b in zip(
                repeats.lengths, repeats.offsets, repeats.offsets[1:]
            )
        ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("min_bytes", [9, 50])
def test_remove_repeats_matches_brute_force(spark, small_blocks, min_bytes):
    texts = repetitive_texts()
    actual = collect_by_id(remove_repeats(make_edge_case_df(spark, texts), min_bytes))
    actual = {
        doc_id: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for doc_id, row in actual.items()
    }
    assert actual == deduplicate_by_brute_force(texts, min_bytes)


def test_repeated_bytes_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    expected = {
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in deduplicate_by_brute_force(
            corpus_texts, 50
        ).items()
    }
    assert (
        set(
            map(
                tuple, collect_by_id(queries.repeated_bytes(spark, corpus_dir)).values()
            )
        )
        == expected
    )


def test_repeat_group_lists_all_occurrences(spark):
    passage, other_passage = (
        random_text(random.Random(seed), 20, "ba ke li mo nu pa") for seed in (1, 2)
    )
    texts = {
        7: f"<{passage}>",
        3: f"(({passage}))",
        9: f"[{passage}]{other_passage}1",
        5: f"<{passage}>",
        8: f"{other_passage}2",
    }
    groups = defaultdict(set)
    for row in maximal_repeats(make_documents_df(spark, texts.items())).collect():
        groups[row.repeat_id, row.length, row.n_occurrences, row.first_doc_id].add(
            (row.doc_id, row.start)
        )
    actual = {key[1:]: occurrences for key, occurrences in groups.items()}
    assert actual[len(passage), 4, 3] == {(7, 1), (3, 2), (9, 1), (5, 1)}
    assert actual[len(other_passage), 2, 8] == {(8, 0), (9, len(passage) + 2)}
    for (length, count, _), occurrences in actual.items():
        assert (
            len(occurrences) == count
            and len(
                {texts[doc_id][start : start + length] for doc_id, start in occurrences}
            )
            == 1
        )


def test_repeat_spanning_shards_is_not_split(spark, small_blocks):
    rng = random.Random(4)
    long_passage, common_passage, first, second = (
        "".join(rng.choices("0123456789", k=length)) for length in (40_000, 900, 80, 70)
    )
    # Each document wraps its passages in a unique delimiter, so no repeat extends past a passage.
    delimiters = [chr(code) for code in range(33, 127) if not chr(code).isdigit()]
    passages_per_doc = (
        [[long_passage]] * 3 + [[common_passage]] * 70 + [[first, second]] * 2
    )
    texts = {
        doc_id: delimiters[doc_id].join(["", *passages, ""])
        for doc_id, passages in enumerate(passages_per_doc)
    }
    actual = maximal_repeats(make_edge_case_df(spark, texts)).collect()

    expected = [(len(long_passage), 3, 0, doc_id, 1) for doc_id in range(3)]
    expected += [(len(common_passage), 70, 3, doc_id, 1) for doc_id in range(3, 73)]
    expected += [
        (length, 2, 73, doc_id, start)
        for doc_id in (73, 74)
        for length, start in ((80, 1), (70, 82))
    ]
    assert sorted(row[1:] for row in actual) == sorted(expected)
    assert len({row.repeat_id for row in actual}) == 4


def test_short_texts_have_no_repeats(spark):
    assert maximal_repeats(
        make_documents_df(spark, [(1, None), (2, ""), (3, "short"), (4, "short")])
    ).isEmpty()


def test_whole_characters_extends_removal_to_utf8_boundaries(spark):
    # In UTF-8, the characters after the passage share their first byte, and those before it share their last byte.
    passage = "x" * 60
    actual = collect_by_id(
        remove_repeats(
            make_documents_df(spark, [(1, f"©{passage}é"), (2, f"aé{passage}èb")]),
            whole_characters=True,
        )
    )
    assert actual[2].kept == b"ab"
