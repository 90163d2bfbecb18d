"""Word splitting for batches of texts. Computations run once per distinct word rather than per occurrence."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.arrays import concat_ranges, run_offsets, to_binary


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(
        ord("a") - ord("A")
    )


@dataclass
class Words:
    """The words of a batch of texts, flattened into `strings`, with `offsets` marking each text's boundaries."""

    strings: pa.BinaryArray
    offsets: np.ndarray

    @classmethod
    def between_blanks(cls, data: np.ndarray, offsets: np.ndarray) -> "Words":
        return cls.by_kind(data, offsets, ~is_whitespace(data))

    @classmethod
    def by_kind(
        cls, data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
    ) -> "Words":
        """Split texts into maximal runs of bytes of the same class. Class 0 bytes are delimiters and are dropped."""
        run_bounds = run_offsets(byte_classes, offsets)
        word_runs = np.flatnonzero(byte_classes[run_bounds[:-1]])
        return cls(
            to_binary(data, run_bounds).take(word_runs),
            np.searchsorted(run_bounds[word_runs], offsets),
        )

    @classmethod
    def cut_at(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> "Words":
        """Split at the start of each text and at each byte flagged in `is_word_start`. No bytes are dropped."""
        is_word_start = np.append(is_word_start, True)
        is_word_start[offsets] = True
        word_bounds = np.flatnonzero(is_word_start)
        return cls(to_binary(data, word_bounds), np.searchsorted(word_bounds, offsets))

    @cached_property
    def hashes(self) -> np.ndarray:
        encoded = self.strings.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return hashes[encoded.indices.to_numpy()]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and text index of each sliding window of `width` words within a text."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


class WordCache:
    """Applies `compute` to distinct words and caches the results for frequent ones, up to `max_bytes`.

    Most distinct words are too rare to be worth caching. A word is frequent if it occurs at least twice in a batch.
    """

    def __init__(
        self, compute: Callable[[pa.BinaryArray], dict], max_bytes: int = 8 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = self._entries(pa.array([], pa.binary()))

    def look_up(self, words: Words) -> pa.RecordBatch:
        """Return the computed columns, with one row per word occurrence."""
        num_cached = self._known.num_rows
        encoded = pa.concat_arrays(
            [self._known["word"], words.strings]
        ).dictionary_encode()
        indices = encoded.indices[num_cached:]
        new_entries = self._entries(encoded.dictionary[num_cached:])
        entries = pa.concat_batches([self._known, new_entries])
        frequent_entries = new_entries.filter(
            np.bincount(indices, minlength=entries.num_rows)[num_cached:] > 1
        )
        if self._known.nbytes + frequent_entries.nbytes <= self._max_bytes:
            self._known = pa.concat_batches([self._known, frequent_entries])
        return entries.drop_columns("word").take(indices)

    def _entries(self, words: pa.BinaryArray) -> pa.RecordBatch:
        return pa.record_batch({"word": words, **self._compute(words)})
