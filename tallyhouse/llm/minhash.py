"""Shingle sets and one-permutation MinHash signatures for a batch of texts.

See Li, Owen and Zhang, "One permutation hashing" (2012), and Shrivastava, "Optimal densification for fast and accurate
minwise hashing" (2017).
"""

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm import arrays
from tallyhouse.llm.words import Words, lower_ascii

_EMPTY = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """The distinct shingles of each text, stored as 64-bit hashes in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> "ShingleSets":
        """Build shingles of `width` consecutive words, lowercasing ASCII only. Shorter texts form a single shingle."""
        data, offsets = arrays.from_binary(texts)
        words = Words.between_blanks(lower_ascii(data), offsets)
        n_words = np.diff(words.offsets)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        starts = arrays.concat_ranges(words.offsets[:-1], n_shingles)
        widths = np.repeat(np.minimum(n_words, width), n_shingles)
        hashes = np.empty(len(starts), np.uint64)
        offsets = arrays.sizes_to_offsets(n_shingles)
        for size in range(1, width + 1):
            hashes[widths == size] = arrays.window_hashes(
                words.hashes, starts[widths == size], size
            )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_indices = arrays.run_offsets(hashes, offsets)[:-1]
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def members(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of set `index` with each set in `other_indices`. All must be non-empty."""
        hashes = self.members(index)
        sizes = self.offsets[other_indices + 1] - self.offsets[other_indices]
        other_hashes = self.hashes[
            arrays.concat_ranges(self.offsets[other_indices], sizes)
        ]
        is_shared = (
            hashes.take(np.searchsorted(hashes, other_hashes), mode="clip")
            == other_hashes
        )
        return np.add.reduceat(
            is_shared, arrays.sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )

    def signatures(self, n_bins: int) -> np.ndarray:
        """Return `n_bins` MinHash values per set. The per-bin collision probability equals the Jaccard similarity.

        The hash range is split into bins, each holding its minimum shingle hash. To densify, an empty bin probes other
        bins in an order determined only by its index, and copies the first one that was originally non-empty.
        """
        min_hashes = np.full(len(self.sizes) * n_bins, _EMPTY)
        np.minimum.at(
            min_hashes,
            arrays.offsets_to_parent_indices(self.offsets) * n_bins
            + _assign_bins(self.hashes, n_bins),
            self.hashes,
        )
        min_hashes = min_hashes.reshape(-1, n_bins)
        densified = min_hashes.copy()
        rows, columns = np.nonzero((min_hashes == _EMPTY) & (self.sizes > 0)[:, None])
        for attempt in count(1):
            if not len(rows):
                return densified
            probed_bins = _assign_bins(
                arrays.mix64(
                    np.arange(attempt * n_bins, (attempt + 1) * n_bins, dtype=np.uint64)
                ),
                n_bins,
            )
            densified[rows, columns] = probed_hashes = min_hashes[
                rows, probed_bins[columns]
            ]
            rows = rows[probed_hashes == _EMPTY]
            columns = columns[probed_hashes == _EMPTY]

    def buckets(self, n_bands: int, rows_per_band: int) -> np.ndarray:
        """Return one LSH bucket id per band for each set. Buckets are not shared across bands."""
        min_hashes = self.signatures(n_bands * rows_per_band).ravel()
        band_hashes = arrays.window_hashes(
            min_hashes, np.arange(0, len(min_hashes), rows_per_band), rows_per_band
        )
        return (
            band_hashes.reshape(-1, n_bands) + np.arange(n_bands, dtype=np.uint64)
        ).view(np.int64)


def _assign_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_bins) >> 32).astype(np.int64)
