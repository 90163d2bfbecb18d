"""Deduplicate repeated word windows, using anchor n-grams sampled at the positions of a difference cover.

A difference cover is a set of residues modulo a period such that every residue is a difference of two of them. For
any two positions there is thus a shift, smaller than the period, that moves both into the cover. Two equal windows
therefore contain an equal anchor of `window - period + 1` words at the same offset, regardless of alignment, and only
the anchors at cover positions need to be hashed. Each repeated anchor is then expanded to the candidate windows that
contain it, and only those are compared.

See Burkhardt and Kärkkäinen, "Fast lightweight suffix array construction and checking" (2003).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm import arrays
from tallyhouse.llm.documents import select_texts
from tallyhouse.llm.tally import Block, Blocks, KeyAggregator
from tallyhouse.llm.words import Words

WINDOW_WORDS = 20

# Perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Estimated size of a short word plus its separator. Only used to size the shuffles.
_WORD_BYTES = 5


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences are ordered by document id,
    then by position. Duplicates are detected on the original input, with each window identified by two 64-bit hashes.

    Returns each `doc_id` with its `n_words`, the maximal `removed` word ranges (`start`, exclusive `end`), and the
    remaining words joined by single spaces as `text`. See `documents` for how irregular rows are handled. A text
    shorter than a window keeps all its words, and a text with no words becomes empty.
    """
    if window < 1:
        raise ValueError("window must be positive")
    # Keep anchors longer than a third of the window to limit chance matches.
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if period == 1 or 3 * period <= 2 * window
    )
    bytes_per_anchor = _WORD_BYTES * period / len(DIFFERENCE_COVERS[period])
    with_anchors = partial(_AnchoredBlock, window=window, period=period)

    blocks = Blocks(select_texts(docs))
    anchor_replies = blocks.exchange(
        lambda block: with_anchors(block).anchors, ["count"], bytes_per_anchor
    )
    window_replies = blocks.exchange(
        lambda block, replies: with_anchors(block).extend(replies)[1],
        ["least"],
        _WORD_BYTES,
        anchor_replies,
    )
    schema = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text binary"
    deduplicated = blocks.apply(
        lambda block, *replies: with_anchors(block).cut(*replies),
        schema,
        anchor_replies,
        window_replies,
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


class _AnchoredBlock:
    def __init__(self, block: Block, window: int, period: int):
        self._doc_ids = block.doc_ids
        self._window = window
        self._period = period
        self._words = words = Words.between_blanks(block.data, block.offsets)
        anchor_width = window - period + 1
        starts, doc_indices = words.windows(anchor_width)
        in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])[
            (starts - words.offsets[doc_indices]) % period
        ]
        self._starts = starts[in_cover]
        self._documents = doc_indices[in_cover]
        self.anchors = KeyAggregator(
            arrays.window_hashes(words.hashes, self._starts, anchor_width), count=1
        )

    def extend(self, anchor_replies: pa.Table) -> tuple[np.ndarray, KeyAggregator]:
        """Return the starts of windows containing a repeated anchor, and an aggregator of their minimum `doc_id`."""
        offsets = self._words.offsets
        hashes = self._words.hashes
        is_repeated = self.anchors.total("count", anchor_replies) > 1
        anchor_starts = self._starts[is_repeated]
        doc_indices = self._documents[is_repeated]
        first = np.maximum(anchor_starts - self._period + 1, offsets[doc_indices])
        last = np.minimum(anchor_starts, offsets[doc_indices + 1] - self._window)
        doc_indices, first, stop = arrays.merge_spans(
            first[first <= last], last[first <= last] + 1, offsets
        )
        starts = arrays.concat_ranges(first, stop - first)
        keys, fingerprints = (
            arrays.window_hashes(hashes, starts, self._window, variant)
            for variant in (0, 1)
        )
        return starts, KeyAggregator(
            keys,
            fingerprints,
            least=np.repeat(self._doc_ids[doc_indices], stop - first),
        )

    def cut(self, anchor_replies: pa.Table, window_replies: pa.Table) -> dict:
        offsets = self._words.offsets
        starts, aggregator = self.extend(anchor_replies)
        # The block is sorted by document, so only its first occurrence of a window can be the first in the corpus.
        first_indices = aggregator.first_occurrences
        local_doc_ids = self._doc_ids[
            np.searchsorted(offsets, starts[first_indices], "right") - 1
        ]
        starts = np.delete(
            starts,
            first_indices[
                aggregator.total("least", window_replies)[first_indices]
                == local_doc_ids
            ],
        )

        doc_indices, starts, ends = arrays.merge_spans(
            starts, starts + self._window, offsets
        )
        keep_mask = arrays.outside_spans_mask(starts, ends, offsets[-1])
        kept_words = arrays.to_list_array(
            self._words.strings.filter(keep_mask),
            arrays.sizes_to_offsets(keep_mask)[offsets],
        )
        return {
            "doc_id": self._doc_ids,
            "n_words": np.diff(offsets),
            "removed": arrays.to_span_lists(doc_indices, starts, ends, offsets),
            "text": pc.binary_join(kept_words, b" "),
        }
