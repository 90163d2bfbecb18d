"""Encode text to token ids with a byte-level BPE tokenizer from the `tokenizers` library."""

from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm.arrays import from_binary, sizes_to_offsets, to_binary
from tallyhouse.llm.words import WordCache, Words

# Storage dtype for token ids in binary columns.
ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 64

# Latin, Greek and Cyrillic letters with an optional leading space. The pre-tokenizer never splits such a word.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"

# This byte never occurs in UTF-8, so no BPE merge should include it. Its byte-level symbol is chr(0xFF).
_SEPARATOR_BYTE = 0xFF


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes full texts and appends `end_id` to each, without adding any other special tokens.

    The tokenizer's `definition` is serialized with the encoder, so executors don't need the tokenizer file.
    """

    definition: str = field(repr=False)
    end_id: int = 0

    @classmethod
    def from_file(cls, path: str | Path, end_id: int = 0) -> "DocumentEncoder":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a column of UTF-8 texts, returning the concatenated token ids and per-text offsets."""
        ids, offsets = _load_encoder(self.definition).encode(
            [text.decode(errors="replace") for text in texts.to_pylist()]
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _FullTextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text at a time so the library doesn't spawn threads that compete with other Spark tasks.
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


class _DistinctWordEncoder(_FullTextEncoder):
    """Produces the same ids as `_FullTextEncoder`, but tokenizes each distinct word only once.

    The byte-level pre-tokenizer regex always starts a token at a space adjacent to a visible character, at the end of
    a run of letters, and after a single newline. It has no lookbehind, so texts can safely be split at those positions.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._reserved = np.isin(
            np.arange(256), [ord(char) for char in added_chars if not char.isalpha()]
        )
        self._merges_alone = _FullTextEncoder(Tokenizer(tokenizer.model))
        self._symbols = _byte_symbols()
        self._seam_id = vocabulary[chr(_SEPARATOR_BYTE)]
        self._lexicon = WordCache(self._encode_words)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                tokenizer.token_to_id(symbol) is not None
                for symbol in pre_tokenizer.alphabet()
            )
            and isinstance(tokenizer.model, models.BPE)
            and not (
                tokenizer.model.continuing_subword_prefix
                or tokenizer.model.end_of_word_suffix
            )
            and not (tokenizer.model.dropout or tokenizer.model.ignore_merges)
            and sum(chr(_SEPARATOR_BYTE) in token for token in tokenizer.get_vocab())
            == 1
            and all(
                token.content.isascii() and set(" \n").isdisjoint(token.content)
                for token in added_tokens
            )
            and not any(token.content.isalpha() for token in added_tokens)
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = from_binary(pa.array(texts, pa.binary()))
        words = Words.cut_at(data, offsets, self._token_starts(data, offsets))
        ids, word_offsets = from_binary(self._lexicon.look_up(words)["ids"], ID_TYPE)
        return ids, word_offsets[words.offsets]

    def _encode_words(self, words: pa.BinaryArray) -> dict:
        is_plain = pc.match_substring_regex(
            words.cast(pa.string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        plain_ids = self._encode_plain(words.filter(is_plain))
        mixed_ids = self._encode_mixed(words.filter(~is_plain))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return {"ids": pa.concat_arrays([plain_ids, mixed_ids]).take(indices)}

    def _encode_plain(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Run the BPE model directly on separator-joined words, skipping pre-tokenization, which dominates the cost."""
        data, offsets = from_binary(words)
        symbols = (
            self._symbols[np.insert(data, offsets[1:], _SEPARATOR_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        chunk_starts = (offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_CALL].tolist()
        ids, _ = self._merges_alone.encode(
            [
                symbols[start:end]
                for start, end in pairwise([*chunk_starts, len(symbols)])
            ]
        )
        separator_indices = np.flatnonzero(ids == self._seam_id)
        return to_binary(
            np.delete(ids, separator_indices),
            np.append(0, separator_indices - np.arange(len(separator_indices))),
        )

    def _encode_mixed(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Batch adjacent words that meet at a token boundary, then split the ids back into words by byte offset."""
        data, offsets = from_binary(words)
        is_chunk_start = ~np.append(self._token_starts(data, offsets), False)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids, _ = super().encode(
            to_binary(data, offsets[is_chunk_start]).cast(pa.string()).to_pylist()
        )
        return to_binary(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _token_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag a subset of the bytes where the pre-tokenizer always starts a token, never inside an added token."""
        is_unreserved = ~self._reserved[data]
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        is_visible = (data > 0x20) & (data < 0x7F)
        # These UTF-8 lead bytes cover most alphabets and never start a whitespace character.
        starts_visible = (is_visible & is_unreserved) | (
            (data >= 0xC3) & (data <= 0xE0)
        )
        after_visible = np.roll(is_visible, 1)
        before_visible = np.roll(starts_visible, -1)
        before_visible[offsets[offsets > 0] - 1] = False
        at_space = (data == ord(" ")) & (after_visible | before_visible)
        after_letters = (
            np.roll(is_letter, 1) & ~is_letter & (data < 0x80) & is_unreserved
        )
        at_line_start = np.roll((data == ord("\n")) & after_visible, 1) & starts_visible
        return at_space | after_letters | at_line_start


def _byte_symbols() -> np.ndarray:
    """Build the byte-to-code-point table. Visible bytes map to themselves; the rest are numbered from 256."""
    byte_values = np.arange(256)
    is_visible = np.isin(
        byte_values, list(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    )
    return np.where(is_visible, byte_values, 255 + np.cumsum(~is_visible)).astype("<u2")


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> _FullTextEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _DistinctWordEncoder(tokenizer)
        if _DistinctWordEncoder.suits(tokenizer)
        else _FullTextEncoder(tokenizer)
    )
