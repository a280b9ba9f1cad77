"""Vectorised tokenisation and word hashing for UTF-8 texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from tillbook.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)

WHITESPACE = b" \t\n\v\f\r"
# All ASCII characters except letters and digits. Non-ASCII characters are always part of a word.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Words stored as spans of a shared buffer. Text `i` has word indices `bounds[i]` to `bounds[i + 1] - 1`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return segment_ids(self.counts)

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        spans = zip(self.starts[indices].tolist(), self.lengths[indices].tolist())
        return [self.data[start : start + length] for start, length in spans]

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack each span of the buffer into a 64-bit integer, truncating it to eight bytes."""
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word. Operators treat words with the same hash as equal."""
        hashes = mix64(
            self.packed(self.starts, self.lengths)
            + self.lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_chunks)
        offset = 8 * concat_ranges(1, n_chunks)
        chunks = self.packed(
            self.starts[word_indices] + offset, self.lengths[word_indices] - offset
        )
        hashes[long_words] += segment_sums(
            mix64(chunks - offset.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_chunks),
        )
        return hashes


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITESPACE, lower: bool = False
) -> TokenizedTexts:
    """Split texts into words on `separators`, which must include the space. `lower` affects only ASCII letters."""
    data = b" ".join([b"", *texts, b" " * 8])
    if lower:
        data = data.lower()
    in_word = np.frombuffer(data.translate(_build_word_byte_mask(separators)), bool)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    return TokenizedTexts(
        data, starts, edges[1::2] - edges[::2], np.searchsorted(starts, text_starts)
    )


@cache
def _build_word_byte_mask(separators: bytes) -> bytes:
    return bytes(code not in separators for code in range(256))
