"""Whitespace tokenization of text batches, and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    mix64,
    concat_ranges,
    segment_sums,
)

# Byte translation tables for normalizing text before it is split.
ASCII_TO_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace (space and 0x09 to 0x0D).

    ``starts`` and ``ends`` are byte offsets into ``data``; ``counts`` is the word count per text.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes | None = None) -> Words:
        """Split texts after applying an optional translation table. Null text has zero words."""
        text_bytes, sizes = from_binary(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        # Pad with trailing spaces so that any word can be read eight bytes at a time.
        data = b"".join([b" ", text_bytes, b" " * 8]).translate(translation_table)
        codes = np.frombuffer(data, np.uint8)
        is_word_byte = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data,
            starts,
            ends,
            np.diff(np.searchsorted(starts, sizes_to_offsets(sizes) + 1)),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and ``size``-byte prefix hashes of words longer than ``size`` (max 8)."""
        word_indices = np.flatnonzero(self.lengths > size)
        return word_indices, mix64(self._load(self.starts[word_indices], size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.lengths
        hashes = mix64(self._load(self.starts, lengths))
        long_indices = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = self._load(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_indices] += segment_sums(
            mix64(tail_blocks + mix64(offsets)), n_tail_blocks
        )
        return mix64(hashes + lengths.astype(np.uint64))

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``width``-word sliding windows, and the count per text.

        With ``keep_short``, a text with at least one word but fewer than ``width`` is one window.
        """
        counts = np.maximum(self.counts - width + 1, (self.counts > 0) & keep_short)
        offsets = sizes_to_offsets(self.counts + width)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[concat_ranges(offsets[:-1], self.counts)] = self.hashes()
        window_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(width):
            window_hashes *= _ODD_MULTIPLIER
            window_hashes += padded[shift : shift + len(window_hashes)]
        return mix64(window_hashes[concat_ranges(offsets[:-1], counts)]), counts

    def _load(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
