"""Batch encoding of texts to token ids with the ``tokenizers`` library."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from wardlens.llm.arrays import (
    sizes_to_offsets,
    iter_chunk_slices,
    from_binary,
    to_binary,
)

# Lookup table of bytes that can end a UTF-8 whitespace character (the highest is U+3000).
_MAY_END_SPACE = np.zeros(256, bool)
_MAY_END_SPACE[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = True

_SPLIT_PUNCTUATION = ".,;:!?"
# Lookup table of byte pairs that a byte-level tokenizer always splits: non-whitespace followed by
# a space or newline, and a letter followed by one of the punctuation marks above.
_IS_SPLIT_BOUNDARY = np.zeros((256, 256), bool)
_IS_SPLIT_BOUNDARY[np.ix_(~_MAY_END_SPACE, list(b" \n"))] = True
_IS_SPLIT_BOUNDARY[
    np.ix_(list(string.ascii_letters.encode()), list(_SPLIT_PUNCTUATION.encode()))
] = True

_SPLIT_CHUNK_BYTES = 1 << 20
# The library uses hundreds of bytes of memory per token, so keep each call's input small.
_TOKENIZER_CALL_BYTES = 16 << 10


class BatchEncoder:
    """Encodes texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges a word with the following space or punctuation, so
    texts are split there and each distinct word is encoded once per batch (several times faster).
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the uint32 token ids of each text. Texts must not be null."""
        if self._splits_after_words():
            return self._encode_by_word(texts)
        encodings = (
            encoding
            for chunk in iter_chunk_slices(texts, _TOKENIZER_CALL_BYTES)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
        )
        return (np.array(encoding.ids, "<u4") for encoding in encodings)

    def _splits_after_words(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                self._tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
            and all(
                t.content.isascii()
                and not {*t.content} & {*_SPLIT_PUNCTUATION, " ", "\n"}
                for t in added_tokens
            )
            and not any(t.lstrip or t.rstrip for t in added_tokens)
        )

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        pretokenized = [
            _pretokenize(texts[chunk])
            for chunk in iter_chunk_slices(texts, _SPLIT_CHUNK_BYTES)
        ]
        words = (
            pa.chunked_array([pieces for pieces, _ in pretokenized])
            .dictionary_encode()
            .combine_chunks()
        )
        ids_by_word = self._encode_words(words.dictionary)
        offset = 0
        for _, counts in pretokenized:
            ids = ids_by_word.take(words.indices.slice(offset, counts.sum()))
            offset += counts.sum()
            ends = ids.offsets.to_numpy()[np.cumsum(counts)]
            yield from np.split(ids.values.to_numpy(), ends[:-1])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, using token byte lengths to recover word boundaries."""
        id_chunks = [np.empty(0, "<u4")]
        for chunk in iter_chunk_slices(words, _TOKENIZER_CALL_BYTES):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [_concat_words(words[chunk])],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_chunks.append(np.array(encoding.ids, "<u4"))
        ids = np.concatenate(id_chunks)
        word_offsets = sizes_to_offsets(from_binary(words)[1])
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return pa.ListArray.from_arrays(pa.array(token_offsets, pa.int32()), ids)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries and return the pieces and their count per text."""
    data, sizes = from_binary(texts)
    text_offsets = sizes_to_offsets(sizes)
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data < ord("A"))
    is_boundary[
        candidates[_IS_SPLIT_BOUNDARY[data[candidates - 1], data[candidates]]]
    ] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, np.diff(boundaries)), np.diff(
        np.searchsorted(boundaries, text_offsets)
    )


def _concat_words(words: pa.Array) -> list[str]:
    """Concatenate words where the tokenizer will re-split them; fewer, longer inputs cost less."""
    data, sizes = from_binary(words)
    boundaries = sizes_to_offsets(sizes)[1:-1]
    splits = boundaries[~_IS_SPLIT_BOUNDARY[data[boundaries - 1], data[boundaries]]]
    return (
        to_binary(data, np.diff(splits, prepend=0, append=len(data)))
        .cast(pa.string())
        .to_pylist()
    )
