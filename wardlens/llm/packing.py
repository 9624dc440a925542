"""Pack tokenized documents into training sequences with Harmonic bin packing.

A piece longer than 1/(k+1) of the capacity and at most 1/k of it belongs to size class k, and a
sequence of that class holds exactly k pieces (Lee and Lee, 1985). Each worker keeps one open
sequence per class and runs independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id, substring
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.llm.frames import select_id_and_text, with_small_arrow_batches, valid_text
from wardlens.llm.tokens import BatchEncoder

_ID_BYTES = 4
_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema({"ids": pa.binary(), "pieces": pa.list_(_PIECE_TYPE)})
# Larger batches are more efficient because repeated words in a batch are encoded only once.
_ENCODE_BYTES = 32 << 20
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        doc_id, doc_tokens, start, ids = self
        head = Piece(doc_id, doc_tokens, start, ids[:length])
        return head, Piece(doc_id, doc_tokens, start + length, ids[length:])


@dataclass(frozen=True)
class HarmonicPacker:
    """Bin packer for sequences of at most ``capacity`` tokens.

    Pieces too small for any of the size ``classes`` are packed next-fit in arrival order. A piece
    that would leave more than a ``slack`` fraction of its slot empty is split to fit the next
    class, reducing padding at the cost of more splits. With a slack of 1, only documents longer
    than the capacity are split.
    """

    capacity: int = 2048
    classes: int = 12
    slack: float = 0.02

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield each sequence's pieces. Only the last can have padding well above ``slack``."""
        open_bins: dict[int, list[Piece]] = defaultdict(list)
        next_fit = _NextFit(self.capacity, self.slack)
        for piece in chain.from_iterable(map(self._cut_to_classes, documents)):
            size_class = self.capacity // len(piece.ids)
            if size_class > self.classes:
                yield from next_fit.add(piece)
                continue
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield open_bins.pop(size_class)
        for piece in chain.from_iterable(open_bins.values()):
            yield from next_fit.add(piece)
        if next_fit.pieces:
            yield next_fit.pieces

    def _cut_to_classes(self, piece: Piece) -> Iterator[Piece]:
        while (size_class := self.capacity // len(piece.ids)) <= self.classes:
            if size_class and len(piece.ids) >= (1 - self.slack) * (
                self.capacity // size_class
            ):
                break
            head, piece = piece.cut(self.capacity // (size_class + 1))
            yield head
        yield piece


class _NextFit:
    """Next-fit packer with a single open sequence that accepts pieces of any size class."""

    def __init__(self, capacity: int, slack: float):
        self._capacity = capacity
        self._spare = slack * capacity
        self._room = capacity
        self.pieces: list[Piece] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece, first yielding the open sequence if the piece does not fit."""
        if len(piece.ids) > self._room:
            if self._room > self._spare:
                head, piece = piece.cut(self._room)
                self.pieces.append(head)
            yield self.pieces
            self.pieces, self._room = [], self._capacity
        self.pieces.append(piece)
        self._room -= len(piece.ids)


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    packer: HarmonicPacker | None = None,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id`` to each document, and pack the tokens into sequences.

    Each output row has a unique ``sequence_id``, unpadded ``ids`` as little-endian uint32 values,
    and its ``pieces``: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens`` and
    ``offset`` in the sequence. Null or empty text produces only the EOS token, and long text spans
    multiple sequences. All rows are packed, including those with a null or duplicate ``doc_id``.
    Other columns are ignored, and empty input produces no sequences. The tokenizer's JSON file is
    read on the driver only.
    """
    packer = packer or HarmonicPacker()
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos = np.array([eos_id], "<u4")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        for table in _coalesce_batches(batches):
            encoder = encoder or BatchEncoder(tokenizer_json)
            encoded = encoder.encode(table["text"])
            for doc_id, ids in zip(table["doc_id"].to_pylist(), encoded, strict=True):
                yield Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, eos]))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = map(_sequence_row, packer.pack(tokenize(batches)))
        while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)
        # Release unused memory because the Python worker is reused for other tasks.
        pa.default_memory_pool().release_unused()

    # Sort within partitions so that a retried task produces the same sequences and ids.
    texts = select_id_and_text(docs).withColumn("text", valid_text())
    sorted_texts = with_small_arrow_batches(texts).sortWithinPartitions(
        "doc_id", "text"
    )
    sequences = sorted_texts.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
    return sequences.select(
        monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its own slice of ``ids``."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    byte_pos = col("offset") * _ID_BYTES + 1
    n_bytes = col("length") * _ID_BYTES
    return pieces.withColumn(
        "ids", substring("ids", byte_pos.cast("int"), n_bytes.cast("int"))
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for first in batches:
        buffered, n_bytes = [first], first.nbytes
        while n_bytes < _ENCODE_BYTES and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            n_bytes += batch.nbytes
        yield pa.Table.from_batches(buffered)


def _sequence_row(pieces: list[Piece]) -> dict:
    piece_metadata, offset = [], 0
    for doc_id, doc_tokens, start, ids in pieces:
        piece_metadata.append((doc_id, start, len(ids), doc_tokens, offset))
        offset += len(ids)
    return {"ids": b"".join(piece.ids for piece in pieces), "pieces": piece_metadata}
