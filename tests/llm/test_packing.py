"""Round-trip tests for tokenization and harmonic bin packing."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import make_documents_df, random_words
from tests.support import collect_records
from wardlens.llm.packing import HarmonicPacker, Piece, pack_sequences, explode_pieces
from wardlens.llm.tokens import BatchEncoder

FRAGMENTS = [
    *" \n\t\xa0\u2003.,!éà🙂",
    "  ",
    "the",
    "'s",
    "日本",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def packed_lengths(packer, lengths):
    pieces = (Piece(doc_id, n, 0, np.arange(n)) for doc_id, n in enumerate(lengths))
    return [[len(piece.ids) for piece in sequence] for sequence in packer.pack(pieces)]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_size_class_k_packs_k_documents_per_sequence():
    packer = HarmonicPacker(capacity=12, classes=3, slack=1)
    lengths = [7, 5, 4, 1, 6, 4, 3, 4, 26, 5]
    assert packed_lengths(packer, lengths) == [
        [7],
        [5, 6],
        [4, 4, 4],
        [12],
        [12],
        [1, 3, 2, 5],
    ]


@given(st.lists(st.integers(1, 5000), max_size=200))
def test_padding_is_bounded_except_in_last_sequence(lengths):
    sequence_lengths = [
        sum(sequence) for sequence in packed_lengths(HarmonicPacker(), lengths)
    ]
    assert sum(sequence_lengths) == sum(lengths)
    assert max(sequence_lengths, default=0) <= 2048
    assert min(sequence_lengths[:-1], default=2048) >= 0.97 * 2048


def test_every_token_of_every_row_is_packed_exactly_once(spark, tokenizer_file):
    texts = [None, "", "é\n🙂", " ".join(random_words(0, 30_000))]
    texts += [" ".join(random_words(n, 3 * n)) for n in range(1, 80)]
    rows = [*enumerate(texts), (None, "no id"), (500, "twice"), (500, "twice")]
    sequences = pack_sequences(
        make_documents_df(spark, rows), tokenizer_file, 1, HarmonicPacker(capacity=256)
    )
    assert "Exchange" not in sequences._jdf.queryExecution().executedPlan().toString()

    packed_tokens = Counter()
    sequence_lengths = defaultdict(int)
    for piece in collect_records(explode_pieces(sequences).orderBy("offset")):
        ids = enumerate(np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"])
        packed_tokens.update(
            (piece["doc_id"], piece["doc_tokens"], *pair) for pair in ids
        )
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= 256

    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *pair) for doc_id, ids in encoded for pair in enumerate(ids)
    )


def test_empty_input_returns_no_sequences(spark, tokenizer_file):
    assert pack_sequences(make_documents_df(spark, []), tokenizer_file, 1).count() == 0
