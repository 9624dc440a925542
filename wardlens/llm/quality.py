"""Score text quality with a factorization machine over word, structural and metadata features.

Pairwise factors capture feature interactions. For example, many short lines indicate low quality
in prose but are normal alongside recipe vocabulary.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log1p, rint, signum, struct, xxhash64
from pyspark.sql.types import NumericType

from wardlens.llm.arrays import from_binary, mix64, parent_indices, segment_sums
from wardlens.llm.factorization import (
    HASH_BITS,
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from wardlens.llm.features import SampleLimits, SparseRows, collect_training_sample
from wardlens.llm.frames import with_small_arrow_batches, valid_text
from wardlens.llm.words import ASCII_TO_LOWER, Words

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "#$%&*+/<=>@\\^_`{|}~",
    "\n",
)
# Every structural feature is a ratio, binarized against each of these thresholds.
_RATIO_BIN_EDGES = np.array(
    [0.001, 0.003, 0.01, 0.02, 0.035, 0.05, 0.075, *np.arange(1, 10) / 10]
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine and the metadata columns it uses in addition to ``text``."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    config: TrainingConfig | None = None,
    limits: SampleLimits | None = None,
) -> QualityModel:
    """Fit a model on ``text`` and the ``metadata`` columns to predict binary ``labels.quality``.

    Numeric metadata is bucketed on a log scale, other metadata is categorical, and null is its own
    category. Training uses a sample bounded by ``limits``. Rows with a null label or id are
    dropped, and identical inputs are deduplicated. If either class is missing, all texts get the
    same score.
    """
    targets = labels.select("doc_id", col("quality").cast("boolean"))
    sample = collect_training_sample(
        docs, _model_inputs(docs, metadata), targets, limits or SampleLimits()
    )
    return QualityModel(
        fit_factorization_machine(sample, features, config or TrainingConfig()),
        tuple(metadata),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``quality``, a score from 0 to 1 based on ``text`` and the model's metadata.

    All rows and other columns are preserved, and identical inputs get identical scores. Null text
    is treated as empty, and long text is never truncated. Empty input returns an empty result.
    """
    inputs = _model_inputs(docs, model.metadata)
    return with_small_arrow_batches(docs).withColumn(
        "quality", model.machine.probability(features, inputs)
    )


def features(batch: pa.RecordBatch) -> SparseRows:
    """Extract L2-normalized hashed word features, binarized structural ratios and metadata."""
    words = Words.of(batch["text"], ASCII_TO_LOWER)
    terms = SparseRows.count(
        len(batch), HASH_BITS, (parent_indices(words.counts), words.hashes())
    )
    above_threshold = (
        _structural_features(batch["text"], words, terms)[:, :, None] > _RATIO_BIN_EDGES
    )
    row_indices, bin_indices = np.nonzero(above_threshold.reshape(len(batch), -1))
    metadata = batch["metadata"]
    indicator_features = SparseRows.count(
        len(batch),
        HASH_BITS,
        (row_indices, mix64(bin_indices + 1)),
        (
            parent_indices(metadata.value_lengths().to_numpy()),
            metadata.flatten().to_numpy(),
        ),
    )
    return (
        terms.with_values(np.sqrt(terms.values))
        .unit_length()
        .beside(indicator_features)
    )


def _structural_features(
    texts: pa.Array, words: Words, terms: SparseRows
) -> np.ndarray:
    """Compute per-text character class, word length and repetition ratios, and 1 / word count."""
    data, sizes = from_binary(texts)
    flat_indices = np.repeat(np.arange(len(texts)) * 256, sizes) + data
    byte_counts = np.bincount(flat_indices, minlength=len(texts) * 256).reshape(-1, 256)
    char_stats = [
        byte_counts[:, list(chars.encode())].sum(axis=1) for chars in _CHARACTER_CLASSES
    ]

    trigrams, n_trigrams = words.windows(3)
    n_distinct_trigrams = SparseRows.count(
        len(texts), 32, (parent_indices(n_trigrams), trigrams)
    ).sizes
    word_stats = [
        segment_sums((words.lengths <= 2).astype(np.int64), words.counts),
        segment_sums((words.lengths >= 15).astype(np.int64), words.counts),
        words.counts - terms.sizes,
        n_trigrams - n_distinct_trigrams,
        np.ones(len(texts)),
    ]
    ratios = [
        *(np.array(char_stats) / sizes.clip(1)),
        *(np.array(word_stats) / words.counts.clip(1)),
    ]
    return np.column_stack(ratios)


def _model_inputs(docs: DataFrame, metadata: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        value = col(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = signum(value) * rint(log1p(F.abs(value.cast("double"))))
        return xxhash64(lit(name), value.cast("string"))

    hashes = array(*map(hash_column, metadata)).cast("array<long>")
    return struct(valid_text().alias("text"), hashes.alias("metadata"))
