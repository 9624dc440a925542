"""Toxicity scoring with a factorization machine over hashed term features.

Pairwise factors capture feature interactions, such as an insult co-occurring with the mention of
a group. Terms are all words in the text, lowercased and stripped of punctuation, plus their short
byte prefixes, so that inflected forms share learned weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from wardlens.llm.arrays import parent_indices
from wardlens.llm.factorization import (
    HASH_BITS,
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from wardlens.llm.features import SampleLimits, SparseRows, collect_training_sample
from wardlens.llm.frames import with_small_arrow_batches, valid_text
from wardlens.llm.words import PUNCTUATION_TO_SPACE, Words

_STEM_BYTES = range(3, 8)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig | None = None,
    limits: SampleLimits | None = None,
) -> FactorizationMachine:
    """Train a model on ``text`` and the binary label ``labels.toxic``, joined on ``doc_id``.

    Training uses a sample bounded by ``limits``. Null labels and ids are dropped, and texts are
    deduplicated by majority label. Unless both classes are present, all texts get the same score.
    """
    binary_labels = labels.select("doc_id", col("toxic").cast("boolean"))
    sample = collect_training_sample(
        docs, _model_inputs(), binary_labels, limits or SampleLimits()
    )
    return fit_factorization_machine(sample, hashed_terms, config or TrainingConfig())


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add or replace ``toxicity``, a score from 0 to 1 that depends only on ``text``.

    All rows and columns are preserved, and scoring is deterministic. Null text is scored as an
    empty string, texts are never truncated, and empty input produces empty output.
    """
    return with_small_arrow_batches(docs).withColumn(
        "toxicity", model.probability(hashed_terms, _model_inputs())
    )


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5
) -> DataFrame:
    """Return rows scoring below ``threshold``, unchanged. A model with no terms keeps all rows."""
    if not len(model.columns):
        return docs
    return with_small_arrow_batches(docs).where(
        model.probability(hashed_terms, _model_inputs()) < threshold
    )


def hashed_terms(batch: pa.RecordBatch) -> SparseRows:
    """Return log-scaled term counts, without length normalization, which would dilute a passage."""
    words = Words.of(pc.utf8_lower(batch["text"]), PUNCTUATION_TO_SPACE)
    row_indices = parent_indices(words.counts)
    occurrences = [(row_indices, words.hashes())]
    for size in _STEM_BYTES:
        word_indices, stems = words.stems(size)
        occurrences.append((row_indices[word_indices], stems))
    counts = SparseRows.count(len(batch), HASH_BITS, *occurrences)
    return counts.with_values(np.log1p(counts.values))


def _model_inputs() -> Column:
    return struct(valid_text().alias("text"))
