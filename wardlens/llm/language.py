"""Language identification using sparse multinomial logistic regression on character n-grams.

Features are the TF-IDF weights of the hashed 1- to 3-grams of the full text. The model is trained
by follow-the-regularized-leader (FTRL) with elastic-net penalties (McMahan et al., 2013), which
leaves most weights exactly zero, and then calibrated by temperature scaling (Guo et al., 2017).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct, when

from wardlens.llm.arrays import iter_chunk_slices, from_binary
from wardlens.llm.features import (
    SampleLimits,
    SparseRows,
    build_column_index,
    shuffled_batches,
    collect_training_sample,
)
from wardlens.llm.frames import with_small_arrow_batches, unused_column_name, valid_text

UNDETERMINED = "und"
DEFAULT_LIMITS = SampleLimits(text_bytes=16 << 20, rows_per_label=1000)

_MAX_NGRAM_LENGTH = 3
_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 256 << 10
_NOT_LETTERS = (string.punctuation + string.digits + string.whitespace).encode()
_LETTERS_ONLY = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))
_TEMPERATURES = np.geomspace(0.02, 20, 121)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. ``alpha`` and ``beta`` control the per-coordinate learning rate.

    Every ``calibration_stride``-th example of a language is held out for temperature scaling.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    steps: int = 400
    batch_rows: int = 32
    calibration_stride: int = 5
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Linear model with a bias and a row of ``weights`` per language.

    ``columns`` lists the hashed features that have a non-zero weight.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    temperature: float = 1.0

    def logits(self, features: SparseRows) -> np.ndarray:
        """Return each language's uncalibrated score for the given TF-IDF features."""
        model_features = features.renumbered(
            build_column_index(self.columns, len(self.idf))
        )
        return model_features.times(self.weights) + self.biases[:, None]


def fit_language_model(
    docs: DataFrame,
    config: FtrlConfig | None = None,
    limits: SampleLimits = DEFAULT_LIMITS,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. The weights are fitted on a sample bounded
    by ``limits``, in which each distinct text appears once, with its most frequent language.
    """
    config = config or FtrlConfig()
    examples = docs.select(valid_text().alias("text"), col("lang").cast("string"))
    examples = examples.where(col("lang").isNotNull() & _has_letter())
    idf = _compute_idf(examples.select("text"))
    sample = collect_training_sample(examples, struct("text"), col("lang"), limits)
    if not sample.num_rows:
        return LanguageModel((), idf, np.empty(0, int), np.empty((0, 0)), np.empty(0))

    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    texts = sample["text"].combine_chunks()
    features = SparseRows.stack(
        _tf_idf(texts[chunk], idf) for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
    )
    stride = config.calibration_stride
    indices_by_label = (
        np.flatnonzero(labels == label) for label in range(len(languages))
    )
    holdout_indices = np.concatenate(
        [indices[stride - 1 :: stride] for indices in indices_by_label]
    )
    train_indices = np.setdiff1d(np.arange(len(features)), holdout_indices)

    params = _fit_ftrl(features, labels, train_indices, len(languages), config)
    model = LanguageModel(tuple(languages), idf, *params)
    temperature = _calibrate_temperature(
        model.logits(features.take(holdout_indices)), labels[holdout_indices]
    )
    return replace(model, temperature=temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``lang_score``, using only ``text``.

    All rows and other columns are preserved. The prediction is ``und`` with a score of 0 if the
    text is null or has no letters, or if the model has no languages. Ties go to the language that
    sorts first. Texts are never truncated, and empty input produces empty output.
    """

    def predict(texts: pa.Array) -> pa.Array:
        labels = np.empty(len(texts), int)
        scores = np.empty(len(texts))
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            probs = _softmax(
                model.logits(_tf_idf(texts[chunk], model.idf)) / model.temperature
            )
            labels[chunk], scores[chunk] = probs.argmax(axis=0), probs.max(axis=0)
        columns = [pa.array(model.languages).take(labels), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    prediction = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    if model.languages:
        model_prediction = arrow_udf(predict, "lang string, score double")(valid_text())
        prediction = when(_has_letter(), model_prediction).otherwise(prediction)
    temp_col = unused_column_name(docs)
    output_cols = {
        "lang_pred": col(temp_col)["lang"],
        "lang_score": col(temp_col)["score"],
    }
    return (
        with_small_arrow_batches(docs)
        .withColumn(temp_col, prediction)
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _has_letter() -> Column:
    return col("text").cast("string").rlike(r"\p{L}")


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count each text's character n-grams after lower-casing and padding with spaces."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    padded = pc.binary_join_element_wise(
        padding, pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    letters = (
        from_binary(padded)[0].tobytes().translate(_LETTERS_ONLY).decode() + padding
    )
    code_points = np.frombuffer(letters.encode("utf-32-le"), "<u4")
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(padded).to_numpy()
    )
    occurrences = []
    hashes = np.zeros(len(row_indices), np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[offset : offset + len(row_indices)]
        ) * _HASH_MULTIPLIER
        occurrences.append((row_indices, hashes >> (32 - _HASH_BITS)))
    return SparseRows.count(len(texts), _HASH_BITS, *occurrences)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = _count_ngrams(texts)
    return counts.with_values(
        (1 + np.log(counts.values)) * idf[counts.columns]
    ).unit_length()


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hashed n-gram. Each task emits one count per n-gram."""
    n_columns = 1 << _HASH_BITS

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        totals = np.zeros(n_columns + 1, np.int64)
        for batch in batches:
            totals[-1] += len(batch)
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                np.add.at(totals, _count_ngrams(batch["text"][chunk]).columns, 1)
        seen_columns = np.flatnonzero(totals)
        yield pa.record_batch({"gram": seen_columns, "texts": totals[seen_columns]})

    partial_counts = with_small_arrow_batches(texts).mapInArrow(
        count_doc_freqs, "gram long, texts long"
    )
    doc_freqs = (
        partial_counts.groupBy("gram").agg(F.sum("texts").alias("texts")).toArrow()
    )
    totals = np.zeros(n_columns + 1)
    totals[doc_freqs["gram"].to_numpy()] = doc_freqs["texts"].to_numpy()
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _fit_ftrl(
    features: SparseRows,
    labels: np.ndarray,
    train_indices: np.ndarray,
    n_languages: int,
    config: FtrlConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train on ``train_indices`` and return the non-zero columns, their weights and the biases."""
    seen_columns = np.flatnonzero(np.bincount(features.columns))
    column_index = build_column_index(seen_columns, 1 << _HASH_BITS)
    # The last column is the intercept: a constant feature whose weights are the biases.
    z_sums, sq_grad_sums = np.zeros((2, n_languages, len(seen_columns) + 1), np.float32)

    def compute_weights(columns: np.ndarray | slice) -> np.ndarray:
        z = z_sums[:, columns]
        denominator = (
            config.beta + np.sqrt(sq_grad_sums[:, columns])
        ) / config.alpha + config.l2
        return -np.sign(z) * np.maximum(np.abs(z) - config.l1, 0) / denominator

    for batch_indices in shuffled_batches(
        len(train_indices), config.batch_rows, config.steps, config.seed
    ):
        batch = features.take(train_indices[batch_indices])
        columns, local_columns = np.unique(
            column_index[batch.columns], return_inverse=True
        )
        batch = replace(batch, columns=local_columns)
        active = np.append(columns, len(seen_columns))
        weights = compute_weights(active)
        errors = _softmax(batch.times(weights) + weights[:, -1:])
        errors[labels[train_indices[batch_indices]], np.arange(len(batch_indices))] -= 1
        gradient = np.column_stack(
            [batch.transposed_times(errors, len(columns)), errors.sum(1)]
        )
        old_sums = sq_grad_sums[:, active]
        new_sums = sq_grad_sums[:, active] + gradient**2
        z_sums[:, active] += (
            gradient - (np.sqrt(new_sums) - np.sqrt(old_sums)) / config.alpha * weights
        )
        sq_grad_sums[:, active] = new_sums

    weights = compute_weights(slice(None))
    nonzero = np.flatnonzero(weights[:, :-1].any(axis=0))
    return (
        seen_columns[nonzero],
        np.ascontiguousarray(weights[:, nonzero]),
        weights[:, -1].astype(float),
    )


def _calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no examples.

    The targets use Laplace smoothing. Without it, a perfectly classified holdout set would push
    every predicted label's probability to 1.
    """
    n_languages, n_examples = logits.shape
    if not n_examples:
        return 1.0
    one_hot = np.arange(n_languages)[:, None] == labels
    targets = (1 + n_examples * one_hot) / (n_examples + n_languages)

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return float((targets * (np.logaddexp.reduce(scaled, axis=0) - scaled)).sum())

    return float(min(_TEMPERATURES, key=log_loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
