"""A factorization machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a short vector of latent factors, and each pair of features
contributes the inner product of their vectors. The sum over all pairs is half the difference
between the squared sum and the sum of squares, so scoring a row is linear in its feature count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wardlens.llm.arrays import iter_chunk_slices
from wardlens.llm.features import SparseRows, build_column_index, shuffled_batches
from wardlens.llm.frames import CHUNK_BYTES

HASH_BITS = 22

_MAX_MASS = 6

Featurize = Callable[[pa.RecordBatch], SparseRows]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with mini-batch Adam on the logistic loss.

    The model uses the top ``telling_features`` by class association and the top
    ``common_features`` by document frequency, which may matter only in interactions. Penalties are
    relative to the loss summed over the sample, so regularization weakens as the sample grows.
    """

    rank: int = 4
    telling_features: int = 1000
    common_features: int = 200
    weight_l1: float = 1.0
    weight_l2: float = 0.003
    factor_l2: float = 20.0
    steps: int = 400
    batch_rows: int = 512
    weight_rate: float = 0.2
    factor_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a linear weight and a factor vector for each hashed feature in ``columns``."""

    columns: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability and factor sums. Rows must be reindexed to ``columns``."""
        factor_sums = rows.times(self.factors)
        squared_norms = (self.factors**2).sum(axis=0, keepdims=True)
        sum_of_squares = rows.with_values(rows.values**2).times(squared_norms)[0]
        interactions = ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2
        logits = self.bias + rows.times(self.weights[None])[0] + interactions
        return (1 + np.tanh(logits / 2)) / 2, factor_sums

    def probability(self, featurize: Featurize, inputs: Column) -> Column:
        """Predict the probability of class 1 for a struct column with a ``text`` field."""

        def score(structs: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_struct_array(structs)
            column_index = build_column_index(self.columns, 1 << HASH_BITS)
            scores = np.empty(len(batch))
            for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                scores[chunk] = self.forward(
                    featurize(batch[chunk]).renumbered(column_index)
                )[0]
            return pa.array(scores)

        return arrow_udf(score, "double")(inputs)


def fit_factorization_machine(
    sample: pa.Table, featurize: Featurize, config: TrainingConfig
) -> FactorizationMachine:
    """Fit a model on a sample with ``text`` and a boolean ``label``.

    If either class is missing, the model predicts the smoothed prior of class 1 for every row.
    """
    labels = sample["label"].to_numpy().astype(bool)
    prior_logit = np.log([(labels.sum() + 1) / ((~labels).sum() + 1)])
    if labels.all() or not labels.any():
        return FactorizationMachine(
            np.empty(0, int), prior_logit, np.empty(0), np.empty((0, 0))
        )

    chunks = [
        featurize(batch[row_slice])
        for batch in sample.to_batches()
        for row_slice in iter_chunk_slices(batch["text"], CHUNK_BYTES)
    ]
    columns, noise_ratios = _select_features(chunks, labels, config)
    column_index = build_column_index(columns, 1 << HASH_BITS)
    rows = SparseRows.stack(chunk.renumbered(column_index) for chunk in chunks)
    factors = np.random.default_rng(config.seed).normal(
        0, 0.01, (config.rank, len(columns))
    )
    model = FactorizationMachine(columns, prior_logit, np.zeros(len(columns)), factors)
    _run_gradient_descent(model, rows, labels, noise_ratios, config)
    return model


def _select_features(
    chunks: list[SparseRows], labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select columns by G statistic and document frequency, and return them with noise ratios.

    The G statistic uses each feature's mass per class. Larger values add more mass, clipped so that
    one repetitive text cannot dominate. The noise ratio is the maximum statistic expected by chance
    across all features, divided by the feature's own.
    """
    masses = np.zeros((2, 1 << HASH_BITS), np.float32)
    doc_freq = np.zeros(1 << HASH_BITS, np.int32)
    chunk_ends = np.cumsum([len(chunk) for chunk in chunks])
    for chunk, chunk_labels in zip(
        chunks, np.split(labels.astype(int), chunk_ends[:-1]), strict=True
    ):
        flat_idx = np.repeat(chunk_labels << HASH_BITS, chunk.sizes) + chunk.columns
        np.add.at(
            masses.reshape(-1), flat_idx, (2 * chunk.values**2).clip(1, _MAX_MASS)
        )
        np.add.at(doc_freq, chunk.columns, np.int32(1))
    candidates = np.flatnonzero(doc_freq > 1)
    observed = masses[:, candidates]
    class_masses = 1 + masses.sum(axis=1, dtype=float)
    expected = np.outer(class_masses / class_masses.sum(), observed.sum(axis=0))
    g_stats = 2 * (
        observed * np.log(np.where(observed > 0, observed / expected, 1))
    ).sum(axis=0)
    most_predictive = np.argsort(-g_stats, kind="stable")[: config.telling_features]
    most_frequent = np.argsort(-doc_freq[candidates], kind="stable")[
        : config.common_features
    ]
    selected = np.union1d(most_predictive, most_frequent)
    return candidates[selected], 2 * np.log1p(len(candidates)) / (1 + g_stats[selected])


def _run_gradient_descent(
    model: FactorizationMachine,
    rows: SparseRows,
    labels: np.ndarray,
    noise_ratios: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Train the model in place. Noisier features get a larger L1 penalty (adaptive lasso)."""
    n_columns = len(model.columns)
    bias_opt, weight_opt, factor_opt = (
        _Adam(p) for p in (model.bias, model.weights, model.factors)
    )
    l1 = config.weight_l1 * noise_ratios**4 / len(rows)
    weight_l2 = config.weight_l2 / len(rows)
    l2 = config.factor_l2 / len(rows)
    batches = shuffled_batches(len(rows), config.batch_rows, config.steps, config.seed)
    for step, row_idx in enumerate(batches):
        batch = rows.take(row_idx)
        lr_decay = 1 - step / config.steps
        probabilities, factor_sums = model.forward(batch)
        errors = (probabilities - labels[row_idx])[None] / len(row_idx)
        self_terms = batch.with_values(batch.values**2).transposed_times(
            errors, n_columns
        )
        pair_terms = batch.transposed_times(errors * factor_sums, n_columns)
        lr = lr_decay * config.weight_rate
        bias_opt.step(errors.sum(axis=1), lr)
        weight_opt.step(
            batch.transposed_times(errors, n_columns)[0], lr, l1=l1, l2=weight_l2
        )
        factor_opt.step(
            pair_terms - self_terms * model.factors,
            lr_decay * config.factor_rate,
            l2=l2,
        )


class _Adam:
    """Adam optimizer for one parameter array, with L1 and L2 penalties as proximal steps."""

    def __init__(self, parameters: np.ndarray):
        self._parameters, self._steps = parameters, 0
        self._mean, self._square = np.zeros((2, *parameters.shape))

    def step(self, gradient: np.ndarray, lr: float, l1=0.0, l2=0.0) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        step_size = lr / (np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8)
        updated = self._parameters - step_size * self._mean / (1 - 0.9**self._steps)
        magnitude = np.maximum(np.abs(updated) - step_size * l1, 0) / (
            1 + step_size * l2
        )
        self._parameters[...] = np.sign(updated) * magnitude
