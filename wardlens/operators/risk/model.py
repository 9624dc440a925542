"""Readmission model training, selection, persistence and scoring with MLlib."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.functions.clinical import risk_tier
from wardlens.operators.risk.features import FEATURES, ID_COLUMNS, STAY_KEY
from wardlens.operators.risk.split import SEED, fold_number
from wardlens.session import materialize, run_concurrently
from wardlens.sources.literals import from_rows

SCORE_COLUMN = "readmission_risk_score"

LEARNERS = {
    "random_forest": RandomForestClassifier,
    "gradient_boosted_trees": GBTClassifier,
}


@dataclass(frozen=True)
class Candidate:
    """A tree ensemble algorithm and its MLlib hyperparameters."""

    learner: str
    parameters: Mapping[str, object]


# Candidates in evaluation order, in pairs of one random forest and one gradient-boosted model.
CANDIDATES = (
    Candidate(
        "random_forest", {"numTrees": 40, "maxDepth": 6, "minInstancesPerNode": 10}
    ),
    Candidate(
        "gradient_boosted_trees", {"maxIter": 10, "maxDepth": 3, "stepSize": 0.25}
    ),
    Candidate(
        "random_forest", {"numTrees": 60, "maxDepth": 8, "minInstancesPerNode": 20}
    ),
    Candidate(
        "gradient_boosted_trees", {"maxIter": 20, "maxDepth": 2, "stepSize": 0.25}
    ),
)
MAX_CONCURRENT_CANDIDATES = 2

# The fitted trees depend on partitioning, so derive the partition count from the row count alone.
STAYS_PER_PARTITION = 100_000
MIN_PARTITIONS = 2


@dataclass(frozen=True)
class Trial:
    """A candidate and its mean validation ROC AUC, which is None if no fold had both classes."""

    candidate: Candidate
    auc: float | None


@dataclass(frozen=True)
class RiskModel:
    """A fitted pipeline: a feature assembler followed by a tree ensemble or a constant predictor."""

    stages: PipelineModel

    @classmethod
    def load(cls, path: str) -> RiskModel:
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model in MLlib format, overwriting any existing model at ``path``."""
        self.stages.write().overwrite().save(path)

    def score(self, stays: DataFrame) -> DataFrame:
        """Add the readmission probability, the prediction at a 0.5 threshold and the risk tier."""
        assembler, classifier = self.stages.stages
        score = col(SCORE_COLUMN)
        return _predict_scores(classifier, assembler.transform(stays)).select(
            *stays.columns,
            score,
            (score > 0.5).cast("int").alias("predicted_readmission"),
            risk_tier(score).alias("risk_tier"),
        )

    def importances(self) -> dict[str, float]:
        """Return normalized feature importances, or all zeros for a constant model."""
        assembler, classifier = self.stages.stages
        feature_names = assembler.getInputCols()
        if isinstance(classifier, SQLTransformer):
            return dict.fromkeys(feature_names, 0.0)
        return dict(
            zip(
                feature_names,
                classifier.featureImportances.toArray().tolist(),
                strict=True,
            )
        )


def fit_model(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    candidate: Candidate = CANDIDATES[0],
    seed: int = SEED,
) -> RiskModel:
    """Fit a single candidate.

    With single-class training data the model always predicts that class; with no rows, it predicts 0.
    """
    assembler = _build_assembler(features)
    label_counts = dict(train.groupBy("label").count().collect())
    with _vectors(train, sum(label_counts.values()), assembler) as vectors:
        return RiskModel(
            PipelineModel([assembler, _fit(candidate, vectors, label_counts, seed)])
        )


def select_model(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    candidates: Sequence[Candidate] = CANDIDATES,
    num_folds: int = 3,
    validated_folds: int | None = None,
    budget_seconds: float = 120.0,
    seed: int = SEED,
) -> tuple[RiskModel, list[Trial]]:
    """Cross-validate candidates on the same folds, and refit the best on all of ``train``.

    Candidates run in batches of two with all their folds. The first batch always runs; no more
    start once the time budget is exhausted. On large datasets, ``validated_folds=1`` selects as
    well as full cross-validation at a fraction of the cost.
    """
    deadline = time.monotonic() + budget_seconds
    assembler = _build_assembler(features)
    fold_ids = range(validated_folds or num_folds)
    trials: list[Trial] = []
    fold_col = fold_number(num_folds, seed).alias("fold")
    fold_label_counts = {
        (f, label): n
        for f, label, n in train.groupBy(fold_col, "label").count().collect()
    }
    with _vectors(
        train, sum(fold_label_counts.values()), assembler, fold_col
    ) as vectors:
        for start in range(0, len(candidates), MAX_CONCURRENT_CANDIDATES):
            if trials and time.monotonic() >= deadline:
                break
            batch = candidates[start : start + MAX_CONCURRENT_CANDIDATES]
            trials += _cross_validate(batch, vectors, fold_label_counts, fold_ids, seed)
        labels = {label for _, label in fold_label_counts}
        classifier = _fit(best_trial(trials).candidate, vectors, labels, seed)
    return RiskModel(PipelineModel([assembler, classifier])), trials


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest AUC, breaking ties in favor of the earliest."""
    return max(trials, key=lambda trial: -1.0 if trial.auc is None else trial.auc)


def trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial, with its hyperparameters as JSON and an ``is_best`` flag."""
    best = best_trial(trials)
    rows = [
        (
            trial_id,
            t.candidate.learner,
            json.dumps(dict(t.candidate.parameters)),
            t.auc,
            t is best,
        )
        for trial_id, t in enumerate(trials, start=1)
    ]
    schema = "trial_id int, learner string, parameters string, cv_auc double, is_best boolean"
    return from_rows(spark, rows, schema)


def feature_importance(spark: SparkSession, model: RiskModel, n: int = 15) -> DataFrame:
    """Return the model's top ``n`` features by importance."""
    ranked = sorted(model.importances().items(), key=lambda item: (-item[1], item[0]))
    rows = [(position, *item) for position, item in enumerate(ranked[:n], start=1)]
    return from_rows(spark, rows, "position int, feature string, importance double")


def risk_scores(model: RiskModel, stays: DataFrame, *kept: str) -> DataFrame:
    """Score stays and select the IDs, score, prediction, tier, actual outcome and ``kept`` columns."""
    return model.score(stays).select(
        *ID_COLUMNS,
        SCORE_COLUMN,
        "predicted_readmission",
        "risk_tier",
        col("label").alias("actual_readmission"),
        *kept,
    )


def _cross_validate(
    candidates: Sequence[Candidate],
    vectors: DataFrame,
    fold_label_pairs: Collection[tuple[int, int]],
    fold_ids: Sequence[int],
    seed: int,
) -> list[Trial]:
    def evaluate_fold(run: tuple[Candidate, int]) -> float | None:
        candidate, validation_fold = run
        validation = vectors.where(col("fold") == validation_fold)
        if sum(fold == validation_fold for fold, _ in fold_label_pairs) < 2:
            return None
        train_labels = {
            label for fold, label in fold_label_pairs if fold != validation_fold
        }
        classifier = _fit(
            candidate, vectors.where(col("fold") != validation_fold), train_labels, seed
        )
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=SCORE_COLUMN, numBins=0
        )
        return evaluator.evaluate(_predict_scores(classifier, validation))

    runs = list(product(candidates, fold_ids))
    results = list(
        zip(
            runs,
            run_concurrently(vectors.sparkSession, evaluate_fold, runs),
            strict=True,
        )
    )
    trials = []
    for candidate in candidates:
        aucs = [
            auc
            for (run_candidate, _), auc in results
            if run_candidate is candidate and auc is not None
        ]
        trials.append(Trial(candidate, fmean(aucs) if aucs else None))
    return trials


def _fit(
    candidate: Candidate, vectors: DataFrame, labels: Collection[int], seed: int
) -> Transformer:
    if len(labels) < 2:
        label = max(labels, default=0)
        return SQLTransformer(
            statement=f"SELECT *, DOUBLE({label}) AS {SCORE_COLUMN} FROM __THIS__"
        )
    return LEARNERS[candidate.learner](seed=seed, **candidate.parameters).fit(vectors)


def _predict_scores(classifier: Transformer, vectors: DataFrame) -> DataFrame:
    predictions = classifier.transform(vectors)
    if isinstance(classifier, SQLTransformer):
        return predictions
    return predictions.withColumn(SCORE_COLUMN, vector_to_array(col("probability"))[1])


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


@contextmanager
def _vectors(
    train: DataFrame, stays: int, assembler: VectorAssembler, *kept: Column
) -> Iterator[DataFrame]:
    """Yield feature vectors and labels, cached for iterative training.

    MLlib samples rows and pairs them with residuals by position. Rows are therefore hash-partitioned
    and sorted by stay key, making their order independent of input files and core count, then
    checkpointed so that the order is preserved after an executor failure.
    """
    num_partitions = max(MIN_PARTITIONS, math.ceil(stays / STAYS_PER_PARTITION))
    sorted_vectors = assembler.transform(
        train.repartition(num_partitions, STAY_KEY).sortWithinPartitions(STAY_KEY)
    )
    vectors = materialize(sorted_vectors.select("features", "label", *kept))
    try:
        yield vectors.persist()
    finally:
        vectors.unpersist()
