"""Readmission risk jobs: feature engineering, training, scoring and evaluation reports.

The reports accept any DataFrame of scored stays as ``scored``, such as the
``gold_readmission_risk_scores`` table. They default to the intake score from the patient's chart.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, struct

from wardlens.operators.readmissions import WINDOW_DAYS
from wardlens.operators.risk import drift, features, metrics, model, split, worklists
from wardlens.operators.risk.model import (
    CANDIDATES,
    SCORE_COLUMN,
    Candidate,
    RiskModel,
    Trial,
)
from wardlens.plans.tables import Tables, build_table
from wardlens.session import materialize, stage_table
from wardlens.site import current_site
from wardlens.sources import files
from wardlens.sources.warehouse import Location, Warehouse

log = logging.getLogger(__name__)

TRAINING_TABLE = "gold_readmission_training"
SCORES_TABLE = "gold_readmission_risk_scores"

_DISCHARGE_DATE_COLUMN = "index_discharge_date"


@dataclass(frozen=True)
class TrainingResult:
    """Result of a training run: all stays with an ``is_holdout`` flag, the model and its trials."""

    stays: DataFrame
    model: RiskModel
    trials: Sequence[Trial]

    def scores(self) -> DataFrame:
        """Score every stay with the trained model."""
        return model.risk_scores(self.model, self.stays, "is_holdout")


def features_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive demographic, comorbidity and medication features for each stay."""
    inputs = _feature_inputs(
        Tables(spark, data_dir), "patients", "conditions", "medications"
    )
    return features.patient_features(*inputs)


def features_prior_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the patient's utilization over the year before each stay."""
    return features.prior_utilization(
        *_feature_inputs(Tables(spark, data_dir), "encounters")
    )


def features_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive vital-sign, billing and discharge features for each stay."""
    return features.stay_features(
        *_feature_inputs(Tables(spark, data_dir), "vitals", "claims")
    )


def features_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time training table using only data available at discharge."""
    return _build_point_in_time_features(Tables(spark, data_dir))


def readmission_training_table(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write the training table (44 features and a label per stay) and log the class counts."""
    training_df = build_table(spark, data_dir, TRAINING_TABLE, warehouse)
    label_counts = training_df.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    )
    log.info("%d stays with label 0, %d with label 1", *label_counts.first())
    return training_df


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stays to two 80/20 splits: one stratified by label and one grouped by patient."""
    stays = features.select_labels(Tables(spark, data_dir)["gold_readmissions"])
    return split.assign_splits(materialize(stays))


def train(
    df: DataFrame, group_by_patient: bool = False, **search_options
) -> TrainingResult:
    """Hold out 20% of a materialized training table and run model selection on the rest.

    ``search_options`` are passed to ``select_model``. By default, one random forest and one
    gradient-boosted model are compared on a single validation fold.
    """
    split_fn = split.patient_holdout if group_by_patient else split.stratified_holdout
    stays = split_fn(df)
    train_stays = stays.where(~col("is_holdout"))
    search_options = {
        "candidates": CANDIDATES[:2],
        "validated_folds": 1,
        **search_options,
    }
    return TrainingResult(stays, *model.select_model(train_stays, **search_options))


def load_or_train_model(stays: DataFrame, target: Warehouse) -> RiskModel:
    """Load the saved model, first training and saving one on materialized ``stays`` if missing."""
    if not files.exists(target.spark, _model_path(target)):
        train(stays).model.save(_model_path(target))
    return RiskModel.load(_model_path(target))


def readmission_risk_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    group_by_patient: bool = False,
) -> DataFrame:
    """Train and save the model, write a score for every stay and log holdout metrics.

    With ``group_by_patient``, the holdout is grouped by patient instead of stratified by label.
    """
    target = Warehouse.at(spark, warehouse)
    result = _train_new_model(data_dir, target, group_by_patient=group_by_patient)
    result.model.save(_model_path(target))
    scores = target.write(SCORES_TABLE, result.scores())
    holdout_metrics = metrics.ranking_metrics(scores.where("is_holdout")).first()
    log.info("held-out ROC AUC %s, average precision %s", *holdout_metrics)
    return scores


def model_selection(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    candidates: Sequence[Candidate] = CANDIDATES,
    budget_seconds: float = 120.0,
) -> DataFrame:
    """Cross-validate candidates within a time budget, then save the best model and all trials."""
    target = Warehouse.at(spark, warehouse)
    result = _train_new_model(
        data_dir,
        target,
        candidates=candidates,
        validated_folds=None,
        budget_seconds=budget_seconds,
    )
    result.model.save(_model_path(target))
    sizes = result.stays.agg(
        struct(
            count_if(~col("is_holdout")).alias("train_rows"),
            count("*").alias("total_stays"),
        )
    )
    trials = model.trial_table(spark, result.trials)
    report = trials.withColumn("sizes", sizes.scalar()).select(
        *trials.columns, "sizes.*"
    )
    return target.write("readmission_model_trials", report)


def model_holdout_evaluation(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Evaluate saved scores on the holdout set, training a new model if there are none."""
    target = Warehouse.at(spark, warehouse)
    if target.holds(SCORES_TABLE):
        return metrics.holdout_evaluation(target.read(SCORES_TABLE))
    return metrics.holdout_evaluation(
        materialize(_train_new_model(data_dir, target).scores())
    )


def feature_importance(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Return the top 15 features by importance, training a new model if none is saved."""
    target = Warehouse.at(spark, warehouse)
    risk_model = _load_model(target) or _train_new_model(data_dir, target).model
    return model.feature_importance(spark, risk_model)


def prospective_validation(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Score an out-of-time test set with a model trained on data available at ``cutoff``.

    Trains on stays whose outcome was known by the cutoff date. Scores stays discharged on or after
    that date whose readmission window is fully covered by the data.
    """
    tables = Tables(spark, data_dir)
    cutoff = cutoff or current_site().cutoff()
    discharge_date = col(_DISCHARGE_DATE_COLUMN)
    stays = stage_table(_build_point_in_time_features(tables, _DISCHARGE_DATE_COLUMN))
    train_stays = stays.where(discharge_date < cutoff - timedelta(days=WINDOW_DAYS))
    risk_model = model.fit_model(train_stays, features.DISCHARGE_TIME_FEATURES)

    max_date = tables["silver_encounters"].agg(F.max("encounter_date")).scalar()
    test_stays = stays.where(
        (discharge_date >= cutoff) & (discharge_date <= date_sub(max_date, WINDOW_DAYS))
    )
    return model.risk_scores(risk_model, test_stays, _DISCHARGE_DATE_COLUMN).select(
        *features.ID_COLUMNS,
        discharge_date.alias("discharge_date"),
        SCORE_COLUMN,
        "actual_readmission",
    )


def patient_mix_drift(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Measure feature drift since the ``cutoff`` date, a sign that the model needs retraining.

    Calendar features are excluded because they differ between any two periods.
    """
    stays = _build_point_in_time_features(
        Tables(spark, data_dir), _DISCHARGE_DATE_COLUMN
    )
    feature_cols = [
        name
        for name in features.DISCHARGE_TIME_FEATURES
        if name not in features.CALENDAR_FEATURES
    ]
    is_current_period = col(_DISCHARGE_DATE_COLUMN) >= (
        cutoff or current_site().cutoff()
    )
    return drift.feature_drift(stays, feature_cols, is_current_period)


def risk_curves(
    spark: SparkSession, data_dir: str, scored: DataFrame | None = None
) -> DataFrame:
    """Compute ROC and precision-recall curves. The default intake score keeps its 0-5 scale."""
    score_col = "risk_score" if scored is None else SCORE_COLUMN
    return metrics.risk_curves(
        _build_chart_scores(Tables(spark, data_dir), scored), score_col
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, scored: DataFrame | None = None
) -> DataFrame:
    """Count true and false positives and negatives for readmission predictions."""
    return metrics.confusion_matrix(
        _build_chart_scores(Tables(spark, data_dir), scored)
    )


def classification_report(
    spark: SparkSession, data_dir: str, scored: DataFrame | None = None
) -> DataFrame:
    """Compute per-class precision, recall and F1 for readmission predictions."""
    return metrics.classification_report(
        _build_chart_scores(Tables(spark, data_dir), scored)
    )


def risk_tier_summary(
    spark: SparkSession, data_dir: str, scored: DataFrame | None = None
) -> DataFrame:
    """Count stays and actual readmissions per risk tier."""
    return metrics.risk_tier_summary(
        _build_chart_scores(Tables(spark, data_dir), scored)
    )


def risk_calibration(
    spark: SparkSession, data_dir: str, scored: DataFrame | None = None
) -> DataFrame:
    """Compare predicted and observed readmission rates across 10 score bins."""
    return metrics.risk_calibration(
        _build_chart_scores(Tables(spark, data_dir), scored)
    )


def fairness_audit(
    spark: SparkSession, data_dir: str, scored: DataFrame | None = None
) -> DataFrame:
    """Compare prediction error rates by race, gender, age group and insurance type."""
    tables = Tables(spark, data_dir)
    return metrics.fairness_audit(
        _build_chart_scores(tables, scored), tables["silver_patients"]
    )


def high_risk_worklist(
    spark: SparkSession, data_dir: str, scored: DataFrame | None = None
) -> DataFrame:
    """Return the 10 highest-risk stays for review."""
    return worklists.high_risk_worklist(
        _build_chart_scores(Tables(spark, data_dir), scored)
    )


def discharge_worklist(
    spark: SparkSession,
    data_dir: str,
    scored: DataFrame | None = None,
    week_of: date | None = None,
) -> DataFrame:
    """Return high-risk discharges per week and facility, ordered by descending risk."""
    tables = Tables(spark, data_dir)
    return worklists.discharge_worklist(
        _build_chart_scores(tables, scored),
        tables["gold_readmissions"],
        tables["silver_patients"],
        week_of,
    )


def _train_new_model(data_dir: str, target: Warehouse, **options) -> TrainingResult:
    return train(build_table(target.spark, data_dir, TRAINING_TABLE, target), **options)


def _load_model(target: Warehouse) -> RiskModel | None:
    path = _model_path(target)
    return RiskModel.load(path) if files.exists(target.spark, path) else None


def _model_path(target: Warehouse) -> str:
    return f"{target.root}/models/readmission"


def _feature_inputs(tables: Tables, *source_names: str) -> list[DataFrame]:
    return [
        tables["gold_readmissions"],
        *(tables[f"silver_{name}"] for name in source_names),
    ]


def _build_point_in_time_features(tables: Tables, *kept: str) -> DataFrame:
    source_names = ("patients", "encounters", "conditions", "medications", "vitals")
    return features.build_point_in_time_table(
        *_feature_inputs(tables, *source_names), kept=kept
    )


def _build_chart_scores(tables: Tables, scored: DataFrame | None) -> DataFrame:
    if scored is not None:
        return scored
    return metrics.baseline_scores(
        tables["gold_readmissions"], tables["silver_patients"]
    )
