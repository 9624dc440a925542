"""Evaluation metrics for readmission risk scores.

The metrics accept any DataFrame of scored stays with ``index_encounter_id``, ``patient_id``,
``readmission_risk_score`` in [0, 1], and ``predicted_readmission`` and ``actual_readmission`` as
0 or 1. Both the model's scores and the output of :func:`baseline_scores` match this schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from wardlens.functions.clinical import risk_tier
from wardlens.functions.columns import clamp, case_when
from wardlens.functions.exact import divide_or_zero
from wardlens.operators.joins import lookup
from wardlens.operators.ordering import running_totals
from wardlens.operators.risk.features import ID_COLUMNS
from wardlens.operators.risk.model import SCORE_COLUMN

MAX_CHART_SCORE = 5
AUDITED_ATTRIBUTES = ("race", "gender", "age_group", "insurance_type")


def baseline_scores(readmissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Score stays by the patient's intake ``risk_score``, as a baseline for model comparison.

    The score is scaled to [0, 1], and readmission is predicted for the High risk category. Stays
    of unknown or unassessed patients are excluded.
    """
    assessed_patients = patients.select(
        "patient_id", "risk_score", "risk_category"
    ).dropna()
    score = clamp(col("risk_score") / MAX_CHART_SCORE)
    return lookup(readmissions, assessed_patients, "patient_id", how="inner").select(
        *ID_COLUMNS,
        "risk_score",
        score.alias(SCORE_COLUMN),
        (col("risk_category") == "High").cast("int").alias("predicted_readmission"),
        col("was_readmitted").cast("int").alias("actual_readmission"),
    )


def risk_curves(scored_stays: DataFrame, score_col: str = SCORE_COLUMN) -> DataFrame:
    """Compute exact ROC and precision-recall curves and their AUCs, one row per distinct score."""
    points = _counts_by_threshold(scored_stays, score_col)
    tp, fp = col("tp"), col("fp")
    return points.withColumn(
        "all", _areas_under_curves(points).select(struct("*")).scalar()
    ).select(
        "threshold",
        tp,
        fp,
        try_divide(tp, "all.positives").alias("tpr"),
        try_divide(fp, "all.negatives").alias("fpr"),
        (tp / (tp + fp)).alias("ppv"),
        "all.roc_auc",
        "all.average_precision",
    )


def ranking_metrics(
    scored_stays: DataFrame, score_col: str = SCORE_COLUMN
) -> DataFrame:
    """Return one row with ``roc_auc`` and ``average_precision`` (step-wise precision-recall AUC)."""
    return _areas_under_curves(_counts_by_threshold(scored_stays, score_col)).select(
        "roc_auc", "average_precision"
    )


def holdout_evaluation(scored_stays: DataFrame) -> DataFrame:
    """Evaluate a model on the stays marked ``is_holdout`` and return one summary row.

    ``versus_published`` compares its ROC AUC with the 0.72 to 0.76 reported for readmission
    scores in clinical use. AUCs and grades are null unless the holdout set contains both classes.
    """
    is_holdout = col("is_holdout")
    holdout_metrics = ranking_metrics(scored_stays.where(is_holdout)).dropna(
        subset="roc_auc"
    )
    auc = col("quality.roc_auc")
    grade_cases = [
        (auc >= 0.80, "excellent"),
        (auc >= 0.75, "good"),
        (auc >= 0.70, "acceptable"),
    ]
    benchmark_cases = [(auc > 0.76, "better"), (auc > 0.72, "on_par")]
    counts = scored_stays.agg(
        count("*").alias("total_stays"),
        count_if(_is_readmitted()).alias("total_readmitted"),
        *(
            count_if(is_holdout & condition).alias(name)
            for name, condition in _confusion_cells().items()
        ),
    )
    return counts.withColumn(
        "quality", holdout_metrics.select(struct("*")).scalar()
    ).select(
        *counts.columns,
        "quality.*",
        case_when([*grade_cases, (auc.isNotNull(), "poor")]).alias("grade"),
        case_when([*benchmark_cases, (auc.isNotNull(), "worse")]).alias(
            "versus_published"
        ),
    )


def confusion_matrix(scored_stays: DataFrame) -> DataFrame:
    """Return one row with the counts of true and false positives and negatives."""
    return scored_stays.agg(
        *(
            count_if(condition).alias(name)
            for name, condition in _confusion_cells().items()
        )
    )


def classification_report(scored_stays: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    total, correct = tp + fp + fn + tn, tp + tn

    def compute_class_metrics(
        class_tp: Column, class_fn: Column, class_fp: Column
    ) -> list[Column]:
        support = class_tp + class_fn
        predicted = class_tp + class_fp
        f1 = divide_or_zero(2 * class_tp, support + predicted)
        return [
            support,
            predicted,
            class_tp,
            divide_or_zero(class_tp, predicted),
            divide_or_zero(class_tp, support),
            f1,
        ]

    positive_metrics = compute_class_metrics(tp, fn, fp)
    negative_metrics = compute_class_metrics(tn, fp, fn)

    def average_metrics(
        positive_weight: Column, negative_weight: Column
    ) -> list[Column]:
        total_weight = positive_weight + negative_weight
        pairs = zip(positive_metrics[3:], negative_metrics[3:], strict=True)
        means = [
            divide_or_zero(p * positive_weight + n * negative_weight, total_weight)
            for p, n in pairs
        ]
        return [total, total, correct, *means]

    rows = {
        "readmitted": positive_metrics,
        "not_readmitted": negative_metrics,
        "macro_avg": average_metrics(lit(1), lit(1)),
        "weighted_avg": average_metrics(tp + fn, tn + fp),
    }
    metric_names = (
        "support",
        "predicted",
        "correct",
        "class_precision",
        "class_recall",
        "f1",
    )
    structs = [
        struct(
            lit(label).alias("class_name"),
            *(v.alias(n) for n, v in zip(metric_names, values)),
        )
        for label, values in rows.items()
    ]
    return confusion_matrix(scored_stays).select(
        inline(array(*structs)), divide_or_zero(correct, total).alias("accuracy")
    )


def risk_tier_summary(scored_stays: DataFrame) -> DataFrame:
    """Aggregate stay count, mean score and actual readmissions per risk tier."""
    return scored_stays.groupBy(risk_tier(col(SCORE_COLUMN)).alias("risk_tier")).agg(
        count("*").alias("stay_count"),
        F.round(avg(_decimal_score()), 3).cast("double").alias("avg_risk_score"),
        count_if(_is_readmitted()).alias("actual_readmissions"),
    )


def risk_calibration(scored_stays: DataFrame, bins: int = 10) -> DataFrame:
    """Compare predicted and observed readmission rates in equal-width score bins."""
    score_bin = least(floor(_decimal_score() * bins).cast("int"), lit(bins - 1))
    return scored_stays.groupBy(score_bin.alias("score_bin")).agg(
        count("*").alias("stay_count"),
        count_if(_is_readmitted()).alias("readmissions"),
        avg(SCORE_COLUMN).alias("predicted_rate"),
        avg("actual_readmission").alias("observed_rate"),
    )


def fairness_audit(
    scored_stays: DataFrame,
    patients: DataFrame,
    attributes: Sequence[str] = AUDITED_ATTRIBUTES,
) -> DataFrame:
    """Compute positive prediction and error rates for each value of each patient attribute."""
    prediction = col("predicted_readmission")
    outcomes = scored_stays.select(
        "patient_id", "predicted_readmission", "actual_readmission"
    )
    return (
        lookup(outcomes, patients.select("patient_id", *attributes), "patient_id")
        .unpivot(outcomes.columns, list(attributes), "attribute", "group_value")
        .groupBy("attribute", "group_value")
        .agg(
            count("*").alias("stay_count"),
            avg("actual_readmission").alias("readmission_rate"),
            avg(prediction).alias("flagged_rate"),
            avg(when(~_is_readmitted(), prediction)).alias("false_positive_rate"),
            avg(when(_is_readmitted(), 1 - prediction)).alias("false_negative_rate"),
        )
    )


def _is_readmitted() -> Column:
    return col("actual_readmission") == 1


def _decimal_score() -> Column:
    """Cast the score to decimal to avoid floating-point error at bin edges and rounding ties."""
    return col(SCORE_COLUMN).cast("decimal(16,15)")


def _confusion_cells() -> dict[str, Column]:
    predicted_positive = col("predicted_readmission") == 1
    actual_positive = _is_readmitted()
    return {
        "tp": predicted_positive & actual_positive,
        "fp": predicted_positive & ~actual_positive,
        "fn": ~predicted_positive & actual_positive,
        "tn": ~predicted_positive & ~actual_positive,
    }


def _counts_by_threshold(scored_stays: DataFrame, score_col: str) -> DataFrame:
    """Count positives and negatives per distinct score, with cumulative counts at or above it."""
    counts = (
        scored_stays.dropna(subset=score_col)
        .groupBy(col(score_col).alias("threshold"))
        .agg(
            count_if(_is_readmitted()).alias("positives"),
            count_if(~_is_readmitted()).alias("negatives"),
        )
    )
    count_cols = {"tp": col("positives"), "fp": col("negatives")}
    return running_totals(counts, count_cols, order=[desc("threshold")])


def _areas_under_curves(points: DataFrame) -> DataFrame:
    tp, fp, positives, negatives = map(col, ("tp", "fp", "positives", "negatives"))
    # Mann-Whitney U: for each negative, count the higher-scoring positives plus half of the ties.
    u_statistic = F.sum(negatives * (tp - positives / 2))
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    precision_sum = F.sum(positives * (tp / (tp + fp)))
    return points.agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        try_divide(u_statistic, num_pairs).alias("roc_auc"),
        try_divide(precision_sum, F.sum(positives)).alias("average_precision"),
    )
