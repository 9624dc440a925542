"""Metrics for assistant evaluation runs and for calibrating the LLM judge that grades them.

A run contains two kinds of cases. Cases with a human-labelled ``expected_verdict`` calibrate the
judge; the rest are questions that evaluate the assistant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    lower,
    substring,
    try_divide,
    when,
)

from wardlens.functions.columns import clamp, case_when, alias_columns
from wardlens.functions.exact import divide_or_zero
from wardlens.functions.text import strip
from wardlens.operators.grouping import summary_rows
from wardlens.operators.joins import lookup
from wardlens.operators.ordering import with_position
from wardlens.session import materialize

# Judge replies that count as a definite pass or fail.
PASSING_REPLIES = ("true", "yes", "1")
FAILING_REPLIES = ("false", "no", "0")

MIN_TRUSTED_ACCURACY = 0.75


def normalize_reply(reply_col: str) -> Column:
    """Trim and lowercase a judge reply, treating null as an empty string."""
    return lower(strip(coalesce(reply_col, lit(""))))


def with_verdict(
    cases: DataFrame, reply_col: str = "judge_reply", output_col: str = "judge_verdict"
) -> DataFrame:
    """Add a verdict column: yes, no, or ``unexpected:`` followed by the normalized reply.

    Replies are matched by prefix, so "Yes, they agree" parses as yes and "not sure" as no.
    """
    reply = col(output_col)
    verdict = case_when(
        [(reply.startswith("yes"), "yes"), (reply.startswith("no"), "no")],
        concat(lit("unexpected: "), reply),
    )
    return cases.withColumn(output_col, normalize_reply(reply_col)).withColumn(
        output_col, verdict
    )


def judge_verdicts(cases: DataFrame) -> DataFrame:
    """Return the judge's verdict for each labelled case and whether it matches the human label."""
    return with_verdict(cases.dropna(subset="expected_verdict")).select(
        "case_id",
        "evaluation_id",
        substring("question", 1, 50).alias("short_question"),
        "expected_verdict",
        "judge_verdict",
        (col("judge_verdict") == col("expected_verdict")).alias("is_correct"),
    )


def calibration_metrics(verdict_col: str = "judge_verdict") -> dict[str, Column]:
    """Build confusion matrix and classification metric aggregates for labelled cases.

    Unexpected verdicts are excluded from the confusion matrix but still lower the accuracy.
    """

    def count_cases(label: str, predicted: str) -> Column:
        return count_if(
            (col("expected_verdict") == label) & (col(verdict_col) == predicted)
        )

    tp = count_cases("yes", "yes")
    fp = count_cases("no", "yes")
    fn = count_cases("yes", "no")
    tn = count_cases("no", "no")
    accuracy = divide_or_zero(tp + tn, count("*"))
    return {
        "case_count": count("*"),
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "judge_precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
        "fpr": divide_or_zero(fp, fp + tn),
        "accuracy": accuracy,
        "reliability": _reliability_grade(accuracy),
    }


def judge_calibration(verdicts: DataFrame) -> DataFrame:
    """Compute the judge's confusion matrix and classification metrics per run."""
    return verdicts.groupBy("evaluation_id").agg(*alias_columns(calibration_metrics()))


def compare_judges(cases: DataFrame, judge_cols: Sequence[str]) -> DataFrame:
    """Calibrate two judges on the same labelled cases, reading their replies from ``judge_cols``.

    ``missing_replies`` counts a judge's null replies, and ``only_right`` counts the cases that
    only that judge classified correctly.
    """
    label = col("expected_verdict")
    is_correct = {
        j: label.isin("yes", "no") & (col(f"{j}_verdict") == label) for j in judge_cols
    }
    metrics_by_judge = {}
    for judge, other_judge in zip(judge_cols, reversed(judge_cols), strict=True):
        cases = with_verdict(cases, judge, f"{judge}_verdict")
        metrics_by_judge[judge] = {
            **calibration_metrics(f"{judge}_verdict"),
            "missing_replies": count_if(isnull(judge)),
            "only_right": count_if(is_correct[judge] & ~is_correct[other_judge]),
        }
    return summary_rows(cases, "judge", metrics_by_judge)


def with_outcome(answers: DataFrame) -> DataFrame:
    """Add an ``outcome`` column derived from ``judge_reply``: passed, failed or unclear."""
    reply = col("outcome")
    outcome = case_when(
        [
            (reply.isin(*PASSING_REPLIES), "passed"),
            (reply.isin(*FAILING_REPLIES), "failed"),
        ],
        "unclear",
    )
    return answers.withColumn("outcome", normalize_reply("judge_reply")).withColumn(
        "outcome", outcome
    )


def question_outcomes(cases: DataFrame) -> DataFrame:
    """Return the assistant's questions (the unlabelled cases) with their ``outcome``."""
    return with_outcome(cases.where(isnull("expected_verdict"))).drop(
        "expected_verdict"
    )


def evaluation_summary(outcomes: DataFrame) -> DataFrame:
    """Compute outcome counts and the pass rate per run. Unclear outcomes do not count as passes."""
    counts = {
        name: count_if(col("outcome") == name)
        for name in ("passed", "failed", "unclear")
    }
    return outcomes.groupBy("evaluation_id").agg(
        count("*").alias("questions"),
        *alias_columns(counts),
        (counts["passed"] / count("*")).alias("pass_rate"),
    )


def adjusted_accuracy(summary: DataFrame, calibration: DataFrame) -> DataFrame:
    """Correct each run's pass rate for judge errors using the Rogan-Gladen estimator.

    No correction is applied if the judge is uncalibrated or no better than chance. The bounds are
    the estimate plus or minus the judge's error rate: a heuristic, not a confidence interval.
    """
    renames = {"recall": "judge_tpr", "fpr": "judge_fpr", "accuracy": "judge_accuracy"}
    judge_metrics = calibration.select("evaluation_id", *renames).withColumnsRenamed(
        renames
    )
    observed, tpr, fpr, accuracy = map(col, ("pass_rate", *renames.values()))
    corrected = when(tpr > fpr, try_divide(observed - fpr, tpr - fpr)).otherwise(
        observed
    )
    adjusted = col("adjusted_rate")
    return (
        summary.join(judge_metrics, "evaluation_id", "left")
        .fillna(0.0, list(renames.values()))
        .withColumn("adjusted_rate", clamp(corrected))
        .withColumns(
            {
                "lower_bound": clamp(adjusted - (1 - accuracy)),
                "upper_bound": clamp(adjusted + (1 - accuracy)),
                "reliability": _reliability_grade(accuracy),
            }
        )
    )


def evaluation_regressions(outcomes: DataFrame) -> DataFrame:
    """Compare each run's pass rate and question outcomes with the same assistant's previous run.

    A question passes in a run if all of its rows in that run pass. ``regressed`` and ``improved``
    count the questions present in both runs that went from pass to fail and from fail to pass.
    The comparison columns are null for an assistant's first run.
    """
    run_keys = ["agent_name", "evaluation_id"]
    questions = materialize(
        outcomes.groupBy(*run_keys, "question").agg(
            count("*").alias("asked"),
            count_if(col("outcome") == "passed").alias("passed"),
            F.min("run_at").alias("run_at"),
        )
    )
    runs = with_position(
        questions.groupBy(*run_keys).agg(
            (F.sum("passed") / F.sum("asked")).alias("pass_rate"),
            F.min("run_at").alias("run_at"),
        ),
        order=["run_at", "evaluation_id"],
        by=["agent_name"],
    )
    previous_runs = runs.select(
        "agent_name",
        (col("position") + 1).alias("position"),
        col("evaluation_id").alias("previous_evaluation_id"),
        col("pass_rate").alias("previous_rate"),
    )
    run_pairs = materialize(
        runs.join(previous_runs, ["agent_name", "position"], "left")
    )

    current = questions.select(
        *run_keys, "question", (col("passed") == col("asked")).alias("passes")
    )
    previous = current.withColumnsRenamed(
        {"evaluation_id": "previous_evaluation_id", "passes": "passed"}
    )
    changes = (
        lookup(
            current,
            run_pairs.select(*run_keys, "previous_evaluation_id"),
            *run_keys,
            how="inner",
        )
        .join(previous, ["agent_name", "previous_evaluation_id", "question"])
        .groupBy(*run_keys)
        .agg(
            count_if(col("passed") & ~col("passes")).alias("regressed"),
            count_if(~col("passed") & col("passes")).alias("improved"),
        )
    )
    default_count = when(col("previous_evaluation_id").isNotNull(), 0)
    return run_pairs.join(changes, run_keys, "left").select(
        *run_keys,
        "pass_rate",
        "previous_evaluation_id",
        (col("pass_rate") - col("previous_rate")).alias("pass_rate_change"),
        *(
            coalesce(name, default_count).alias(name)
            for name in ("regressed", "improved")
        ),
    )


def _reliability_grade(accuracy: Column) -> Column:
    grades = [(accuracy >= 0.9, "high"), (accuracy >= MIN_TRUSTED_ACCURACY, "moderate")]
    return case_when(grades, "low")
