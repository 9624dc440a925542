"""Jobs that evaluate question-answering assistants.

Judge replies are keyed by case and judge name, and never overwrite the logged replies. Jobs that
share a ``warehouse`` see the same cases: the evaluation log, plus stored replies for questions
whose logged outcome is unclear. ``judge_name`` filters the stored replies to a single judge.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, desc, lit
from pyspark.sql.types import StructType

from wardlens.operators.evaluation import ground_truth, judging, verdicts
from wardlens.operators.model_calls import (
    CallLimits,
    Model,
    call_in_batches,
    call_model,
    resolve_model_name,
)
from wardlens.plans.tables import Tables
from wardlens.session import stage_table
from wardlens.sources.keyed_table import KeyedTable
from wardlens.sources.warehouse import Location, Warehouse

log = logging.getLogger(__name__)

JUDGEMENTS_TABLE = "agent_judgements"
MISTAKES_TABLE = "judge_mistakes"
RESULTS_TABLE = "agent_evaluation_results"
RUNS_TABLE = "assistant_evaluation_runs"

_JUDGEMENTS_SCHEMA = (
    StructType()
    .add("case_id", "long")
    .add("evaluation_id", "long")
    .add("judge_name", "string")
    .add("judge_reply", "string")
    .add("error_text", "string")
    .add("judged_at", "timestamp")
)


def ground_truth_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ground truth for the five standard questions, phrased as assistant answers."""
    return ground_truth.expected_answers(spark, Tables(spark, data_dir)).drop(
        "question"
    )


def longest_stay_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility with the longest mean inpatient stay, including ties."""
    return ground_truth.longest_stay_facility(Tables(spark, data_dir))


def denial_rate_by_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim denial rate per insurance type, highest first."""
    rates = ground_truth.denial_rate_by_insurance(Tables(spark, data_dir))
    return rates.orderBy(desc("denial_rate"), "insurance_type")


def top_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three patients by encounter count, including ties."""
    return ground_truth.top_patients(Tables(spark, data_dir))


def judge_answers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    *,
    judge: Model,
    judge_name: str | None = None,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Run a judge model on every question with an unclear outcome and upsert its replies by case.

    A rerun skips cases this judge has already answered, unless the reply is an error or unclear.
    """
    target = Warehouse.at(spark, warehouse)
    judge_name = resolve_model_name(judge, judge_name)
    is_unclear = col("outcome") == "unclear"
    pending_cases = question_outcomes(spark, data_dir, target, judge_name).where(
        is_unclear
    )
    _judge_cases(pending_cases, target, judge, judge_name, limits)
    unclear_logged_cases = question_outcomes(spark, data_dir).where(is_unclear)
    replies = _read_judge_replies(target, judge_name).join(
        unclear_logged_cases, "case_id", "left_semi"
    )
    return verdicts.with_outcome(replies.drop("judged_at"))


def judge_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the judge's verdict for each human-labelled case and flag incorrect verdicts."""
    return verdicts.judge_verdicts(Tables(spark, data_dir)["eval_cases"])


def judge_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the judge's agreement with human labels for each run."""
    return verdicts.judge_calibration(judge_verdicts(spark, data_dir))


def judge_comparison(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    *,
    judge: Model,
    judge_name: str | None = None,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Calibrate a judge on all labelled cases and compare it with the logged judge.

    Cases that the supplied judge misclassified are written to ``judge_mistakes``.
    """
    target = Warehouse.at(spark, warehouse)
    cases = _labelled_cases(
        data_dir, target, judge, resolve_model_name(judge, judge_name), limits
    )
    judged_cases = verdicts.with_verdict(cases, "supplied")
    target.write(
        MISTAKES_TABLE,
        judged_cases.where(col("judge_verdict") != col("expected_verdict")),
    )
    comparison = stage_table(verdicts.compare_judges(cases, ["logged", "supplied"]))
    _warn_if_unreliable(comparison.where(col("judge") == "supplied").first().accuracy)
    return comparison


def question_outcomes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    judge_name: str | None = None,
) -> DataFrame:
    """Return each evaluated question with its expected answer, actual answer and outcome."""
    cases = Tables(spark, data_dir)["eval_cases"]
    if warehouse is not None:
        cases = judging.with_judgements(
            cases, _read_judge_replies(Warehouse.at(spark, warehouse), judge_name)
        )
    return verdicts.question_outcomes(cases)


def evaluation_regressions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    judge_name: str | None = None,
) -> DataFrame:
    """Compare each evaluation run of an assistant with its previous run."""
    outcomes = question_outcomes(spark, data_dir, warehouse, judge_name)
    return verdicts.evaluation_regressions(outcomes)


def agent_evaluation_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    judge_name: str | None = None,
) -> DataFrame:
    """Upsert question outcomes and report each run's pass rate, adjusted for judge error.

    Outcomes are keyed by run and case. A rerun writes only new or changed rows.
    """
    outcomes = question_outcomes(spark, data_dir, warehouse, judge_name)
    target = Warehouse.at(spark, warehouse)
    results_table = KeyedTable(
        target, RESULTS_TABLE, ["evaluation_id", "case_id"], outcomes.schema
    )
    results_table.upsert(
        outcomes.subtract(results_table.read())
        if target.holds(RESULTS_TABLE)
        else outcomes
    )
    results_table.read().createOrReplaceTempView(RESULTS_TABLE)
    summary = verdicts.evaluation_summary(outcomes)
    return verdicts.adjusted_accuracy(summary, judge_calibration(spark, data_dir))


def assistant_evaluation_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    *,
    assistant: Model | DataFrame,
    judge: Model,
    assistant_name: str | None = None,
    judge_name: str | None = None,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Evaluate an assistant on the standard questions and adjust its pass rate for judge error.

    ``assistant`` is a model, or a DataFrame with one ``actual_answer`` per ``question_id``. The
    judge is calibrated on all labelled cases. A question is marked unclear if its query or model
    call fails. Each run is appended to ``assistant_evaluation_runs`` with the raw replies and both
    model names.
    """
    target = Warehouse.at(spark, warehouse)
    run_id = lit(str(uuid.uuid4()))
    assistant_name = resolve_model_name(assistant, assistant_name)
    judge_name = resolve_model_name(judge, judge_name)
    questions = ground_truth.expected_answers(spark, Tables(spark, data_dir))
    outcomes = _answer_and_judge(questions, assistant, judge, limits).withColumn(
        "evaluation_id", run_id
    )

    labelled_cases = _labelled_cases(data_dir, target, judge, judge_name, limits)
    judged_cases = verdicts.with_verdict(
        labelled_cases.withColumn("evaluation_id", run_id), "supplied"
    )
    summary = verdicts.evaluation_summary(outcomes).select("evaluation_id", "pass_rate")
    rates = verdicts.adjusted_accuracy(
        summary, verdicts.judge_calibration(judged_cases)
    )
    result = stage_table(outcomes.join(rates, "evaluation_id"))
    _warn_if_unreliable(result.first().judge_accuracy)

    model_name_cols = {
        "assistant_name": lit(assistant_name),
        "judge_name": lit(judge_name),
    }
    target.append(
        RUNS_TABLE,
        result.withColumns({**model_name_cols, "run_at": current_timestamp()}),
    )
    return result.drop("evaluation_id", "judge_reply", "error_text").orderBy(
        "question_id"
    )


def _answer_and_judge(
    questions: DataFrame, assistant: Model | DataFrame, judge: Model, limits: CallLimits
) -> DataFrame:
    """Add ``actual_answer``, ``judge_reply``, ``error_text`` and ``outcome`` to each question."""
    if isinstance(assistant, DataFrame):
        answers = assistant.select(
            "question_id", "actual_answer", lit(None).cast("string")
        )
    else:
        answer_requests = judging.build_answer_requests(questions)
        answers = stage_table(
            call_model(answer_requests, assistant, judging.ASSISTANT_PROMPTS, limits)
        )
        answers = answers.select("question_id", "reply_text", "error_text")
    answers = answers.toDF("question_id", "actual_answer", "failure")
    answered_df = questions.join(answers, "question_id", "left")

    has_ground_truth = ~col("expected_answer").startswith(ground_truth.ERROR_PREFIX)
    comparable_df = answered_df.dropna(subset="actual_answer").where(has_ground_truth)
    judge_requests = judging.build_judge_requests(comparable_df, "question_id")
    replies = stage_table(
        call_model(judge_requests, judge, judging.JUDGE_PROMPTS, limits)
    )
    judged_df = answered_df.join(replies, "question_id", "left").select(
        *questions.columns,
        "actual_answer",
        col("reply_text").alias("judge_reply"),
        coalesce("failure", "error_text").alias("error_text"),
    )
    return verdicts.with_outcome(judged_df)


def _labelled_cases(
    data_dir: str, target: Warehouse, judge: Model, judge_name: str, limits: CallLimits
) -> DataFrame:
    """Return the labelled cases with the ``logged`` and ``supplied`` judges' replies.

    The supplied judge is called only for cases where it has no stored reply.
    """
    cases = Tables(target.spark, data_dir)["eval_cases"].dropna(
        subset="expected_verdict"
    )
    existing_replies = _read_judge_replies(target, judge_name).dropna(
        subset="judge_reply"
    )
    _judge_cases(
        cases.join(existing_replies, "case_id", "left_anti"),
        target,
        judge,
        judge_name,
        limits,
    )
    replies = _read_judge_replies(target, judge_name)
    supplied_replies = replies.select("case_id", col("judge_reply").alias("supplied"))
    return cases.withColumnRenamed("judge_reply", "logged").join(
        supplied_replies, "case_id", "left"
    )


def _judge_cases(
    cases: DataFrame,
    target: Warehouse,
    judge: Model,
    judge_name: str,
    limits: CallLimits,
) -> None:
    judgements = _judgements_table(target)
    requests = judging.build_judge_requests(cases, "case_id", "evaluation_id")
    audit_cols = {"judge_name": lit(judge_name), "judged_at": current_timestamp()}
    for batch_df in call_in_batches(requests, judge, judging.JUDGE_PROMPTS, limits):
        replies = batch_df.withColumnRenamed("reply_text", "judge_reply").withColumns(
            audit_cols
        )
        judgements.upsert(replies.select(*_JUDGEMENTS_SCHEMA.names))


def _judgements_table(target: Warehouse) -> KeyedTable:
    return KeyedTable(
        target, JUDGEMENTS_TABLE, ["case_id", "judge_name"], _JUDGEMENTS_SCHEMA
    )


def _read_judge_replies(target: Warehouse, judge_name: str | None) -> DataFrame:
    replies = _judgements_table(target).read()
    return replies.where(col("judge_name") == judge_name) if judge_name else replies


def _warn_if_unreliable(accuracy: float) -> None:
    if accuracy < verdicts.MIN_TRUSTED_ACCURACY:
        log.warning(
            "the judge agrees with people on only %.0f%% of the cases", 100 * accuracy
        )
