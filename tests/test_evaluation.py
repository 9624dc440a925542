"""Tests for assistant evaluation. All questions, answers and judge replies are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.support import (
    NOW,
    column,
    make_df,
    collect_by_key,
    collect_single_row,
    make_stay,
    write_tables,
)
from wardlens.operators.evaluation import ground_truth, verdicts
from wardlens.operators.evaluation.ground_truth import Question
from wardlens.plans import evaluation
from wardlens.sources.literals import from_rows


def make_evaluation_case(judge_reply, expected_verdict=None, **overrides):
    return {
        "evaluation_id": 1,
        "agent_name": "helper",
        "run_at": NOW,
        "question": "How many beds?",
        "judge_reply": judge_reply,
        "expected_verdict": expected_verdict,
        **overrides,
    }


def test_verdict_is_parsed_from_reply_prefix(spark):
    cases = [
        make_evaluation_case(reply, "yes")
        for reply in (" Yes.\n", "not sure", "\tMaybe", None)
    ]
    actual = column(
        verdicts.judge_verdicts(make_df(spark, "eval_cases", cases)), "judge_verdict"
    )
    assert actual == ["yes", "no", "unexpected: maybe", "unexpected: "]


@pytest.mark.parametrize(
    "true_yeses, false_yeses, wanted",
    [(9, 1, (0.875, 0.775, 0.975)), (5, 5, (0.8, 0.3, 1.0)), (6, 0, (1.0, 0.8, 1.0))],
)
def test_pass_rate_is_adjusted_for_judge_error(
    spark, tmp_path, true_yeses, false_yeses, wanted
):
    def make_ten_cases(yes_count, expected_verdict):
        return [
            make_evaluation_case("yes" if n < yes_count else "no", expected_verdict)
            for n in range(10)
        ]

    cases = (
        make_ten_cases(8, None)
        + make_ten_cases(true_yeses, "yes")
        + make_ten_cases(false_yeses, "no")
    )
    row = collect_single_row(
        evaluation.agent_evaluation_report(
            spark, write_tables(tmp_path, eval_cases=cases)
        )
    )
    assert (
        row["adjusted_rate"],
        row["lower_bound"],
        row["upper_bound"],
    ) == pytest.approx(wanted)


def test_rerun_is_idempotent_and_preserves_earlier_runs(spark, tmp_path, warehouse):
    first = write_tables(
        tmp_path / "first", eval_cases=[make_evaluation_case("yes", case_id=1)]
    )
    second = write_tables(
        tmp_path / "second",
        eval_cases=[make_evaluation_case("0", case_id=2, evaluation_id=2)],
    )
    for folder in (first, second, second):
        evaluation.agent_evaluation_report(spark, folder, warehouse)
    stored_df = spark.table(evaluation.RESULTS_TABLE)
    assert collect_by_key(stored_df, "evaluation_id", "outcome") == {
        1: "passed",
        2: "failed",
    }


def substring_judge_options():
    """Return options for a substring-matching judge that raises if an answer is missing."""

    def judge(request):
        assert list(request.inputs) == ["question", "expected_answer", "actual_answer"]
        _, expected, actual = request.inputs.values()
        return "Yes" if expected in actual else "No"

    return {"judge": judge, "judge_name": "literal"}


CORRECT_ANSWER = {"expected_answer": "650", "actual_answer": "650 beds."}
INCORRECT_ANSWER = {"expected_answer": "650", "actual_answer": "Six."}


def test_only_unclear_questions_are_judged_and_replies_are_cached(
    spark, tmp_path, warehouse
):
    cases = [
        make_evaluation_case("False", **CORRECT_ANSWER),
        make_evaluation_case(None, **CORRECT_ANSWER),
        make_evaluation_case("Yes.", **INCORRECT_ANSWER),
        make_evaluation_case("Not sure", "yes", **CORRECT_ANSWER),
    ]
    folder = write_tables(tmp_path, eval_cases=cases)
    judged_df = evaluation.judge_answers(
        spark, folder, warehouse, **substring_judge_options()
    )
    assert collect_by_key(judged_df, "case_id", "outcome") == {2: "passed", 3: "failed"}

    def rerun_judge(judge_name):
        options = {"judge": lambda _: "1", "judge_name": judge_name}
        rerun_df = evaluation.judge_answers(spark, folder, warehouse, **options)
        return collect_by_key(rerun_df, "case_id", "judge_reply")

    assert rerun_judge("literal") == {2: "Yes", 3: "No"}
    assert rerun_judge("lenient") == {2: "1", 3: "1"}
    report = collect_single_row(
        evaluation.agent_evaluation_report(spark, folder, warehouse, "literal")
    )
    assert (report["passed"], report["failed"], report["unclear"]) == (1, 2, 0)


def test_job_outputs_are_consistent_after_judging(spark, medium_tables, warehouse):
    evaluation.judge_answers(
        spark, medium_tables, warehouse, judge=lambda _: "No", judge_name="no"
    )
    outcomes_df = evaluation.question_outcomes(spark, medium_tables, warehouse)
    report_df = evaluation.agent_evaluation_report(spark, medium_tables, warehouse)
    assert set(column(outcomes_df, "outcome")) == {"passed", "failed"}
    assert set(column(report_df, "unclear")) == {0}
    joined_df = report_df.join(
        evaluation.judge_calibration(spark, medium_tables), "evaluation_id"
    )
    assert {row.accuracy == row.judge_accuracy for row in joined_df.collect()} == {True}


def test_supplied_judge_is_calibrated_on_all_labelled_cases(
    spark, tmp_path, warehouse, caplog
):
    cases = [
        make_evaluation_case("yes", "yes", **CORRECT_ANSWER),
        make_evaluation_case(None, "yes", **CORRECT_ANSWER),
        make_evaluation_case("yes", "no", **INCORRECT_ANSWER),
        make_evaluation_case("no", "no", **CORRECT_ANSWER),
        make_evaluation_case("maybe", "no"),
        make_evaluation_case("yes", **CORRECT_ANSWER),
    ]
    folder = write_tables(tmp_path, eval_cases=cases)
    comparison_df = evaluation.judge_comparison(
        spark, folder, warehouse, **substring_judge_options()
    )
    assert sorted(comparison_df.collect()) == [
        ("logged", 5, 1, 1, 0, 1, 0.5, 1.0, 2 / 3, 0.5, 0.4, "low", 1, 1),
        ("supplied", 5, 2, 1, 0, 1, 2 / 3, 1.0, 0.8, 0.5, 0.6, "low", 1, 2),
    ]
    assert sorted(column(warehouse.read(evaluation.MISTAKES_TABLE), "case_id")) == [
        4,
        5,
    ]
    assert "only 60%" in caplog.text

    options = {"judge": lambda _: "No", "judge_name": "literal"}
    rerun_df = evaluation.judge_comparison(spark, folder, warehouse, **options)
    assert collect_by_key(rerun_df, "judge", "accuracy") == {
        "logged": 0.4,
        "supplied": 0.8,
    }


def test_judge_metrics_are_zero_for_empty_input(spark, empty_tables):
    comparison_df = evaluation.judge_comparison(
        spark, empty_tables, **substring_judge_options()
    )
    assert comparison_df.drop("judge", "reliability").collect() == [(0,) * 12] * 2


def test_assistant_is_evaluated_against_ground_truth(spark, tmp_path, warehouse):
    folder = write_tables(
        tmp_path,
        patients=[{"patient_id": "P1"}],
        conditions=[
            {"patient_id": "P1", "condition_code": "E11.9", "condition_type": "Chronic"}
        ],
        eval_cases=[
            make_evaluation_case("", "yes", **CORRECT_ANSWER),
            make_evaluation_case("", "yes", **INCORRECT_ANSWER),
            make_evaluation_case("", "no", **INCORRECT_ANSWER),
        ],
    )

    def assistant(request):
        (question,) = request.inputs.values()
        return {"How": "There is 1.", "What": "Unknown."}[question.split()[0]]

    def run_evaluation(assistant, name):
        options = {
            "assistant": assistant,
            "assistant_name": name,
            **substring_judge_options(),
        }
        return evaluation.assistant_evaluation_run(spark, folder, warehouse, **options)

    live_df = run_evaluation(assistant, "live")
    assert column(live_df, "outcome") == [
        "failed",
        "unclear",
        "passed",
        "failed",
        "unclear",
    ]
    metric_columns = [
        "pass_rate",
        "judge_tpr",
        "judge_fpr",
        "judge_accuracy",
        "adjusted_rate",
    ]
    assert live_df.select(*metric_columns).distinct().collect() == [
        (0.2, 0.5, 0.0, 2 / 3, 0.4)
    ]

    recorded_df = run_evaluation(
        from_rows(spark, [(3, "2")], "question_id int, actual_answer string"), "table"
    )
    assert column(recorded_df, "outcome") == [
        "unclear",
        "unclear",
        "failed",
        "unclear",
        "unclear",
    ]
    counts_df = (
        warehouse.read(evaluation.RUNS_TABLE)
        .groupBy("assistant_name", "judge_name")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        ("live", "literal", 5),
        ("table", "literal", 5),
    ]


def test_result_formatting(spark):
    def format_rows(rows, schema="name string, rate double"):
        return collect_single_row(
            ground_truth.format_result(from_rows(spark, rows, schema))
        )["expected_answer"]

    assert format_rows([]) == "No results"
    assert format_rows([(42,)], "patients long") == "42"
    assert format_rows([("a", 1 / 32)]) == "name: a, rate: 0.0313"
    assert format_rows(
        [("z", None), (None, 0.5), ("b", 0.5), ("a", 0.25)]
    ).splitlines() == [
        "1. name: b, rate: 0.5000",
        "2. name: None, rate: 0.5000",
        "3. name: a, rate: 0.2500",
        "4. name: z, rate: None",
    ]


def test_query_errors_are_isolated_per_question(spark):
    tables = {"beds": spark.range(3)}
    questions = {
        1: Question("Missing column?", lambda t: t["beds"].select("wards")),
        2: Question(
            "How many beds?", lambda t: t["beds"].agg(F.count("*").alias("beds"))
        ),
        3: Question(
            "Fails late?", lambda t: t["beds"].where(raise_error("boom").isNull())
        ),
    }
    answers_df = ground_truth.expected_answers(spark, tables, questions)
    first, second, third = column(answers_df.orderBy("question_id"), "expected_answer")
    assert first.startswith("ERROR: ") and "wards" in first
    assert second == "3"
    assert third.startswith("ERROR: ") and "boom" in third


def test_top_patients_includes_ties_at_rank_three(spark, tmp_path):
    visit_counts = {"P1": 5, "P2": 4, "P3": 2, "P4": 2, "P5": 1, "unknown": 9}
    folder = write_tables(
        tmp_path,
        patients=[
            {"patient_id": patient_id}
            for patient_id in visit_counts
            if patient_id != "unknown"
        ],
        encounters=[
            make_stay(f"{patient_id}-{n}", 0, 0, patient_id=patient_id)
            for patient_id, count in visit_counts.items()
            for n in range(count)
        ],
    )
    top_patient_ids = column(evaluation.top_patients(spark, folder), "patient_id")
    assert sorted(top_patient_ids) == ["P1", "P2", "P3", "P4"]
