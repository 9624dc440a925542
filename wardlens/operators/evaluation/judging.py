"""Prompts and requests for the assistant and the LLM judge that evaluates its answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

from wardlens.operators.model_calls import Prompt

JUDGE_RULES = (
    "A number may differ from the expected one by 1% at most.",
    "No patient, facility, diagnosis or other item of the expected answer may be left out.",
    "Where the expected answer is a ranking, each item must hold the same place.",
    "Layout, case, currency signs and percent versus fraction make no difference.",
    "The statistic must be the one asked for; a median does not stand in for a mean.",
    "Added detail is fine unless it contradicts the expected answer.",
    "Claiming that there is no data fails if the expected answer has some.",
    "The answer must cover the same period of time.",
)

JUDGE_PROMPTS = {
    "judge": Prompt(
        "Decide whether actual_answer is a correct answer to the question, taking "
        "expected_answer as true. It is correct if it keeps all of these rules:\n"
        + "".join(f"- {rule}\n" for rule in JUDGE_RULES)
        + "Your whole reply is Yes or No.",
        max_tokens=10,
        temperature=0.0,
    )
}

ASSISTANT_PROMPTS = {
    "answer": Prompt(
        "Answer the question from the hospital's data.", 1000, temperature=0.0
    )
}


def build_answer_requests(questions: DataFrame) -> DataFrame:
    """Build one assistant request per ``question_id``, with the question as its only input."""
    task = lit("answer")
    inputs = struct("question")
    return questions.select("question_id", task.alias("task"), inputs.alias("inputs"))


def build_judge_requests(cases: DataFrame, *key_cols: str) -> DataFrame:
    """Build one judge request per case, excluding labels and other judges' replies."""
    inputs = struct("question", "expected_answer", "actual_answer")
    return cases.select(*key_cols, lit("judge").alias("task"), inputs.alias("inputs"))


def with_judgements(cases: DataFrame, judgements: DataFrame) -> DataFrame:
    """Update each unlabelled case's ``judge_reply`` with its latest non-null judgement, if any.

    Labelled cases keep their logged reply because they are used to evaluate the logged judge.
    """
    latest_reply = max_by("judge_reply", "judged_at").alias("_later")
    latest_judgements = (
        judgements.dropna(subset="judge_reply").groupBy("case_id").agg(latest_reply)
    )
    reply_override = when(isnull("expected_verdict"), col("_later"))
    return (
        cases.join(latest_judgements, "case_id", "left")
        .withColumn("judge_reply", coalesce(reply_override, "judge_reply"))
        .select(*cases.columns)
    )
