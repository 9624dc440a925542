"""Ground truth for standard questions, computed from the tables and formatted as text."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from wardlens.functions.clinical import INPATIENT, is_encounter_type
from wardlens.functions.columns import case_when
from wardlens.operators.joins import stack
from wardlens.operators.measures import kpis, measure
from wardlens.operators.ordering import top_n_with_ties
from wardlens.session import materialize, run_concurrently
from wardlens.sources.literals import from_rows

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

ERROR_PREFIX = "ERROR: "


@dataclass(frozen=True)
class Question:
    """A question and its ground-truth query, whose last column is the requested metric."""

    text: str
    query: Callable[[Tables], DataFrame]


def readmitted_share(tables: Tables) -> DataFrame:
    """Return the readmission rate, or null if there are no stays."""
    rate = try_divide(count_if("was_readmitted"), count("*"))
    return tables["gold_readmissions"].agg(rate.alias("readmission_rate"))


def longest_stay_facility(tables: Tables) -> DataFrame:
    """Return the facility with the highest average inpatient length of stay, including ties."""
    stays = tables["silver_encounters"].where(is_encounter_type(INPATIENT))
    avg_los_by_facility = stays.groupBy("facility_name").agg(
        avg("length_of_stay_days").alias("avg_los")
    )
    return top_n_with_ties(avg_los_by_facility, 1, "avg_los")


def diabetes_count(tables: Tables) -> DataFrame:
    """Count patients with diabetes."""
    return tables["gold_population_health"].agg(
        count_if("has_diabetes").alias("patients")
    )


def denial_rate_by_insurance(tables: Tables) -> DataFrame:
    """Return the claim denial rate, grouped by the insurance type of the encounter's patient."""
    return kpis(tables, ["denial_rate"], by=["insurance_type"])


def top_patients(tables: Tables, n: int = 3) -> DataFrame:
    """Return the top ``n`` patients in ``silver_patients`` by encounter count, including ties."""
    encounter_counts = (
        tables["silver_encounters"]
        .groupBy("patient_id")
        .agg(measure("total_encounters"))
    )
    patients = tables["silver_patients"].select("patient_id", "first_name", "last_name")
    return top_n_with_ties(
        patients.join(encounter_counts, "patient_id"), n, "total_encounters"
    )


STANDARD_QUESTIONS = {
    1: Question(
        "What share of inpatient stays return within 30 days?", readmitted_share
    ),
    2: Question(
        "At which facility do inpatients stay longest on average?",
        longest_stay_facility,
    ),
    3: Question("How many of our patients are diabetic?", diabetes_count),
    4: Question(
        "What share of claims is denied for each insurance?", denial_rate_by_insurance
    ),
    5: Question("Which three patients had the most encounters?", top_patients),
}


def expected_answers(
    spark: SparkSession,
    tables: Tables,
    questions: Mapping[int, Question] = STANDARD_QUESTIONS,
) -> DataFrame:
    """Return each question's ``expected_answer``, or ``ERROR: <reason>`` if its query fails."""

    def compute_answer(question_id: int) -> DataFrame:
        try:
            answer = materialize(format_result(questions[question_id].query(tables)))
        except Exception as error:
            log.error("question %d failed: %s", question_id, error)
            answer = from_rows(
                spark, [(f"{ERROR_PREFIX}{error}",)], "expected_answer string"
            )
        id_col = lit(question_id)
        text_col = lit(questions[question_id].text)
        return answer.select(
            id_col.alias("question_id"), text_col.alias("question"), "expected_answer"
        )

    return stack(run_concurrently(spark, compute_answer, questions))


def format_result(result: DataFrame) -> DataFrame:
    """Format a query result as a single string.

    A single column is rendered as plain values, and multiple columns as ``column: value`` pairs.
    Multiple rows become a numbered list, sorted by the last column descending, then by the first.
    """
    values = [_format_value(name, dtype) for name, dtype in result.dtypes]
    pairs = [
        concat(lit(f"{name}: "), value) for name, value in zip(result.columns, values)
    ]
    line = values[0] if len(values) == 1 else concat_ws(", ", *pairs)
    first_col = col(result.columns[0])
    metric_col = col(result.columns[-1])
    sort_struct = struct(
        metric_col.isNull(),
        -metric_col,
        first_col.isNull(),
        first_col,
        line.alias("_line"),
    )

    lines = col("lines")
    numbered_lines = transform(
        lines, lambda text, index: format_string("%d. %s", index + 1, text)
    )
    answer_text = case_when(
        [(size(lines) == 0, "No results"), (size(lines) == 1, get(lines, 0))],
        array_join(numbered_lines, "\n"),
    )
    sorted_lines = result.agg(
        sort_array(collect_list(sort_struct))["_line"].alias("lines")
    )
    return sorted_lines.select(answer_text.alias("expected_answer"))


def _format_value(name: str, dtype: str) -> Column:
    value = col(name).cast("decimal(38,4)") if dtype == "double" else col(name)
    return coalesce(value.cast("string"), lit("None"))
