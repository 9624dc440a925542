"""Parsing of a language model's raw replies about notes into typed insights.

A malformed reply affects only its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    asc,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode_outer,
    forall,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    regexp_replace,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from wardlens.functions.columns import case_when, null_to_empty_array, null_to_zero
from wardlens.functions.dates import month_label
from wardlens.functions.exact import divide_or_zero
from wardlens.functions.strict_json import with_json
from wardlens.functions.text import restore_line_breaks, strip, words
from wardlens.operators.grouping import summary_rows
from wardlens.operators.joins import lookup
from wardlens.operators.notes.vocabulary import CONFIDENCE_LEVELS
from wardlens.operators.ordering import top_n

TASKS = ("codes", "entities", "summary")

# Fields that the model is asked to return.
ENTITY_FIELDS = (
    "diagnoses",
    "medications",
    "procedures",
    "vitals_mentioned",
    "allergies",
)
CODE_FIELDS = ("code", "description", "confidence", "evidence")

_ENTITY_FIELDS_DDL = ", ".join(f"{name}: array<string>" for name in ENTITY_FIELDS)
_CODE_FIELDS_DDL = ", ".join(f"{name}: string" for name in CODE_FIELDS)
_REPLY_TYPES = {
    "entities": f"struct<{_ENTITY_FIELDS_DDL}, follow_up: string>",
    "codes": f"array<struct<{_CODE_FIELDS_DDL}, error: string>>",
}
_NAMED_ENTITIES = (
    "extracted_diagnoses",
    "extracted_medications",
    "extracted_procedures",
    "allergies",
)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse every ``entities`` and ``codes`` reply into typed columns.

    ``outcome`` is ``call_failed``, ``parsed`` or ``unparsed``; an unparsed reply keeps its
    ``raw_text`` for review.
    """
    reply_text = _successful_reply_text()
    task = col("task")
    json_replies = replies.where(task.isin(*_REPLY_TYPES))
    parsed = _parse_json_columns(
        json_replies.withColumns({t: when(task == t, reply_text) for t in _REPLY_TYPES})
    )
    is_unparsed = isnull("entities") & isnull("codes")
    outcome = case_when(
        [(reply_text.isNull(), "call_failed"), (is_unparsed, "unparsed")], "parsed"
    )
    return parsed.select(
        "reply_id",
        "note_id",
        "task",
        outcome.alias("outcome"),
        *(
            null_to_empty_array(f"entities.{name}").alias(name)
            for name in ENTITY_FIELDS
        ),
        "entities.follow_up",
        null_to_empty_array("codes").alias("codes"),
        "error_text",
        when(is_unparsed, reply_text).alias("raw_text"),
    )


def note_insights(notes: DataFrame, replies: DataFrame) -> DataFrame:
    """Return one row per note with the summary, entities and codes from its latest reply per task.

    ``failed_tasks`` lists the tasks whose latest reply is missing, failed or malformed.
    """
    latest_replies = replies.groupBy("note_id").agg(
        *(
            max_by(
                _successful_reply_text(), when(col("task") == task, col("reply_id"))
            ).alias(task)
            for task in TASKS
        )
    )
    with_replies = notes.select("note_id", "patient_id", "note_type").join(
        latest_replies, "note_id", "left"
    )
    details = null_to_empty_array("codes")
    codes = transform(details, lambda detail: coalesce(detail["code"], lit("")))
    failed_tasks = array_compact(array(*(when(isnull(task), task) for task in TASKS)))
    return _parse_json_columns(with_replies).select(
        "note_id",
        "patient_id",
        "note_type",
        strip("summary").alias("ai_summary"),
        null_to_empty_array("entities.diagnoses").alias("extracted_diagnoses"),
        null_to_empty_array("entities.medications").alias("extracted_medications"),
        null_to_empty_array("entities.procedures").alias("extracted_procedures"),
        null_to_empty_array("entities.vitals_mentioned").alias("vitals_mentioned"),
        null_to_empty_array("entities.allergies").alias("allergies"),
        "entities.follow_up",
        codes.alias("suggested_icd10_codes"),
        details.alias("suggested_icd10_details"),
        failed_tasks.alias("failed_tasks"),
    )


def code_frequency(insights: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` most frequently suggested codes."""
    # A plain explode would add a size filter that re-parses the replies unless materialized.
    codes = insights.select(
        explode_outer("suggested_icd10_codes").alias("icd10_code")
    ).dropna()
    counts = codes.groupBy("icd10_code").agg(count("*").alias("suggestion_count"))
    return top_n(counts, n, [desc("suggestion_count"), asc("icd10_code")])


def code_agreement(
    insights: DataFrame, notes: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Compute precision and recall of the suggested codes against the recorded primary diagnosis.

    Returns one row per confidence level and one for ``all`` suggestions. Only notes whose
    encounter has a recorded code are included, and codes are deduplicated within each note.
    """
    recorded = encounters.select(
        "encounter_id", col("primary_diagnosis_code").alias("recorded")
    )
    coded_notes = lookup(
        notes.select("note_id", "encounter_id"),
        recorded.dropna(),
        "encounter_id",
        how="inner",
    ).join(insights, "note_id", "left")

    def get_distinct_codes(level: str) -> Column:
        details = null_to_empty_array("suggested_icd10_details")
        if level != "all":
            details = F.filter(
                details, lambda detail: lower(detail["confidence"]) == level
            )
        return array_distinct(array_compact(details["code"]))

    def build_metrics(level: str) -> dict[str, Column]:
        suggested_count = null_to_zero(F.sum(size(level)))
        matched_count = count_if(array_contains(level, col("recorded")))
        return {
            "coded_notes": count("*"),
            "suggested": suggested_count,
            "matched": matched_count,
            "code_precision": divide_or_zero(matched_count, suggested_count),
            "code_recall": divide_or_zero(matched_count, count("*")),
        }

    levels = (*CONFIDENCE_LEVELS, "all")
    with_codes = coded_notes.withColumns(
        {level: get_distinct_codes(level) for level in levels}
    )
    return summary_rows(
        with_codes, "confidence", {level: build_metrics(level) for level in levels}
    )


def entity_grounding(insights: DataFrame, notes: DataFrame) -> DataFrame:
    """Count the extracted entities not found in their source note, per month and entity kind.

    An entity is supported if its words appear consecutively in the note, ignoring case. Paraphrases
    therefore count as unsupported along with hallucinations, so review changes in the rate rather
    than its absolute value.
    """

    def normalize_and_pad(text: Column) -> Column:
        return concat(lit(" "), concat_ws(" ", words(text)), lit(" "))

    def is_unsupported(entity: Column) -> Column:
        return ~col("note_words").contains(normalize_and_pad(entity))

    counts = [
        struct(
            lit(name.removeprefix("extracted_")).alias("entity_kind"),
            size(name).alias("entities"),
            size(F.filter(name, is_unsupported)).alias("unsupported"),
        )
        for name in _NAMED_ENTITIES
    ]
    normalized_notes = notes.select(
        "note_id",
        month_label("note_date").alias("note_month"),
        normalize_and_pad(restore_line_breaks("note_text")).alias("note_words"),
    )
    return (
        normalized_notes.join(insights, "note_id")
        .select("note_month", inline_outer(array(*counts)))
        .groupBy("note_month", "entity_kind")
        .agg(*(F.sum(name).alias(name) for name in ("entities", "unsupported")))
        .withColumn("unsupported_rate", try_divide("unsupported", "entities"))
    )


def _successful_reply_text() -> Column:
    """Return the reply text, or null if the model call failed."""
    return when(isnull("error_text"), col("reply_text"))


def _parse_json_columns(df: DataFrame) -> DataFrame:
    """Parse the ``entities`` and ``codes`` JSON columns, setting malformed values to null.

    Every element of ``codes`` must be an object. Elements that report an error are dropped.
    """
    for task, data_type in _REPLY_TYPES.items():
        df = df.withColumn(task, strip(task)).withColumn(
            task, _strip_code_fence(col(task))
        )
        df = with_json(df, task, col(task), data_type)
    suggestions = transform(
        F.filter("codes", lambda item: item["error"].isNull()),
        lambda item: item.dropFields("error"),
    )
    return df.withColumn("codes", when(forall("codes", isnotnull), suggestions))


def _strip_code_fence(reply_text: Column) -> Column:
    """Remove the Markdown code fence that models often put around JSON. Expects trimmed input."""
    after_opening = regexp_replace(reply_text, r"\A[^\n]*", "")
    before_closing = regexp_replace(after_opening, r"(?s)\A(.*)```.*", "$1")
    return when(reply_text.startswith("```"), before_closing).otherwise(reply_text)
