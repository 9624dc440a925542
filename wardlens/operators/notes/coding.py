"""Reconciliation of model-suggested diagnosis codes against the recorded codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count_distinct,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
)

from wardlens.functions.columns import case_when
from wardlens.operators.joins import lookup, stack
from wardlens.operators.notes.vocabulary import CONFIDENCE_LEVELS
from wardlens.session import materialize


def review_queue(
    insights: DataFrame,
    notes: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    terms: DataFrame,
) -> DataFrame:
    """Return one row per encounter and code with a ``finding``, for encounters with coded notes.

    A suggested code that is neither the primary diagnosis nor on the patient's problem list is
    ``not_recorded``, or ``unknown_code`` if it is also missing from the vocabulary. A primary
    diagnosis that no note suggests is ``unsupported``. Suggestions are deduplicated by highest
    confidence, then lowest note id, then earliest list position. Codes are matched exactly.
    """
    valid_insights = insights.where(~array_contains("failed_tasks", "codes"))
    note_suggestions = notes.select("note_id", "encounter_id").join(
        valid_insights.select("note_id", "suggested_icd10_details"), "note_id"
    )
    diagnoses = encounters.select(
        "encounter_id", "patient_id", "primary_diagnosis_code"
    )
    coded_notes = materialize(
        lookup(note_suggestions, diagnoses, "encounter_id", how="inner")
    )

    exploded = coded_notes.select(
        "*", posexplode("suggested_icd10_details").alias("place", "item")
    )
    confidence = lower("item.confidence")
    rank_cases = (
        (confidence == level, rank) for rank, level in enumerate(CONFIDENCE_LEVELS)
    )
    confidence_rank = case_when(rank_cases, len(CONFIDENCE_LEVELS))
    suggestion = struct(
        confidence_rank, "note_id", "place", "item.confidence", "item.evidence"
    )
    encounter_keys = ["encounter_id", "patient_id"]
    suggested = exploded.select(
        *encounter_keys, "item.code", suggestion.alias("instance")
    )
    primary = coded_notes.select(
        *encounter_keys, col("primary_diagnosis_code").alias("code")
    )
    codes = (
        stack([suggested, primary])
        .dropna(subset="code")
        .groupBy(*encounter_keys, "code")
        .agg(
            count_distinct("instance.note_id").alias("note_count"),
            F.min("instance").alias("best"),
            bool_or(isnull("instance")).alias("is_primary"),
        )
    )

    match_flag = lit(True)
    problem_list = conditions.select(
        "patient_id", col("condition_code").alias("code")
    ).distinct()
    codes = lookup(
        codes, problem_list.withColumn("is_listed", match_flag), "patient_id", "code"
    )
    codes = lookup(
        codes,
        terms.select("code").distinct().withColumn("is_known", match_flag),
        "code",
    )
    is_unrecorded = ~col("is_primary") & isnull("is_listed")
    finding = case_when(
        [
            (isnull("best"), "unsupported"),
            (is_unrecorded & col("is_known"), "not_recorded"),
            (is_unrecorded, "unknown_code"),
        ]
    )
    detail_cols = ["note_count", "best.note_id", "best.confidence", "best.evidence"]
    queue = codes.select(
        "encounter_id", "code", "patient_id", finding.alias("finding"), *detail_cols
    )
    return queue.dropna(subset="finding")
