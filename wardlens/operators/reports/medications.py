"""Medication adherence and concurrent drug use."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    size,
    struct,
    unix_date,
    when,
)

from wardlens.functions.text import words
from wardlens.operators.joins import lookup
from wardlens.operators.notes.vocabulary import find_mentions

ADHERENCE_THRESHOLD = 0.8

# Number of days encoded in each bitmask, one bit per day.
_BLOCK_DAYS = 62


def covered_days(medications: DataFrame, as_of: date) -> DataFrame:
    """Return prescriptions with coverage up to ``as_of``, capping ``end_date`` at that date.

    Active prescriptions with no end date are treated as ongoing. Prescriptions are dropped if they
    have no patient or start date, have no end date and are not active, or end before they start.
    """
    end = coalesce("end_date", when(col("status") == "Active", lit(as_of)))
    capped = medications.withColumn(
        "end_date", when(end > as_of, lit(as_of)).otherwise(end)
    )
    return capped.dropna(subset="patient_id").where(
        col("end_date") >= col("start_date")
    )


def medication_coverage(
    medications: DataFrame,
    as_of: date,
    adherence_threshold: float = ADHERENCE_THRESHOLD,
) -> DataFrame:
    """Compute the proportion of days covered (PDC) per patient and drug class.

    The therapy period spans the first to the last covered day, inclusive (see
    :func:`covered_days`). Days with overlapping prescriptions count once.

    Prescriptions are deduplicated to the longest per start date, so window partition size is
    bounded by the date range.
    """
    therapy_keys = ["patient_id", "medication_class"]
    intervals = (
        covered_days(medications, as_of)
        .groupBy(*therapy_keys, "start_date")
        .agg(F.max("end_date").alias("end_date"))
    )
    window = Window.partitionBy(*therapy_keys).orderBy("start_date")
    prior_coverage_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = greatest(datediff("start_date", prior_coverage_end) - 1, lit(0))

    therapy_days = datediff(F.max("end_date"), F.min("start_date")) + 1
    days_covered = therapy_days - F.sum("gap")
    return (
        intervals.withColumn("gap", gap_days)
        .groupBy(*therapy_keys)
        .agg(
            F.min("start_date").alias("therapy_start"),
            F.max("end_date").alias("therapy_end"),
            days_covered.alias("days_covered"),
            F.max("gap").alias("longest_gap_days"),
            (days_covered / therapy_days).alias("proportion_covered"),
            (days_covered / therapy_days >= adherence_threshold).alias("is_adherent"),
        )
    )


def with_drug(medications: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``drug``, the preferred name of the medication term found in ``medication_name``.

    The term with the most words is used, with ties broken by lowest ID. ``drug`` is null if no
    term matches. Each distinct name is matched only once.
    """
    names = medications.select(
        "medication_name", col("medication_name").alias("text")
    ).distinct()
    mentions = find_mentions(names, terms.where(col("term_kind") == "medication"))
    best_match = min_by("preferred_name", struct(-size(words("term")), "term_id"))
    drugs = mentions.groupBy("medication_name").agg(best_match.alias("drug"))
    return lookup(medications, drugs, "medication_name")


def concurrent_use(prescriptions: DataFrame, as_of: date) -> DataFrame:
    """Return overlapping ``days`` and an ``is_current`` flag per patient and concurrent drug pair.

    Covered days are encoded as one bitmask per two-month block. The self-join therefore has one
    input row per patient, drug and block regardless of the prescription count, and the overlap is
    the bit count of the intersected masks.
    """
    start = unix_date("start_date")
    end = unix_date("end_date")
    block = col("block")
    low = greatest(start - block * _BLOCK_DAYS, lit(0))
    high = least(end - block * _BLOCK_DAYS + 1, lit(_BLOCK_DAYS))
    low_bit, high_bit = (
        call_function("shiftleft", lit(1).cast("long"), n) for n in (low, high)
    )
    blocks = sequence(floor(start / _BLOCK_DAYS), floor(end / _BLOCK_DAYS))
    day_masks = (
        covered_days(prescriptions.dropna(subset="drug"), as_of)
        .withColumn("block", explode(blocks))
        .groupBy("patient_id", "block", "drug")
        .agg(bit_or(high_bit - low_bit).alias("days"))
    )
    left, right = (
        day_masks.toDF("patient_id", "block", f"drug_{x}", f"days_{x}") for x in "ab"
    )
    overlap = col("days_a").bitwiseAND(col("days_b"))
    current_block, current_bit = divmod((as_of - date(1970, 1, 1)).days, _BLOCK_DAYS)
    is_current = (block == current_block) & (getbit(overlap, lit(current_bit)) == 1)
    return (
        left.join(right, ["patient_id", "block"])
        .where((col("drug_a") < col("drug_b")) & (overlap != 0))
        .groupBy("patient_id", "drug_a", "drug_b")
        .agg(
            F.sum(bit_count(overlap)).alias("days"),
            bool_or(is_current).alias("is_current"),
        )
    )


def drug_pairs(overlaps: DataFrame) -> DataFrame:
    """Count patients, patient days and current patients per pair from :func:`concurrent_use`."""
    return overlaps.groupBy("drug_a", "drug_b").agg(
        count("*").alias("patient_count"),
        F.sum("days").alias("patient_days"),
        count_if("is_current").alias("current_patients"),
    )
