"""Clinical and billing rules shared by the batch tables, the streams and the model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from wardlens.functions.columns import case_when, is_true

INPATIENT = "Inpatient"
EMERGENCY = "ED"
OUTPATIENT = "Outpatient"

VITAL_SIGNS = (
    "heart_rate",
    "systolic_bp",
    "diastolic_bp",
    "temperature_f",
    "respiratory_rate",
    "spo2_percent",
    "pain_level",
)

# Maps ICD-10 code prefixes to clinical categories.
CATEGORY_BY_CODE_PREFIX = {
    "E11": "Diabetes",
    "I50": "Heart Failure",
    "J44": "COPD",
    "E78": "Hyperlipidemia",
    "N18": "Chronic Kidney Disease",
    "F32": "Depression",
    "J45": "Asthma",
    "I25": "Coronary Artery Disease",
    "E66": "Obesity",
}
# Essential hypertension has no subcodes, so it requires an exact match.
CATEGORY_BY_WHOLE_CODE = {"I10": "Hypertension"}

# Maps the flag columns for the five major chronic diseases to clinical categories.
MAJOR_DISEASES = {
    "has_diabetes": "Diabetes",
    "has_heart_failure": "Heart Failure",
    "has_copd": "COPD",
    "has_hypertension": "Hypertension",
    "has_ckd": "Chronic Kidney Disease",
}

# Multimorbidity tiers.
MULTIMORBIDITY_NONE = "None"
MULTIMORBIDITY_MODERATE = "Moderate (1-2)"
MULTIMORBIDITY_HIGH = "High (3+)"


def is_encounter_type(encounter_type: str) -> Column:
    """Check whether the ``encounter_type`` column exactly matches the given value."""
    return col("encounter_type") == encounter_type


def overnight_stay_days() -> Column:
    """Return the length of stay for inpatient stays of at least one day, otherwise null."""
    los_days = col("length_of_stay_days")
    return when(is_encounter_type(INPATIENT) & (los_days > 0), los_days)


def age_group(age: Column) -> Column:
    """Bucket age into reporting bands. Minors fall in the lowest band and nulls in the highest."""
    bands = ((30, "18-29"), (45, "30-44"), (60, "45-59"), (75, "60-74"))
    return case_when(
        ((age < upper_bound, label) for upper_bound, label in bands), "75+"
    )


def risk_category(intake_score: Column) -> Column:
    """Bucket the 0-5 intake score into risk categories. Null (never assessed) maps to High."""
    return case_when(
        [(intake_score < 1.5, "Low"), (intake_score < 3.0, "Medium")], "High"
    )


def los_category(los_days: Column) -> Column:
    """Bucket length of stay into categories. Null maps to the longest category."""
    return case_when(
        [
            (los_days == 0, "Same Day"),
            (los_days <= 2, "Short (1-2 days)"),
            (los_days <= 5, "Medium (3-5 days)"),
            (los_days <= 10, "Long (6-10 days)"),
        ],
        "Extended (>10 days)",
    )


def condition_category(code: Column) -> Column:
    """Map a diagnosis code to its clinical category, or ``Other``. Codes are not normalized."""
    prefix_cases = [
        (code.startswith(key), category)
        for key, category in CATEGORY_BY_CODE_PREFIX.items()
    ]
    exact_cases = [
        (code == key, category) for key, category in CATEGORY_BY_WHOLE_CODE.items()
    ]
    return case_when(prefix_cases + exact_cases, "Other")


def multimorbidity(chronic_count: Column) -> Column:
    """Map a patient's chronic condition count to a multimorbidity tier."""
    return case_when(
        [
            (chronic_count >= 3, MULTIMORBIDITY_HIGH),
            (chronic_count >= 1, MULTIMORBIDITY_MODERATE),
        ],
        MULTIMORBIDITY_NONE,
    )


def risk_tier(probability: Column) -> Column:
    """Map a readmission probability to a care-management tier. Upper bounds are inclusive."""
    return case_when(
        [(probability <= 0.2, "Low"), (probability <= 0.5, "Medium")], "High"
    )


def sirs_criteria() -> tuple[Column, Column, Column]:
    """Return the SIRS sepsis screening criteria for temperature, heart rate and respiratory rate.

    A criterion is null if its vital sign is missing.
    """
    temperature = col("temperature_f")
    return (
        (temperature > 100.4) | (temperature < 96.8),
        col("heart_rate") > 90,
        col("respiratory_rate") > 20,
    )


def sirs_positive() -> Column:
    """Check whether all three SIRS criteria are met (the rule for charted vitals).

    The result is null if a vital sign is missing and no other criterion is false.
    """
    temperature, heart_rate, respiratory_rate = sirs_criteria()
    return temperature & heart_rate & respiratory_rate


def sirs_criteria_met() -> Column:
    """Count the SIRS criteria that are met, treating a missing vital sign as not met."""
    temperature, heart_rate, respiratory_rate = (
        is_true(criterion).cast("int") for criterion in sirs_criteria()
    )
    return temperature + heart_rate + respiratory_rate


def sirs_alert() -> Column:
    """Check whether at least two SIRS criteria are met (the bedside alert rule). Never null."""
    return sirs_criteria_met() >= 2
