"""Silver layer transforms: cast types and add derived columns, one output row per input row.

No rows are filtered and no values are trimmed or corrected here. Malformed dates become null, and
the data quality checks report any remaining anomalies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek, quarter, when, year

from wardlens.functions import clinical, dates
from wardlens.functions.columns import is_true
from wardlens.functions.exact import to_cents, rounded_ratio


def patients(bronze: DataFrame) -> DataFrame:
    """Parse each patient's birth date and add ``age_group`` and ``risk_category``."""
    return bronze.select(
        "patient_id",
        "first_name",
        "last_name",
        dates.strict_date("date_of_birth").alias("date_of_birth"),
        "age",
        clinical.age_group(col("age")).alias("age_group"),
        "gender",
        "race",
        "zip_code",
        "city",
        "state",
        "insurance_type",
        "primary_care_provider",
        "risk_score",
        clinical.risk_category(col("risk_score")).alias("risk_category"),
    )


def encounters(bronze: DataFrame) -> DataFrame:
    """Add calendar columns derived from ``encounter_date`` and a length-of-stay category."""
    encounter_date = col("encounter_date")
    return bronze.withColumns(
        {
            "encounter_month": dates.month_label(encounter_date),
            "encounter_year": year(encounter_date),
            "encounter_quarter": quarter(encounter_date),
            "day_of_week": dayofweek(encounter_date),
            "is_weekend": dates.is_weekend(encounter_date),
            "los_category": clinical.los_category(col("length_of_stay_days")),
        }
    )


def conditions(bronze: DataFrame) -> DataFrame:
    """Parse each problem-list entry's date and derive ``condition_category`` from its code."""
    category = clinical.condition_category(col("condition_code"))
    return bronze.withColumns(
        {**_parse_dates("date_diagnosed"), "condition_category": category}
    )


def claims(bronze: DataFrame) -> DataFrame:
    """Parse the claim date and add ``payment_ratio`` and ``is_denied``.

    The ratio is 0 unless the claim amount is positive, and exceeds 1 for an overpayment. A claim
    paid on appeal does not count as denied.
    """
    payment_ratio = rounded_ratio(
        to_cents("paid_amount"), to_cents("claim_amount"), places=4
    )
    return bronze.withColumns(
        {
            **_parse_dates("claim_date"),
            "payment_ratio": when(col("claim_amount") > 0, payment_ratio).otherwise(
                0.0
            ),
            "is_denied": is_true(col("claim_status") == "Denied"),
        }
    )


def medications(bronze: DataFrame) -> DataFrame:
    """Parse the start and end dates of each prescription."""
    return bronze.withColumns(_parse_dates("start_date", "end_date"))


def vitals(bronze: DataFrame) -> DataFrame:
    """Parse ``reading_time`` and add ``is_sirs_positive``, a sepsis screen on three vital signs."""
    return bronze.withColumns(
        {
            "reading_time": dates.strict_timestamp("reading_time"),
            "is_sirs_positive": clinical.sirs_positive(),
        }
    )


def clinical_notes(bronze: DataFrame) -> DataFrame:
    """Parse the note date, leaving the note text unchanged."""
    return bronze.withColumns(_parse_dates("note_date"))


def _parse_dates(*column_names: str) -> dict[str, Column]:
    return {name: dates.strict_date(name) for name in column_names}
