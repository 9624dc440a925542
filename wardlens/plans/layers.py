"""Jobs that rebuild a single silver or gold table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.reports import outcomes
from wardlens.plans.tables import build_table
from wardlens.sources.warehouse import Location

log = logging.getLogger(__name__)


def silver_patients(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write patients with a parsed birth date, an age group and a risk category."""
    return build_table(spark, data_dir, "silver_patients", warehouse)


def silver_encounters(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write encounters with calendar columns and a length-of-stay category."""
    return build_table(spark, data_dir, "silver_encounters", warehouse)


def silver_conditions(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write problem-list entries with parsed dates and the clinical category of each code."""
    return build_table(spark, data_dir, "silver_conditions", warehouse)


def silver_claims(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write claims with a parsed date, a payment ratio and a denial flag."""
    return build_table(spark, data_dir, "silver_claims", warehouse)


def silver_medications(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write prescriptions with parsed start and end dates."""
    return build_table(spark, data_dir, "silver_medications", warehouse)


def silver_vitals(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write charted vital signs with a parsed timestamp and a three-sign sepsis screening flag."""
    return build_table(spark, data_dir, "silver_vitals", warehouse)


def silver_clinical_notes(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write clinical notes with a parsed date and their full text."""
    return build_table(spark, data_dir, "silver_clinical_notes", warehouse)


def gold_readmissions(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write each inpatient stay with its first 30-day readmission, and log the overall rate."""
    readmissions = build_table(spark, data_dir, "gold_readmissions", warehouse)
    log.info(
        "%d stays, %d readmitted (%.1f%%)",
        *outcomes.readmission_rate(readmissions).first(),
    )
    return readmissions


def gold_encounter_summary(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write the central fact table: encounters enriched with patient demographics."""
    return build_table(spark, data_dir, "gold_encounter_summary", warehouse)


def gold_financial(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write the revenue fact table: claims enriched with encounter attributes."""
    return build_table(spark, data_dir, "gold_financial", warehouse)


def gold_ed_utilization(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write emergency visit counts per patient and year, flagging frequent ED users."""
    return build_table(spark, data_dir, "gold_ed_utilization", warehouse)


def gold_population_health(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write each patient's chronic disease burden."""
    return build_table(spark, data_dir, "gold_population_health", warehouse)


def gold_patient_360(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write one row per patient with demographics, utilization, billing and chronic disease."""
    return build_table(spark, data_dir, "gold_patient_360", warehouse)


def gold_facility_summary(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write volume, length of stay, charges and readmissions per facility."""
    return build_table(spark, data_dir, "gold_facility_summary", warehouse)


def gold_alos(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write length-of-stay statistics per diagnosis and facility."""
    return build_table(spark, data_dir, "gold_alos", warehouse)


def gold_chronic_conditions(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write one row per patient and major chronic disease."""
    return build_table(spark, data_dir, "gold_chronic_conditions", warehouse)


def gold_provider_scorecard(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write each attending provider's panel, readmission rate, length of stay and charges."""
    return build_table(spark, data_dir, "gold_provider_scorecard", warehouse)
