"""Chronic disease prevalence, risk and high utilization across the patient population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    struct,
)

from wardlens.functions import clinical
from wardlens.functions.clinical import EMERGENCY, MAJOR_DISEASES, is_encounter_type
from wardlens.functions.columns import null_to_zero
from wardlens.functions.exact import percent
from wardlens.operators.grouping import value_shares, summary_rows
from wardlens.operators.joins import lookup
from wardlens.operators.ordering import top_n


def condition_prevalence(population: DataFrame) -> DataFrame:
    """Return the patient count and prevalence percentage of each major chronic disease."""
    metrics_by_disease = {
        name: {
            "patient_count": count_if(flag),
            "prevalence_pct": null_to_zero(percent(count_if(flag), count("*"))),
        }
        for flag, name in MAJOR_DISEASES.items()
    }
    return summary_rows(population, "condition_name", metrics_by_disease)


def common_conditions(chronic_conditions: DataFrame) -> DataFrame:
    """Return the major chronic diseases present, sorted by descending patient count."""
    return (
        chronic_conditions.groupBy("condition_name")
        .agg(count("*").alias("patient_count"))
        .orderBy(desc("patient_count"), "condition_name")
    )


def prevalence_drilldown(population: DataFrame) -> DataFrame:
    """Cube disease counts and multimorbidity shares by age group, gender and insurance type.

    ``rollup_level`` is the grouping ID, with one bit per rolled-up column (4, 2 and 1
    respectively). It distinguishes subtotals from groups whose value is actually null.
    """
    tiers = {
        "share_none": clinical.MULTIMORBIDITY_NONE,
        "share_moderate": clinical.MULTIMORBIDITY_MODERATE,
        "share_high": clinical.MULTIMORBIDITY_HIGH,
    }
    cube = population.cube("age_group", "gender", "insurance_type").agg(
        grouping_id().cast("int").alias("rollup_level"),
        count("*").alias("patient_count"),
        *(count_if(flag).alias(flag.removeprefix("has_")) for flag in MAJOR_DISEASES),
        *(
            (count_if(col("multimorbidity") == tier) / count("*")).alias(name)
            for name, tier in tiers.items()
        ),
    )
    return cube.select("rollup_level", *cube.drop("rollup_level").columns)


def risk_mix(patients: DataFrame) -> DataFrame:
    """Return the distribution of risk categories within each age group and each insurance type."""
    segments = patients.unpivot(
        "risk_category", ["age_group", "insurance_type"], "dimension", "segment"
    )
    return value_shares(
        segments, "risk_category", ["dimension", "segment"], count_name="patient_count"
    )


def high_utilizers(patient_360: DataFrame) -> DataFrame:
    """Return patients with high emergency or inpatient utilization for care management review."""
    return patient_360.where("is_high_utilizer").select(
        "patient_id",
        "first_name",
        "last_name",
        "age",
        "insurance_type",
        "total_encounters",
        "ed_count",
        "chronic_condition_count",
        "multimorbidity",
    )


def frequent_flyer_profile(
    ed_utilization: DataFrame, encounters: DataFrame, n: int = 5
) -> DataFrame:
    """Return the number of frequent ED users and their top ``n`` diagnoses per insurance type.

    Only visits from years in which the patient is flagged ``is_frequent_flyer`` are counted.
    """
    join_keys = ("patient_id", "encounter_year")
    diagnosis = "primary_diagnosis_description"
    # A struct join key is null-safe, so patients with a null insurance type match as one group.
    frequent_users = ed_utilization.where("is_frequent_flyer").select(
        *join_keys, struct("insurance_type").alias("insurance")
    )
    visits = (
        encounters.where(is_encounter_type(EMERGENCY))
        .groupBy(*join_keys, diagnosis)
        .count()
    )
    diagnoses = (
        lookup(visits, frequent_users, *join_keys, how="inner")
        .groupBy("insurance", diagnosis)
        .agg(
            F.sum("count").alias("visit_count"),
            count_distinct("patient_id").alias("patient_count"),
        )
    )
    frequent_user_counts = (
        frequent_users.dropna(subset=join_keys)
        .groupBy("insurance")
        .agg(count_distinct("patient_id").alias("flyer_count"))
    )
    return (
        top_n(
            diagnoses,
            n,
            [desc("visit_count"), asc_nulls_last(diagnosis)],
            by=["insurance"],
        )
        .join(frequent_user_counts, "insurance")
        .select(
            "insurance.insurance_type",
            "position",
            "flyer_count",
            diagnosis,
            "visit_count",
            "patient_count",
        )
    )
