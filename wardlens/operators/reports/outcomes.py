"""Readmission outcomes by patient cohort, facility and diagnosis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    sqrt,
    struct,
    try_divide,
    when,
)

from wardlens.functions.clinical import (
    EMERGENCY,
    INPATIENT,
    is_encounter_type,
    overnight_stay_days,
)
from wardlens.functions.columns import case_when, is_true, alias_columns, null_to_zero
from wardlens.functions.exact import CENTS, to_cents, money_sum, percent
from wardlens.operators.grouping import aggregate_grouping_sets
from wardlens.operators.joins import lookup, outer_join_aggregates
from wardlens.operators.measures import measure
from wardlens.operators.ordering import top_n, top_n_with_ties
from wardlens.session import materialize

READMISSION_BENCHMARK = 0.15

# Patient attributes used, along with the diagnosis, for case-mix adjustment across facilities.
CASE_MIX = ("age_group", "risk_category", "multimorbidity")


def readmission_rate(readmissions: DataFrame, *by: str) -> DataFrame:
    """Return admissions, readmissions and the readmission percentage, overall or per group."""
    stay_count = count("*")
    readmission_count = count_if("was_readmitted")
    return readmissions.groupBy(*by).agg(
        stay_count.alias("total_admissions"),
        readmission_count.alias("readmissions"),
        null_to_zero(percent(readmission_count, stay_count)).alias(
            "readmission_rate_pct"
        ),
    )


def readmission_by_diagnosis(
    readmissions: DataFrame, min_stays: int = 5, n: int = 15
) -> DataFrame:
    """Return the top ``n`` diagnoses by readmission rate, requiring ``min_stays`` or more stays."""
    rates = readmission_rate(readmissions, "index_diagnosis")
    return top_n(
        rates.where(col("total_admissions") >= min_stays),
        n,
        [desc("readmission_rate_pct"), asc_nulls_last("index_diagnosis")],
    )


def readmission_report(readmissions: DataFrame) -> DataFrame:
    """Aggregate readmissions overall and by index diagnosis, facility, disposition and provider."""
    columns = {
        name: f"index_{name}"
        for name in ("diagnosis", "facility", "disposition", "provider")
    }
    metrics = ("total_index_admissions", "total_readmissions", "readmission_ratio")
    report = aggregate_grouping_sets(
        readmissions,
        {name: [column] for name, column in columns.items()},
        [measure(name) for name in metrics],
    )
    return report.select(
        "breakdown", coalesce(*columns.values()).alias("group_value"), *metrics
    )


def readmission_drivers(readmissions: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` diagnoses by readmission count at the facility with the highest rate.

    All facilities tied for the highest readmission rate are included.
    """
    stays = readmissions.withColumnRenamed("index_facility", "facility_name").dropna(
        subset="facility_name"
    )
    per_diagnosis = materialize(
        readmission_rate(stays, "facility_name", "index_diagnosis").drop(
            "readmission_rate_pct"
        )
    )
    facility_rates = per_diagnosis.groupBy("facility_name").agg(
        (F.sum("readmissions") / F.sum("total_admissions")).alias("facility_rate")
    )
    worst_facility_diagnoses = per_diagnosis.where(col("readmissions") > 0).join(
        top_n_with_ties(facility_rates, 1, "facility_rate"), "facility_name"
    )
    order = [desc("readmissions"), asc_nulls_last("index_diagnosis")]
    return top_n(worst_facility_diagnoses, n, order, by=["facility_name"])


def facility_scorecard(
    encounters: DataFrame,
    readmissions: DataFrame,
    claims: DataFrame,
    benchmark: float = READMISSION_BENCHMARK,
) -> DataFrame:
    """Return facility KPIs, comparing each readmission rate to the network rate and a benchmark."""
    facility = "facility_name"
    encounter_metrics = encounters.groupBy(facility).agg(
        measure("ed_visits"),
        money_sum("total_charges").alias("total_charges"),
        avg(when(is_encounter_type(INPATIENT), col("length_of_stay_days"))).alias(
            "avg_inpatient_los"
        ),
        measure("inpatient_admissions").alias("index_admissions"),
    )
    readmit_metrics = readmissions.groupBy(col("index_facility").alias(facility)).agg(
        measure("total_readmissions"),
        measure("readmission_ratio").alias("readmission_rate"),
    )
    denials = (
        lookup(
            claims,
            encounters.select("encounter_id", facility),
            "encounter_id",
            how="inner",
        )
        .groupBy(facility)
        .agg(measure("denial_rate"))
    )

    facilities = materialize(
        outer_join_aggregates([encounter_metrics, readmit_metrics, denials], [facility])
    )
    network = facilities.agg(
        try_divide(F.sum("total_readmissions"), F.sum("index_admissions"))
    )
    return (
        facilities.withColumn(
            "gap_to_network", col("readmission_rate") - network.scalar()
        )
        .withColumn("above_benchmark", is_true(col("readmission_rate") > benchmark))
        .drop("total_readmissions")
    )


def excess_readmissions(
    readmissions: DataFrame, population: DataFrame, case_mix: Sequence[str] = CASE_MIX
) -> DataFrame:
    """Compare each facility's observed readmissions to the number expected for its case mix.

    A stay's expected readmission rate is the network rate for its diagnosis code and ``case_mix``
    (indirect standardization). An ``excess_ratio`` above 1 means more readmissions than expected,
    which the unadjusted rate cannot distinguish from a sicker patient population.
    """
    stays = lookup(
        readmissions, population.select("patient_id", *case_mix), "patient_id"
    )
    # A struct join key is null-safe, so null values form their own strata.
    stratified = stays.withColumn("stratum", struct("index_diagnosis_code", *case_mix))
    facility_strata = materialize(
        readmission_rate(stratified, "index_facility", "stratum")
    )
    network_rates = facility_strata.groupBy("stratum").agg(
        (F.sum("readmissions") / F.sum("total_admissions")).alias("network_rate")
    )
    observed = F.sum("readmissions")
    expected = F.sum(col("total_admissions") * col("network_rate"))
    return (
        lookup(facility_strata, network_rates, "stratum")
        .groupBy(col("index_facility").alias("facility_name"))
        .agg(
            F.sum("total_admissions").alias("index_admissions"),
            observed.alias("readmissions"),
            expected.alias("expected_readmissions"),
            try_divide(observed, expected).alias("excess_ratio"),
        )
    )


def cohort_outcomes(matched_stays: DataFrame, population: DataFrame) -> DataFrame:
    """Aggregate readmissions, length of stay and charges by clinical cohort for known patients.

    ``matched_stays`` are silver encounters with their readmission outcome. Each stay belongs to
    one ``cohort`` per ``dimension``. Stays are pre-aggregated by patient so that only the totals
    are joined and unpivoted.
    """
    los_days = overnight_stay_days()
    charge_cents = to_cents("total_charges")
    totals = {
        "stays": count("*"),
        "readmitted": count_if("was_readmitted"),
        "days": F.sum(los_days),
        "with_days": count(los_days),
        "cents": F.sum(charge_cents),
        "with_cents": count(charge_cents),
    }
    diabetes = is_true("has_diabetes")
    heart_failure = is_true("has_heart_failure")
    dimensions = {
        "multimorbidity": col("multimorbidity"),
        "risk_category": col("risk_category"),
        "diabetes": when(diabetes, "yes").otherwise("no"),
        "diabetes_heart_failure": case_when(
            [(diabetes & heart_failure, "both"), (diabetes | heart_failure, "one")],
            "neither",
        ),
        "admission_day": when(col("is_weekend"), "weekend").otherwise("weekday"),
    }
    return (
        matched_stays.groupBy("patient_id", "is_weekend")
        .agg(*alias_columns(totals))
        .join(population, "patient_id")
        .withColumns(dimensions)
        .unpivot(["patient_id", *totals], list(dimensions), "dimension", "cohort")
        .groupBy("dimension", "cohort")
        .agg(
            count_distinct("patient_id").alias("patient_count"),
            F.sum("stays").alias("stay_count"),
            (F.sum("readmitted") / F.sum("stays")).alias("readmission_rate"),
            try_divide(F.sum("days"), F.sum("with_days")).alias("avg_los"),
            try_divide(F.sum("cents"), F.sum("with_cents") * CENTS).alias(
                "avg_charges"
            ),
        )
    )


def ed_readmission_association(
    encounters: DataFrame, readmissions: DataFrame
) -> DataFrame:
    """Return the readmission rate by patient ED visit count, and the correlation between them.

    ``correlation`` is the stay-level Pearson coefficient. It is computed from the aggregated
    rows, one per distinct visit count, and is null if either variable is constant.
    """
    ed_visits = (
        encounters.where(is_encounter_type(EMERGENCY))
        .groupBy("patient_id")
        .agg(count("*").alias("visits"))
    )
    by_visit_count = (
        readmission_rate(readmissions.dropna(subset="patient_id"), "patient_id")
        .join(ed_visits, "patient_id", "left")
        .groupBy(null_to_zero("visits").alias("ed_visit_count"))
        .agg(
            count("*").alias("patient_count"),
            F.sum("total_admissions").alias("stay_count"),
            F.sum("readmissions").alias("readmissions"),
        )
    )

    global_window = Window.partitionBy()
    visits = col("ed_visit_count")
    stays = col("stay_count")
    readmitted = col("readmissions")
    total_stays = F.sum(stays).over(global_window)
    total_readmitted = F.sum(readmitted).over(global_window)
    deviation = col("offset")
    visit_sum_sq = F.sum(stays * deviation * deviation).over(global_window)
    outcome_sum_sq = total_readmitted * (1 - total_readmitted / total_stays)
    correlation = try_divide(
        F.sum(readmitted * deviation).over(global_window),
        sqrt(visit_sum_sq * outcome_sum_sq),
    )
    mean_visits = F.sum(visits.cast("double") * stays).over(global_window) / total_stays
    return (
        by_visit_count.withColumn("offset", visits - mean_visits)
        .withColumns(
            {"readmission_rate": readmitted / stays, "correlation": correlation}
        )
        .drop("offset")
    )
