"""Gold-layer fact tables and summaries for reports and models.

Detail tables are aggregated before they are joined to avoid join fan-out.

``compact`` produces the same result with smaller shuffles, at the cost of an extra pass over a few
columns. Use it when writing a full table, but not for a report that reads only part of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    sort_array,
    when,
)

from wardlens.functions import clinical
from wardlens.functions.clinical import (
    EMERGENCY,
    INPATIENT,
    MAJOR_DISEASES,
    OUTPATIENT,
    is_encounter_type,
)
from wardlens.functions.columns import is_true, null_to_zero
from wardlens.functions.exact import (
    CENTS,
    exact_mean,
    money_sum,
    percent,
    divide_or_zero,
    rounded_mean,
    rounded_stddev,
)
from wardlens.operators.joins import (
    dictionary_encoded_lookup,
    lookup,
    outer_join_aggregates,
    filter_known_keys,
)

FREQUENT_ED_VISITS = 4
FREQUENT_ADMISSIONS = 3

# Groups of correlated label columns, whose combined cardinality stays low at any row count.
_CARE_SETTING_COLUMNS = ("encounter_type", "facility_name", "department")
_DIAGNOSIS_COLUMNS = ("primary_diagnosis_code", "primary_diagnosis_description")
_MONTH_COLUMNS = ("encounter_month", "encounter_year")
_DATE_COLUMNS = (
    "encounter_date",
    *_MONTH_COLUMNS,
    "encounter_quarter",
    "day_of_week",
    "is_weekend",
)
_OUTCOME_COLUMNS = ("discharge_disposition", "length_of_stay_days", "los_category")
_ADJUDICATION_COLUMNS = ("payer", "payer_type", "claim_status", "denial_reason")


def encounter_summary(
    encounters: DataFrame, patients: DataFrame, compact: bool = False
) -> DataFrame:
    """Enrich encounters with patient demographics, which are null for unmatched patients."""
    demographics = patients.select(
        "patient_id",
        "age",
        "age_group",
        "gender",
        "insurance_type",
        "risk_category",
        "race",
    )
    visits = encounters.drop("encounter_time", "facility_id")
    if not compact:
        return lookup(visits, demographics, "patient_id")
    label_groups = [
        (*_CARE_SETTING_COLUMNS, *_OUTCOME_COLUMNS),
        _DIAGNOSIS_COLUMNS,
        _DATE_COLUMNS,
        ("attending_provider",),
    ]
    return dictionary_encoded_lookup(
        visits, demographics, "patient_id", fact_labels=label_groups
    )


def financial(
    claims: DataFrame, encounters: DataFrame, compact: bool = False
) -> DataFrame:
    """Enrich claims with the matching encounter's type, location, diagnosis and month, if any."""
    encounter_details = encounters.select(
        "encounter_id",
        "encounter_type",
        "facility_name",
        "department",
        "primary_diagnosis_description",
        "encounter_month",
        "encounter_year",
    )
    if not compact:
        return lookup(claims, encounter_details, "encounter_id")
    label_groups = [
        (*_CARE_SETTING_COLUMNS, *_MONTH_COLUMNS),
        ("primary_diagnosis_description",),
    ]
    return dictionary_encoded_lookup(
        claims, encounter_details, "encounter_id", [_ADJUDICATION_COLUMNS], label_groups
    )


def ed_utilization(
    encounters: DataFrame, patients: DataFrame, min_visits: int = FREQUENT_ED_VISITS
) -> DataFrame:
    """Aggregate emergency visits per patient and calendar year.

    Patients with at least ``min_visits`` visits in a year are flagged as ``is_frequent_flyer``.
    """
    annual_visits = (
        encounters.where(is_encounter_type(EMERGENCY))
        .groupBy("patient_id", "encounter_year")
        .agg(
            F.count("*").alias("ed_visit_count"),
            count_distinct("facility_name").alias("facilities_visited"),
            money_sum("total_charges").alias("total_ed_charges"),
            (F.count("*") >= min_visits).alias("is_frequent_flyer"),
        )
    )
    patient_details = patients.select(
        "patient_id", "first_name", "last_name", "age", "insurance_type", "risk_score"
    )
    return lookup(annual_visits, patient_details, "patient_id")


def alos(encounters: DataFrame) -> DataFrame:
    """Compute length-of-stay statistics per diagnosis and facility for stays of at least a day."""
    los_col = "length_of_stay_days"
    return (
        encounters.where(is_encounter_type(INPATIENT) & (col(los_col) > 0))
        .groupBy(
            "primary_diagnosis_code", "primary_diagnosis_description", "facility_name"
        )
        .agg(
            F.count("*").alias("admission_count"),
            rounded_mean(los_col, places=1).alias("avg_los"),
            rounded_stddev(los_col, places=1).alias("stddev_los"),
            F.min(los_col).alias("min_los"),
            F.max(los_col).alias("max_los"),
            rounded_mean("total_charges", places=2, units=CENTS).alias("avg_charges"),
        )
    )


def filter_chronic_conditions(conditions: DataFrame) -> DataFrame:
    """Return problem-list entries of type Chronic, regardless of status."""
    return conditions.where(col("condition_type") == "Chronic")


def population_health(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Enrich patients with a chronic condition count, five disease flags and a multimorbidity tier.

    The flags are null for patients with no chronic conditions, so negate them with
    ``IS NOT TRUE``.
    """
    category = col("condition_category")
    disease_burden = (
        filter_chronic_conditions(conditions)
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("chronic_condition_count"),
            *(
                bool_or(category == name).alias(flag)
                for flag, name in MAJOR_DISEASES.items()
            ),
        )
    )
    count = null_to_zero("chronic_condition_count")
    return patients.join(disease_burden, "patient_id", "left").withColumns(
        {
            "chronic_condition_count": count,
            "multimorbidity": clinical.multimorbidity(count),
        }
    )


def chronic_conditions(population: DataFrame) -> DataFrame:
    """Return one row per patient and major chronic disease, skipping missing flag columns."""
    diseases = [
        when(col(flag), name)
        for flag, name in MAJOR_DISEASES.items()
        if flag in population.columns
    ]
    return population.select(
        "patient_id",
        explode(array(*diseases)).alias("condition_name"),
        "age",
        "gender",
        "insurance_type",
    ).dropna(subset="condition_name")


def patient_encounter_rollup(encounters: DataFrame) -> DataFrame:
    """Aggregate encounter counts by type, length of stay, charges and date range per patient ID.

    The mean length of stay includes all encounter types.
    """
    return encounters.groupBy("patient_id").agg(
        F.count("*").alias("total_encounters"),
        count_if(is_encounter_type(INPATIENT)).alias("inpatient_count"),
        count_if(is_encounter_type(EMERGENCY)).alias("ed_count"),
        count_if(is_encounter_type(OUTPATIENT)).alias("outpatient_count"),
        rounded_mean("length_of_stay_days", places=1).alias("avg_los"),
        money_sum("total_charges").alias("total_charges"),
        F.min("encounter_date").alias("first_encounter"),
        F.max("encounter_date").alias("last_encounter"),
    )


def patient_claim_rollup(
    claims: DataFrame, encounters: DataFrame, compact: bool = False
) -> DataFrame:
    """Aggregate counts and amounts by the claim's patient ID, for claims with a known encounter."""
    if compact:
        matched_claims = filter_known_keys(claims, encounters, "encounter_id")
    else:
        matched_claims = lookup(
            claims, encounters.select("encounter_id"), "encounter_id", how="left_semi"
        )
    return matched_claims.groupBy("patient_id").agg(
        F.count("*").alias("total_claims"),
        count_if("is_denied").alias("denied_claims"),
        money_sum("claim_amount").alias("total_billed"),
        money_sum("paid_amount").alias("total_paid"),
    )


def patient_condition_rollup(conditions: DataFrame) -> DataFrame:
    """Return the condition count and sorted distinct descriptions per patient ID.

    Descriptions are deduplicated before the shuffle, so each list is bounded by the size of the
    diagnosis vocabulary.
    """
    return conditions.groupBy("patient_id").agg(
        F.count("*").alias("total_conditions"),
        sort_array(collect_set("condition_description")).alias("condition_list"),
    )


def patient_360(
    population: DataFrame,
    encounters: DataFrame,
    claims: DataFrame,
    compact: bool = False,
) -> DataFrame:
    """Build one wide row per patient with demographics, utilization, billing and chronic disease.

    Utilization and billing metrics stay null for patients without encounters or claims.
    """
    utilization = patient_encounter_rollup(encounters)
    billing = patient_claim_rollup(claims, encounters, compact)
    disease_cols = ["chronic_condition_count", "multimorbidity", *MAJOR_DISEASES]
    is_high_utilizer = (col("ed_count") >= FREQUENT_ED_VISITS) | (
        col("inpatient_count") >= FREQUENT_ADMISSIONS
    )
    return (
        population.join(utilization, "patient_id", "left")
        .join(billing, "patient_id", "left")
        .select(
            *population.drop(*disease_cols).columns,
            *utilization.drop("patient_id").columns,
            *billing.drop("patient_id").columns,
            *disease_cols,
            is_true(is_high_utilizer).alias("is_high_utilizer"),
            null_to_zero(percent("denied_claims", "total_claims")).alias("denial_rate"),
        )
    )


def facility_summary(encounters: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Aggregate volume, length of stay, charges and readmissions per facility.

    Readmission metrics are null for facilities with no inpatient stays or a null name.
    """
    inpatient_days = when(is_encounter_type(INPATIENT), col("length_of_stay_days"))
    volume = encounters.groupBy("facility_name").agg(
        F.count("*").alias("total_encounters"),
        count_if(is_encounter_type(INPATIENT)).alias("inpatient_count"),
        count_if(is_encounter_type(EMERGENCY)).alias("ed_count"),
        rounded_mean(inpatient_days, places=1).alias("avg_inpatient_los"),
        money_sum("total_charges").alias("total_charges"),
        count_distinct("patient_id").alias("unique_patients"),
    )
    admission_count = F.count("*")
    readmission_count = count_if("was_readmitted")
    readmission_stats = readmissions.groupBy(
        col("index_facility").alias("facility_name")
    ).agg(
        admission_count.alias("index_admissions"),
        readmission_count.alias("readmissions_count"),
        percent(readmission_count, admission_count).alias("readmission_rate_pct"),
    )
    return volume.join(readmission_stats, "facility_name", "left")


def provider_scorecard(
    encounters: DataFrame, patients: DataFrame, readmissions: DataFrame
) -> DataFrame:
    """Aggregate panel size, risk, readmissions, length of stay and charges per attending provider.

    Each patient counts once in a provider's ``avg_risk_score``, regardless of encounter count.
    """
    provider_col = "attending_provider"
    workload = encounters.groupBy(provider_col).agg(
        F.count("*").alias("total_encounters"),
        count_if(is_encounter_type(INPATIENT)).alias("index_admissions"),
        avg(clinical.overnight_stay_days()).alias("avg_los"),
        exact_mean("total_charges", CENTS).alias("avg_charges"),
    )
    provider_patients = encounters.select(provider_col, "patient_id").distinct()
    panel = (
        lookup(
            provider_patients, patients.select("patient_id", "risk_score"), "patient_id"
        )
        .groupBy(provider_col)
        .agg(
            F.count("patient_id").alias("patients_seen"),
            avg("risk_score").alias("avg_risk_score"),
        )
    )
    readmission_counts = readmissions.groupBy(
        col("index_provider").alias(provider_col)
    ).agg(count_if("was_readmitted").alias("readmitted"))
    return outer_join_aggregates(
        [workload, panel, readmission_counts], [provider_col]
    ).select(
        provider_col,
        "total_encounters",
        "patients_seen",
        "avg_risk_score",
        "index_admissions",
        divide_or_zero("readmitted", "index_admissions").alias("readmission_rate"),
        "avg_los",
        "avg_charges",
    )
