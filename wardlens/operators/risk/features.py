"""Feature engineering for the readmission model, with one row per inpatient stay.

Features are cast to double and nulls are filled with 0. Detail tables are aggregated to one row per
patient, patient and day, or encounter before joining, so no stay is dropped or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    month,
    nanvl,
    quarter,
    try_divide,
    unix_date,
)

from wardlens.functions import dates
from wardlens.functions.clinical import (
    EMERGENCY,
    INPATIENT,
    OUTPATIENT,
    is_encounter_type,
)
from wardlens.functions.columns import alias_columns
from wardlens.functions.exact import (
    CENTS,
    TEMPERATURE_SCALE,
    to_cents,
    exact_mean,
    money_sum,
)
from wardlens.operators.gold import filter_chronic_conditions
from wardlens.operators.joins import lookup, stack

STAY_KEY = "index_encounter_id"
ID_COLUMNS = (STAY_KEY, "patient_id")
POLYPHARMACY_THRESHOLD = 5

# Comorbidity flags and their clinical categories; the first five form the high-risk cluster.
COMORBIDITIES = {
    "has_diabetes": "Diabetes",
    "has_chf": "Heart Failure",
    "has_copd": "COPD",
    "has_hypertension": "Hypertension",
    "has_ckd": "Chronic Kidney Disease",
    "has_depression": "Depression",
    "has_cad": "Coronary Artery Disease",
    "has_obesity": "Obesity",
}
CLUSTER_FLAGS = tuple(COMORBIDITIES)[:5]

# Feature names by group, in training table column order.
DEMOGRAPHIC_FEATURES = (
    "age",
    "is_male",
    "risk_score",
    "is_medicare",
    "is_medicaid",
    "is_self_pay",
    "is_high_risk",
)
COMORBIDITY_FEATURES = (
    "chronic_condition_count",
    *COMORBIDITIES,
    "comorbidity_cluster_count",
)
UTILIZATION_FEATURES = (
    "prior_encounters_12m",
    "prior_admissions_12m",
    "prior_ed_visits_12m",
    "prior_outpatient_12m",
    "prior_total_charges_12m",
    "prior_avg_los",
)
VITALS_FEATURES = (
    "vitals_reading_count",
    "sirs_positive_count",
    "avg_heart_rate",
    "avg_temperature",
    "avg_respiratory_rate",
    "avg_spo2",
    "max_pain_level",
    "max_heart_rate",
    "min_spo2",
)
BILLING_FEATURES = (
    "claim_total_amount",
    "avg_payment_ratio",
    "denied_claims_count",
    "avg_days_to_payment",
)
CALENDAR_FEATURES = ("discharge_month", "discharge_quarter")
DISCHARGE_FEATURES = (
    "is_weekend_discharge",
    *CALENDAR_FEATURES,
    "is_snf_discharge",
    "is_home_health_discharge",
)
MEDICATION_FEATURES = ("unique_medication_count", "is_polypharmacy")

PATIENT_FEATURES = (*DEMOGRAPHIC_FEATURES, *COMORBIDITY_FEATURES, *MEDICATION_FEATURES)
STAY_FEATURES = ("index_los", *VITALS_FEATURES, *BILLING_FEATURES, *DISCHARGE_FEATURES)
FEATURES = (
    *DEMOGRAPHIC_FEATURES,
    *COMORBIDITY_FEATURES,
    *UTILIZATION_FEATURES,
    *STAY_FEATURES,
    *MEDICATION_FEATURES,
)
# Exclude billing features because claims are settled long after discharge.
DISCHARGE_TIME_FEATURES = tuple(
    name for name in FEATURES if name not in BILLING_FEATURES
)


def patient_features(
    readmissions: DataFrame,
    patients: DataFrame,
    conditions: DataFrame,
    medications: DataFrame,
) -> DataFrame:
    """Compute demographic, comorbidity and medication features for each stay."""
    profiles = _patient_profiles(patients, conditions, medications)
    return lookup(readmissions, profiles, "patient_id").select(
        *ID_COLUMNS, *cast_features(PATIENT_FEATURES)
    )


def prior_utilization(
    readmissions: DataFrame, encounters: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Compute the patient's utilization from 1 to ``lookback_days`` days before each admission."""
    return _with_utilization(readmissions, encounters, lookback_days).select(
        *ID_COLUMNS, *cast_features(UTILIZATION_FEATURES)
    )


def stay_features(
    readmissions: DataFrame, vitals: DataFrame, claims: DataFrame
) -> DataFrame:
    """Compute length-of-stay, vital-sign, billing and discharge features for each stay."""
    stays = _with_stay_features(readmissions, vitals, claims)
    return stays.select(*ID_COLUMNS, *cast_features(STAY_FEATURES))


def training_table(
    readmissions: DataFrame,
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    medications: DataFrame,
    vitals: DataFrame,
    claims: DataFrame,
) -> DataFrame:
    """Build the training table with all 44 features and the ``label`` for each stay.

    Conditions, medications and claims are included regardless of date, which leaks post-discharge
    information. Use :func:`build_point_in_time_table` to exclude it.
    """
    stays = _with_utilization(readmissions, encounters)
    stays = lookup(
        stays, _patient_profiles(patients, conditions, medications), "patient_id"
    )
    return _select_training_columns(
        _with_stay_features(stays, vitals, claims), FEATURES
    )


def build_point_in_time_table(
    readmissions: DataFrame,
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    medications: DataFrame,
    vitals: DataFrame,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Build a training table with the 40 features available at discharge and the ``label``.

    Features use only rows dated on or before discharge. ``kept`` lists additional ``readmissions``
    columns to pass through.
    """
    discharges = readmissions.select(
        col(STAY_KEY).alias("encounter_id"), "index_discharge_date"
    )
    vitals_as_of_discharge = lookup(
        vitals, discharges, "encounter_id", how="inner"
    ).where(dates.utc_date("reading_time") <= col("index_discharge_date"))
    history = _history_at_discharge(readmissions, conditions, medications)

    stays = _with_utilization(readmissions, encounters)
    stays = lookup(stays, _demographics(patients), "patient_id")
    stays = lookup(stays, history, "patient_id", "index_discharge_date")
    stays = stays.join(vitals_features(vitals_as_of_discharge), STAY_KEY, "left")
    return _select_training_columns(
        stays.withColumns(_discharge_features()), DISCHARGE_TIME_FEATURES, *kept
    )


def vitals_features(vitals: DataFrame) -> DataFrame:
    """Aggregate vital-sign features per encounter from batch or streaming silver vitals."""
    return vitals.groupBy(col("encounter_id").alias(STAY_KEY)).agg(
        count("*").alias("vitals_reading_count"),
        count_if("is_sirs_positive").alias("sirs_positive_count"),
        avg("heart_rate").alias("avg_heart_rate"),
        exact_mean("temperature_f", TEMPERATURE_SCALE).alias("avg_temperature"),
        avg("respiratory_rate").alias("avg_respiratory_rate"),
        avg("spo2_percent").alias("avg_spo2"),
        F.max("pain_level").alias("max_pain_level"),
        F.max("heart_rate").alias("max_heart_rate"),
        F.min("spo2_percent").alias("min_spo2"),
    )


def cast_features(names: Sequence[str]) -> list[Column]:
    """Cast the named columns to double, mapping true to 1 and null to 0."""
    return [coalesce(col(name).cast("double"), lit(0.0)).alias(name) for name in names]


def select_labels(readmissions: DataFrame) -> DataFrame:
    """Select each stay's ID columns and ``label`` (1 if readmitted, otherwise 0)."""
    return readmissions.select(*ID_COLUMNS, _label_column())


def _label_column() -> Column:
    return col("was_readmitted").cast("int").alias("label")


def _select_training_columns(
    stays: DataFrame, features: Sequence[str], *kept: str
) -> DataFrame:
    return stays.select(*cast_features(features), _label_column(), *ID_COLUMNS, *kept)


def _demographics(patients: DataFrame) -> DataFrame:
    insurance = col("insurance_type")
    return patients.select(
        "patient_id",
        "age",
        col("gender").isin("Male", "M").alias("is_male"),
        nanvl("risk_score", lit(None)).alias("risk_score"),
        (insurance == "Medicare").alias("is_medicare"),
        (insurance == "Medicaid").alias("is_medicaid"),
        (insurance == "Self-Pay").alias("is_self_pay"),
        (col("risk_category") == "High").alias("is_high_risk"),
    )


def _history_events(conditions: DataFrame, medications: DataFrame) -> DataFrame:
    """Union chronic diagnoses and each drug's first prescription into dated events per patient."""
    diagnoses = filter_chronic_conditions(conditions).select(
        "patient_id", col("date_diagnosed").alias("day"), "condition_category"
    )
    first_prescriptions = medications.groupBy("patient_id", "medication_name").agg(
        F.min("start_date").alias("day")
    )
    return stack([diagnoses, first_prescriptions])


def _history_counts() -> dict[str, Column]:
    """Return count expressions over history events. The counts are additive across days."""
    category = col("condition_category")
    return {
        "chronic_condition_count": count(category),
        **{flag: count_if(category == name) for flag, name in COMORBIDITIES.items()},
        "unique_medication_count": count("medication_name"),
    }


def _history_features(counts: DataFrame) -> DataFrame:
    flags = {flag: (col(flag) > 0).cast("int") for flag in COMORBIDITIES}
    return counts.withColumns(
        {
            **flags,
            "comorbidity_cluster_count": sum(flags[flag] for flag in CLUSTER_FLAGS),
            "is_polypharmacy": col("unique_medication_count") >= POLYPHARMACY_THRESHOLD,
        }
    )


def _patient_profiles(
    patients: DataFrame, conditions: DataFrame, medications: DataFrame
) -> DataFrame:
    """Full outer join demographics and history, returning one row per patient ID found in either."""
    counts = (
        _history_events(conditions, medications)
        .groupBy("patient_id")
        .agg(*alias_columns(_history_counts()))
    )
    return _demographics(patients).join(_history_features(counts), "patient_id", "full")


def _history_at_discharge(
    readmissions: DataFrame, conditions: DataFrame, medications: DataFrame
) -> DataFrame:
    """Compute history features per patient and discharge date from cumulative daily counts."""
    discharges = readmissions.select(
        "patient_id",
        col("index_discharge_date").alias("day"),
        lit(True).alias("discharged"),
    )
    count_exprs = _history_counts()
    cumulative_window = Window.partitionBy("patient_id").orderBy("day")
    totals = (
        stack([_history_events(conditions, medications), discharges])
        .dropna(subset=["patient_id", "day"])
        .groupBy("patient_id", "day")
        .agg(*alias_columns(count_exprs), bool_or("discharged").alias("discharged"))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_exprs}
        )
        .where("discharged")
        .select("patient_id", col("day").alias("index_discharge_date"), *count_exprs)
    )
    return _history_features(totals)


def _with_utilization(
    stays: DataFrame, encounters: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Add prior utilization features to each stay.

    Encounters are pre-aggregated by patient and day, which bounds the window to one row per day.
    """
    daily_totals = encounters.groupBy("patient_id", "encounter_date").agg(
        count("*").alias("encounters"),
        count_if(is_encounter_type(INPATIENT)).alias("admissions"),
        count_if(is_encounter_type(EMERGENCY)).alias("ed_visits"),
        count_if(is_encounter_type(OUTPATIENT)).alias("outpatient"),
        F.sum(to_cents("total_charges")).alias("cents"),
        F.sum("length_of_stay_days").alias("stay_days"),
        count("length_of_stay_days").alias("with_stay_days"),
    )
    lookback_window = (
        Window.partitionBy("patient_id")
        .orderBy(unix_date("encounter_date"))
        .rangeBetween(-lookback_days, -1)
    )

    def sum_prior(name: str) -> Column:
        return F.sum(name).over(lookback_window)

    utilization = daily_totals.select(
        "patient_id",
        col("encounter_date").alias("index_admission_date"),
        "admissions",
        sum_prior("encounters").alias("prior_encounters_12m"),
        sum_prior("admissions").alias("prior_admissions_12m"),
        sum_prior("ed_visits").alias("prior_ed_visits_12m"),
        sum_prior("outpatient").alias("prior_outpatient_12m"),
        (sum_prior("cents") / CENTS).alias("prior_total_charges_12m"),
        try_divide(sum_prior("stay_days"), sum_prior("with_stay_days")).alias(
            "prior_avg_los"
        ),
    ).where(col("admissions") > 0)
    return lookup(stays, utilization, "patient_id", "index_admission_date")


def _with_stay_features(
    stays: DataFrame, vitals: DataFrame, claims: DataFrame
) -> DataFrame:
    billing = claims.groupBy(col("encounter_id").alias(STAY_KEY)).agg(
        money_sum("claim_amount").alias("claim_total_amount"),
        exact_mean("payment_ratio", units=10_000).alias("avg_payment_ratio"),
        count_if("is_denied").alias("denied_claims_count"),
        avg("days_to_payment").alias("avg_days_to_payment"),
    )
    return (
        stays.join(vitals_features(vitals), STAY_KEY, "left")
        .join(billing, STAY_KEY, "left")
        .withColumns(_discharge_features())
    )


def _discharge_features() -> dict[str, Column]:
    discharge_date = col("index_discharge_date")
    disposition = col("index_disposition")
    return {
        "is_weekend_discharge": dates.is_weekend(discharge_date),
        "discharge_month": month(discharge_date),
        "discharge_quarter": quarter(discharge_date),
        "is_snf_discharge": disposition.isin("Skilled Nursing Facility", "SNF"),
        "is_home_health_discharge": disposition.isin(
            "Home with Home Health", "Home Health"
        ),
    }
