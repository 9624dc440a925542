"""Dashboard measures, report pages and analyses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull

from wardlens.operators import gold
from wardlens.operators.measures import DASHBOARD_MEASURES, kpis
from wardlens.operators.readmissions import match_readmissions
from wardlens.operators.readmissions import readmission_chains as follow_chains
from wardlens.operators.reports import (
    comorbidity,
    finance,
    medications,
    outcomes,
    population,
    reconciliation,
    trends,
    volume,
)
from wardlens.plans.tables import Tables
from wardlens.site import current_site
from wardlens.sources.literals import from_rows
from wardlens.sources.warehouse import Location, Warehouse

MEDICARE_OVER_65 = {"insurance_type": "Medicare", "age": lambda age: age > 65}
KEY_MEASURES = (
    "total_encounters",
    "total_patients",
    "total_index_admissions",
    "readmission_ratio",
    "total_billed",
    "collection_rate",
    "denial_rate",
)

FACILITY_LOS_SQL = """
    SELECT facility_name, avg(length_of_stay_days) AS avg_los
    FROM gold_encounter_summary
    WHERE encounter_type = 'Inpatient'
    GROUP BY facility_name
"""


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 16 dashboard measures for the whole network."""
    return kpis(Tables(spark, data_dir))


def kpis_by_segment(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = tuple(DASHBOARD_MEASURES),
    by: Sequence[str] = ("age_group", "insurance_type"),
) -> DataFrame:
    """Compute dashboard measures per group (default: all 16 by age group and insurance type)."""
    return kpis(Tables(spark, data_dir), measures, by)


def kpis_sliced(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = KEY_MEASURES,
    by: Sequence[str] = ("facility_name", "encounter_year"),
    where: Mapping[str, object] = MEDICARE_OVER_65,
) -> DataFrame:
    """Compute filtered measures (default: Medicare patients over 65, by facility and year)."""
    return kpis(Tables(spark, data_dir), measures, by, where)


def kpi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a traffic-light status to five KPIs per facility and quarter."""
    return trends.kpi_status(Tables(spark, data_dir))


def sql_facility_los(
    spark: SparkSession, data_dir: str, text: str = FACILITY_LOS_SQL
) -> DataFrame:
    """Run a SQL query on the tables (default: average inpatient length of stay by facility)."""
    return Tables(spark, data_dir).sql(text)


def monthly_trend(
    spark: SparkSession, data_dir: str, last_months: int | None = None
) -> DataFrame:
    """Compute monthly trends in volume, readmissions, length of stay and revenue."""
    return trends.monthly_trend(Tables(spark, data_dir), last_months=last_months)


def quarter_over_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quarter's readmissions and ED visits with prior quarters."""
    return trends.quarter_over_quarter(Tables(spark, data_dir))


def volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient volume report: encounter totals and three breakdowns."""
    return volume.volume_report(Tables(spark, data_dir)["silver_encounters"])


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters per month, in total and by type."""
    return volume.monthly_volume(Tables(spark, data_dir)["silver_encounters"])


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of encounter volume per facility using a linear trend."""
    return volume.volume_forecast(Tables(spark, data_dir)["silver_encounters"])


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent primary diagnoses."""
    return volume.top_diagnoses(Tables(spark, data_dir)["silver_encounters"])


def top_alos_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 diagnoses by average length of stay."""
    return volume.top_alos_diagnoses(Tables(spark, data_dir)["silver_encounters"])


def diagnosis_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank diagnoses by bed-days and charges, and flag length-of-stay outliers."""
    return volume.diagnosis_burden(Tables(spark, data_dir)["silver_encounters"])


def bed_occupancy(
    spark: SparkSession, data_dir: str, beds: Mapping[str, int] | None = None
) -> DataFrame:
    """Compare each facility's nightly inpatient census with its bed capacity."""
    beds = current_site().facility_beds if beds is None else beds
    return volume.bed_occupancy(Tables(spark, data_dir)["silver_encounters"], beds)


def readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide stay count, readmission count and 30-day readmission rate."""
    return outcomes.readmission_rate(Tables(spark, data_dir)["gold_readmissions"])


def readmission_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 diagnoses most often followed by a 30-day readmission."""
    return outcomes.readmission_by_diagnosis(
        Tables(spark, data_dir)["gold_readmissions"]
    )


def readmission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quality report: overall readmissions and four breakdowns."""
    return outcomes.readmission_report(Tables(spark, data_dir)["gold_readmissions"])


def readmission_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five diagnoses by readmission count at the facility with the highest rate."""
    return outcomes.readmission_drivers(Tables(spark, data_dir)["gold_readmissions"])


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each stay's chain of consecutive readmissions and sum its charges."""
    return follow_chains(Tables(spark, data_dir)["silver_encounters"])


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility with its peers, the network and the readmission benchmark."""
    tables = Tables(spark, data_dir)
    return outcomes.facility_scorecard(
        tables["silver_encounters"],
        tables["gold_readmissions"],
        tables["silver_claims"],
    )


def excess_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's observed readmissions with those expected for its case mix."""
    tables = Tables(spark, data_dir)
    return outcomes.excess_readmissions(
        tables["gold_readmissions"], tables["gold_population_health"]
    )


def cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readmissions, length of stay and charges across clinical cohorts."""
    tables = Tables(spark, data_dir)
    return outcomes.cohort_outcomes(
        match_readmissions(tables["silver_encounters"]),
        tables["gold_population_health"],
    )


def ed_readmission_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the readmission rate varies with a patient's ED visit count."""
    tables = Tables(spark, data_dir)
    return outcomes.ed_readmission_association(
        tables["silver_encounters"], tables["gold_readmissions"]
    )


def payer_financial_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the financial report: billing, collections and denials per payer and in total."""
    report = finance.payer_report(Tables(spark, data_dir)["silver_claims"])
    return report.orderBy(desc("is_total"), desc("denial_rate_pct"), "payer")


def revenue_leakage(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Reconcile charges with claims and payments, and return revenue leakage in descending order.

    Writes ``revenue_reconciliation`` and validates it against the source totals. Unmatched records
    are exposed through the ``unbilled_encounters`` and ``orphaned_claims`` temp views.
    """
    tables = Tables(spark, data_dir)
    sources = tables["silver_encounters"], tables["silver_claims"]
    target = Warehouse.at(spark, warehouse)
    recon_df = target.write(
        "revenue_reconciliation", reconciliation.reconcile(*sources)
    )
    reconciliation.check_balance(recon_df, *sources)
    status = col("status")
    recon_df.where(status == reconciliation.UNBILLED).createOrReplaceTempView(
        "unbilled_encounters"
    )
    recon_df.where(status == reconciliation.ORPHANED).createOrReplaceTempView(
        "orphaned_claims"
    )
    return reconciliation.leakage(recon_df).orderBy(desc("leakage"))


def collection_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the collection rate by facility and payer type."""
    return finance.collection_matrix(Tables(spark, data_dir)["gold_financial"])


def revenue_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize billed amounts, paid amounts and time to payment by payer and month."""
    return finance.revenue_cycle(Tables(spark, data_dir)["silver_claims"])


def charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients whose total charges exceed the upper IQR fence."""
    return finance.charge_outliers(Tables(spark, data_dir)["silver_encounters"])


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of patients with each major chronic condition."""
    return population.condition_prevalence(
        Tables(spark, data_dir)["gold_population_health"]
    )


def common_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the major chronic conditions by patient count."""
    return population.common_conditions(
        Tables(spark, data_dir)["gold_chronic_conditions"]
    )


def prevalence_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chronic disease prevalence by age group, gender and insurance, with all subtotals."""
    return population.prevalence_drilldown(
        Tables(spark, data_dir)["gold_population_health"]
    )


def risk_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk category distribution for each age group and each insurance type."""
    return population.risk_mix(Tables(spark, data_dir)["silver_patients"])


def high_utilizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with at least four ED visits or at least three admissions."""
    return population.high_utilizers(Tables(spark, data_dir)["gold_patient_360"])


def frequent_flyer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent ED users per insurance type, with their top five diagnoses."""
    tables = Tables(spark, data_dir)
    return population.frequent_flyer_profile(
        tables["gold_ed_utilization"], tables["silver_encounters"]
    )


def comorbidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prevalence, charges and readmission rate per combination of chronic conditions."""
    tables = Tables(spark, data_dir)
    inputs = (
        "silver_patients",
        "silver_conditions",
        "silver_encounters",
        "gold_readmissions",
    )
    return comorbidity.comorbidity_clusters(*(tables[name] for name in inputs))


def medication_coverage(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute the proportion of days covered (PDC) while on therapy, per patient and drug class."""
    prescriptions = Tables(spark, data_dir)["silver_medications"]
    return medications.medication_coverage(
        prescriptions, as_of or current_site().yesterday()
    )


def concurrent_medications(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    as_of: date | None = None,
    interacting: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Count patients and days of concurrent use for each drug pair.

    Days are counted up to ``as_of`` (default: yesterday). Writes ``normalized_prescriptions``,
    ``unmatched_drug_names`` and ``interacting_patients``. The last lists patients with concurrent
    use of any pair in ``interacting``, which must use preferred drug names.
    """
    tables = Tables(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    normalized = medications.with_drug(
        tables["silver_medications"], tables["clinical_terms"]
    )
    prescriptions = target.write("normalized_prescriptions", normalized)
    unmatched = prescriptions.where(isnull("drug")).groupBy("medication_name").count()
    target.write("unmatched_drug_names", unmatched)
    overlaps = medications.concurrent_use(
        prescriptions, as_of or current_site().yesterday()
    )
    pairs = from_rows(spark, map(sorted, interacting), "drug_a string, drug_b string")
    target.write(
        "interacting_patients", overlaps.join(pairs, pairs.columns, "left_semi")
    )
    return medications.drug_pairs(overlaps)


def patient_encounter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate encounters by patient ID, including IDs with no patient record."""
    return gold.patient_encounter_rollup(Tables(spark, data_dir)["silver_encounters"])


def patient_claim_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims by patient ID, counting those with a matching encounter."""
    tables = Tables(spark, data_dir)
    return gold.patient_claim_rollup(
        tables["silver_claims"], tables["silver_encounters"]
    )


def patient_condition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each patient's problem list into one row."""
    return gold.patient_condition_rollup(Tables(spark, data_dir)["silver_conditions"])
