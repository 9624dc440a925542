"""Report tests against hand-calculated results for a small, synthetic hospital network."""

import json

import pytest

from tests.support import (
    NOW,
    column,
    date_at,
    collect_by_key,
    timestamp_at,
    collect_single_row,
    make_reading,
    make_stay,
    write_tables,
)
from wardlens.operators.reports import reconciliation
from wardlens.plans.catalog import JOBS
from wardlens.plans.tables import Tables


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_encounter(
    encounter_id,
    patient_id,
    encounter_type,
    start_day,
    los_days,
    facility,
    diagnosis,
    charges,
):
    return make_stay(
        encounter_id,
        start_day,
        start_day + los_days,
        patient_id=patient_id,
        encounter_type=encounter_type,
        length_of_stay_days=los_days,
        facility_name=facility,
        attending_provider=f"Dr {facility}",
        primary_diagnosis_code=diagnosis[0],
        primary_diagnosis_description=diagnosis,
        total_charges=charges,
    )


def make_codes_json(*suggestions):
    return json.dumps(
        [{"code": code, "confidence": level} for code, level in suggestions]
    )


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    """Write test tables: Ann is readmitted once, Bo is a frequent ED user, Cy has no encounters."""
    return write_tables(
        tmp_path_factory.mktemp("network"),
        patients=table(
            "patient_id age gender insurance_type risk_score",
            ("Ann", 80, "Female", "Medicare", 4.0),
            ("Bo", 20, "Male", "Medicaid", 1.0),
            ("Cy", 80, "Male", "Medicare", 2.0),
        ),
        encounters=[
            make_encounter("E1", "Ann", "Inpatient", 0, 2, "North", "Sepsis", 100.0),
            make_encounter("E2", "Ann", "Inpatient", 10, 9, "South", "Sepsis", 300.0),
            make_encounter("E3", "Bo", "Inpatient", 0, 5, "North", "Sepsis", 200.0),
            *(
                make_encounter(f"V{n}", "Bo", "ED", 50 + n, 0, "North", "Cut", 15.0)
                for n in range(3)
            ),
            make_encounter("V3", "Bo", "ED", 60, 0, "North", "Burn", 15.0),
        ],
        conditions=table(
            "patient_id condition_code condition_type",
            *[("Ann", "I10", "Chronic")] * 2,
            ("Ann", "E11", "Chronic"),
            ("Cy", "I10", "Chronic"),
            ("Bo", "E11", "Acute"),
        ),
        claims=table(
            "encounter_id payer payer_type claim_amount paid_amount claim_status",
            ("E1", "Fund", "Medicare", 90.0, 72.0, "Paid"),
            ("E2", "Fund", "Medicare", 300.0, 150.0, "Paid on Appeal"),
            ("E3", "State", "Medicaid", 200.0, 0.0, "Denied"),
            ("E3", "Fund", "Medicaid", 50.0, 50.0, "Paid"),
            ("E9", "State", "Charity", 10.0, None, "Denied"),
        ),
        clinical_notes=table(
            "note_id encounter_id", ("N1", "E1"), ("N2", "E3"), ("N3", "E9")
        ),
        note_replies=table(
            "note_id task reply_text",
            (
                "N1",
                "codes",
                make_codes_json(
                    ("S", "HIGH"), ("S", "high"), ("E11", "low"), ("X", None)
                ),
            ),
            ("N2", "codes", make_codes_json(("K", "low"), ("K", "high"))),
            ("N3", "codes", make_codes_json(("S", "high"))),
        ),
        clinical_terms=table(
            "term term_kind preferred_name code",
            ("alfa", "medication", "Alfa", None),
            ("alfa plus", "medication", "Alfa+", None),
            ("beta", "medication", "Beta", None),
            ("kappa", "diagnosis", "Kappa", "K"),
        ),
        medications=table(
            "patient_id medication_name start_date end_date status",
            ("Ann", "ALFA 5 mg", str(date_at(0)), str(date_at(99)), "Completed"),
            ("Ann", "alfa", str(date_at(50)), str(date_at(149)), "Completed"),
            ("Ann", "Beta", str(date_at(10)), None, "Active"),
            ("Ann", "Alfa-Plus", "2026-03-30", "2026-12-31", "Active"),
            ("Ann", "kappa", str(date_at(0)), None, "Active"),
        ),
        monitor_readings=[
            make_reading(-30, patient_id="A"),
            *(
                make_reading(-offset, True, patient_id="RT-P001", department="Ward")
                for offset in (5, 20, 10)
            ),
            make_reading(-9, True, patient_id="B", department="Ward"),
        ],
        eval_cases=table(
            "evaluation_id agent_name run_at question judge_reply",
            *(
                (9, "helper", NOW, q, r)
                for q, r in [("a", "yes"), ("b", "no"), ("c", "yes")]
            ),
            *(
                (2, "helper", timestamp_at(9), q, r)
                for q, r in [("a", "1"), ("a", "?"), ("b", "True")]
            ),
            (2, "helper", timestamp_at(9), "d", "yes"),
        ),
    )


@pytest.mark.parametrize(
    "job, condition, rows",
    [
        (
            "gold_provider_scorecard",
            "true",
            [
                ("Dr North", 6, 2, 2.5, 2, 0.5, 3.5, 60),
                ("Dr South", 1, 1, 4, 1, 0, 9, 300),
            ],
        ),
        (
            "facility_scorecard",
            "true",
            [
                ("North", 4, 360, 3.5, 2, 0.5, 1 / 3, 0.5 - 1 / 3, True),
                ("South", 0, 300, 9, 1, 0, 0, -1 / 3, False),
            ],
        ),
        (
            "cohort_outcomes",
            "dimension IN ('diabetes', 'admission_day')",
            [
                ("diabetes", "yes", 1, 2, 0.5, 5.5, 200),
                ("diabetes", "no", 1, 1, 0, 5, 200),
                ("admission_day", "weekday", 2, 2, 0.5, 3.5, 150),
                ("admission_day", "weekend", 1, 1, 0, 9, 300),
            ],
        ),
        (
            "collection_matrix",
            "true",
            [
                ("North", 0.8, 0.2, 0, 0, 122 / 340),
                ("South", 0.5, 0, 0, 0, 0.5),
                (None, *[0] * 5),
            ],
        ),
        (
            "payer_financial_report",
            "true",
            [
                (True, None, 5, 2, 40, 650, 272, 41.8, 210),
                (False, "State", 2, 2, 100, 210, 0, 0, 210),
                (False, "Fund", 3, 0, 0, 440, 272, 61.8, 0),
            ],
        ),
        (
            "prevalence_drilldown",
            "rollup_level IN (3, 7)",
            [
                (7, None, None, None, 3, 1, 0, 0, 2, 0, 1 / 3, 1 / 3, 1 / 3),
                (3, "75+", None, None, 2, 1, 0, 0, 2, 0, 0, 0.5, 0.5),
                (3, "18-29", None, None, 1, 0, 0, 0, 0, 0, 1, 0, 0),
            ],
        ),
        (
            "frequent_flyer_profile",
            "true",
            [("Medicaid", 1, 1, "Cut", 3, 1), ("Medicaid", 2, 1, "Burn", 1, 1)],
        ),
        ("top_alos_diagnoses", "true", [(1, "Sepsis", 3, 6.3, 5.3)]),
        (
            "code_agreement",
            "true",
            [
                ("high", 2, 2, 1, 0.5, 0.5),
                ("medium", 2, 0, 0, 0, 0),
                ("low", 2, 2, 0, 0, 0),
                ("all", 2, 4, 1, 0.25, 0.5),
            ],
        ),
        (
            "evaluation_regressions",
            "true",
            [
                ("helper", 9, 2 / 3, *[None] * 4),
                ("helper", 2, 0.75, 9, 0.75 - 2 / 3, 1, 1),
            ],
        ),
        (
            "revenue_leakage",
            "true",
            [
                ("North", None, "State", 1, 200, 50, 150, 0, -50, 200, 0, 1),
                ("North", None, None, 4, 60, 0, 60, 60, 0, 0, 0, 2),
                ("North", None, "Fund", 1, 100, 72, 28, 0, 10, 0, 18, 3),
                ("South", None, "Fund", 1, 300, 150, 150, 0, 0, 0, 150, 1),
                (None, None, "State", 0, 0, 0, 0, 0, -10, 10, 0, 1),
            ],
        ),
        (
            "coding_review_queue",
            "true",
            [
                ("E1", "X", "Ann", "unknown_code", 1, "N1", None, None),
                ("E3", "K", "Bo", "not_recorded", 1, "N2", "high", None),
                ("E3", "S", "Bo", "unsupported", 0, None, None, None),
            ],
        ),
        (
            "concurrent_medications",
            "true",
            [("Alfa", "Beta", 1, 140, 0), ("Alfa+", "Beta", 1, 2, 1)],
        ),
        (
            "comorbidity_clusters",
            "true",
            [
                ("Diabetes", 1, 1, 1 / 3, 1, 400, 2, 0.5),
                ("Hypertension", 1, 2, 2 / 3, 1, 200, 2, 0.5),
                ("Diabetes + Hypertension", 2, 1, 1 / 3, 1.5, 400, 2, 0.5),
            ],
        ),
    ],
)
def test_report_returns_expected_rows(spark, network, job, condition, rows):
    actual = JOBS[job](spark, network).where(condition).collect()
    assert len(actual) == len(rows)
    assert set(map(tuple, actual)) == set(rows)


@pytest.mark.parametrize(
    "job, name, values",
    [
        (
            "patient_trend",
            "reading_time",
            [timestamp_at(-20), timestamp_at(-10), timestamp_at(-5)],
        ),
        ("latest_vitals", "patient_id", ["B", "RT-P001", "A"]),
        ("active_alerts", "patient_id", ["RT-P001", "B"]),
        ("department_census", "department", [None, "Ward", "ICU"]),
        ("common_conditions", "condition_name", ["Hypertension", "Diabetes"]),
        ("payer_financial_report", "payer", [None, "State", "Fund"]),
        ("denial_rate_by_insurance", "insurance_type", [None, "Medicaid", "Medicare"]),
    ],
)
def test_report_returns_rows_in_expected_order(spark, network, job, name, values):
    assert column(JOBS[job](spark, network), name) == values


def test_reconciliation_lists_unmatched_records_and_detects_imbalance(
    spark, network, warehouse
):
    JOBS["revenue_leakage"](spark, network, warehouse)
    assert spark.table("unbilled_encounters").count() == 4
    assert collect_single_row(spark.table("orphaned_claims"))["encounter_id"] == "E9"
    tables = Tables(spark, network)
    incomplete_df = warehouse.read("revenue_reconciliation").where(
        "encounter_id != 'V0'"
    )
    with pytest.raises(reconciliation.ReconciliationError, match="1500 cents"):
        reconciliation.check_balance(
            incomplete_df, tables["encounters"], tables["claims"]
        )


def test_lists_drug_interactions_and_unmatched_drug_names(spark, network, warehouse):
    JOBS["concurrent_medications"](
        spark, network, warehouse, interacting=[("Beta", "Alfa")]
    )
    assert collect_single_row(warehouse.read("interacting_patients"))["days"] == 140
    assert collect_by_key(
        warehouse.read("unmatched_drug_names"), "medication_name", "count"
    ) == {"kappa": 1}
