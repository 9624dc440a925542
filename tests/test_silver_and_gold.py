"""Tests for thresholds and edge cases in the silver and gold tables."""

import pytest

from tests.support import (
    column,
    date_at,
    make_df,
    collect_by_key,
    collect_single_row,
    collect_records,
    make_stay,
    write_tables,
)
from wardlens.operators import gold, silver
from wardlens.plans import layers
from wardlens.plans.tables import Tables


@pytest.mark.parametrize(
    "table, source, derived, cases",
    [
        (
            "patients",
            "age",
            "age_group",
            {
                -1: "18-29",
                29: "18-29",
                30: "30-44",
                74: "60-74",
                75: "75+",
                None: "75+",
            },
        ),
        (
            "patients",
            "risk_score",
            "risk_category",
            {1.49: "Low", 1.5: "Medium", 2.99: "Medium", 3.0: "High", None: "High"},
        ),
        (
            "encounters",
            "length_of_stay_days",
            "los_category",
            {
                -2: "Short (1-2 days)",
                0: "Same Day",
                2: "Short (1-2 days)",
                5: "Medium (3-5 days)",
                10: "Long (6-10 days)",
                11: "Extended (>10 days)",
                None: "Extended (>10 days)",
            },
        ),
        (
            "encounters",
            "encounter_date",
            "day_of_week",
            {date_at(3): 7, date_at(4): 1, None: None},
        ),
        (
            "encounters",
            "encounter_date",
            "is_weekend",
            {date_at(2): False, date_at(3): True, None: False},
        ),
        (
            "conditions",
            "condition_code",
            "condition_category",
            {
                "E11.65": "Diabetes",
                "I10": "Hypertension",
                "I10.1": "Other",
                "e11.9": "Other",
                " I50": "Other",
                None: "Other",
            },
        ),
        (
            "claims",
            "claim_status",
            "is_denied",
            {"Denied": True, "denied": False, "Paid on Appeal": False, None: False},
        ),
    ],
)
def test_silver_derived_columns(spark, table, source, derived, cases):
    bronze = make_df(spark, table, [{source: value} for value in cases])
    assert collect_by_key(getattr(silver, table)(bronze), source, derived) == cases


def test_payment_ratio(spark):
    cases = {
        (100.0, 110.0): 1.1,
        (200.0, 0.01): 0.0001,
        (200.0, -0.01): -0.0001,
        (100.0, None): None,
        (0.0, 5.0): 0.0,
        (-10.0, 5.0): 0.0,
        (None, 5.0): 0.0,
    }
    claims = [{"claim_amount": billed, "paid_amount": paid} for billed, paid in cases]
    ratios = column(silver.claims(make_df(spark, "claims", claims)), "payment_ratio")
    assert ratios == list(cases.values())


def test_sirs_flag_requires_all_three_criteria(spark):
    cases = {
        (100.4, 91, 21): False,
        (96.7, 91, 21): True,
        (101.0, 90, 21): False,
        (None, 91, 21): None,
        (None, 91, 20): False,
    }
    vital_columns = ("temperature_f", "heart_rate", "respiratory_rate")
    vitals = make_df(
        spark, "vitals", [dict(zip(vital_columns, case)) for case in cases]
    )
    assert column(silver.vitals(vitals), "is_sirs_positive") == list(cases.values())


def test_frequent_flyers_are_counted_per_calendar_year(spark, tmp_path):
    visits = {"steady": [0, 1, 2, 3], "new_year": [-2, -1, 0, 1]}
    encounters = [
        {
            "patient_id": patient_id,
            "encounter_type": "ED",
            "encounter_date": date_at(day_offset),
        }
        for patient_id, day_offsets in visits.items()
        for day_offset in day_offsets
    ]
    utilization_df = layers.gold_ed_utilization(
        spark, write_tables(tmp_path, encounters=encounters)
    )
    flags = {
        (r["patient_id"], r["encounter_year"]): r["is_frequent_flyer"]
        for r in collect_records(utilization_df)
    }
    assert flags == {
        ("steady", 2025): True,
        ("new_year", 2024): False,
        ("new_year", 2025): False,
    }


def test_patient_360_defaults_without_related_records(spark, tmp_path):
    row = collect_single_row(
        layers.gold_patient_360(spark, write_tables(tmp_path, patients=[{}]))
    )
    non_null_fields = {name: value for name, value in row.items() if value is not None}
    assert non_null_fields == {
        "patient_id": "patients-1",
        "age_group": "75+",
        "risk_category": "High",
        "chronic_condition_count": 0,
        "multimorbidity": "None",
        "is_high_utilizer": False,
        "denial_rate": 0.0,
    }


def test_alos_excludes_same_day_stays_and_has_null_stddev_for_single_stay(spark):
    stays = [
        make_stay("a", 0, 3, length_of_stay_days=3),
        make_stay("b", 9, 9, length_of_stay_days=0),
    ]
    row = collect_single_row(gold.alos(make_df(spark, "encounters", stays)))
    assert (row["admission_count"], row["avg_los"], row["stddev_los"]) == (1, 3.0, None)


def test_chronic_conditions_skips_missing_flag_columns(spark, small_tables):
    population = Tables(spark, small_tables)["gold_population_health"]
    names = set(
        column(
            gold.chronic_conditions(population.drop("has_diabetes")), "condition_name"
        )
    )
    assert names == {"Heart Failure", "COPD", "Hypertension", "Chronic Kidney Disease"}


def test_table_is_overwritten_and_readable_by_name(spark, tmp_path, warehouse, caplog):
    first_dir = write_tables(tmp_path / "first", encounters=[make_stay("old", 0, 1)])
    second_dir = write_tables(
        tmp_path / "second", encounters=[make_stay("a", 0, 1), make_stay("b", 5, 6)]
    )
    layers.gold_readmissions(spark, first_dir, warehouse)
    with caplog.at_level("INFO", "wardlens"):
        layers.gold_readmissions(spark, second_dir, warehouse)

    assert set(column(spark.table("gold_readmissions"), "index_encounter_id")) == {
        "a",
        "b",
    }
    assert "2 stays, 1 readmitted (50.0%)" in caplog.text
