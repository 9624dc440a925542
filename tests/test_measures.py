"""Tests for selecting, grouping and filtering dashboard measures."""

import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_single_row,
    collect_records,
    run_sql,
    make_stay,
    write_tables,
)
from wardlens.operators.measures import UnreachableColumnError, kpis
from wardlens.plans.expected_sql import inline_dependencies
from wardlens.plans.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, rough_tables):
    return Tables(spark, rough_tables)


@pytest.mark.parametrize(
    "by", ["gender", "department", "multimorbidity", "los_category"]
)
def test_patient_and_encounter_dimensions_propagate_to_stays_and_claims(
    tables, rough_tables, by
):
    measures = [
        "total_encounters",
        "total_readmissions",
        "total_claims",
        "total_billed",
    ]
    result = kpis(
        tables, measures, [by], {"encounter_year": [2024, 2025], "race": "Group A"}
    )
    query = f"""
        SELECT {by}, count(*) AS total_encounters,
               count(*) FILTER (readmitted = 1) AS total_readmissions,
               sum(claim_count)::BIGINT AS total_claims, sum(billed)::DOUBLE AS total_billed
        FROM encounter_outcomes
        JOIN (SELECT patient_id, multimorbidity FROM gold_population_health) USING (patient_id)
        WHERE encounter_year IN (2024, 2025) AND race = 'Group A'
        GROUP BY ALL"""
    expected = run_sql(rough_tables, inline_dependencies(query))
    assert expected.num_rows > 1
    assert_same_rows(result, expected)


def test_additive_measures_roll_up_to_network_totals(tables):
    additive_measures = [
        "total_encounters",
        "total_patients",
        "total_readmissions",
        "total_revenue",
    ]
    groups = collect_records(
        kpis(tables, additive_measures, ["state", "risk_category"])
    )
    totals = {name: sum(group[name] for group in groups) for name in additive_measures}
    assert totals == pytest.approx(collect_single_row(kpis(tables, additive_measures)))


@pytest.mark.parametrize(
    "measures, request_parts, named",
    [
        (["total_billed", "total_encounters"], {"where": {"payer": "Any"}}, "payer"),
        (["diabetes_prevalence"], {"by": ["facility_name"]}, "facility_name"),
        (["readmission_ratio"], {"where": {"shoe_size": 9}}, "shoe_size"),
    ],
)
def test_unreachable_column_raises(tables, measures, request_parts, named):
    with pytest.raises(UnreachableColumnError, match=named):
        kpis(tables, measures, **request_parts)


def test_unknown_measure_raises(tables):
    with pytest.raises(ValueError, match="happiness"):
        kpis(tables, ["happiness"])


def test_query_filters_intersect_with_measure_filters(tables):
    measures = [
        "ed_visits",
        "inpatient_admissions",
        "avg_length_of_stay",
        "readmission_ratio",
    ]
    row = collect_single_row(kpis(tables, measures, where={"encounter_type": "ED"}))
    assert row.pop("ed_visits") > 0
    assert row == {
        "inpatient_admissions": 0,
        "avg_length_of_stay": None,
        "readmission_ratio": 0,
    }


def test_claims_join_to_patients_through_encounters(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        patients=[
            {"patient_id": "P1", "gender": "Female"},
            {"patient_id": "P2", "gender": "Male"},
        ],
        encounters=[make_stay("E1", 0, 1)],
        claims=[
            {"patient_id": "P2", "encounter_id": "E1", "claim_amount": 10.0},
            {"patient_id": "P2", "encounter_id": "gone", "claim_amount": 5.0},
        ],
    )
    tables = Tables(spark, folder)
    charges_by_gender = collect_by_key(
        kpis(tables, ["total_charges"], ["gender"]), "gender", "total_charges"
    )
    assert charges_by_gender == {"Female": 10.0, None: 5.0}
    assert collect_single_row(
        kpis(tables, ["total_billed"], where={"gender": None})
    ) == {"total_billed": 5.0}
