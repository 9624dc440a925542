"""Tests for report edge cases not covered by the sample tables."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    column,
    date_at,
    run_expected_sql,
    make_df,
    collect_by_key,
    collect_single_row,
    collect_records,
    make_stay,
    write_tables,
)
from wardlens.operators.reports import finance, trends, volume
from wardlens.plans import reports
from wardlens.sources.literals import from_rows


def test_kpi_band_boundaries_are_yellow(spark):
    values_df = from_rows(
        spark, [(0.69,), (0.7,), (0.85,), (0.86,), (None,)], "value double"
    )
    status_col = trends.KPI_BANDS["collection_rate"].status(col("value"))
    statuses = column(values_df.withColumn("status", status_col), "status")
    assert statuses == ["red", "yellow", "yellow", "green", None]


@pytest.mark.parametrize(
    "name", ["monthly_trend", "quarter_over_quarter", "kpi_status", "volume_forecast"]
)
def test_reports_handle_calendar_gaps(spark, tmp_path, name):
    encounters = [
        make_stay(
            f"E{n}",
            start,
            start + 2,
            encounter_type=encounter_type,
            length_of_stay_days=2,
        )
        for n, (start, encounter_type) in enumerate(
            [
                (-10, "ED"),
                (0, "ED"),
                (1, "ED"),
                (3, "Inpatient"),
                (20, "Inpatient"),
                (400, "ED"),
            ]
        )
    ]
    input_dir = write_tables(tmp_path, encounters=encounters)
    assert_same_rows(
        getattr(reports, name)(spark, input_dir), run_expected_sql(input_dir, name)
    )


def test_forecast_from_a_single_month_is_flat(spark):
    encounters_df = make_df(
        spark, "encounters", [make_stay("a", -1, 0), make_stay("b", -2, 0)]
    )
    forecast_df = volume.volume_forecast(encounters_df)
    assert collect_by_key(forecast_df, "forecast_month", "forecast_encounters") == {
        "2025-01": 2.0,
        "2025-02": 2.0,
        "2025-03": 2.0,
    }


def test_bed_occupancy_excludes_discharge_date(spark):
    common_fields = {"facility_id": "N", "length_of_stay_days": 1}
    encounters = [
        make_stay("two_nights", 0, 2, **common_fields),
        make_stay("overlapping", 1, 2, **common_fields),
        make_stay("backwards", 3, 1, **common_fields),
        {
            **make_stay("still_here", 4, None, **common_fields),
            "discharge_date": date(2099, 12, 31),
        },
        make_stay("last_known_day", 5, 5, encounter_type="ED"),
    ]
    occupancy_df = volume.bed_occupancy(
        make_df(spark, "encounters", encounters), {"N": 4}
    )
    assert collect_by_key(occupancy_df, "census_date", "occupancy") == {
        date_at(0): 0.25,
        date_at(1): 0.5,
        date_at(4): 0.25,
        date_at(5): 0.25,
    }


def test_total_equal_to_upper_fence_is_not_an_outlier(spark):
    totals = [0.1, 0.1, 0.2, 0.2, 0.3, 0.3, 0.6, 0.61]
    encounters = [
        {"patient_id": f"P{n}", "total_charges": t} for n, t in enumerate(totals)
    ]
    outlier = collect_single_row(
        finance.charge_outliers(make_df(spark, "encounters", encounters))
    )
    assert (outlier["total_charges"], outlier["upper_fence"]) == (0.61, 0.6)


def test_z_score_is_null_when_mean_lengths_of_stay_are_equal(spark):
    stays = [
        make_stay(
            f"{diagnosis}{n}",
            0,
            1,
            primary_diagnosis_description=diagnosis,
            length_of_stay_days=days,
        )
        for diagnosis in "abcdefg"
        for n, days in enumerate([1, 1, 2])
    ]
    for row in collect_records(
        volume.diagnosis_burden(make_df(spark, "encounters", stays))
    ):
        assert (row["los_z"], row["is_long_stay"], row["bed_days_rank"]) == (
            None,
            False,
            1,
        )


def test_includes_all_facilities_tied_for_highest_readmission_rate(spark, tmp_path):
    stays = [
        make_stay(
            f"{facility}{start}",
            start,
            start + 1,
            patient_id=facility,
            facility_name=facility,
        )
        for facility, starts in {"A": [0, 9], "B": [0, 9], "C": [0, 9, 90]}.items()
        for start in starts
    ]
    result_df = reports.readmission_drivers(
        spark, write_tables(tmp_path, encounters=stays)
    )
    assert collect_by_key(result_df, "facility_name", "facility_rate") == {
        "A": 0.5,
        "B": 0.5,
    }


def test_correlation_with_a_constant_is_null(spark, tmp_path):
    ed_visits = [make_stay(f"ed{n}", 0, 0, encounter_type="ED") for n in range(7)]
    stays = [make_stay("a", 0, 1), make_stay("b", 5, 6), make_stay("c", 99, 99)]
    input_dir = write_tables(tmp_path, encounters=ed_visits + stays)
    assert (
        collect_single_row(reports.ed_readmission_association(spark, input_dir))[
            "correlation"
        ]
        is None
    )


def test_sql_query_can_join_tables_by_name(spark, small_tables):
    query = """SELECT count(*) AS stays FROM GOLD_READMISSIONS r
              JOIN silver_encounters e ON r.index_encounter_id = e.encounter_id"""
    expected_count = run_expected_sql(small_tables, "gold_readmissions").num_rows
    assert collect_single_row(reports.sql_facility_los(spark, small_tables, query)) == {
        "stays": expected_count
    }


def test_overlapping_prescriptions_do_not_double_count_days(spark, tmp_path):
    intervals = [(0, 4), (0, 1), (2, 3), (5, 5), (8, 9), (20, 15), (30, None)]
    prescriptions = [
        {
            "patient_id": "P1",
            "start_date": str(date_at(start)),
            "end_date": str(date_at(end)),
        }
        for start, end in intervals
    ]
    input_dir = write_tables(tmp_path, medications=prescriptions)
    row = collect_single_row(reports.medication_coverage(spark, input_dir))
    assert (row["days_covered"], row["longest_gap_days"], row["is_adherent"]) == (
        8,
        2,
        True,
    )


def test_excess_readmission_ratio_adjusts_for_case_mix(spark, tmp_path):
    def generate_stays(facility, diagnosis_code, patient_count, readmission_count):
        for n in range(patient_count):
            patient_id = f"{facility}-{diagnosis_code}-{n}"
            yield make_stay(
                patient_id,
                0,
                1,
                patient_id=patient_id,
                facility_name=facility,
                primary_diagnosis_code=diagnosis_code,
            )
            if n < readmission_count:
                yield make_stay(f"{patient_id}-again", 5, 6, patient_id=patient_id)

    encounters = [
        *generate_stays("Acute", "grave", 8, readmission_count=4),
        *generate_stays("Local", "grave", 2, readmission_count=1),
        *generate_stays("Local", "mild", 6, readmission_count=0),
    ]
    result_df = reports.excess_readmissions(
        spark, write_tables(tmp_path, encounters=encounters)
    )
    assert collect_by_key(result_df, "facility_name", "excess_ratio") == {
        "Acute": 1,
        "Local": 1,
        None: None,
    }
