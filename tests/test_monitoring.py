"""Tests for time window boundaries and tie-breaking in the monitoring snapshots."""

from datetime import datetime, timedelta, timezone
from statistics import fmean, stdev

import pytest

from tests.support import (
    NOW,
    assert_same_rows,
    column,
    run_expected_sql,
    make_df,
    collect_by_key,
    timestamp_at,
    collect_single_row,
    make_reading,
    collect_records,
    write_tables,
)
from wardlens.operators import monitoring
from wardlens.plans.catalog import JOBS
from wardlens.plans.tables import Tables
from wardlens.site import Site
from wardlens.sources.literals import from_rows


def make_readings_df(spark, rows):
    return make_df(spark, "monitor_readings", rows)


def test_alert_feed_requires_two_sirs_criteria(spark):
    vital_columns = ("temperature_f", "heart_rate", "respiratory_rate")
    cases = [
        (100.4, 90, 20),
        (96.8, 91, 20),
        (None, None, 30),
        (None, 91, 21),
        (96.7, 91, 21),
    ]
    rows = [
        make_reading(n, **dict(zip(vital_columns, case)))
        for n, case in enumerate(cases)
    ]
    alerts_df = monitoring.alert_feed(make_readings_df(spark, rows))
    assert collect_by_key(alerts_df, "reading_time", "sirs_criteria_met") == {
        timestamp_at(3): 2,
        timestamp_at(4): 3,
    }


def test_lookback_window_excludes_start_and_includes_end(spark):
    readings_df = make_readings_df(
        spark,
        [make_reading(offset) for offset in (-300, -299.999999, 0, 0.000001, None)],
    )
    tokyo_now = NOW.replace(tzinfo=timezone.utc).astimezone(
        timezone(timedelta(hours=9))
    )
    for as_of in (NOW, tokyo_now):
        recent_df = monitoring.filter_recent_readings(
            readings_df, as_of, monitoring.FIVE_MINUTES
        )
        assert column(recent_df, "reading_time") == [timestamp_at(-299.999999), NOW]


@pytest.mark.parametrize(
    "name", ["active_alerts", "spo2_timeline", "features_point_in_time"]
)
def test_results_are_independent_of_session_time_zone(
    spark, settings, small_tables, name
):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_same_rows(
        JOBS[name](spark, small_tables), run_expected_sql(small_tables, name)
    )


def test_transferred_patient_counts_once_in_network_total(spark):
    rows = [
        make_reading(-10, True),
        make_reading(-5, department="Ward"),
        make_reading(-5, patient_id=None),
    ]
    census = collect_by_key(
        monitoring.department_census(make_readings_df(spark, rows), NOW), "department"
    )
    assert {
        department: (r["patient_count"], r["alert_pct"])
        for department, r in census.items()
    } == {
        "ICU": (1, 100.0),
        "Ward": (1, 0.0),
        None: (1, 100.0),
    }


def test_percentiles_are_not_interpolated(spark):
    rows = [
        make_reading(-1, heart_rate=rate, spo2_percent=None)
        for rate in range(10, 201, 10)
    ]
    row = collect_single_row(
        monitoring.vital_percentiles(make_readings_df(spark, rows), NOW)
    )
    assert (row["hr_p50"], row["hr_p95"], row["spo2_p5"]) == (100.0, 190.0, None)


def test_latest_vitals_breaks_ties_by_received_at_then_value(spark):
    rows = [
        make_reading(0, heart_rate=200, received_at=timestamp_at(99)),
        make_reading(5, heart_rate=150, received_at=timestamp_at(6)),
        make_reading(5, heart_rate=None, received_at=timestamp_at(7)),
        make_reading(5, heart_rate=60, spo2_percent=None, received_at=timestamp_at(7)),
    ]
    latest = collect_single_row(monitoring.latest_vitals(make_readings_df(spark, rows)))
    assert (latest["heart_rate"], latest["spo2_percent"]) == (60, None)


@pytest.mark.parametrize("name", ["rolling_vitals", "temperature_anomalies"])
def test_splitting_skewed_patient_across_tasks_preserves_results(
    spark, rough_tables, name
):
    readings_df = Tables(spark, rough_tables)["monitor_readings"]
    result_df = getattr(monitoring, name)(readings_df, busy_rows=500)
    assert_same_rows(result_df, run_expected_sql(rough_tables, name))


def test_zero_variance_baseline_flags_no_anomalies(spark):
    spike_rows = [make_reading(0, temperature_f=986.0)]
    constant_rows = [make_reading(700 + n, temperature_f=98.7) for n in range(20)]
    fever_rows = [make_reading(800, temperature_f=104.0)]
    assert monitoring.temperature_anomalies(
        make_readings_df(spark, spike_rows + constant_rows + fever_rows)
    ).isEmpty()

    varied_rows = [make_reading(200, temperature_f=98.9)]
    anomalies_df = monitoring.temperature_anomalies(
        make_readings_df(spark, varied_rows + constant_rows + fever_rows * 2)
    )
    assert [
        (r["temperature_f"], r["baseline_count"]) for r in collect_records(anomalies_df)
    ] == [(104.0, 21)]


@pytest.mark.parametrize(
    "times, lengths",
    [
        ([60 * n + 30 for n in range(16)], [900]),
        ([*range(0, 900, 60), 899.999999], []),
        ([*range(0, 481, 60), *(540.000001 + 60 * n for n in range(17))], [960]),
    ],
)
def test_alert_episode_duration_and_gap_thresholds(spark, times, lengths):
    rows = [make_reading(offset, alerting=True) for offset in times] + [
        make_reading(45),
        make_reading(None, True),
    ]
    episodes = collect_records(
        monitoring.alert_episodes(
            monitoring.alert_bursts(make_readings_df(spark, rows))
        )
    )
    assert [
        (e["episode_end"] - e["episode_start"]).total_seconds() for e in episodes
    ] == lengths


def test_watchlist_accepts_dataframe_with_duplicates(spark):
    rows = [
        make_reading(0),
        make_reading(0, patient_id="M2"),
        make_reading(0, patient_id=None),
    ]
    watchlist_df = from_rows(
        spark, [("M1",), ("M1",), ("M9",), (None,)], "patient_id string"
    )
    readings_df = make_df(spark, "monitor_readings", rows)
    assert (
        collect_single_row(
            monitoring.watchlist_heart_rate(readings_df, watchlist_df, NOW)
        )["patient_id"]
        == "M1"
    )


@pytest.mark.parametrize("name", ["active_alerts", "stream_active_alerts"])
def test_extreme_temperatures_are_averaged_without_dropping_alerts(
    spark, tmp_path, name
):
    temperatures = {
        "float max": (100.0, 3.4e38),
        "huge": (5e14, 5e14),
        "fine": (98.149996,),
    }
    rows = [
        make_reading(0, True, patient_id=patient_id, temperature_f=value)
        for patient_id, values in temperatures.items()
        for value in values
    ]
    alerts_df = JOBS[name](spark, write_tables(tmp_path, monitor_readings=rows))
    means = collect_by_key(
        alerts_df.select("patient_id", "avg_temp").distinct(), "patient_id", "avg_temp"
    )
    assert means == {"float max": 1.7e38, "huge": 5e14, "fine": 98.1}


def test_extreme_temperature_affects_only_windows_containing_it(spark):
    temperatures = {0: 100.0, 10: 3.4e38, 20: float("inf"), 400: 98.123456}
    readings_df = make_readings_df(
        spark,
        [
            make_reading(offset, temperature_f=value)
            for offset, value in temperatures.items()
        ],
    )
    means = column(
        monitoring.rolling_vitals(readings_df).orderBy("reading_time"),
        "avg_temperature_f",
    )
    assert means == pytest.approx([100.0, 1.7e38, float("inf"), 98.123456], rel=1e-14)


def test_baselines_preserve_full_precision(spark):
    def make_patient_readings(patient_id, values):
        return [
            make_reading(offset, patient_id=patient_id, temperature_f=v)
            for offset, v in enumerate(values)
        ]

    baseline = [98.123456, 98.123459] * 6
    rows = make_patient_readings(
        "varied", [*baseline, 98.1235]
    ) + make_patient_readings("flat", [98.123456] * 12 + [104.0])
    anomaly = collect_single_row(
        monitoring.temperature_anomalies(make_readings_df(spark, rows))
    )
    assert anomaly["z_score"] == pytest.approx(
        (98.1235 - fmean(baseline)) / stdev(baseline), rel=1e-4
    )


def test_dashboard_lookback_defaults_to_current_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wardlens.site._site", Site())
    current_reading = make_reading(
        0, True, patient_id="now", reading_time=datetime.now(timezone.utc)
    )
    input_dir = write_tables(
        tmp_path, monitor_readings=[current_reading, make_reading(0, True)]
    )
    assert column(JOBS["active_alerts"](spark, input_dir), "patient_id") == ["now"]


def test_site_config_loads_from_json(tmp_path):
    path = tmp_path / "site.json"
    path.write_text(
        '{"facility_beds": {"F9": 12}, "frozen_clock": "2026-04-01T02:00:00"}'
    )
    assert Site.load(str(path)) == Site(facility_beds={"F9": 12}, frozen_clock=NOW)
