"""Streaming jobs that update the monitoring tables as readings arrive.

Monitor clocks can lag by a day, so late readings are always accepted by default. This requires
keeping state for past windows on disk; use :func:`apply_watermark` to bound it.

Every job partially aggregates before the shuffle, so the cost of a hot key (a busy patient or
ward) is bounded by its number of windows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    get,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from wardlens.functions.clinical import sirs_alert
from wardlens.operators import monitoring
from wardlens.operators.monitoring import (
    PATIENT_LOCATION_KEYS,
    FIVE_MINUTES,
    TEN_MINUTES,
    DEPARTMENT_KEYS,
    aggregate_by_window,
)
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming.episodes import alert_episodes
from wardlens.streaming.ingest import apply_watermark
from wardlens.streaming.sinks import StreamJob, append_to, upsert_into

REFRESH_INTERVAL = timedelta(seconds=30)

_FACILITY_WINDOW = ("window_start", "facility_name")


def alert_feed(readings: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append each reading that triggers an alert to the alert feed."""
    return append_to(warehouse, "live_alert_feed", monitoring.alert_feed(readings))


def latest_vitals(readings: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Upsert the latest reading per patient. Late arrivals never overwrite a newer reading."""
    latest_df = monitoring.latest_vitals(readings)
    return upsert_into(warehouse, "live_latest_vitals", latest_df, ["patient_id"])


def active_alerts(readings: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain per-patient alert summaries over five-minute windows sliding every 30 seconds.

    An alert updates only its 30-second partial aggregate, and each window combines ten of those.
    """

    def to_sliding_windows(stored_df: DataFrame) -> DataFrame:
        intervals = stored_df.withColumnRenamed("window_start", "reading_time")
        return aggregate_by_window(
            intervals,
            FIVE_MINUTES,
            PATIENT_LOCATION_KEYS,
            monitoring.alert_final_aggregates(),
            REFRESH_INTERVAL,
        )

    partial_aggs = aggregate_by_window(
        readings.where(sirs_alert()),
        REFRESH_INTERVAL,
        PATIENT_LOCATION_KEYS,
        monitoring.alert_partial_aggregates(),
    )
    job = upsert_into(
        warehouse,
        "live_alert_totals",
        partial_aggs,
        ["window_start", *PATIENT_LOCATION_KEYS],
    )
    return job.presented("live_active_alerts", to_sliding_windows)


def alert_timeline(readings: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain alert counts per facility and one-minute window."""
    counts = monitoring.alert_timeline(readings)
    return upsert_into(warehouse, "live_alert_timeline", counts, _FACILITY_WINDOW)


def spo2_timeline(readings: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain mean oxygen saturation per facility and 30-second window."""
    means = monitoring.spo2_timeline(readings)
    return upsert_into(warehouse, "live_spo2_timeline", means, _FACILITY_WINDOW)


def vital_percentiles(
    readings: DataFrame, warehouse: Warehouse, accuracy: int = 2000
) -> StreamJob:
    """Maintain approximate percentiles per facility and ten-minute window.

    The relative rank error is at most ``1 / accuracy``.
    """
    percents = sorted({percent for _, percent in monitoring.PERCENTILES.values()})

    def estimate_percentile(vital_sign: str, percent: int) -> Column:
        """Request the same percentile list each time so Spark keeps one sketch per vital sign."""
        values = percentile_approx(vital_sign, [p / 100 for p in percents], accuracy)
        return get(values, percents.index(percent)).cast("double")

    estimates = [
        estimate_percentile(*spec).alias(name)
        for name, spec in monitoring.PERCENTILES.items()
    ]
    aggregates = [count("*").alias("reading_count"), *estimates]
    percentiles = aggregate_by_window(
        readings, TEN_MINUTES, ["facility_name"], aggregates
    )
    return upsert_into(
        warehouse, "live_vital_percentiles", percentiles, _FACILITY_WINDOW
    )


def department_census(readings: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain per-department patient counts over five-minute windows sliding every 30 seconds.

    A reading updates the theta sketch for its 30-second interval instead of ten overlapping
    windows, and each window is the union of ten sketches. Sketches have a bounded size, are exact
    up to 4,096 patients and have a standard error of 1.6 percent above that.
    """
    id_cols = monitoring.census_patient_ids()
    # Hash the IDs because sketches ignore empty strings and process numbers faster.
    sketches = [
        theta_sketch_agg(when(patient_id.isNotNull(), xxhash64(patient_id))).alias(name)
        for name, patient_id in id_cols.items()
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name)).alias(name) for name in id_cols
    ]

    def to_sliding_windows(stored_df: DataFrame) -> DataFrame:
        intervals = stored_df.withColumnRenamed("window_start", "reading_time")
        return aggregate_by_window(
            intervals, FIVE_MINUTES, DEPARTMENT_KEYS, estimates, REFRESH_INTERVAL
        )

    partial_aggs = aggregate_by_window(
        readings, REFRESH_INTERVAL, DEPARTMENT_KEYS, sketches
    )
    job = upsert_into(
        warehouse,
        "live_census_sketches",
        partial_aggs,
        ["window_start", *DEPARTMENT_KEYS],
    )
    return job.presented("live_department_census", to_sliding_windows)


def all_jobs(
    readings: DataFrame, warehouse: Warehouse, lateness: timedelta | None = None
) -> dict[str, StreamJob]:
    """Return the job for each live table, keyed by table name, without starting any."""
    window_input = readings if lateness is None else apply_watermark(readings, lateness)
    jobs = [
        alert_feed(readings, warehouse),
        latest_vitals(readings, warehouse),
        active_alerts(window_input, warehouse),
        alert_timeline(window_input, warehouse),
        spo2_timeline(window_input, warehouse),
        vital_percentiles(window_input, warehouse),
        department_census(window_input, warehouse),
        alert_episodes(readings, warehouse),
    ]
    return {job.name: job for job in jobs}
