"""Batch snapshots and analyses of bedside readings; see ``streams`` for incremental versions.

Each snapshot's lookback window ends at ``as_of``, which defaults to the current time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from wardlens.operators import monitoring
from wardlens.plans.tables import Tables
from wardlens.site import current_site


def active_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """List patients with a sepsis alert in the last five minutes, highest alert count first."""
    alerts = monitoring.active_alerts(_readings(spark, data_dir), _resolve_as_of(as_of))
    return alerts.orderBy(desc("alert_count"), *monitoring.PATIENT_LOCATION_KEYS)


def alert_patient_count(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count the patients with a sepsis alert in the last five minutes."""
    return monitoring.alert_patient_count(
        _readings(spark, data_dir), _resolve_as_of(as_of)
    )


def department_census(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count monitored, alerting and low-SpO2 patients per department in the last five minutes."""
    census = monitoring.department_census(
        _readings(spark, data_dir), _resolve_as_of(as_of)
    )
    return census.orderBy(
        desc("is_total"), desc("sirs_alerts"), *monitoring.DEPARTMENT_KEYS
    )


def alert_heatmap(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the percentage of patients per department with an alert in the last five minutes."""
    return monitoring.alert_heatmap(_readings(spark, data_dir), _resolve_as_of(as_of))


def vital_percentiles(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute exact vital sign percentiles per facility over the last ten minutes."""
    return monitoring.vital_percentiles(
        _readings(spark, data_dir), _resolve_as_of(as_of)
    )


def alert_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count sepsis alerts per minute and facility over the last 30 minutes."""
    readings = monitoring.filter_recent_readings(
        _readings(spark, data_dir), _resolve_as_of(as_of), monitoring.HALF_HOUR
    )
    return monitoring.alert_timeline(readings)


def spo2_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute mean SpO2 per 30-second window and facility over the last ten minutes."""
    readings = monitoring.filter_recent_readings(
        _readings(spark, data_dir), _resolve_as_of(as_of), monitoring.TEN_MINUTES
    )
    return monitoring.spo2_timeline(readings)


def watchlist_heart_rate(
    spark: SparkSession,
    data_dir: str,
    patient_ids: Sequence[str] | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the last ten minutes of heart rate readings for watchlist patients."""
    watchlist = current_site().watchlist if patient_ids is None else patient_ids
    return monitoring.watchlist_heart_rate(
        _readings(spark, data_dir), watchlist, _resolve_as_of(as_of)
    )


def patient_trend(
    spark: SparkSession, data_dir: str, patient_id: str | None = None
) -> DataFrame:
    """Return one patient's readings in time order, defaulting to the first watchlist patient."""
    patient_id = patient_id or next(iter(current_site().watchlist), None)
    if patient_id is None:
        raise ValueError("give a patient_id, or a site with a watchlist")
    return monitoring.patient_trend(_readings(spark, data_dir), patient_id)


def latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each patient, alerting patients first."""
    latest_readings = monitoring.latest_vitals(_readings(spark, data_dir))
    return latest_readings.orderBy(desc("sirs_alert"), "patient_id")


def reading_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested readings as a health check on the feed."""
    return _readings(spark, data_dir).agg(count("*").alias("reading_count"))


def department_vital_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each vital sign per department over the full history."""
    return monitoring.department_vital_stats(_readings(spark, data_dir))


def rolling_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a five-minute rolling mean of each patient's vital signs."""
    return monitoring.rolling_vitals(_readings(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature outliers relative to the patient's preceding ten minutes of readings."""
    return monitoring.temperature_anomalies(_readings(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sepsis alert episodes lasting at least fifteen minutes, over the full history."""
    return monitoring.alert_episodes(
        monitoring.alert_bursts(_readings(spark, data_dir))
    )


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["monitor_readings"]


def _resolve_as_of(as_of: datetime | None) -> datetime:
    return as_of or current_site().now()
