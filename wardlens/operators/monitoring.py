"""Dashboard snapshots and analyses over the history of bedside readings.

Snapshots look back from an explicit ``as_of`` time instead of the wall clock, so they are
reproducible. Redelivered readings are not deduplicated, and late readings are included.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    isnan,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_micros,
    when,
)

from wardlens.functions.clinical import VITAL_SIGNS, sirs_alert, sirs_criteria_met
from wardlens.functions.columns import alias_columns
from wardlens.functions.dates import as_utc, format_interval, duration_to_micros
from wardlens.functions.exact import (
    TEMPERATURE_SCALE,
    PartialMean,
    percent,
    rounded_mean,
    sample_variance,
    split_fixed_point,
)
from wardlens.operators.grouping import OVERALL, aggregate_grouping_sets, summary_rows
from wardlens.operators.joins import lookup
from wardlens.operators.trailing import HOT_KEY_ROW_THRESHOLD, trailing_sums

FIVE_MINUTES = timedelta(minutes=5)
TEN_MINUTES = timedelta(minutes=10)
HALF_HOUR = timedelta(minutes=30)
EPISODE_GAP = timedelta(seconds=60)
MIN_EPISODE_DURATION = timedelta(minutes=15)
CRITICAL_SPO2 = 90

PATIENT_LOCATION_KEYS = ("patient_id", "facility_name", "department")
DEPARTMENT_KEYS = ("facility_name", "department")

# Alert summary means: output column -> (vital sign, decimal places).
ALERT_MEANS = {
    "avg_hr": ("heart_rate", 0),
    "avg_temp": ("temperature_f", 1),
    "avg_rr": ("respiratory_rate", 0),
    "avg_spo2": ("spo2_percent", 0),
}

_UNITS = {
    sign: TEMPERATURE_SCALE if sign == "temperature_f" else 1 for sign in VITAL_SIGNS
}

# Dashboard percentiles: output column -> (vital sign, percentile).
PERCENTILES = {
    "hr_p50": ("heart_rate", 50),
    "hr_p95": ("heart_rate", 95),
    "temp_p50": ("temperature_f", 50),
    "temp_p95": ("temperature_f", 95),
    "spo2_p5": ("spo2_percent", 5),
    "spo2_p50": ("spo2_percent", 50),
}


def filter_recent_readings(
    readings: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Return the readings in ``(as_of - lookback, as_of]``. A naive ``as_of`` is treated as UTC.

    If the input is partitioned by ``reading_date``, partitions outside the range are pruned.
    """
    end = as_utc(as_of)
    start = end - lookback
    if "reading_date" in readings.columns:
        readings = readings.where(col("reading_date").between(start.date(), end.date()))
    return readings.where((col("reading_time") > start) & (col("reading_time") <= end))


def aggregate_by_window(
    readings: DataFrame,
    length: timedelta,
    keys: Iterable[str],
    aggregates: Iterable[Column],
    every: timedelta | None = None,
) -> DataFrame:
    """Aggregate batch or streaming readings by event-time window, identified by ``window_start``.

    Windows are tumbling by default, and overlap if the slide ``every`` is shorter than ``length``.
    """
    window = F.window(
        "reading_time", format_interval(length), format_interval(every or length)
    )
    grouped = readings.groupBy(window, *keys).agg(*aggregates)
    return grouped.select(col("window.start").alias("window_start"), "*").drop("window")


def alert_feed(readings: DataFrame) -> DataFrame:
    """Return the readings that meet the sepsis alert rule, with the vital signs the rule uses."""
    return readings.where(sirs_alert()).select(
        "patient_id",
        "department",
        "reading_time",
        "temperature_f",
        "heart_rate",
        "respiratory_rate",
        sirs_criteria_met().alias("sirs_criteria_met"),
    )


def latest_vitals(readings: DataFrame) -> DataFrame:
    """Return each patient's latest reading, breaking ties by latest arrival, then larger values."""
    output_cols = [
        *DEPARTMENT_KEYS,
        *(sign for sign in VITAL_SIGNS if sign != "pain_level"),
    ]
    return (
        readings.dropna(subset=["patient_id", "reading_time"])
        .groupBy("patient_id")
        .agg(F.max(struct("reading_time", "received_at", *output_cols)).alias("newest"))
        .select(
            "newest.reading_time",
            "patient_id",
            *(f"newest.{name}" for name in output_cols),
        )
        .withColumn("sirs_alert", sirs_alert())
    )


def alert_partial_aggregates() -> list[Column]:
    """Build partial aggregates over alerts, to be merged by :func:`alert_final_aggregates`."""
    aggregates = {"latest_reading": F.max("reading_time"), "alert_count": F.count("*")}
    return alias_columns(
        aggregates
        | vital_partial_aggregates([sign for sign, _ in ALERT_MEANS.values()])
    )


def alert_final_aggregates() -> list[Column]:
    """Build aggregates that merge :func:`alert_partial_aggregates` rows into an alert summary."""
    return [
        F.max("latest_reading").alias("latest_reading"),
        *(combined_mean(*spec).alias(name) for name, spec in ALERT_MEANS.items()),
        F.sum("alert_count").alias("alert_count"),
    ]


def vital_partial_aggregates(signs: Sequence[str]) -> dict[str, Column]:
    """Build the partial aggregates for each vital sign's mean, keyed by column name."""
    partials = (PartialMean.of(sign, _UNITS[sign]).as_columns(sign) for sign in signs)
    return {name: expr for columns in partials for name, expr in columns.items()}


def combined_mean(sign: str, places: int) -> Column:
    """Aggregate :func:`vital_partial_aggregates` rows into the rounded mean of a vital sign."""
    return PartialMean.stored(sign, _UNITS[sign], F.sum).rounded_mean(places)


def active_alerts(
    readings: DataFrame, as_of: datetime, lookback: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Return the patients with recent sepsis alerts and their mean vitals over those alerts."""
    alerts = filter_recent_readings(readings, as_of, lookback).where(sirs_alert())
    return (
        alerts.groupBy(*PATIENT_LOCATION_KEYS)
        .agg(*alert_partial_aggregates())
        .groupBy(*PATIENT_LOCATION_KEYS)
        .agg(*alert_final_aggregates())
    )


def alert_patient_count(
    readings: DataFrame, as_of: datetime, lookback: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Count the distinct patients with a recent sepsis alert."""
    alerts = filter_recent_readings(readings, as_of, lookback).where(sirs_alert())
    return alerts.agg(count_distinct("patient_id").alias("alert_patients"))


def census_patient_ids() -> dict[str, Column]:
    """Map each census metric to a patient id column that is null for non-qualifying readings."""
    patient_id = col("patient_id")
    return {
        "patient_count": patient_id,
        "sirs_alerts": when(sirs_alert(), patient_id),
        "critical_spo2": when(col("spo2_percent") < CRITICAL_SPO2, patient_id),
    }


def department_census(
    readings: DataFrame, as_of: datetime, lookback: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Count monitored, alerting and low-SpO2 patients per department, plus a network total row.

    A transferred patient is counted in each department but only once in the network total.
    """
    patient_flags = {
        name: F.count(expr) > 0 for name, expr in census_patient_ids().items()
    }
    partials = vital_partial_aggregates(["heart_rate", "spo2_percent"])
    per_patient = (
        filter_recent_readings(readings, as_of, lookback)
        .groupBy(*PATIENT_LOCATION_KEYS)
        .agg(*alias_columns(patient_flags | partials))
    )
    counts = {
        name: count_distinct(when(col(name), col("patient_id")))
        for name in patient_flags
    }
    aggregates = [
        *alias_columns(counts),
        percent(counts["sirs_alerts"], counts["patient_count"]).alias("alert_pct"),
        combined_mean("heart_rate", places=0).alias("avg_hr"),
        combined_mean("spo2_percent", places=0).alias("avg_spo2"),
    ]
    census = aggregate_grouping_sets(
        per_patient, {"department": DEPARTMENT_KEYS}, aggregates
    )
    return census.select((col("breakdown") == OVERALL).alias("is_total"), "*").drop(
        "breakdown"
    )


def alert_heatmap(
    readings: DataFrame, as_of: datetime, lookback: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute the percentage of recently monitored patients with an alert, per department."""
    patient_count = F.count("patient_id")
    alerted_count = F.count(when(col("alerted"), col("patient_id")))
    return (
        filter_recent_readings(readings, as_of, lookback)
        .groupBy(*PATIENT_LOCATION_KEYS)
        .agg(bool_or(sirs_alert()).alias("alerted"))
        .groupBy(*DEPARTMENT_KEYS)
        .agg(
            patient_count.alias("total_patients"),
            alerted_count.alias("sirs_alerts"),
            percent(alerted_count, patient_count).alias("alert_pct"),
        )
    )


def vital_percentiles(
    readings: DataFrame, as_of: datetime, lookback: timedelta = TEN_MINUTES
) -> DataFrame:
    """Compute per-facility percentiles of recent heart rate, temperature and SpO2.

    Monitor values have low cardinality, so exact nearest-rank percentiles are computed from a
    histogram without sorting the readings.
    """
    signs = list(dict.fromkeys(sign for sign, _ in PERCENTILES.values()))
    histogram = (
        filter_recent_readings(readings, as_of, lookback)
        .unpivot("facility_name", signs, "sign", "value")
        .groupBy("facility_name", "sign", "value")
        .agg(F.count("value").alias("count"))
    )
    sign_window = Window.partitionBy("facility_name", "sign")
    cumulative = histogram.withColumns(
        {
            "at_or_below": F.sum("count").over(sign_window.orderBy("value")),
            "total": F.sum("count").over(sign_window),
        }
    )

    def compute_percentile(sign: str, pct: int) -> Column:
        meets_rank = col("at_or_below") * 100 >= col("total") * pct
        return F.min(when((col("sign") == sign) & meets_rank, col("value")))

    return cumulative.groupBy("facility_name").agg(
        *(compute_percentile(*spec).alias(name) for name, spec in PERCENTILES.items())
    )


def alert_timeline(
    readings: DataFrame, interval: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Count sepsis alerts per facility and time window. Windows with no alerts are omitted."""
    alerts = readings.where(sirs_alert())
    return aggregate_by_window(
        alerts, interval, ["facility_name"], [F.count("*").alias("alert_count")]
    )


def spo2_timeline(
    readings: DataFrame, interval: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Compute the reading count and mean SpO2 per facility and time window."""
    aggregates = [
        F.count("*").alias("reading_count"),
        rounded_mean("spo2_percent", places=1).alias("avg_spo2"),
    ]
    return aggregate_by_window(readings, interval, ["facility_name"], aggregates)


def patient_trend(readings: DataFrame, patient_id: str) -> DataFrame:
    """Return one patient's full history of vital signs and alerts, ordered by reading time."""
    return (
        readings.where(col("patient_id") == patient_id)
        .select(
            "reading_time",
            "heart_rate",
            "temperature_f",
            "respiratory_rate",
            "spo2_percent",
            sirs_alert().alias("sirs_alert"),
        )
        .orderBy("reading_time")
    )


def watchlist_heart_rate(
    readings: DataFrame,
    watchlist: Iterable[str] | DataFrame,
    as_of: datetime,
    lookback: timedelta = TEN_MINUTES,
) -> DataFrame:
    """Return recent heart rates for a list of patient ids or a DataFrame with ``patient_id``."""
    recent = filter_recent_readings(readings, as_of, lookback)
    if isinstance(watchlist, DataFrame):
        matched = lookup(
            recent, watchlist.select("patient_id"), "patient_id", how="left_semi"
        )
    else:
        matched = recent.where(col("patient_id").isin(*watchlist))
    return matched.select("reading_time", "patient_id", "heart_rate")


def department_vital_stats(readings: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per department and vital sign."""
    statistics = {
        sign: {
            "value_count": F.count(sign),
            "mean_value": avg(sign),
            "stddev_value": stddev_samp(sign),
            "min_value": F.min(sign).cast("double"),
            "max_value": F.max(sign).cast("double"),
        }
        for sign in VITAL_SIGNS
    }
    return summary_rows(readings, "vital_sign", statistics, by=["department"])


def rolling_vitals(
    readings: DataFrame,
    lookback: timedelta = FIVE_MINUTES,
    busy_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Compute each vital sign's rolling mean over ``lookback``, per patient and reading time."""
    aggregates = {
        "reading_count": F.count("*"),
        **vital_partial_aggregates(VITAL_SIGNS),
    }
    means = [
        PartialMean.stored(sign, _UNITS[sign]).mean().alias(f"avg_{sign}")
        for sign in VITAL_SIGNS
    ]
    has_remainder = split_fixed_point("temperature_f", TEMPERATURE_SCALE)[1] != 0
    sums = trailing_sums(
        readings,
        "patient_id",
        "reading_time",
        aggregates,
        lookback,
        busy_rows=busy_rows,
        inexact=has_remainder,
    )
    return sums.select("patient_id", "reading_time", "reading_count", *means)


def temperature_anomalies(
    readings: DataFrame,
    lookback: timedelta = TEN_MINUTES,
    z_threshold: float = 3.0,
    min_baseline: int = 10,
    busy_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Find temperatures more than ``z_threshold`` standard deviations from the patient's baseline.

    The baseline is the ``lookback`` window before the reading. It must contain at least
    ``min_baseline`` values and have nonzero variance.
    """
    scaled, remainder = split_fixed_point("temperature_f", TEMPERATURE_SCALE)
    # The remainder's contribution to the squared temperature: (a + r)^2 - a^2 = r * (2a + r).
    square_remainder = remainder * (2 * scaled / TEMPERATURE_SCALE + remainder)
    power_sums = {
        **vital_partial_aggregates(["temperature_f"]),
        "squares": F.sum(scaled.cast("decimal(19,0)") * scaled),
        "rest_of_squares": F.sum(square_remainder),
        "rounding_noise": F.sum(F.abs(square_remainder) * 1e-12),
    }
    baselines = trailing_sums(
        readings.dropna(subset="temperature_f"),
        "patient_id",
        "reading_time",
        power_sums,
        lookback,
        include_now=False,
        details=["temperature_f"],
        busy_rows=busy_rows,
        inexact=remainder != 0,
    )
    totals = PartialMean.stored("temperature_f", TEMPERATURE_SCALE)
    count = totals.count
    squared_sum_remainder = totals.rest * (
        2 * totals.steps / TEMPERATURE_SCALE + totals.rest
    )
    remainder_correction = col("rest_of_squares") - try_divide(
        squared_sum_remainder, count
    )
    variance = (
        sample_variance(count, totals.steps, col("squares")) / TEMPERATURE_SCALE**2
    )
    variance += try_divide(remainder_correction, count - 1)
    z_score = try_divide(col("temperature_f") - col("baseline_mean"), "baseline_stddev")
    return (
        baselines.where(
            (count >= min_baseline) & (variance * count > col("rounding_noise"))
        )
        .select(
            "patient_id",
            "reading_time",
            "temperature_f",
            count.alias("baseline_count"),
            totals.mean().alias("baseline_mean"),
            sqrt(variance).alias("baseline_stddev"),
        )
        .withColumn("z_score", z_score)
        # Compare at six decimals so floating-point error cannot flag a score at the threshold.
        .where((F.abs("z_score") >= z_threshold + 0.5e-6) & ~isnan("z_score"))
    )


def alert_bursts(readings: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Pre-aggregate each patient's alerts into tumbling windows of length ``gap``.

    Alerts in the same window always belong to the same episode, so episodes can be built from
    these rows alone. The number of rows per patient per day is bounded.
    """
    aggregates = [
        F.min("reading_time").alias("first_alert"),
        F.max("reading_time").alias("last_alert"),
        F.count("*").alias("alert_count"),
    ]
    alerts = readings.where(sirs_alert()).dropna(subset="patient_id")
    return aggregate_by_window(alerts, gap, ["patient_id"], aggregates)


def with_session_number(bursts: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Sessionize each patient's bursts, adding the session number as ``run``.

    Bursts that overlap or are at most ``gap`` apart belong to the same session.
    """
    patient_window = Window.partitionBy("patient_id").orderBy(
        "first_alert", "last_alert"
    )
    previous_end = F.max("last_alert").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = bursts.withColumn(
        "pause", unix_micros("first_alert") - unix_micros(previous_end)
    )
    session_number = count_if(col("pause") > duration_to_micros(gap)).over(
        patient_window
    )
    return with_gaps.withColumn("run", session_number).drop("pause")


def sessions_to_episodes(
    sessions: DataFrame, min_duration: timedelta = MIN_EPISODE_DURATION
) -> DataFrame:
    """Return the alert sessions lasting at least ``min_duration`` as episodes."""
    duration_micros = unix_micros("last_alert") - unix_micros("first_alert")
    return sessions.where(duration_micros >= duration_to_micros(min_duration)).select(
        "patient_id",
        col("first_alert").alias("episode_start"),
        col("last_alert").alias("episode_end"),
        "alert_count",
    )


def alert_episodes(
    bursts: DataFrame,
    gap: timedelta = EPISODE_GAP,
    min_duration: timedelta = MIN_EPISODE_DURATION,
) -> DataFrame:
    """Sessionize the output of :func:`alert_bursts` into episodes.

    An episode is a series of alerts at most ``gap`` apart that lasts at least ``min_duration``.
    """
    aggregates = [
        F.min("first_alert").alias("first_alert"),
        F.max("last_alert").alias("last_alert"),
        F.sum("alert_count").alias("alert_count"),
    ]
    sessions = (
        with_session_number(bursts, gap).groupBy("patient_id", "run").agg(*aggregates)
    )
    return sessions_to_episodes(sessions, min_duration)
