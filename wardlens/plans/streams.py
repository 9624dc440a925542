"""Streaming jobs that process all available input files and then stop.

Rerunning a job with the same ``warehouse`` is incremental: only new files are processed.
Use :func:`start_monitoring` to run the jobs continuously instead.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.dates import utc_date
from wardlens.operators.joins import stack
from wardlens.plans import risk
from wardlens.plans.tables import build_table
from wardlens.session import repartition_for_parallelism
from wardlens.site import current_site
from wardlens.sources.schemas import INPUT_SCHEMAS
from wardlens.sources.warehouse import Location, Warehouse
from wardlens.streaming import dashboards, episodes, ingest, rescoring
from wardlens.streaming.board import Board
from wardlens.streaming.sinks import StreamJob

log = logging.getLogger(__name__)


def stream_land_vitals(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Decode and score monitor messages into the history table, and return all landed readings."""
    readings = ingest.landed_readings(_ingest_history(spark, data_dir, warehouse))
    log.info("%d readings landed so far", readings.count())
    return readings.drop("received_at", "reading_date")


def stream_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Update the history table and return quarantined messages with their rejection reasons."""
    return ingest.quarantined_messages(_ingest_history(spark, data_dir, warehouse))


def stream_dedup_vitals(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Deduplicate redelivered monitor readings and write the result."""
    return _run_available_now(
        partial(ingest.deduplicate, lateness=lateness), spark, data_dir, warehouse
    )


def stream_alert_feed(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Append readings that match the sepsis alert rule to the alert feed."""
    return _run_available_now(dashboards.alert_feed, spark, data_dir, warehouse)


def stream_latest_vitals(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Maintain the latest reading for each monitored patient."""
    return _run_available_now(dashboards.latest_vitals, spark, data_dir, warehouse)


def stream_active_alerts(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Aggregate alerts per patient over five-minute sliding windows."""
    return _run_available_now(dashboards.active_alerts, spark, data_dir, warehouse)


def stream_department_census(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Compute approximate patient counts per department over five-minute sliding windows."""
    return _run_available_now(dashboards.department_census, spark, data_dir, warehouse)


def stream_vital_percentiles(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Estimate heart rate, temperature and SpO2 percentiles per facility and 10-minute window."""
    return _run_available_now(dashboards.vital_percentiles, spark, data_dir, warehouse)


def stream_alert_timeline(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Count sepsis alerts per facility and one-minute window."""
    return _run_available_now(dashboards.alert_timeline, spark, data_dir, warehouse)


def stream_spo2_timeline(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Compute mean oxygen saturation per facility and 30-second window."""
    return _run_available_now(dashboards.spo2_timeline, spark, data_dir, warehouse)


def stream_alert_episodes(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Detect sepsis alert episodes lasting at least 15 minutes."""
    return _run_available_now(episodes.alert_episodes, spark, data_dir, warehouse)


def stream_risk_rescoring(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Rescore stays as vitals arrive, using the saved model or training one if none exists.

    The stays and their other features are rebuilt on every start, so admissions since the model
    was trained are also scored.
    """
    target = Warehouse.at(spark, warehouse)
    stays = build_table(spark, data_dir, risk.TRAINING_TABLE, target)
    vitals = Warehouse.at(spark, data_dir).read_stream("vitals")
    model = risk.load_or_train_model(stays, target)
    return rescoring.rescore_stays(vitals, stays, model, target).catch_up()


def stream_dashboard_refresh(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Ingest monitor messages and refresh the dashboard for each 30-second interval with arrivals.

    Returns the alerts and census from every refresh, ranked by descending severity.
    """
    target = Warehouse.at(spark, warehouse)
    history = _ingest_history(spark, data_dir, target)
    history_stream = target.read_stream(ingest.HISTORY_TABLE, history.schema)
    return _board(data_dir, target, history).follow(history_stream).catch_up()


def refresh_board(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Ingest new messages, refresh the dashboard at ``as_of`` or now, and return its main tiles."""
    target = Warehouse.at(spark, warehouse)
    board = _board(data_dir, target, _ingest_history(spark, data_dir, target))
    return board.refresh([as_of or current_site().now()]).orderBy("tile", "position")


def start_monitoring(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str,
    every: str = "30 seconds",
    lateness: timedelta | None = None,
) -> list[StreamingQuery]:
    """Start long-running queries that ingest monitor messages and update every live table.

    ``lateness`` sets the watermark delay for windowed aggregations, which bounds their state. The
    history table receives every reading regardless of the watermark.
    """
    target = Warehouse.at(spark, warehouse)
    messages = Warehouse.at(spark, data_dir).read_stream("monitor_messages")
    ingest_job = ingest.land_messages(messages, target)
    # The history table must exist before downstream queries can use it as a streaming source.
    history = target.read_stream(ingest_job.name, ingest_job.catch_up().schema)
    dashboard_jobs = dashboards.all_jobs(
        ingest.landed_readings(history), target, lateness
    )
    return [job.start(every) for job in (ingest_job, *dashboard_jobs.values())]


def live_tables(
    spark: SparkSession, warehouse: Warehouse | str, since: datetime | None = None
) -> dict[str, DataFrame]:
    """Return the current live tables by name. Safe to call while another process updates them.

    ``since`` filters to windows that start and episodes that end at or after that time, and skips
    scanning earlier days.
    """
    # The jobs are never started, so a placeholder stream with the right schema can define them.
    placeholder_stream = spark.readStream.format("rate").load()
    null_cols = [
        lit(None).cast(f.dataType).alias(f.name)
        for f in INPUT_SCHEMAS["monitor_readings"]
    ]
    jobs = dashboards.all_jobs(
        placeholder_stream.select(*null_cols), Warehouse.at(spark, warehouse)
    )
    return {name: job.read(since) for name, job in jobs.items()}


def _board(data_dir: str, target: Warehouse, history: DataFrame) -> Board:
    """Build the dashboard from the history table plus any pre-existing readings in ``data_dir``."""
    name = "monitor_readings"
    existing = Warehouse.at(target.spark, data_dir).read_or_empty(
        name, INPUT_SCHEMAS[name]
    )

    def load_readings() -> DataFrame:
        landed = ingest.landed_readings(
            target.read_or_empty(ingest.HISTORY_TABLE, history.schema)
        )
        return stack(
            [existing.withColumn("reading_date", utc_date("reading_time")), landed]
        )

    return Board(target, load_readings, current_site().watchlist)


def _ingest_history(
    spark: SparkSession, data_dir: str, warehouse: Location
) -> DataFrame:
    source = Warehouse.at(spark, data_dir)
    name = "monitor_messages"
    messages = repartition_for_parallelism(
        source.read_stream(name), "message_id", scan=source.read(name)
    )
    return ingest.land_messages(messages, Warehouse.at(spark, warehouse)).catch_up()


def _run_available_now(
    build: Callable[[DataFrame, Warehouse], StreamJob],
    spark: SparkSession,
    data_dir: str,
    warehouse: Location,
) -> DataFrame:
    readings = Warehouse.at(spark, data_dir).read_stream("monitor_readings")
    return build(readings, Warehouse.at(spark, warehouse)).catch_up()
