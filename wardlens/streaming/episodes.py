"""Incrementally sessionize sepsis alerts into runs and store them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, unix_micros, when
from pyspark.sql.types import StructType

from wardlens.functions.dates import from_micros
from wardlens.operators import monitoring
from wardlens.operators.joins import stack
from wardlens.sources.keyed_table import KeyedTable
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming.sinks import StreamJob, for_each_batch

RUNS_TABLE = "live_alert_runs"

_RUNS_SCHEMA = (
    StructType()
    .add("patient_id", "string")
    .add("first_alert", "timestamp")
    .add("last_alert", "timestamp")
    .add("alert_count", "long")
)


def alert_episodes(readings: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain episodes: alert runs lasting at least fifteen minutes, including ongoing ones.

    Runs of any length are stored in a table, which is the stream's only state. Each batch is
    merged with its patients' runs from the date of its earliest alert onward, so late alerts can
    extend or merge runs while on-time batches avoid reading old ones.
    """
    runs = KeyedTable(
        warehouse, RUNS_TABLE, ["patient_id", "first_alert"], _RUNS_SCHEMA, "last_alert"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        bursts = monitoring.alert_bursts(batch_df).drop("window_start").persist()
        try:
            updates_df = bursts
            if (
                min_micros := bursts.agg(F.min(unix_micros("first_alert"))).first()[0]
            ) is not None:
                lookback_start = from_micros(min_micros) - monitoring.EPISODE_GAP
                updates_df = _merge_runs(
                    bursts,
                    _filter_active_runs(runs.read(lookback_start, before=batch_id)),
                )
            runs.upsert(updates_df, batch_id)
        finally:
            bursts.unpersist()

    job = for_each_batch(warehouse, RUNS_TABLE, readings, merge_batch, runs.read)
    return job.presented(
        "live_alert_episodes",
        lambda df: monitoring.sessions_to_episodes(_filter_active_runs(df)),
    )


def _filter_active_runs(runs: DataFrame) -> DataFrame:
    return runs.where(col("alert_count") > 0)


def _merge_runs(bursts: DataFrame, stored_runs: DataFrame) -> DataFrame:
    """Return the runs created or changed by new bursts.

    A run that was merged into another is returned as a tombstone with an ``alert_count`` of 0.
    """
    candidate_runs = stored_runs.join(bursts, "patient_id", "left_semi").withColumn(
        "is_stored", lit(True)
    )
    new_bursts = bursts.withColumn("is_stored", lit(False))
    sessionized_df = monitoring.with_session_number(stack([candidate_runs, new_bursts]))
    segments = sessionized_df.groupBy("patient_id", "run", "first_alert").agg(
        F.max("last_alert").alias("last_alert"),
        F.sum("alert_count").alias("alert_count"),
        bool_or("is_stored").alias("is_stored"),
        bool_or(~col("is_stored")).alias("is_new"),
    )
    run_window = Window.partitionBy("patient_id", "run")
    is_run_start = col("first_alert") == F.min("first_alert").over(run_window)
    run_columns = {
        "is_changed": bool_or("is_new").over(run_window)
        & (is_run_start | col("is_stored")),
        "last_alert": F.max("last_alert").over(run_window),
        "alert_count": when(
            is_run_start, F.sum("alert_count").over(run_window)
        ).otherwise(0),
    }
    return (
        segments.withColumns(run_columns)
        .where("is_changed")
        .select(*_RUNS_SCHEMA.names)
    )
