"""Ingest JSON messages from the bedside monitor feed into the reading history table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, floor, isnull, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions import dates
from wardlens.functions.clinical import VITAL_SIGNS, sirs_alert, sirs_criteria_met
from wardlens.functions.columns import case_when
from wardlens.functions.strict_json import json_string, with_json
from wardlens.sources.schemas import VITAL_SIGN_TYPES
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming.sinks import StreamJob, append_to, append_deduplicated

READING_COLUMNS = (
    "patient_id",
    "facility_name",
    "department",
    "patient_condition",
    "reading_time",
    *VITAL_SIGNS,
)

HISTORY_TABLE = "monitor_history"
LANDED = "landed"

_DEDUP_PERIOD_SECONDS = 600
_CLOCK_SKEW_METRIC = "fast_clocks"

_VITAL_SIGN_FIELDS = ", ".join(
    f"{name}: {dtype.simpleString()}" for name, dtype in VITAL_SIGN_TYPES.items()
)
# Parse patient_id as a variant to distinguish JSON numbers from strings.
_PAYLOAD_TYPE = (
    "struct<patient_id: variant, facility_name: string, department: string, condition: string, "
    f"timestamp: string, {_VITAL_SIGN_FIELDS}>"
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse and score a batch or streaming DataFrame of messages, returning one row per message.

    ``outcome`` is ``landed`` for a JSON object with a patient ID and a valid timestamp. Otherwise
    it holds the rejection reason, and the raw ``body`` is kept. Non-numeric vital signs are null.
    """
    payload = col("payload")
    outcome = case_when(
        [
            (col("patient_id").isNotNull() & col("reading_time").isNotNull(), LANDED),
            (payload.isNull(), "not_a_json_object"),
            (isnull("patient_id"), "no_patient_id"),
        ],
        "bad_timestamp",
    )
    is_landed = col("outcome") == LANDED
    partition_time = when(is_landed, col("reading_time")).otherwise(col("received_at"))
    return (
        with_json(messages, "payload", col("body"), _PAYLOAD_TYPE)
        .withColumns(
            {
                "patient_id": json_string(payload["patient_id"]),
                "facility_name": payload["facility_name"],
                "department": payload["department"],
                "patient_condition": payload["condition"],
                "reading_time": dates.parse_iso_timestamp(payload["timestamp"]),
                **{name: payload[name] for name in VITAL_SIGNS},
            }
        )
        .withColumn("outcome", outcome)
        .select(
            "message_id",
            *READING_COLUMNS,
            sirs_criteria_met().alias("sirs_criteria_met"),
            sirs_alert().alias("sirs_alert"),
            "received_at",
            when(~is_landed, col("body")).alias("body"),
            "outcome",
            dates.utc_date(partition_time).alias("reading_date"),
        )
    )


def land_messages(messages: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append every decoded message to ``monitor_history``, partitioned by outcome and date.

    Valid and rejected messages share one table, so each message is parsed once, both kinds are
    committed atomically and their counts always reconcile with the feed.
    """
    decoded_df = decode_messages(messages)
    return append_to(warehouse, HISTORY_TABLE, decoded_df, ["outcome", "reading_date"])


def landed_readings(history: DataFrame) -> DataFrame:
    """Return the valid readings from the history for use in monitoring snapshots."""
    return history.where(col("outcome") == LANDED).drop("outcome", "body")


def quarantined_messages(history: DataFrame) -> DataFrame:
    """Return the rejected messages with their rejection reason and raw body."""
    rejected = history.where(col("outcome") != LANDED)
    return rejected.select(
        "message_id", "received_at", col("outcome").alias("reason"), "body"
    )


def apply_watermark(readings: DataFrame, lateness: timedelta) -> DataFrame:
    """Add a watermark so a job can evict state that readings within ``lateness`` cannot change.

    Stored output is unaffected, but much later readings may be dropped. Readings timestamped more
    than ``lateness`` after their arrival are filtered out, because a single clock running years
    ahead would advance the watermark past the readings of every other monitor.
    """
    is_plausible = col("reading_time") <= col("received_at") + lateness
    observed_df = readings.observe(
        _CLOCK_SKEW_METRIC, count_if(~is_plausible).alias("readings")
    )
    # Double the delay: one monitor can be `lateness` ahead while another is `lateness` behind.
    delay = dates.format_interval(2 * lateness)
    return observed_df.where(is_plausible).withWatermark("reading_time", delay)


def get_dropped_counts(query: StreamingQuery) -> dict[int, tuple[int, int]]:
    """Return counts of rows dropped by :func:`apply_watermark`, for recent batches with any drops.

    Each batch ID maps to the number of future-dated readings and the number of late rows. Late
    rows are counted after partial aggregation, so readings in the same window and task count once.
    """
    dropped_counts = {}
    for progress in query.recentProgress:
        (future_count,) = progress.observedMetrics.get(_CLOCK_SKEW_METRIC, [0])
        late_count = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        if future_count or late_count:
            dropped_counts[progress.batchId] = (future_count, late_count)
    return dropped_counts


def deduplicate(
    readings: DataFrame, warehouse: Warehouse, lateness: timedelta | None = None
) -> StreamJob:
    """Deduplicate and store readings from an at-least-once feed.

    Rows are duplicates if they differ only in arrival metadata. Readings with a null patient ID or
    reading time are dropped.

    By default, each batch is checked against the stored ten-minute partitions it overlaps, which
    catches duplicates however late they arrive. If ``lateness`` is set, recent readings are tracked
    in streaming state instead and the table is never read.
    """
    table_name = "monitor_readings_unique"
    df = readings if lateness is None else apply_watermark(readings, lateness)
    period = floor(unix_seconds("reading_time") / _DEDUP_PERIOD_SECONDS).alias("period")
    stream = df.dropna(subset=["patient_id", "reading_time"]).select(
        *READING_COLUMNS, period
    )
    if lateness is None:
        job = append_deduplicated(warehouse, table_name, stream, period="period")
    else:
        job = append_to(warehouse, table_name, stream.dropDuplicates(), ["period"])
    return job.presented(table_name, lambda stored_df: stored_df.drop("period"))
