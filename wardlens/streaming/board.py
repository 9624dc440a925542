"""Monitoring board tiles, computed from received readings and snapshotted at each refresh."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from wardlens.functions.clinical import sirs_alert
from wardlens.functions.dates import as_utc, from_micros, duration_to_micros
from wardlens.operators import monitoring
from wardlens.operators.joins import stack
from wardlens.operators.monitoring import (
    PATIENT_LOCATION_KEYS,
    FIVE_MINUTES,
    HALF_HOUR,
    TEN_MINUTES,
    DEPARTMENT_KEYS,
)
from wardlens.operators.ordering import with_position
from wardlens.session import materialize, run_concurrently
from wardlens.sources.keyed_table import KeyedTable
from wardlens.sources.literals import from_rows
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming.dashboards import REFRESH_INTERVAL
from wardlens.streaming.sinks import StreamJob, for_each_batch

TILES_TABLE = "board_tiles"

_TILES_SCHEMA = (
    "refresh_time timestamp, tile string, position int, facility_name string, department string, "
    "patient_id string, alerts long, avg_hr double, avg_spo2 double"
)
_REFRESH_BATCH_SIZE = 120


class Board:
    """Maintains the tile tables from the current reading history returned by ``load_readings``.

    ``board_tiles`` stores the alerts and census for every refresh. The other ``board_`` tile
    tables hold only the latest refresh.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        load_readings: Callable[[], DataFrame],
        watchlist: Sequence[str],
    ):
        self._warehouse = warehouse
        self._readings = load_readings
        self._watchlist = watchlist
        schema = StructType.fromDDL(_TILES_SCHEMA)
        time_col = "refresh_time"
        self._tiles = KeyedTable(
            warehouse, TILES_TABLE, [time_col, "tile", "position"], schema, time_col
        )
        self._refreshes = KeyedTable(
            warehouse, "board_refreshes", [time_col], schema[:1], time_col
        )

    def follow(self, messages: DataFrame) -> StreamJob:
        """Build a job that refreshes at the end of each 30-second interval that received messages.

        The messages must already be in the history. Out-of-order messages also trigger a recompute
        of the refreshes that should have included them.
        """
        received_micros = unix_micros("received_at")
        refresh_micros = received_micros + pmod(
            -received_micros, lit(duration_to_micros(REFRESH_INTERVAL))
        )

        def refresh_batch(batch_df: DataFrame, _: int) -> None:
            if times := _distinct_times(batch_df.select(refresh_micros)):
                stale_df = self._refreshes.read(min(times)).select(
                    unix_micros("refresh_time")
                )
                self.refresh([*times, *_distinct_times(stale_df)])

        return for_each_batch(
            self._warehouse, TILES_TABLE, messages, refresh_batch, self._tiles.read
        )

    def refresh(self, times: Iterable[datetime]) -> DataFrame:
        """Upsert a tile snapshot as of each given time and return the latest of them."""
        spark = self._warehouse.spark
        sorted_times = sorted(set(map(as_utc, times)))
        for offset in range(0, len(sorted_times), _REFRESH_BATCH_SIZE):
            batch_times = sorted_times[offset : offset + _REFRESH_BATCH_SIZE]
            self._tiles.upsert(ranked_tiles(self._readings(), batch_times))
        self._refreshes.upsert(
            from_rows(spark, zip(sorted_times), self._refreshes.schema)
        )
        if self._refreshes.read(sorted_times[-1]).count() == 1:
            self._show_latest(sorted_times[-1])
        return self._tiles.read(sorted_times[-1]).where(
            col("refresh_time") == sorted_times[-1]
        )

    def _show_latest(self, now: datetime) -> None:
        received_df = self._readings().where(col("received_at") <= now)
        tiles = {
            "alert_count": monitoring.alert_patient_count(received_df, now),
            "latest_vitals": monitoring.latest_vitals(
                monitoring.filter_recent_readings(received_df, now, HALF_HOUR)
            ),
            "watchlist": monitoring.watchlist_heart_rate(
                received_df, self._watchlist, now
            ),
            "spo2_timeline": monitoring.spo2_timeline(
                monitoring.filter_recent_readings(received_df, now, TEN_MINUTES)
            ),
            "heatmap": monitoring.alert_heatmap(received_df, now),
        }
        target = self._warehouse
        run_concurrently(
            target.spark, lambda key: target.write(f"board_{key}", tiles[key]), tiles
        )


def ranked_tiles(readings: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """Compute the alert and census tiles at each UTC time, with ``position`` by descending alerts.

    A refresh includes readings received by the refresh time whose event time is later than five
    minutes before it. Event time has no upper bound, so monitors with fast clocks still alert.
    """
    start = min(times) - FIVE_MINUTES
    if "reading_date" in readings.columns:
        readings = readings.where(col("reading_date") >= start.date())
    matching_refresh_times = F.filter(
        lit(list(times)),
        lambda time: (col("received_at") <= time)
        & (col("reading_time") > time - FIVE_MINUTES),
    )
    partial_aggs = materialize(
        readings.where(
            (col("reading_time") > start) & (col("received_at") <= max(times))
        )
        .withColumn("refresh_time", explode(matching_refresh_times))
        .groupBy("refresh_time", *PATIENT_LOCATION_KEYS, sirs_alert().alias("alerting"))
        .agg(*monitoring.alert_partial_aggregates())
    )
    means = [
        monitoring.combined_mean(*monitoring.ALERT_MEANS[name]).alias(name)
        for name in ("avg_hr", "avg_spo2")
    ]
    alerting_patient_count = count(when(col("alerting"), col("patient_id")))
    alerts = partial_aggs.where("alerting").groupBy(
        "refresh_time", *PATIENT_LOCATION_KEYS
    )
    census = partial_aggs.groupBy("refresh_time", *DEPARTMENT_KEYS)
    tiles = {
        "active_alerts": alerts.agg(F.sum("alert_count").alias("alerts"), *means),
        "department_census": census.agg(alerting_patient_count.alias("alerts"), *means),
    }
    tiles_df = stack(tile.withColumn("tile", lit(name)) for name, tile in tiles.items())
    sort_order = [
        desc("alerts"),
        *map(asc_nulls_last, (*DEPARTMENT_KEYS, "patient_id")),
    ]
    ranked_df = with_position(tiles_df, sort_order, by=["refresh_time", "tile"])
    return ranked_df.to(StructType.fromDDL(_TILES_SCHEMA))


def _distinct_times(micros_df: DataFrame) -> list[datetime]:
    """Collect the distinct refresh times: at most two per minute, regardless of message volume."""
    return [from_micros(value) for (value,) in micros_df.dropna().distinct().collect()]
