"""Streaming sinks that write to warehouse tables with exactly-once semantics across restarts.

Each job checkpoints its progress and state in the same warehouse as its table, so rerunning it
against that warehouse resumes from the last checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlens.functions.dates import as_utc
from wardlens.session import is_local, materialize, unless_set
from wardlens.sources.keyed_table import KeyedTable
from wardlens.sources.literals import from_rows
from wardlens.sources.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]

# A streaming query keeps the settings it was started with.
STREAM_SETTINGS = {
    # Keep state on executor disks and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # By default a task falls back to sort-based aggregation at 128 sketches, which is fewer than
    # the number of wards.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "20000",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes to a table; ``read`` returns the rows written so far.

    If the table is partitioned by time, passing a timestamp to ``read`` returns only the rows at
    or after it.
    """

    warehouse: Warehouse
    name: str
    writer: DataStreamWriter
    read: Callable[..., DataFrame]

    def start(self, interval: str = "30 seconds") -> StreamingQuery:
        """Start the query in the background with the given processing-time trigger interval."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, register the result as a temp view and return it."""
        self._start(availableNow=True).awaitTermination()
        result = self.read()
        result.createOrReplaceTempView(self.name)
        return result

    def presented(self, name: str, transform: Transform) -> StreamJob:
        """Return a copy of this job, named ``name``, that applies ``transform`` on read."""

        def read(since: datetime | None = None) -> DataFrame:
            df = transform(self.read(since))
            # Drop windows that start before `since`, as they would be incomplete.
            is_windowed = since and "window_start" in df.columns
            return df.where(col("window_start") >= as_utc(since)) if is_windowed else df

        return replace(self, name=name, read=read)

    def _start(self, **trigger) -> StreamingQuery:
        spark = self.warehouse.spark
        settings = dict(STREAM_SETTINGS)
        if is_local(spark):
            # State store partitions are never coalesced, and each commits files every micro-batch.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with unless_set(spark, settings):
            return self.writer.trigger(**trigger).start()


def append_to(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    partition_by: Sequence[str] = (),
) -> StreamJob:
    """Append every row, creating the table if it is missing."""
    writer = _checkpointed_writer(warehouse, name, stream_df).format(
        warehouse.file_format
    )
    writer = writer.option("path", warehouse.path(name)).partitionBy(*partition_by)
    return StreamJob(
        warehouse, name, writer, _full_table_reader(warehouse, name, stream_df)
    )


def append_deduplicated(
    warehouse: Warehouse, name: str, stream_df: DataFrame, period: str
) -> StreamJob:
    """Append each distinct row once, no matter how late its duplicates arrive.

    Rows are deduplicated against the target table, so there is no streaming state to grow and
    replaying a micro-batch is idempotent. The table is partitioned by the calendar column
    ``period``, and each micro-batch is compared only with the partitions it affects.
    """

    def append_batch(batch_df: DataFrame, _: int) -> None:
        new_df = batch_df.distinct()
        if warehouse.holds(name):
            new_df = materialize(new_df)
            batch_periods = [
                row[period] for row in new_df.select(period).distinct().collect()
            ]
            existing_df = warehouse.read_partitions(
                name, stream_df.schema, period, batch_periods
            )
            new_df = new_df.subtract(existing_df)
        warehouse.append(name, new_df.hint("rebalance", period), partition_by=[period])

    read = _full_table_reader(warehouse, name, stream_df)
    return for_each_batch(warehouse, name, stream_df, append_batch, read)


def upsert_into(
    warehouse: Warehouse,
    name: str,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    finish: Transform = lambda df: df,
) -> StreamJob:
    """Upsert the changed rows of a streaming aggregate, keeping one current row per key.

    ``finish`` transforms each micro-batch of changed rows before it is written. If ``keys``
    includes ``window_start``, the table is partitioned by that column's date.
    """
    schema = finish(from_rows(warehouse.spark, [], aggregate_df.schema)).schema
    time_column = "window_start" if "window_start" in keys else None
    table = KeyedTable(warehouse, name, keys, schema, time_column)

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        table.upsert(finish(changes_df), batch_id)

    return for_each_batch(warehouse, name, aggregate_df, upsert_batch, table.read)


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    read: Callable[..., DataFrame],
) -> StreamJob:
    """Pass each micro-batch of new or changed rows to ``write_batch``, which must be idempotent."""
    writer = (
        _checkpointed_writer(warehouse, name, stream_df)
        .outputMode("update")
        .foreachBatch(write_batch)
    )
    return StreamJob(warehouse, name, writer, read)


def _full_table_reader(
    warehouse: Warehouse, name: str, stream_df: DataFrame
) -> Callable[..., DataFrame]:
    return lambda since=None: warehouse.read_or_empty(name, stream_df.schema)


def _checkpointed_writer(
    warehouse: Warehouse, name: str, stream_df: DataFrame
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
    )
