"""A versioned table on plain files that supports upserts by key."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from wardlens.functions.dates import as_utc, utc_date
from wardlens.sources import files
from wardlens.sources.literals import from_rows
from wardlens.sources.warehouse import Warehouse

_VERSION = "_version"
_DAY = "stored_day"
_MAX_VERSIONS = 2**32


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that exposes the most recently upserted row for each key.

    Each upsert writes a new directory without modifying earlier ones, so it is safe to retry after
    a crash and does not affect concurrent readers. To limit read amplification, every 16th version
    compacts the previous 15, every 256th the previous 255, and so on, making full rewrites less
    frequent as the table grows. Directories are named by their first and last version, so the live
    ones can be found without a listing. Directories that this instance wrote and later compacted
    are deleted after a ``grace`` period that lets in-flight reads finish.

    If ``time_column`` is set, rows are partitioned by its date. Its value must never decrease for
    a given key.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    schema: StructType
    time_column: str | None = None
    merge_every: int = 16
    grace: timedelta = timedelta(hours=1)
    _written: set[range] = field(default_factory=set, init=False, repr=False)
    _covered_at: dict[range, float] = field(
        default_factory=dict, init=False, repr=False
    )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows, one per key. Retrying the same ``version`` is idempotent.

        Versions must be consecutive and start at 0, like streaming batch IDs.
        """
        live_ranges = self._live(before=version)
        if version is None:
            version = live_ranges[-1].stop if live_ranges else 0
        span = 1
        while (version + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        target_range = range(version + 1 - span, version + 1)

        df = df.withColumn(_VERSION, lit(version).cast("long"))
        if to_compact := [
            versions for versions in live_ranges if versions.start in target_range
        ]:
            df = self._newest(df.unionByName(self._load(to_compact)))
        if self.time_column:
            writer = df.withColumn(_DAY, utc_date(self.time_column)).write.partitionBy(
                _DAY
            )
        else:
            writer = df.write
        writer = writer.option("partitionOverwriteMode", "static")
        writer.save(self._folder(target_range), self.warehouse.file_format, "overwrite")

        self._remove_expired(spared=live_ranges)
        self._covered_at.update(
            dict.fromkeys(self._written & {*to_compact}, time.monotonic())
        )
        self._written.difference_update(to_compact)
        self._written.add(target_range)

    def read(
        self, since: datetime | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows, or a snapshot of the table prior to version ``before``.

        ``since`` keeps rows with ``time_column`` at or after that time and prunes earlier date
        partitions.
        """
        live_ranges = self._live(before)
        df = self._load(live_ranges, since if self.time_column else None)
        return (self._newest(df) if len(live_ranges) > 1 else df).select(
            *self.schema.names
        )

    def _folder(self, versions: range) -> str:
        return f"{self.warehouse.path(self.name)}/versions-{versions[0]}-{versions[-1]}"

    def _live(self, before: int | None = None) -> list[range]:
        """Return the committed version ranges not superseded by compaction, oldest first."""
        limit = _MAX_VERSIONS if before is None else before
        span = 1
        while span * self.merge_every <= limit:
            span *= self.merge_every
        live_ranges, start = [], 0
        while span:
            versions = range(start, start + span)
            success_marker = f"{self._folder(versions)}/_SUCCESS"
            if versions.stop <= limit and files.exists(
                self.warehouse.spark, success_marker
            ):
                live_ranges.append(versions)
                start = versions.stop
            else:
                span //= self.merge_every
        return live_ranges

    def _load(
        self, version_ranges: Sequence[range], since: datetime | None = None
    ) -> DataFrame:
        spark = self.warehouse.spark
        schema = StructType(list(self.schema)).add(_VERSION, "long")
        paths = [self._folder(versions) for versions in version_ranges]
        if since:
            partitions = (
                p for path in paths for p in files.matching_paths(spark, f"{path}/*=*")
            )
            paths = [
                p for p in partitions if p.rpartition("=")[2] >= f"{as_utc(since):%F}"
            ]
        if not paths:
            return from_rows(spark, [], schema)
        df = spark.read.load(
            paths, self.warehouse.file_format, schema, recursiveFileLookup=True
        )
        return df.where(col(self.time_column) >= as_utc(since)) if since else df

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.drop(*self.keys).columns), _VERSION)
        return (
            df.groupBy(*self.keys)
            .agg(latest_row.alias("row"))
            .select(*self.keys, "row.*")
        )

    def _remove_expired(self, spared: Sequence[range]) -> None:
        """Delete superseded directories whose grace period has expired.

        Ranges in ``spared`` are retained because a retry of the latest version may need them.
        """
        for versions, compacted_at in list(self._covered_at.items()):
            is_expired = time.monotonic() - compacted_at >= self.grace.total_seconds()
            if is_expired and versions not in spared:
                files.remove(self.warehouse.spark, self._folder(versions))
                del self._covered_at[versions]
