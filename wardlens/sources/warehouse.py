"""Read and write named tables under a root directory."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardlens.session import new_run_dir
from wardlens.sources import files
from wardlens.sources.literals import from_rows
from wardlens.sources.schemas import INPUT_SCHEMAS

BATCH_BYTES_PER_CORE = 512 * 1024 * 1024

_PARQUET_CODEC = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``<root>/<name>.<file_format>``, each as a single file or a directory.

    Written tables can be read with ``spark.table``: as ``<database>.<name>`` in the catalog if a
    database is set, otherwise as a temporary view in the current session. ``partitions`` maps
    table names to their partition columns.
    """

    spark: SparkSession
    root: str
    database: str | None = None
    file_format: str = "parquet"
    partitions: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, location: Location) -> Warehouse:
        """Return the warehouse at ``location``, defaulting to a new one in shared storage."""
        if isinstance(location, Warehouse):
            return location
        return cls(spark, str(location or new_run_dir(spark)).rstrip("/"))

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{name}.{self.file_format}"

    def holds(self, name: str) -> bool:
        """Return whether the table exists in this warehouse."""
        return files.exists(self.spark, self.path(name))

    def names(self) -> set[str]:
        """Return the names of all tables in this warehouse."""
        paths = files.matching_paths(self.spark, self.path("*"))
        return {PurePosixPath(path).stem for path in paths}

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Input tables default to their declared schema."""
        schema = schema or INPUT_SCHEMAS.get(name)
        df = self.spark.read.load(self.path(name), self.file_format, schema)
        return df.select(*schema.names) if schema else df

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(name, schema)
            if self.holds(name)
            else from_rows(self.spark, [], schema)
        )

    def read_stream(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table as a streaming file source.

        A large backlog is split into micro-batches, so an interruption loses only the current
        batch's work. Files are processed regardless of age; by default, Spark would skip those
        more than a week older than the newest file.
        """
        cores = self.spark.sparkContext.defaultParallelism
        options = {
            "maxBytesPerTrigger": cores * BATCH_BYTES_PER_CORE,
            "maxFileAge": "36500d",
        }
        path = self.path(name)
        if files.is_file(self.spark, path):
            # The streaming file source rejects a single-file path but accepts a matching glob.
            path = f"{self.root}/{{{name}.{self.file_format}}}"
        schema = schema or INPUT_SCHEMAS[name]
        return self.spark.readStream.load(path, self.file_format, schema, **options)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, register it by name and return a DataFrame over the written data.

        Parquet is compressed with Zstandard unless the session configures another codec.
        """
        partition_by = self.partitions.get(name, ())
        writer = (
            df.write.format(self.file_format)
            .mode("overwrite")
            .partitionBy(*partition_by)
        )
        # Dynamic overwrite would leave stale partitions that are absent from the new data.
        writer = writer.option("partitionOverwriteMode", "static")
        if self.file_format == "parquet":
            writer = writer.option(
                "compression", self.spark.conf.get(_PARQUET_CODEC, "zstd")
            )
        if self.database:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [self.database]
            )
            # The catalog would resolve a relative path against its own directory, so qualify it.
            location = files.qualify_path(self.spark, self.path(name))
            writer.saveAsTable(f"{self.database}.{name}", path=location)
        else:
            writer.save(self.path(name))
        if partition_by and not files.matching_paths(
            self.spark, f"{self.path(name)}/*=*"
        ):
            # An empty partitioned write leaves no file with the schema, so rewrite unpartitioned.
            return replace(self, partitions={}).write(name, df.limit(0))

        stored_df = self.read(name, df.schema)
        if not self.database:
            stored_df.createOrReplaceTempView(name)
        return stored_df

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table, creating it if it does not exist.

        Each call writes to a unique ``append_id`` partition nested under the other partitions.
        Spark's append mode shares one staging directory between writes, so it also commits files
        left by a killed write. Dynamic partition overwrite stages each write separately.
        """
        writer = df.withColumn("append_id", lit(str(uuid.uuid4()))).write
        writer = writer.partitionBy(*partition_by, "append_id").mode("overwrite")
        writer.save(self.path(name), self.file_format, partitionOverwriteMode="dynamic")

    def read_partitions(
        self,
        name: str,
        schema: StructType,
        partition_column: str,
        values: Iterable[int],
    ) -> DataFrame:
        """Read the given partitions of a table without listing the others."""
        candidate_paths = (
            f"{self.path(name)}/{partition_column}={value}" for value in values
        )
        paths = [path for path in candidate_paths if files.exists(self.spark, path)]
        if not paths:
            return from_rows(self.spark, [], schema)
        df = self.spark.read.load(
            paths, self.file_format, schema, basePath=self.path(name)
        )
        return df.select(*schema.names)


Location = Warehouse | str | None
