"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, pmod, xxhash64
from pyspark.sql.types import StructType

from wardlens.llm.arrays import iter_chunk_slices
from wardlens.session import new_run_dir, unless_set
from wardlens.sources import files

CHUNK_BYTES = 1 << 20

_PARTITIONS_PER_SMALL_FILE = 16
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_STAGED_FOLDERS: ContextVar[list[str]] = ContextVar("staged_folders")


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, releasing its upstream shuffle files."""
    spark = df.sparkSession
    staging_dir = new_run_dir(df.sparkSession)
    with unless_set(spark, _DROP_SHUFFLE_FILES):
        df.write.parquet(staging_dir)
    _STAGED_FOLDERS.get([]).append(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)


def stage_small_table(df: DataFrame) -> DataFrame:
    """Stage a table much smaller than the corpus, using fewer partitions to avoid small files."""
    return staged(
        df.repartition(math.ceil(shuffle_partitions(df) / _PARTITIONS_PER_SMALL_FILE))
    )


def keeping_only_the_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an operator to stage its result and then delete its intermediate staged tables."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        staging_dirs: list[str] = []
        token = _STAGED_FOLDERS.set(staging_dirs)
        try:
            result = operator(*args, **kwargs)
        finally:
            _STAGED_FOLDERS.reset(token)
        staged_result = stage_small_table(result)
        for staging_dir in staging_dirs:
            files.remove(staged_result.sparkSession, staging_dir)
        return staged_result

    return wrapper


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 4 MB, unless already configured, and return ``df``.

    Each task holds several copies of a batch outside the JVM heap. The setting must persist after
    this call because it is only read when the caller runs the query.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES, "4m")
    return df


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with temporary columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def valid_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and malformed UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not exist in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def map_chunks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to Arrow batches containing about ``max_bytes`` of ``text`` each."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], max_bytes):
                yield transform(batch[chunk])

    return with_small_arrow_batches(df).mapInArrow(transform_batches, schema)


def with_min_per_key(
    df: DataFrame, key: str, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum ``value`` among rows with the same non-null ``key``.

    Each key is salted across all shuffle partitions to handle arbitrary skew.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(value), lit(shuffle_partitions(df))))
    salt_mins = salted.groupBy(key, "_salt").agg(F.min(value).alias(output_col))
    key_mins = salt_mins.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key))
    )
    return salted.join(key_mins, [key, "_salt"]).drop("_salt")
