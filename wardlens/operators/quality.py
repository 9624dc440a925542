"""Data-quality checks: completeness, referential integrity, uniqueness and plausible ranges."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    map_from_arrays,
    map_values,
    size,
)

from wardlens.functions.columns import case_when, null_to_zero
from wardlens.functions.exact import percent
from wardlens.operators.grouping import summary_rows
from wardlens.operators.joins import (
    broadcast_if_small,
    estimate_broadcast_size,
    lookup,
    stack,
)
from wardlens.session import materialize, run_concurrently
from wardlens.sources.literals import from_rows

log = logging.getLogger(__name__)

# Plausible (min, max) values for each charted vital sign.
CHARTED_RANGES = {
    "heart_rate": (40, 180),
    "systolic_bp": (70, 220),
    "diastolic_bp": (40, 130),
    "temperature_f": (95, 106),
    "respiratory_rate": (8, 40),
    "spo2_percent": (70, 100),
    "pain_level": (0, 10),
}
# Bedside monitor data includes patients in shock, whose blood pressure is lower.
MONITOR_RANGES = {**CHARTED_RANGES, "systolic_bp": (60, 220)}

_AUDIT_SCHEMA = (
    "table_name string, row_count long, column_count int, null_columns int, "
    "max_null_pct double, status string"
)


def union_check_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-table results of a check, adding ``table_name`` as the first column."""
    return stack(
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table."""
    return union_check_results(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()}
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: row count, null count and, for strings, total character count."""

    def build_metrics(name: str, dtype: str) -> dict[str, Column]:
        chars = (
            null_to_zero(F.sum(length(name)))
            if dtype == "string"
            else lit(None).cast("long")
        )
        return {
            "row_count": count("*"),
            "null_count": _count_nulls(name),
            "total_chars": chars,
        }

    return summary_rows(
        df,
        "column_name",
        {name: build_metrics(name, dtype) for name, dtype in df.dtypes},
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Grade the columns that contain nulls: red above 20% null, yellow above 5%, else green."""
    null_pct = percent("null_count", "row_count")
    grade = case_when([(null_pct > 20, "red"), (null_pct > 5, "yellow")], "green")
    return (
        _null_counts(df)
        .select("row_count", explode("nulls").alias("column_name", "null_count"))
        .where(col("null_count") > 0)
        .select(
            "column_name",
            "null_count",
            null_pct.alias("null_pct"),
            grade.alias("grade"),
        )
    )


def completeness(df: DataFrame) -> DataFrame:
    """Grade a table by its highest column null rate: ok below 5%, warn below 20%, else fail."""
    null_counts = map_values("nulls")
    max_null_pct = null_to_zero(percent(array_max(null_counts), "row_count"))
    return _null_counts(df).select(
        "row_count",
        size(null_counts).alias("column_count"),
        size(array_remove(null_counts, 0)).alias("null_columns"),
        max_null_pct.alias("max_null_pct"),
        case_when(
            [(max_null_pct < 5, "ok"), (max_null_pct < 20, "warn")], "fail"
        ).alias("status"),
    )


def audit_tables(
    spark: SparkSession,
    read_table: Callable[[str], DataFrame],
    table_names: Sequence[str],
) -> DataFrame:
    """Run :func:`completeness` on each named table. Unreadable tables get status ``error``.

    Each table runs as a separate job, so one failure does not affect the other results.
    """

    def audit_table(name: str) -> tuple:
        try:
            return (name, *completeness(read_table(name)).first())
        except Exception as error:
            log.error("cannot audit %s: %s", name, error)
            return (name, None, None, None, None, "error")

    return from_rows(
        spark, run_concurrently(spark, audit_table, table_names), _AUDIT_SCHEMA
    )


def orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Count a foreign key's ``distinct_keys`` and those missing from the parent (``orphan_count``).

    Null counts as one value and is always an orphan.
    """
    child_keys = child.select(col(foreign_key).alias("used")).distinct()
    parent_keys = parent.select(col(parent_key).alias("known")).distinct()
    return child_keys.join(parent_keys, col("used") == col("known"), "left").agg(
        count("*").alias("distinct_keys"),
        count_if(isnull("known")).alias("orphan_count"),
    )


def duplicate_keys(df: DataFrame, key: str, among: int = 1) -> DataFrame:
    """Find the non-null key values that occur in more than one row.

    ``distinct_rows`` is 1 if those rows are exact duplicates and greater if they conflict.

    Keys are counted first, so full rows are compared only for duplicate keys, and only the key
    column is scanned if there are none. ``among`` is the number of these checks in the query,
    which share one broadcast size budget.
    """
    key_counts = df.dropna(subset=key).groupBy(key).agg(count("*").alias("_rows"))
    duplicates = materialize(key_counts.where(col("_rows") > 1).select(key))
    (broadcast_size,) = duplicates.agg(estimate_broadcast_size(duplicates)).first()
    duplicate_rows = lookup(
        df, broadcast_if_small(duplicates, broadcast_size, among), key, how="left_semi"
    )
    return (
        (duplicate_rows if broadcast_size else df.limit(0))
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(col(key).cast("string").alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
    )


def range_violations(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]] = CHARTED_RANGES
) -> DataFrame:
    """Count the null, below-range and above-range values per column. Bounds are inclusive."""
    metrics = {
        name: {
            "row_count": count("*"),
            "null_count": _count_nulls(name),
            "below_count": count_if(col(name) < low),
            "above_count": count_if(col(name) > high),
        }
        for name, (low, high) in ranges.items()
    }
    return summary_rows(df, "column_name", metrics)


def _count_nulls(name: str) -> Column:
    return count("*") - count(name)


def _null_counts(df: DataFrame) -> DataFrame:
    """Compute ``row_count`` and a ``nulls`` map of column name to null count in a single scan."""
    return df.agg(
        count("*").alias("row_count"),
        map_from_arrays(lit(df.columns), array(*map(_count_nulls, df.columns))).alias(
            "nulls"
        ),
    )
