"""Sums over a trailing time window, with handling for skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    lag,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from wardlens.functions.columns import alias_columns, null_to_zero
from wardlens.functions.dates import duration_to_micros
from wardlens.operators.joins import stack

HOT_KEY_ROW_THRESHOLD = 200_000
SLICES_PER_SPAN = 1000

_MAX_LISTED_KEYS = 10_000


def trailing_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    aggregates: Mapping[str, Column],
    span: timedelta,
    include_now: bool = True,
    details: Sequence[str] = (),
    busy_rows: int = HOT_KEY_ROW_THRESHOLD,
    num_slices: int = SLICES_PER_SPAN,
    inexact: Column | None = None,
) -> DataFrame:
    """Compute trailing-window sums per key, with one row per distinct key, time and ``details``.

    ``aggregates`` must be counts or sums, and ``inexact`` flags rows that contribute a nonzero
    double. The window is ``(time - span, time]``, or ``[time - span, time)`` if ``include_now`` is
    false. Rows with a null key or time are dropped.

    A normal key is sorted in a single task, and each window sum is the difference of two running
    totals. This is unsuitable for hot keys (more than ``busy_rows`` rows) and for keys with inexact
    rows, where one huge value would cause precision loss in all later differences. These keys are
    bucketed into ``num_slices`` time slices per span, and each sum combines the partial slices at
    both ends with the full slices between them. A window partition then holds at most two slices,
    or the slice totals of two spans.
    """
    span_micros = duration_to_micros(span)
    if span_micros % num_slices:
        raise ValueError(
            f"a span of {span} cannot be cut into {num_slices} equal slices"
        )
    slice_micros = span_micros // num_slices
    offset = 0 if include_now else 1
    ts, is_shifted = col("_at"), col("_is_echo")

    def sum_with_running_totals(subset_df: DataFrame) -> DataFrame:
        dedup_key = struct(ts, *details)
        previous_key = lag(dedup_key).over(
            Window.partitionBy(key).orderBy(ts, *details)
        )
        key_window = Window.partitionBy(key).orderBy(ts)
        end_window = key_window.rangeBetween(Window.unboundedPreceding, -offset)
        start_window = key_window.rangeBetween(
            Window.unboundedPreceding, -offset - span_micros
        )
        return (
            subset_df.repartition(key)
            .withColumn("_at", unix_micros(time_col))
            .withColumn("_is_first", ~dedup_key.eqNullSafe(previous_key))
            .withColumns(
                {
                    name: _cumulative_difference(
                        aggregates[name], end_window, start_window
                    )
                    for name in aggregates
                }
            )
            .where("_is_first")
        )

    def sum_boundary_buckets(
        totals_df: DataFrame, bucket_micros: int, prefix_offset: int, suffix_offset: int
    ) -> DataFrame:
        """Add each row's prefix sum in its time bucket to the suffix sum from one span earlier."""
        exploded_df = totals_df.withColumn("_is_echo", explode(lit([False, True])))
        exploded_df = exploded_df.withColumn(
            "_at", when(is_shifted, ts + span_micros).otherwise(ts)
        )
        bucket_window = Window.partitionBy(key, "_cell")
        prefix_window = bucket_window.orderBy(ts).rangeBetween(
            Window.unboundedPreceding, -prefix_offset
        )
        suffix_window = bucket_window.orderBy(ts.desc()).rangeBetween(
            Window.unboundedPreceding, -suffix_offset
        )
        sums = {
            name: null_to_zero(F.sum(when(~is_shifted, col(name))).over(prefix_window))
            + null_to_zero(F.sum(when(is_shifted, col(name))).over(suffix_window))
            for name in aggregates
        }
        bucketed_df = exploded_df.withColumn("_cell", ts - pmod(ts, lit(bucket_micros)))
        return bucketed_df.withColumns(sums).where(~is_shifted)

    def sum_with_time_slices(subset_df: DataFrame) -> DataFrame:
        subset_df = subset_df.withColumn("_at", unix_micros(time_col))
        slice_start = ts - pmod(ts, lit(slice_micros))
        slice_totals = subset_df.groupBy(key, slice_start.alias("_at")).agg(
            *alias_columns(aggregates)
        )
        timestamp_totals = subset_df.groupBy(key, time_col, *details, ts).agg(
            *alias_columns(aggregates)
        )
        full_slice_sums = sum_boundary_buckets(slice_totals, span_micros, 1, 1).select(
            key, ts.alias("_cell"), struct(*aggregates).alias("_between")
        )
        joined_df = sum_boundary_buckets(
            timestamp_totals, slice_micros, offset, 1 - offset
        ).join(full_slice_sums, [key, "_cell"])
        return joined_df.withColumns(
            {name: col(name) + col("_between")[name] for name in aggregates}
        )

    df = df.dropna(subset=[key, time_col])
    needs_slicing = count("*") > busy_rows
    if inexact is not None:
        needs_slicing |= bool_or(inexact)
    is_sliced = _build_key_filter(df, key, needs_slicing)
    if is_sliced is None:
        results = [sum_with_running_totals(df)]
    else:
        results = [
            sum_with_running_totals(df.where(~is_sliced)),
            sum_with_time_slices(df.where(is_sliced)),
        ]
    return stack(
        result.select(key, time_col, *details, *aggregates) for result in results
    )


def _cumulative_difference(
    aggregate: Column, end_window: WindowSpec, start_window: WindowSpec
) -> Column:
    """Subtract two running totals, avoiding a sliding frame that is recomputed for every row."""
    return null_to_zero(aggregate.over(end_window)) - null_to_zero(
        aggregate.over(start_window)
    )


def _build_key_filter(df: DataFrame, key: str, agg_condition: Column) -> Column | None:
    """Build a filter for the keys that satisfy ``agg_condition``, or return None if none do.

    If more than ``_MAX_LISTED_KEYS`` keys qualify, the filter matches all keys.
    """
    matched_df = df.groupBy(key).agg(agg_condition.alias("_chosen")).where("_chosen")
    keys = [row[key] for row in matched_df.orderBy(key).take(_MAX_LISTED_KEYS + 1)]
    if len(keys) > _MAX_LISTED_KEYS:
        return lit(True)
    return col(key).isin(keys) if keys else None
