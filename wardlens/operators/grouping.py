"""Aggregation patterns shared by the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    grouping_id,
    inline_outer,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from wardlens.functions.columns import case_when, alias_columns
from wardlens.operators.joins import lookup, outer_join_aggregates, stack

OVERALL = "overall"


def aggregate_grouping_sets(
    df: DataFrame, groupings: Mapping[str, Sequence[str]], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate overall and by each named grouping set in a single pass.

    ``breakdown`` identifies the grouping set, and key columns outside that set are null. The
    ``overall`` row is returned even for empty input.
    """
    grouping_sets = {OVERALL: (), **groupings}
    keys = list(dict.fromkeys(name for cols in grouping_sets.values() for name in cols))

    def get_grouping_id(cols: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(keys)) if name not in cols
        )

    label = case_when(
        (grouping_id() == get_grouping_id(cols), name)
        for name, cols in grouping_sets.items()
    )
    metrics = struct(*aggregates)
    aggregated = df.groupingSets(
        [list(cols) for cols in grouping_sets.values()], *keys
    ).agg(label.alias("breakdown"), metrics.alias("found"))
    defaults = df.limit(0).agg(lit(OVERALL).alias("breakdown"), metrics.alias("blank"))
    return (
        outer_join_aggregates([aggregated, defaults], ["breakdown", *keys])
        .withColumn("figures", coalesce("found", "blank"))
        .select("breakdown", *keys, "figures.*")
    )


def summary_rows(
    df: DataFrame,
    label_col: str,
    row_specs: Mapping[str, Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute multiple summary rows per group in a single pass.

    ``row_specs`` has the form ``{label: {name: aggregate}}``. Only the aggregated results are
    unpivoted, never the input.
    """
    structs = [
        struct(lit(label).alias(label_col), *alias_columns(aggs))
        for label, aggs in row_specs.items()
    ]
    summaries = df.groupBy(*by).agg(array(*structs).alias("_rows"))
    return summaries.select(*by, inline_outer("_rows"))


def value_counts(*tables: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``share`` of the source table per ``column_name`` and ``category``.

    All columns are counted, and column names must be unique across the tables.
    """

    def unpivot_columns(df: DataFrame) -> DataFrame:
        string_df = df.select(*(col(name).cast("string") for name in df.columns))
        return string_df.unpivot([], df.columns, "column_name", "category")

    return value_shares(
        stack(map(unpivot_columns, tables)), "category", within=["column_name"]
    )


def value_shares(
    df: DataFrame, value_col: str, within: Sequence[str], count_name: str = "row_count"
) -> DataFrame:
    """Count rows per value of ``value_col`` in each group, with their ``share`` of the group."""
    counts = (
        df.groupBy(*within, value_col)
        .agg(count("*").alias(count_name))
        .withColumn("_group", struct(*within))
    )
    totals = counts.groupBy("_group").agg(F.sum(count_name).alias("_total"))
    share = (col(count_name) / col("_total")).alias("share")
    return lookup(counts, totals, "_group").select(
        *within, value_col, count_name, share
    )


def fill_missing_periods(df: DataFrame, period_col: str) -> DataFrame:
    """Fill gaps in the integer ``period_col`` with rows whose other columns are null.

    The input has one row per calendar period, so the unpartitioned window stays small regardless
    of data volume.
    """
    period = col(period_col)
    range_end = coalesce(lead(period_col).over(Window.orderBy(period_col)) - 1, period)
    exploded = df.withColumn("_last", range_end).withColumn(
        "_period", explode(sequence(period, "_last"))
    )
    metrics = [
        when(col("_period") == period, col(name)).alias(name)
        for name in df.columns
        if name != period_col
    ]
    return exploded.select(col("_period").alias(period_col), *metrics)
