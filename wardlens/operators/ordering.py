"""Top-N, ranking and running-total operators that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from wardlens.functions.columns import ColumnOrName, null_to_zero
from wardlens.operators.joins import lookup
from wardlens.session import materialize


def top_n(
    df: DataFrame, n: int, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, overall or per group, with a 1-based ``position``.

    Each task keeps only its local top rows before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    candidates = df if by else df.orderBy(*order).limit(n)
    other_cols = [name for name in df.columns if name not in by]
    return candidates.select(*by, position.alias("position"), *other_cols).where(
        col("position") <= n
    )


def top_n_with_ties(df: DataFrame, n: int, metric: str) -> DataFrame:
    """Return the top ``n`` rows by descending ``metric``, keeping ties and ranking nulls last."""
    value = struct(col(metric).alias("value"))
    cutoff = df.orderBy(desc_nulls_last(metric)).limit(n).agg(F.min(value))
    return df.where(value >= cutoff.scalar())


def running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum of each measure within each group, including the current row.

    ``order`` must be unique within a group. Rows are range-partitioned evenly, so a large group
    spans many tasks. Each partition computes a local cumulative sum, offset by the totals of the
    preceding partitions. The partitioned data is checkpointed because range boundaries are
    randomly sampled and must be the same for both steps.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn(
            "_range", struct(*by, spark_partition_id().alias("_number"))
        )
    )
    offset_window = (
        Window.partitionBy(*(col("_range")[name] for name in by))
        .orderBy("_range._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "_range",
            struct(
                *(F.sum(name).over(offset_window).alias(name) for name in measures)
            ).alias("_start"),
        )
    )
    local_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: null_to_zero(col("_start")[name]) + F.sum(measure).over(local_window)
        for name, measure in measures.items()
    }
    return (
        partitioned.join(offsets, "_range").withColumns(totals).drop("_range", "_start")
    )


def with_position(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group as ``position``. Scales to groups of any size."""
    return running_totals(df, {"position": lit(1)}, order, by)


def with_descending_ranks(df: DataFrame, ranks: Mapping[str, str]) -> DataFrame:
    """Add a descending rank column for each ``{rank name: column}`` entry in ``ranks``.

    The rank is 1 plus the number of rows with a greater value. The columns are compared in their
    widest common type and must not contain nulls.
    """
    unpivoted = df.unpivot([], list(ranks.values()), "_column", "_value")
    cumulative = running_totals(
        unpivoted.groupBy("_column", "_value").count(),
        {"_at_least": col("count")},
        order=[desc("_value")],
        by=["_column"],
    )
    rank = (col("_at_least") - col("count") + 1).cast("int")
    for name, column in ranks.items():
        rank_lookup = cumulative.where(col("_column") == column).select(
            "_value", rank.alias(name)
        )
        widened = df.withColumn(
            "_value", col(column).cast(unpivoted.schema["_value"].dataType)
        )
        df = lookup(widened, rank_lookup, "_value").drop("_value")
    return df
