"""Tests for the generic operators against brute-force reference implementations."""

import random
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last

from tests.support import column, collect_by_key, timestamp_at, collect_records
from wardlens.operators import grouping, joins, ordering
from wardlens.operators.trailing import trailing_sums
from wardlens.sources.literals import from_rows


@pytest.fixture
def many_ranges(settings):
    """Disable AQE coalescing so small shuffles span many partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_running_totals_carry_across_range_partitions(spark, many_ranges):
    rng = random.Random(1)
    groups = ["hot"] * 4 + ["a", "b", None]
    rows = [(n, rng.choice(groups), rng.randint(-5, 9)) for n in range(600)]
    df = from_rows(spark, rows, "n int, group string, amount int")
    result = ordering.running_totals(
        df, {"total": col("amount")}, [desc("n")], by=["group"]
    )

    expected = {}
    for group in set(groups):
        group_rows = [row for row in reversed(rows) if row[1] == group]
        expected |= zip(
            (row[0] for row in group_rows), accumulate(row[2] for row in group_rows)
        )
    assert collect_by_key(result, "n", "total") == expected


def test_tied_values_get_the_same_rank(spark, many_ranges):
    rng = random.Random(2)
    rows = [(n, rng.randint(0, 20), rng.randint(-99, 99)) for n in range(200)]
    df = from_rows(spark, rows, "n int, a long, b long")
    for row in collect_records(
        ordering.with_descending_ranks(df, {"rank_a": "a", "rank_b": "b"})
    ):
        assert row["rank_a"] == 1 + sum(other[1] > row["a"] for other in rows)
        assert row["rank_b"] == 1 + sum(other[2] > row["b"] for other in rows)


@pytest.mark.parametrize(
    "values, n, kept",
    [
        ([9, 7, 7, 7, 3, None], 2, [9, 7, 7, 7]),
        ([9, 9, 9, 7], 3, [9, 9, 9]),
        ([4, None, None], 2, [4, None, None]),
        ([], 1, []),
    ],
)
def test_top_n_with_ties(spark, values, n, kept):
    df = from_rows(spark, [(value,) for value in values], "figure int")
    result = ordering.top_n_with_ties(df, n, "figure").orderBy(
        desc_nulls_last("figure")
    )
    assert column(result, "figure") == kept


@pytest.mark.parametrize("include_now", [True, False])
@pytest.mark.parametrize(
    "busy_rows, slices", [(1000, 1000), (150, 1000), (150, 4), (0, 1)]
)
def test_trailing_sums_are_independent_of_partitioning(
    spark, include_now, busy_rows, slices
):
    rng = random.Random(3)
    lookback = timedelta(seconds=60)
    jitter = [-1e-6, 0, 1e-6]
    rows = [
        (
            n,
            rng.choice("aab"),
            timestamp_at(rng.randint(0, 80) * 5 + rng.choice(jitter)),
        )
        for n in range(300)
    ]
    df = from_rows(
        spark,
        [*rows, (300, None, timestamp_at(0))],
        "n long, key string, time timestamp",
    )
    result = trailing_sums(
        df,
        "key",
        "time",
        {"sum": F.sum("n")},
        lookback,
        include_now,
        ["n"],
        busy_rows,
        slices,
    )

    def in_window(ts, end_ts):
        return (
            end_ts - lookback < ts <= end_ts
            if include_now
            else end_ts - lookback <= ts < end_ts
        )

    expected = {
        n: sum(
            m for m, other_key, ts in rows if other_key == key and in_window(ts, end_ts)
        )
        for n, key, end_ts in rows
    }
    assert collect_by_key(result, "n", "sum") == expected


def test_lookup_preserves_unmatched_rows_and_column_order(spark):
    facts_df = from_rows(spark, [(1, "a"), (2, None), (3, "z")], "n int, key string")
    lookup_df = from_rows(
        spark, [("a", "found"), (None, "never")], "key string, value string"
    )
    result = joins.lookup(facts_df, lookup_df, "key")
    assert result.columns == ["n", "key", "value"]
    assert collect_by_key(result, "n", "value") == {1: "found", 2: None, 3: None}


def test_outer_join_aggregates_is_null_safe(spark):
    left = from_rows(spark, [(None, 1), ("a", 2)], "key string, x int")
    right = from_rows(spark, [(None, 3), ("b", 4)], "key string, y int")
    rows = collect_by_key(joins.outer_join_aggregates([left, right], ["key"]), "key")
    assert {key: (row["x"], row["y"]) for key, row in rows.items()} == {
        None: (1, 3),
        "a": (2, None),
        "b": (None, 4),
    }


def test_fill_missing_periods_fills_only_interior_gaps(spark):
    sparse_df = from_rows(
        spark, [(7, "c"), (3, "a"), (4, "b")], "period int, value string"
    )
    assert collect_by_key(
        grouping.fill_missing_periods(sparse_df, "period"), "period", "value"
    ) == {
        3: "a",
        4: "b",
        5: None,
        6: None,
        7: "c",
    }


def test_ranks_columns_with_different_types(spark):
    df = from_rows(spark, [(1, 2.5), (2, 0.5), (2, 1.0)], "a long, b double")
    ranked_df = ordering.with_descending_ranks(df, {"rank_a": "a", "rank_b": "b"})
    assert sorted(ranked_df.collect()) == [
        (1, 2.5, 3, 1),
        (2, 0.5, 1, 3),
        (2, 1.0, 1, 2),
    ]
