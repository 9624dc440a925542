"""Tests for collision-counting LSH search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import collect_records
from wardlens.llm.neighbours import LshConfig, SortedProjections, nearest_neighbours
from wardlens.sources.literals import from_rows


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        from_rows(spark, rows, "vec_id long, embedding array<double>")
    )


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.7])
def test_recall_and_exact_scores_across_shards(spark, spread_of_lengths):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= rng.lognormal(0, spread_of_lengths, (3000, 1))
    df = make_vectors_df(spark, enumerate(vectors.tolist()))
    config = LshConfig(shard_rows=1100, query_rows=16)
    actual = collect_records(
        nearest_neighbours(df, df.where("vec_id % 50 = 0"), 10, config)
    )

    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (q, v)
        for q in range(0, 3000, 50)
        for v in np.argsort(-dot_products[q])[:10].tolist()
    }
    assert len(actual) == len(expected)
    assert len(
        expected & {(row["query_id"], row["vec_id"]) for row in actual}
    ) >= 0.95 * len(expected)
    assert all(
        math.isclose(r["score"], dot_products[r["query_id"], r["vec_id"]])
        for r in actual
    )


def test_most_vectors_are_pruned_before_verification():
    vectors = np.random.default_rng(2).standard_normal((8000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = SortedProjections(np.arange(8000), vectors, LshConfig())
    assert np.mean([len(index.verified(q, vectors[q], 10)[0]) for q in range(20)]) < 400


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [9.0, math.nan],
        [math.inf, 1.0],
        [9.0],
    ]
    df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])]
    )
    actual = nearest_neighbours(df, df.where("vec_id = 0 OR vec_id >= 10"))
    assert actual.orderBy("rank").collect() == [
        (0, 1, 3, 2.0),
        (0, 2, 7, 2.0),
        (0, 3, 4, -1.0),
    ]


def test_ties_between_identical_vectors_are_broken_by_lowest_id(spark):
    rows = [(n, [0.3, 0.1, 0.7] if n % 3 else [0.1, n / 9e3, 0]) for n in range(900)]
    df = make_vectors_df(spark, rows)
    config = LshConfig(shard_rows=200)
    actual = nearest_neighbours(df, df.where("vec_id = 2"), 4, config)
    assert [row.vec_id for row in actual.orderBy("rank").collect()] == [1, 4, 5, 7]


def test_empty_vectors_or_queries_return_no_rows(spark):
    df = make_vectors_df(spark, [(0, [1.0]), (1, [2.0])])
    empty_df = make_vectors_df(spark, [])
    assert (
        nearest_neighbours(df, empty_df).count()
        == nearest_neighbours(empty_df, df).count()
        == 0
    )
