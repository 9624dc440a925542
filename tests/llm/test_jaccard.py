"""Tests for the pigeonhole filter and the Jaccard join against a brute-force reference."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import make_documents_df, apply_random_edits, random_words
from tests.support import collect_by_key
from wardlens.llm.arrays import mix64
from wardlens.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from wardlens.llm.segments import Segments


def shingle_set(words, width):
    return frozenset(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )


def brute_force_links(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    similarities = {
        (j, i): Fraction(len(a & b), len(a | b)) for (i, a), (j, b) in pairs
    }
    return {pair: score for pair, score in similarities.items() if score >= threshold}


@pytest.fixture(scope="module")
def corpus():
    """Build near duplicates of many sizes, a large cluster, a chain, boilerplate and tiny-vocabulary texts."""
    sizes = (4, 9, 12, 20, 31, 45, 60, 87, 120, 170, 330, 900)
    texts = [
        apply_random_edits(random_words(n, n), k * (1 + n // 200) % n, n + k)
        for n in sizes
        for k in range(4)
    ]
    texts += [
        apply_random_edits(random_words(1, 150), seed % 7, seed) for seed in range(150)
    ]
    texts += [random_words(2, 400)[offset : offset + 100] for offset in range(0, 60, 4)]
    texts += [random_words(3, 80) + random_words(1000 + n, n % 25) for n in range(40)]
    texts += [random_words(2000 + n, 1 + n, vocabulary=2) for n in range(40)]
    return [words for words in texts if words]


@given(
    st.integers(1, 300), st.sampled_from([(1, 2), (4, 5), (9, 10), (1, 1)]), st.data()
)
def test_filter_has_no_false_negatives_for_any_allocation(overlap, ratio, data):
    threshold = Fraction(*ratio)
    n_differing = int(overlap / threshold) - overlap
    n_left_only = data.draw(st.integers(0, n_differing))
    seed = data.draw(st.integers(1, 10**6))
    universe = mix64(np.arange(overlap + n_differing) + (seed << 20))
    left, right = (
        Segments.of(hashes, np.array([len(hashes)]), threshold)
        for hashes in (universe[: overlap + n_left_only], universe[n_left_only:])
    )
    allocation = left.allocate(
        *np.random.default_rng(seed).integers(0, 9, (2, len(left.signatures)))
    )
    assert allocation.sum() == left.needs.sum()
    assert (
        np.isin(left.signatures[allocation > 0], right.signatures).any()
        or np.isin(left.signatures[allocation == 2], right.deletions()).any()
        or np.isin(
            left.deletions()[allocation[left.homes] == 2], right.signatures
        ).any()
    )


def test_allocation_uses_deletion_probes_to_avoid_long_posting_lists():
    segments = Segments.of(mix64(np.arange(1, 21)), np.array([20]), Fraction(9, 10))
    allocation = segments.allocate(
        np.array([900, 0, 900, 1, 900]), np.array([0, 2, 0, 50, 0])
    )
    assert allocation.tolist() == [0, 2, 0, 1, 0]


@pytest.mark.parametrize(
    "join", [JaccardJoin(3, 0.9, block_shingles=1024), JaccardJoin(5, 0.8)]
)
def test_components_match_brute_force(spark, corpus, join):
    sets = [shingle_set(words, join.shingle_words) for words in corpus]
    roots = list(range(len(sets)))
    for pair in brute_force_links(sets, join.ratio):
        min_root, max_root = sorted(roots[doc_id] for doc_id in pair)
        roots = [min_root if root == max_root else root for root in roots]
    actual = similarity_components(
        make_documents_df(spark, enumerate(corpus)), join
    ).collect()
    assert sorted(actual) == [
        (doc_id, len(sets[doc_id]), root) for doc_id, root in enumerate(roots)
    ]


def test_similar_pairs_finds_all_matches_between_distinct_sets(spark, corpus):
    join = JaccardJoin(2, 0.75, block_shingles=512)
    sets = [shingle_set(words, 2) for words in corpus]
    canonical_ids = [sets.index(shingles) for shingles in sets]
    expected = [
        (doc_id, other_id, float(similarity))
        for (doc_id, other_id), similarity in brute_force_links(
            sets, join.ratio
        ).items()
        if canonical_ids[other_id] == other_id
        and canonical_ids[doc_id] in (doc_id, other_id)
    ]
    actual = similar_pairs(make_documents_df(spark, enumerate(corpus)), join).collect()
    assert sorted(actual) == sorted(expected)


def test_components_handle_edge_case_rows(spark):
    long_text = random_words(5, 150_000)
    rows = [
        *enumerate(
            [None, "", " \t\n", "One TWO", "one\x0btwo ", "É", "é", "one\xa0two"]
        ),
        (10, random_words(4, 12)),
        (11, random_words(4, 11)),
        (12, long_text),
        (13, apply_random_edits(long_text, 50, 0)),
        *[(20, "same row")] * 2,
        (20, "other text"),
        (-21, "other text"),
        (None, "one two"),
    ]
    components = similarity_components(
        make_documents_df(spark, rows), JaccardJoin(3, 0.9)
    )
    assert components.count() == len(rows)
    assert collect_by_key(
        components.drop("n_shingles").distinct(), "doc_id", "component_id"
    ) == {
        **{doc_id: doc_id for doc_id in (0, 1, 2, 3, 5, 6, 7, 10, 12, -21, None)},
        **{4: 3, 11: 10, 13: 12, 20: -21},
    }
    shingle_counts = collect_by_key(
        components.where("doc_id BETWEEN 0 AND 3 OR doc_id = 10"),
        "doc_id",
        "n_shingles",
    )
    assert shingle_counts == {0: 0, 1: 0, 2: 0, 3: 1, 10: 10}


def test_deduplication_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    text = random_words(6, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 2, 0)),
        (9, text),
        (4, None),
        (None, text),
    ]
    docs = make_documents_df(spark, rows * 2)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert set(collect_by_key(deduped_df, "doc_id")) == {2, 4, None}


def test_empty_input_returns_no_rows(spark):
    assert similarity_components(make_documents_df(spark, [])).count() == 0


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)
