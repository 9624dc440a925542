"""Tests for query plan properties that the corpus operators need in order to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tests.llm.support import make_documents_df, apply_random_edits, random_words
from wardlens.llm import (
    blocks,
    decontamination,
    exchange,
    jaccard,
    licenses,
    substrings,
)


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that spies on a module function, recording its first argument and result."""

    def install_spy(module, name):
        original, calls = getattr(module, name), []

        def spy(first_arg, *args, **kwargs):
            calls.append((first_arg, original(first_arg, *args, **kwargs)))
            return calls[-1][1]

        monkeypatch.setattr(module, name, spy)
        return calls

    # Disable cleanup because the staging tables are needed to re-execute the recorded plans.
    monkeypatch.setattr("wardlens.sources.files.remove", lambda spark, path: None)
    return install_spy


def test_leak_search_and_license_scan_avoid_python_udfs_and_cross_joins(
    spark, watch, capsys
):
    staging_calls = watch(decontamination, "staged"), watch(licenses, "staged")
    docs = make_documents_df(
        spark, [(1, random_words(0, 9), 1, "a/LICENSE")], ", item_id long, path string"
    )
    results = [decontamination.find_leaks(docs, docs), licenses.scan_licenses(docs)]
    for df in [
        *results,
        *(input_df for calls in staging_calls for input_df, _ in calls),
    ]:
        df.explain()
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_frequent_phrase_does_not_skew_shuffle_groups(spark, watch):
    shuffle_calls = watch(exchange, "reduce_groups"), watch(substrings, "reduce_groups")
    rows = [
        (n, [*random_words(n // 2, 30), *["spam"] * 30, *random_words(n + 9000, 30)])
        for n in range(600)
    ]
    substrings.repeated_spans(
        make_documents_df(spark, rows), min_words=3, group_words=12_000
    )
    for packed_df, _ in (call for calls in shuffle_calls for call in calls):
        group_sizes = packed_df.groupBy("group").agg(
            F.sum(octet_length("position")).alias("size")
        )
        assert group_sizes.agg(F.max("size") / F.sum("size")).first()[0] < 0.2


def test_dense_near_duplicate_cluster_avoids_pairwise_comparison(spark, watch):
    candidate_calls = watch(blocks, "_candidate_units")
    docs = make_documents_df(
        spark, [(n, apply_random_edits(random_words(0, 400), 1, n)) for n in range(500)]
    )
    components = jaccard.similarity_components(
        docs, jaccard.JaccardJoin(block_shingles=4000)
    )
    ((all_blocks, candidate_pairs),) = candidate_calls
    assert components.select("component_id").distinct().collect() == [(0,)]
    assert candidate_pairs.count() < 5 and all_blocks.count() > 40


def test_signatures_unique_to_one_block_are_pruned_before_index_join(spark, watch):
    posting_calls = watch(blocks, "_shared_postings")
    docs = make_documents_df(
        spark,
        [
            (n, apply_random_edits(random_words(n // 2, 400), n % 2, n))
            for n in range(100)
        ],
    )
    components = jaccard.similarity_components(docs, jaccard.JaccardJoin(3, 0.9))
    ((_, postings),) = posting_calls
    assert components.where("component_id = doc_id - doc_id % 2").count() == 100
    assert postings.count() < 0.2 * 50 * 400


def test_seeding_does_not_shuffle_sets_outside_large_clusters(
    spark, watch, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    seed_calls = watch(jaccard, "_seed_links")
    docs = make_documents_df(
        spark, [(n, apply_random_edits(random_words(0, 400), 1, n)) for n in range(30)]
    )
    jaccard.similarity_components(docs, jaccard.JaccardJoin(block_shingles=4000))
    ((_, seed_edges),) = seed_calls
    seed_edges.explain()
    assert "hashpartitioning(set_id" not in capsys.readouterr().out
    assert seed_edges.count() > 10
