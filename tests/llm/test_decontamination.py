"""Tests for containment search against a brute-force reference."""

from __future__ import annotations

import pytest

from tests.llm.support import make_documents_df, apply_random_edits, random_words
from wardlens.llm.decontamination import (
    ContainmentSearch,
    drop_contaminated,
    find_leaks,
)


def make_items_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "search", [ContainmentSearch(), ContainmentSearch(3, 0.5, min_collisions=1)]
)
def test_find_leaks_matches_brute_force(spark, search):
    def get_shingles(words):
        return set(zip(*(words[offset:] for offset in range(search.shingle_words))))

    items = [random_words(n, n) for n in (5, 6, 9, 14, 19, 20, 36, 37, 70, 300)]
    texts = [
        random_words(1000 + n, padding)
        + apply_random_edits(item, n % 4, n)
        + random_words(2000 + n, padding)
        for n, (item, padding) in enumerate(
            (i, p) for i in items for p in (0, 0, 3, 50, 3000)
        )
    ]
    texts += [items[-1][:240], items[-1][:241], items[3][:12], items[2] + items[3]]
    overlaps = [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in enumerate(map(get_shingles, texts))
        for item_id, item_shingles in enumerate(map(get_shingles, items))
    ]
    docs = make_documents_df(spark, enumerate(texts))
    leaks = find_leaks(docs, make_items_df(spark, enumerate(items)), search)
    expected = [
        (*row, row[3] / row[2])
        for row in overlaps
        if row[3] / row[2] >= search.threshold
    ]
    assert sorted(leaks.collect()) == expected


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    question = "Which river runs through the café district?"
    items = make_items_df(
        spark, [(1, question), (1, question), (None, question), (2, None), (3, "the")]
    )
    rows = [
        *[(1, "WHICH river,\nruns -- through the CAFÉ district")] * 2,
        (1, "the same id with a clean text"),
        (2, [*random_words(0, 200_000), question]),
        (None, question),
        *[(3, None), (4, ""), (None, None)],
    ]
    docs = make_documents_df(spark, rows)
    leaks = find_leaks(docs, items).select("doc_id", "item_id").collect()
    assert len(leaks) == 6
    assert set(leaks) == {
        (doc_id, item_id) for doc_id in (1, 2, None) for item_id in (1, None)
    }
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert set(clean_df.select("doc_id", "text").collect()) == {rows[2], *rows[-3:]}


def test_empty_documents_or_benchmark_has_no_leaks(spark):
    rows = [(1, random_words(0, 9))]
    assert (
        find_leaks(make_documents_df(spark, []), make_items_df(spark, rows)).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_items_df(spark, [])
        ).count()
        == 1
    )


def test_document_containing_full_benchmark_matches_every_item(spark):
    common_prefix = "which of the following is true".split()
    items = [common_prefix + random_words(n, 24) for n in range(1500)]
    rows = [
        (1, [word for item in items for word in item]),
        (2, common_prefix * 50),
        (3, items[7]),
    ]
    leaks = find_leaks(
        make_documents_df(spark, rows), make_items_df(spark, enumerate(items))
    )
    expected_pairs = [*((1, item_id) for item_id in range(len(items))), (3, 7)]
    assert sorted(leaks.collect()) == [(*pair, 26, 26, 1.0) for pair in expected_pairs]
