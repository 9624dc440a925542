"""Tests for substring deduplication against a brute-force reference implementation."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import make_documents_df, apply_random_edits, random_words
from wardlens.llm.substrings import GROUP_WORDS, deduplicate_substrings, repeated_spans


def brute_force_dedup(rows, width):
    first_doc_by_ngram = {}
    for doc_id, words in sorted(rows):
        for start in range(len(words) - width + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + width]), doc_id)
    for doc_id, words in rows:
        starts = range(len(words) - width + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_ngram[tuple(words[start : start + width])] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, deduped_text, len(words), len(removed_positions)


def count_result_rows(deduped_df):
    return Counter(
        map(
            tuple, deduped_df.select("doc_id", "text", "n_words", "n_removed").collect()
        )
    )


@pytest.mark.parametrize(
    ("width", "group_words"), [(13, GROUP_WORDS), (4, 400), (1, 200)]
)
def test_deduplication_matches_brute_force(spark, width, group_words):
    """Small ``group_words`` values leave prefix groups oversized up to the full window width."""
    passage = random_words(0, 30)
    texts = [
        random_words(n, n % 20) + passage[n % 7 : 30 - n % 9] + random_words(n + 99, 5)
        for n in range(1, 90)
    ]
    texts += [
        apply_random_edits(random_words(500, 200), seed % 5, seed) for seed in range(20)
    ]
    texts += [random_words(600 + n, 10 * n, vocabulary=2) for n in range(12)]
    texts += [["again"] * n for n in (40, 12, 13, 70)]
    rows = [((i * 37) % 131 - 20, words) for i, words in enumerate(texts)]
    deduped_df = deduplicate_substrings(
        make_documents_df(spark, rows), width, group_words
    )
    assert count_result_rows(deduped_df) == Counter(brute_force_dedup(rows, width))


def test_repeated_spans_are_maximal_and_exclude_first_occurrence(spark):
    passage = random_words(0, 60)
    rows = [
        (1, passage),
        (2, ["x", "y", *passage[5:], "z", *passage[:13]]),
        (3, passage),
    ]
    spans = repeated_spans(make_documents_df(spark, rows)).drop("text_hash").collect()
    assert sorted(spans) == [(2, 2, 57), (2, 58, 71), (3, 0, 60)]


def test_handles_edge_case_rows_whitespace_and_extra_columns(spark):
    long_doc = random_words(1, 200_000, vocabulary=10**9)
    cases = [
        ((None, "a b c"), ("a b c", 3, 0)),
        ((0, None), (None, 0, 0)),
        ((1, ""), ("", 0, 0)),
        ((2, " a  b\tc a b c\n"), (" a  b\tc a b c\n", 6, 0)),
        ((3, "x  y\na\r\nb c z"), ("x  y\nz", 6, 3)),
        ((4, "A b c a b\xa0c"), ("A b c a b\xa0c".replace("b c a ", ""), 5, 3)),
        *[((5, "p q r a b c"), ("p q r", 6, 3))] * 2,
        ((5, "a b c p q r s"), ("p q r s", 7, 3)),
        ((6, long_doc), (" ".join(long_doc), 200_000, 0)),
        ((7, [*long_doc, "end"]), ("end", 200_001, 200_000)),
    ]
    docs_df = make_documents_df(spark, [row for row, _ in cases]).withColumn(
        "n_words", lit("?")
    )
    deduped_df = deduplicate_substrings(docs_df, min_words=3)
    assert deduped_df.columns == [*docs_df.columns, "n_removed"]
    assert count_result_rows(deduped_df) == Counter(
        (doc_id, *expected) for (doc_id, _), expected in cases
    )


def test_filtering_on_output_does_not_duplicate_udf_evaluation(spark, capsys):
    deduplicate_substrings(make_documents_df(spark, [(1, "a")])).where(
        "n_removed < n_words"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(make_documents_df(spark, [])).count() == 0
