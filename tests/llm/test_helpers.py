"""Tests for word hashing, salted min aggregation, connected components and training sampling."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from tests.llm.support import make_documents_df
from tests.support import collect_by_key
from wardlens.llm.arrays import iter_chunk_slices
from wardlens.llm.components import connected_components, spanning_edges
from wardlens.llm.features import SampleLimits, collect_training_sample
from wardlens.llm.frames import keeping_only_the_result, staged, with_min_per_key
from wardlens.llm.words import Words
from wardlens.sources import files
from wardlens.sources.literals import from_rows

TEXTS = st.lists(st.none() | st.text("ab\0é \t\n\x0b\x1c\xa0", max_size=40), max_size=6)


@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, width):
    tokenized = [(text or "").encode().split() for text in texts]
    ngrams = [
        tuple(w[i : i + width])
        for w in tokenized
        if w
        for i in range(max(1, len(w) - width + 1))
    ]
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    hashes, _ = words.windows(width, keep_short=True)
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    a, b, c = (letter * 8 for letter in "abc")
    words = ["a" * 30, "a" * 29 + "b", "a" * 31, a + b + c, a + c + b]
    assert len(set(Words.of(pa.array(words)).hashes())) == len(words)


@given(TEXTS, st.integers(1, 50))
def test_chunks_cover_all_rows_with_bounded_size(texts, max_bytes):
    chunks = [
        texts[rows]
        for rows in iter_chunk_slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in chunk[1:]) < max_bytes
        for chunk in chunks
    )


def test_min_per_key_is_added_to_every_row_of_large_group(spark):
    df = spark.range(3000).withColumn("key", least(col("id") % 5, lit(2)))
    min_by_id = collect_by_key(
        with_min_per_key(df, "key", col("id"), "least"), "id", "least"
    )
    assert min_by_id == {row_id: min(row_id % 5, 2) for row_id in range(3000)}


def test_operator_cleans_up_only_its_own_staging_tables(spark):
    input_df, staging_dfs = staged(spark.range(3)), []

    @keeping_only_the_result
    def operator(df):
        staging_dfs.append(staged(df))
        return staging_dfs[0]

    assert operator(input_df).count() == input_df.count() == 3
    assert not any(files.exists(spark, path) for path in staging_dfs[0].inputFiles())


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(100, 164), 64)
    star = [(500, leaf) for leaf in range(-3, 90)]
    edges = [*zip(path, path[1:]), *star, *star[:5], (700, 700), (None, 800)]
    components = connected_components(from_rows(spark, edges, "a long, b long"))
    expected = dict.fromkeys(path, 100) | dict.fromkeys([500, *range(-3, 90)], -3)
    assert collect_by_key(components, "node", "component") == expected


def test_spanning_edges_point_to_min_node_of_component():
    nodes, roots = spanning_edges(np.array([9, 7, 7, 4, 5]), np.array([7, 2, 9, 3, 5]))
    assert dict(zip(nodes, roots)) == {9: 2, 7: 2, 4: 3}


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    rows = [(n, f"text {n} " * 20, "rare" if n < 3 else "common") for n in range(200)]
    docs = make_documents_df(
        spark, [*rows, (200, "long " * 9000, "rare")], ", lang string"
    )
    limits = SampleLimits(rows=30, text_bytes=3000, rows_per_label=25)
    sample, repartitioned_sample = (
        collect_training_sample(df, struct("text"), col("lang"), limits).to_pydict()
        for df in (docs, docs.repartition(5))
    )
    assert sample == repartitioned_sample
    assert 2800 < sum(map(len, sample["text"])) <= 3000
    assert sample["label"].count("rare") == 3
    assert set(sample["text"]) <= {text for _, text, _ in rows}


def test_sample_selects_lowest_hashes_across_partitions(spark):
    docs = spark.range(20_000, numPartitions=7).select(F.hex("id").alias("text"))
    inputs = struct("text")
    sample = collect_training_sample(docs, inputs, lit(True), SampleLimits(rows=30))
    expected = docs.orderBy(xxhash64(inputs)).limit(30).collect()
    assert sample["text"].to_pylist() == [row.text for row in expected]


def test_duplicate_ids_in_documents_and_labels_do_not_cause_join_explosion(spark):
    df = spark.range(300_000).withColumn("doc_id", lit(7))
    docs = df.select("doc_id", F.hex(col("id") % 2).alias("text"))
    labels = df.select("doc_id", col("id") % 3 > 0)
    sample = collect_training_sample(
        docs, struct("text"), labels, SampleLimits()
    ).sort_by("text")
    assert sample.to_pydict() == {"text": ["0", "1"], "label": [True, True]}
