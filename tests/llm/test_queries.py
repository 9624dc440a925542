"""Integration tests for the corpus jobs and pipeline on the sample tables."""

from __future__ import annotations

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, crc32, when

import corpus_pipeline
from tests.llm.support import make_documents_df, apply_random_edits, random_words
from tests.support import (
    assert_same_rows,
    column,
    collect_by_key,
    read_rows,
    collect_records,
)
from wardlens.llm import queries
from wardlens.llm.frames import staged

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.document_components, queries.DOCUMENT_COMPONENTS_SQL),
        (queries.benchmark_leaks, queries.BENCHMARK_LEAKS_SQL),
        (queries.deduplicated_passages, queries.DEDUPLICATED_PASSAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, medium_tables, job, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{medium_tables}/{name}.parquet").create_view(name)
        assert_same_rows(job(spark, medium_tables), pa.table(connection.sql(sql)))


@pytest.mark.parametrize(
    ("job", "table", "label", "prediction", "fold", "folds", "least_accuracy"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0, 5, 0.97),
        (queries.quality_scores, "labels", "quality", "predicted", 2, 4, 0.98),
        (queries.document_languages, "documents", "lang", "lang_pred", 2, 4, 0.97),
    ],
)
def test_held_out_accuracy(
    spark, large_tables, job, table, label, prediction, fold, folds, least_accuracy
):
    results = collect_by_key(job(spark, large_tables), "doc_id")
    held_out_ids = {
        doc_id for doc_id in results if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    assert (
        len(results) == pq.read_metadata(f"{large_tables}/documents.parquet").num_rows
    )
    assert {
        doc_id for doc_id, row in results.items() if row["held_out"]
    } == held_out_ids
    ground_truth = [
        row for row in read_rows(large_tables, table) if row["doc_id"] in held_out_ids
    ]
    assert (
        np.mean([results[r["doc_id"]][prediction] == r[label] for r in ground_truth])
        >= least_accuracy
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels, docs = (
        queries.read_table(spark, small_tables, n) for n in ("labels", "documents")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(queries.toxicity_scores(spark, d) for d in (small_tables, str(tmp_path)))
    )


def test_embedding_search_recall(spark, large_tables):
    rows = sorted(read_rows(large_tables, "embeddings"), key=lambda row: row["vec_id"])
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[q], ids[v])
        for q in query_indices
        for v in np.argsort(-dot_products[q])[:20]
    }
    actual = (
        queries.nearest_embeddings(spark, large_tables)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.95 * len(expected)


def test_packing_keeps_padding_below_one_percent(spark, medium_tables):
    pieces = collect_records(queries.packed_pieces(spark, medium_tables))
    assert len({piece["doc_id"] for piece in pieces}) == len(
        read_rows(medium_tables, "documents")
    )
    n_sequences = len({piece["sequence_id"] for piece in pieces})
    assert sum(piece["length"] for piece in pieces) > 0.99 * 2048 * n_sequences


def test_each_stage_drops_only_its_target_documents(spark, medium_tables):
    clean_text = random_words(0, 300)
    passage = random_words(1, 60)
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(medium_tables, "labels")}
    toxic_texts = [
        r["text"]
        for r in read_rows(medium_tables, "documents")
        if labels.get(r["doc_id"])
    ]
    texts = {
        1: clean_text,
        2: passage + random_words(2, 100),
        3: None,
        4: " ".join(toxic_texts[:5]),
        5: apply_random_edits(clean_text, 2, 0),
        6: random_words(3, 100) + passage,
        7: passage,
        8: [*random_words(4, 100), read_rows(medium_tables, "benchmark")[0]["text"]],
        9: "",
        10: random_words(5, 100_000),
        None: random_words(6, 20),
    }
    rows = [(doc_id, text, "en", None, -1, "mine") for doc_id, text in texts.items()]
    rows += [row for row in rows if row[0] in (1, 5)]
    docs = make_documents_df(
        spark, rows, ", lang string, source string, n_chars long, n_words string"
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    expected_dtypes = docs.dtypes
    remaining_ids = set(texts)
    for (_, stage), dropped_id in zip(filter_stages, (4, 5, 7, 8), strict=True):
        docs = staged(stage(spark, docs, medium_tables))
        remaining_ids.remove(dropped_id)
        assert docs.dtypes == expected_dtypes
        assert set(column(docs, "doc_id")) == remaining_ids

    docs_by_id = collect_by_key(docs, "doc_id")
    deduped_text = " ".join(random_words(3, 100))
    assert (docs_by_id[1]["text"], docs_by_id[1]["n_chars"]) == (
        " ".join(clean_text),
        -1,
    )
    assert (docs_by_id[6]["text"], docs_by_id[6]["n_chars"]) == (
        deduped_text,
        len(deduped_text),
    )
    pieces = collect_records(pack(spark, docs, medium_tables))
    assert all(zlib.crc32(piece["ids"]) == piece["ids_crc32"] for piece in pieces)
    token_counts = Counter(
        piece["doc_id"] for piece in pieces for _ in range(piece["length"])
    )
    assert token_counts == {piece["doc_id"]: piece["doc_tokens"] for piece in pieces}
    assert set(token_counts) == remaining_ids


def test_pipeline_runs_on_empty_tables(spark, small_tables, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{small_tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
