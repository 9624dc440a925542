"""Jobs that run the corpus operators on a directory of tables with production parameters.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). Jobs that can be expressed in plain DuckDB SQL have a reference query next to them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    struct,
    trim,
)

from wardlens.llm import (
    decontamination,
    jaccard,
    language,
    neighbours,
    packing,
    quality,
    substrings,
    toxicity,
    warc,
)
from wardlens.llm.factorization import FactorizationMachine
from wardlens.llm.frames import staged
from wardlens.operators.joins import lookup
from wardlens.session import new_run_dir
from wardlens.sources import files
from wardlens.sources.warehouse import Warehouse

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1

_STORED_BYTES_PER_TASK = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``.

    A table too small to give every core a file split is repartitioned by its first column, because
    a single row group can take many seconds to process.
    """
    warehouse = Warehouse.at(spark, data_dir)
    df = warehouse.read(name)
    n_partitions = (
        files.size_in_bytes(spark, warehouse.path(name)) // _STORED_BYTES_PER_TASK
    )
    if (
        n_partitions <= spark.sparkContext.defaultParallelism
        and len(df.inputFiles()) < n_partitions
    ):
        return df.repartition(n_partitions, df.columns[0])
    return df


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *, strlen(payload) >= 1000 AND page_id < max(page_id) OVER copies AS is_revisit,
           max(page_id) OVER copies AS last_id
    FROM payloads WINDOW copies AS (PARTITION BY payload)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN last_id END AS refers_to
FROM ranked
"""


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back by index and summarize each page's record.

    Size and digest are computed from the payload that was read back. Revisit records use the
    payload of the response they refer to.
    """
    pages = read_table(spark, data_dir, "pages")
    index = warc.write_archives(
        pages, folder or new_run_dir(spark), min_revisit_bytes=1000
    )
    size = octet_length("payload").cast("long")
    digest = sha1("payload")
    summary = struct(size.alias("bytes"), digest.alias("digest")).alias("payload")
    records = staged(
        warc.read_records(index).select(
            "page_id", "record_type", "record_id", "refers_to", summary
        )
    )
    responses = records.where(col("refers_to").isNull())
    originals = responses.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_id"),
        "payload",
    ).distinct()
    revisits = records.where(col("refers_to").isNotNull()).drop("payload")
    resolved = lookup(revisits, originals, "refers_to")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        col("payload.bytes").alias("payload_bytes"),
        col("payload.digest").alias("payload_digest"),
        "record_type",
        col("original_id").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth ``vec_id``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 20 == 0), k=20
    )


DOCUMENT_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 2, 1) AND shingle IS NOT NULL
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    join = jaccard.JaccardJoin(shingle_words=3, threshold=0.9)
    return jaccard.similarity_components(read_table(spark, data_dir, "documents"), join)


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    packer = packing.HarmonicPacker(capacity=2048)
    return packing.pack_sequences(docs, tokenizer_file, END_OF_DOCUMENT, packer)


def build_piece_manifest(sequences: DataFrame, *extra_cols: str) -> DataFrame:
    """List each document piece's position in the sequences, with a checksum of its token ids."""
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the piece manifest."""
    docs = read_table(spark, data_dir, "documents")
    return build_piece_manifest(build_training_sequences(docs, tokenizer_dir))


def toxicity_model(spark: SparkSession, data_dir: str) -> FactorizationMachine:
    """Fit a toxicity model on the labels in ``data_dir``, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").where(~_in_fold(0, of=5))
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and classify it with a threshold of 0.5."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return _predictions(scored, "toxicity", _in_fold(0, of=5), threshold=0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and classify it with a threshold of 0.7."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = quality.fit_quality(docs, labels, metadata=["n_chars"])
    return _predictions(
        quality.score_quality(docs, model), "quality", held_out, threshold=0.7
    )


BENCHMARK_LEAKS_SQL = r"""
WITH worded AS (
    SELECT is_item, id, hash(text) AS version,
           regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION SELECT true, item_id, text FROM benchmark)
),
placed AS (
    SELECT is_item, id, version, len(words) AS n, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded
),
shingles AS (
    SELECT DISTINCT is_item, id, version, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id, version ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed QUALIFY place <= n - 4 AND shingle IS NOT NULL
),
items AS (
    SELECT *, count(*) OVER (PARTITION BY id, version) AS size FROM shingles WHERE is_item
)
SELECT DISTINCT docs.id AS doc_id, items.id AS item_id, size AS item_shingles,
       count(*) AS shared_shingles, count(*) / size AS containment
FROM shingles docs JOIN items USING (shingle) WHERE NOT docs.is_item
GROUP BY docs.id, docs.version, items.id, items.version, size HAVING 5 * count(*) >= 4 * size
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least 80% of a benchmark item's 5-word shingles."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, items)


DEDUPLICATED_PASSAGES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
windowed AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
),
judged AS (
    SELECT *, place <= n - 12 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats
    FROM windowed
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word span found in an earlier document and hash the remaining text."""
    deduplicated = substrings.deduplicate_substrings(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[\x20\x09-\x0D]+", " "
    )
    digest = sha2(trim(normalized_text), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _predictions(
    scored: DataFrame, score_col: str, held_out: Column, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
    )
