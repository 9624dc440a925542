"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return the ``documents`` columns and pass extra columns through unchanged. Texts
are never truncated. Null or empty texts are never flagged as duplicates, repeated passages or
benchmark leaks, and are packed as a single EOS token. Ties are broken by the lowest ``doc_id``,
identical rows are deduplicated, a row with a null id is never treated as a duplicate of another
document, and empty input produces empty output. Usage::

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from wardlens.llm import decontamination, jaccard, queries, substrings, toxicity
from wardlens.llm.frames import staged
from wardlens.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), threshold=0.5
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.JaccardJoin(shingle_words=5, threshold=0.8)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, dropping documents that lose every word."""
    nested_df = docs.select("doc_id", "text", struct("*").alias("row"))
    deduped_df = substrings.deduplicate_substrings(nested_df, min_words=13)
    row = col("row")
    is_modified = col("n_removed") > 0
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    updated_row = row.withField("text", col("text")).withField("n_chars", n_chars)
    filtered_df = deduped_df.where(~is_modified | (col("n_removed") < col("n_words")))
    return filtered_df.select(
        when(is_modified, updated_row).otherwise(row).alias("row")
    ).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per piece with its position and token ids."""
    return queries.build_piece_manifest(queries.build_training_sequences(docs), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the checkpoint directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
