"""Benchmark contamination detection using size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is tiny even when one contains the
other, so fixed-size signatures would not collide. Instead, items and documents are partitioned by
size, as in LSH Ensemble (Zhu et al., 2016), and each partition has its own parameters:

* An item's signature is its k smallest shingle hashes. k is derived from the largest size in its
  partition, and exceeds the number of shingles that may be missing from a match.
* A document's signature is its hashes up to an upper bound: the maximum signature value across the
  partitions of items that are small enough to fit into documents of its size.

A document that contains enough of an item must therefore share a known number of signature values
with it, so there are no false negatives. Candidates are verified against the actual shingles. Only
built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    concat_ws,
    count,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlens.llm.frames import (
    select_id_and_text,
    staged,
    stage_small_table,
    unused_column_name,
)
from wardlens.operators.joins import broadcast_if_small, estimate_broadcast_size

# Partition p covers sizes in [2 ** (p - 1), 2 ** p).
_PARTITIONS = 32


@dataclass(frozen=True)
class ContainmentSearch:
    """Containment search parameters.

    A document leaks an item if it contains at least ``threshold`` of the item's distinct shingles.
    Words are lowercased runs of letters and digits, so matching ignores case, spacing and
    punctuation. Signatures are long enough to require ``min_collisions`` if the item has enough
    shingles, which prevents a single common phrase from generating candidates.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    min_collisions: int = 3

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.min_collisions) < 1
        ):
            raise ValueError("threshold must be in (0, 1] and the counts at least 1")

    def may_lack(self, size: Column) -> Column:
        """Return how many of an item's ``size`` shingles may be missing from a match."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return call_function(
            "div", size.cast("long") * (denominator - numerator), lit(denominator)
        )


def find_leaks(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch | None = None
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item that it leaks.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``, and other columns
    are ignored. The result has both ids, ``item_shingles``, ``shared_shingles`` and their ratio,
    ``containment``. On either side, null texts and texts shorter than one shingle never match.
    Null ids are preserved, duplicate rows are reported once, and empty input yields no rows.
    Texts are never truncated.
    """
    return (
        _find_containment_matches(docs, items, search or ContainmentSearch())
        .drop("text_hash")
        .distinct()
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch | None = None
) -> DataFrame:
    """Drop the rows of ``docs`` whose own text leaks a benchmark item, preserving all columns."""
    leak_col = unused_column_name(docs)
    leaks = (
        _find_containment_matches(docs, items, search or ContainmentSearch())
        .select("doc_id", "text_hash")
        .distinct()
    )
    leak_keys = _broadcast_if_small(staged(leaks)).select(struct("*").alias(leak_col))
    same_id = col("doc_id").eqNullSafe(col(leak_col)["doc_id"])
    same_text = xxhash64(col("text").cast("string")) == col(leak_col)["text_hash"]
    return docs.join(leak_keys, same_id & same_text, "left_anti")


def _find_containment_matches(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch
) -> DataFrame:
    width = search.shingle_words
    texts = select_id_and_text(docs).withColumn("doc_key", xxhash64("doc_id", "text"))
    keyed_items = items.select("item_id", col("text").cast("string"))
    keyed_items = keyed_items.withColumn("item_key", xxhash64("text"))
    item_ids = keyed_items.drop("text").distinct()
    item_words = (
        keyed_items.drop("item_id")
        .distinct()
        .select("item_key", _words().alias("words"))
    )
    item_words = item_words.where(F.size("words") >= width)

    candidates = staged(
        _find_candidate_pairs(
            texts, staged(_item_signatures(item_words, search)), search
        )
    )
    overlaps = _count_shared_shingles(texts, item_words, candidates, width).join(
        item_ids, "item_key"
    )
    overlaps = overlaps.select(
        "doc_id", "text_hash", "item_id", "item_shingles", "shared_shingles"
    )
    item_size = col("item_shingles")
    n_shared = col("shared_shingles")
    matches = overlaps.where(item_size - n_shared <= search.may_lack(item_size))
    return matches.withColumn("containment", n_shared / item_size)


def _count_shared_shingles(
    texts: DataFrame, item_words: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Compute the ``item_shingles`` and ``shared_shingles`` counts for each candidate pair.

    Each document is shingled once, however many candidate items it has, and only shingles that
    occur in a candidate item are shuffled. The cost therefore stays linear in document length, even
    for a copy of an entire benchmark.
    """
    candidate_items = item_words.join(
        candidates.select("item_key").distinct(), "item_key"
    )
    item_shingles = stage_small_table(
        candidate_items.select(
            "item_key", array_distinct(_shingles(width)).alias("all")
        )
        .select("item_key", F.size("all").cast("long").alias("item_shingles"), "all")
        .select("item_key", "item_shingles", explode("all").alias("shingle"))
    )
    candidate_docs = texts.join(
        _broadcast_if_small(candidates.select("doc_key")), "doc_key", "left_semi"
    )
    doc_cols = ["doc_key", "doc_id", "text_hash"]
    doc_shingles = (
        _tokenize(candidate_docs.withColumn("text_hash", xxhash64("text")))
        .withColumn("start", explode(_shingle_starts(width)))
        .select(
            *doc_cols,
            concat_ws(" ", *_shingle_at(col("start"), width)).alias("shingle"),
        )
        .join(
            _broadcast_if_small(item_shingles.select("shingle")), "shingle", "left_semi"
        )
        .distinct()
    )
    return (
        candidates.join(item_shingles, "item_key")
        .join(doc_shingles, ["doc_key", "shingle"])
        .groupBy(*doc_cols, "item_key", "item_shingles")
        .agg(count("*").alias("shared_shingles"))
    )


def _item_signatures(item_words: DataFrame, search: ContainmentSearch) -> DataFrame:
    """Return one row per item signature ``value``, with its partition and required collisions."""
    width = search.shingle_words
    hashes = transform(
        _shingle_starts(width), lambda start: xxhash64(*_shingle_at(start, width))
    )
    item_hashes = item_words.select(
        "item_key", sort_array(array_distinct(hashes)).alias("hashes")
    )
    size = F.size("hashes")
    partition = _size_partition(size)
    signature_length = least(
        search.may_lack(F.pow(2, partition)) + search.min_collisions, size
    )
    return item_hashes.select(
        "item_key",
        partition.alias("partition"),
        (signature_length - search.may_lack(size)).alias("needed"),
        explode(F.slice("hashes", 1, signature_length.cast("int"))).alias("value"),
    ).distinct()


def _find_candidate_pairs(
    texts: DataFrame, signatures: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Return the document-item pairs with the required number of signature collisions."""
    width = search.shingle_words
    max_hashes = dict(signatures.groupBy("partition").agg(F.max("value")).collect())

    def get_upper_bound(doc_partition: int) -> Column:
        eligible = (
            p for p in max_hashes if search.threshold * 2 ** (p - 1) <= 2**doc_partition
        )
        return lit(max((max_hashes[p] for p in eligible), default=None)).cast("long")

    upper_bounds = array(*map(get_upper_bound, range(_PARTITIONS)))
    doc_signatures = (
        _tokenize(texts)
        .withColumn(
            "ceiling", get(upper_bounds, _size_partition(F.size("words") - width + 1))
        )
        .withColumn("start", explode(_shingle_starts(width)))
        .withColumn("value", xxhash64(*_shingle_at(col("start"), width)))
        .where(col("value") <= col("ceiling"))
        .select("doc_key", "value")
    )
    collisions = doc_signatures.join(
        _broadcast_if_small(signatures.drop("partition")), "value"
    ).distinct()
    counts = collisions.groupBy("doc_key", "item_key", "needed").count()
    return counts.where(col("count") >= col("needed")).select("doc_key", "item_key")


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if its estimated size is small; else leave it to shuffle."""
    return broadcast_if_small(df, df.agg(estimate_broadcast_size(df)).first()[0])


def _tokenize(texts: DataFrame) -> DataFrame:
    # Wrap in explode() so that filters inferred by the optimizer don't tokenize the text again.
    return texts.withColumn("words", explode(array(_words()))).drop("text")


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _size_partition(size: Column) -> Column:
    return when(size > 0, length(F.bin(size)))


def _shingle_starts(width: int) -> Column:
    """Return the start index of each shingle in ``words``, or null if there are none."""
    last_start = F.size("words") - width
    return when(last_start >= 0, sequence(lit(0), last_start))


def _shingle_at(start: Column, width: int) -> list[Column]:
    return [get("words", start + offset) for offset in range(width)]


def _shingles(width: int) -> Column:
    return transform(
        _shingle_starts(width), lambda start: concat_ws(" ", *_shingle_at(start, width))
    )
