"""Exact Jaccard self-join on word shingles, based on partitioning the shingle universe.

See :mod:`wardlens.llm.segments` for the filter. The join applies it in four steps, the last two of
which are implemented in :mod:`wardlens.llm.blocks`:

1. Index the segments of all documents. A document with enough unshared segments can complete all
   its probe steps at zero cost, so it has no match and its one-deletion neighbourhoods are never
   indexed.
2. Deduplicate the remaining sets. Group sets that share a selected segment into a *family*, and
   split families into *blocks* of bounded size.
3. Index each block's segments and one-deletion neighbourhoods. For each set, probe the cheapest
   posting lists that the pigeonhole principle allows.
4. Store candidates as block pairs, never document pairs, and verify them by exact overlap.

A document's set contains the distinct word n-grams of its text after ASCII lower-casing. A text
shorter than one n-gram forms a single shingle. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from wardlens.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    mix64,
    is_run_start,
    parent_indices,
    to_binary,
)
from wardlens.llm.blocks import find_verified_edges
from wardlens.llm.components import connected_components
from wardlens.llm.exchange import with_shared_positions
from wardlens.llm.frames import (
    select_id_and_text,
    keeping_only_the_result,
    map_chunks,
    staged,
    stage_small_table,
    unused_column_name,
    with_min_per_key,
)
from wardlens.llm.segments import Segments
from wardlens.llm.words import ASCII_TO_LOWER, Words
from wardlens.operators.joins import broadcast_if_small, estimate_broadcast_size, lookup
from wardlens.session import materialize

# Minimum weight of a set, in shingles. This also bounds the number of sets per block.
_MIN_SET_WEIGHT = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Documents match if their Jaccard similarity is at least ``threshold``.

    ``block_shingles`` limits how much a task verifies at once and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 1 << 17

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes, concatenated, and the set sizes."""
        words = Words.of(texts, ASCII_TO_LOWER)
        shingles, counts = words.windows(self.shingle_words, keep_short=True)
        for text_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
            text_shingles.sort()
        row_indices = parent_indices(counts)
        is_first = is_run_start(shingles) | is_run_start(row_indices)
        return shingles[is_first], np.bincount(
            row_indices[is_first], minlength=len(counts)
        )


@keeping_only_the_result
def similarity_components(
    docs: DataFrame, join: JaccardJoin | None = None
) -> DataFrame:
    """Label each row with its connected component in the similarity graph.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Null texts and texts without words match nothing. Rows that share a ``doc_id`` form one node
    with the edges of all their texts, and rows with a null id have no component. Columns other
    than ``doc_id`` and ``text`` are ignored, texts are never truncated, and empty input produces
    empty output.

    Sets already known to be connected are not compared, so the cost of a dense cluster of
    near-duplicates is linear in its size.
    """
    join = join or JaccardJoin()
    profiles = _build_shingle_profiles(docs, join)
    sets = _distinct_sets(profiles)
    families = _assign_families(sets)
    seeds = stage_small_table(_seed_links(sets, families, join))
    blocks = _build_blocks(
        sets, lookup(families, seeds.select("set_id", "cluster"), "set_id"), join
    )
    verified = find_verified_edges(blocks, join.ratio, spanning=True)
    edges = (
        _exact_duplicate_edges(profiles)
        .union(seeds.select("doc_id", "other_id"))
        .union(verified)
    )
    components = connected_components(edges).toDF("doc_id", "component_id")
    labelled = lookup(profiles.select("doc_id", "n_shingles"), components, "doc_id")
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


@keeping_only_the_result
def similar_pairs(docs: DataFrame, join: JaccardJoin | None = None) -> DataFrame:
    """Return all matching pairs as ``doc_id``, a smaller ``other_id`` and ``similarity``.

    Documents with identical sets are represented by the one with the smallest id, and the others
    are paired only with it. Edge cases are handled as in :func:`similarity_components`.
    """
    join = join or JaccardJoin()
    profiles = _build_shingle_profiles(docs, join)
    sets = _distinct_sets(profiles)
    unclustered = _assign_families(sets).withColumn("cluster", lit(None).cast("long"))
    verified = find_verified_edges(
        _build_blocks(sets, unclustered, join), join.ratio, spanning=False
    )
    return (
        _exact_duplicate_edges(profiles)
        .distinct()
        .withColumn("similarity", lit(1.0))
        .union(verified)
    )


def drop_near_duplicates(docs: DataFrame, join: JaccardJoin | None = None) -> DataFrame:
    """Keep rows whose id is null or the smallest in their component, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    components = similarity_components(docs, join)
    temp_col = unused_column_name(docs)
    duplicate_ids = (
        components.where(col("doc_id") > col("component_id"))
        .select("doc_id")
        .toDF(temp_col)
    )
    retained_docs = docs.join(
        duplicate_ids, col("doc_id") == col(temp_col), "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def _build_shingle_profiles(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Compute each row's set size and, for rows that may have a match, its ``shingles``.

    ``family`` and ``kin`` are two of the row's shared segments, sampled by hash so that similar
    sets tend to get the same ones. ``oddity`` is the number of unshared segments.
    """

    def compute_signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        segments = Segments.of(*join.sets_of(texts), join.ratio)
        counts = np.bincount(segments.owners, segments.widths, len(texts)).astype(
            np.int64
        )
        return mix64(segments.signatures), counts

    def profile_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, sizes = join.sets_of(batch["text"])
        segments = Segments.of(shingles, sizes, join.ratio)
        row_indices = np.repeat(segments.owners, segments.widths)
        counts = np.bincount(row_indices, minlength=len(sizes))
        positions, shared_counts = from_binary(batch["shared"], np.int32)
        shared_rows = parent_indices(shared_counts)
        is_shared = np.zeros(len(row_indices), bool)
        is_shared[
            (sizes_to_offsets(counts)[shared_rows] + positions)[
                positions < counts[shared_rows]
            ]
        ] = True
        is_candidate = np.isin(np.arange(len(sizes)), segments.cannot_avoid(is_shared))
        # Unrelated sets share empty and single-shingle segments, so those get the lowest priority.
        priority = segments.fills[is_shared].clip(0, 2) << 61

        def sample_segment_keys(seed: int) -> np.ndarray:
            hashes = (
                mix64(segments.signatures[is_shared] + np.uint64(seed)) >> 3
            ).view(np.int64)
            keys = np.zeros(len(sizes), np.int64)
            np.maximum.at(keys, row_indices[is_shared], priority | hashes)
            return keys

        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "shingles": to_binary(
                    shingles[np.repeat(is_candidate, sizes)], sizes * is_candidate
                ),
                "family": sample_segment_keys(1),
                "kin": sample_segment_keys(2),
                "oddity": np.bincount(row_indices[~is_shared], minlength=len(sizes)),
            }
        )

    annotated_docs = with_shared_positions(
        select_id_and_text(docs), compute_signatures, how="left"
    )
    schema = "doc_id long, n_shingles long, shingles binary, family long, kin long, oddity long"
    return staged(map_chunks(annotated_docs, profile_batch, schema))


def _filter_candidates(profiles: DataFrame) -> DataFrame:
    return profiles.where(octet_length("shingles") > 0)


def _exact_duplicate_edges(profiles: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the smallest ``doc_id`` with an identical set."""
    digests = _filter_candidates(profiles).select(
        "doc_id", unhex(sha2("shingles", 256)).alias("digest")
    )
    edges = with_min_per_key(digests, "digest", col("doc_id"), "other_id")
    return edges.where(col("doc_id") > col("other_id")).select("doc_id", "other_id")


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    min_exprs = [
        F.min(name).alias(name) for name in ("doc_id", "family", "kin", "oddity")
    ]
    weight = greatest(F.min("n_shingles"), lit(_MIN_SET_WEIGHT))
    sets = (
        _filter_candidates(profiles)
        .groupBy("shingles")
        .agg(*min_exprs, weight.alias("weight"))
    )
    return staged(sets.withColumn("set_id", monotonically_increasing_id()))


def _assign_families(sets: DataFrame) -> DataFrame:
    """Reassign each set to the highest-weight family among sets with the same ``kin`` key.

    This moves a group's outliers into its main family.
    """
    family_weights = sets.groupBy("family").agg((-F.sum("weight")).alias("lightness"))
    weighted_sets = lookup(sets.drop("shingles"), family_weights, "family")
    reassigned = with_min_per_key(
        weighted_sets, "kin", struct("lightness", "family", "set_id"), "heaviest"
    )
    return stage_small_table(
        reassigned.select("set_id", "heaviest.family", "oddity", "weight")
    )


def _seed_links(sets: DataFrame, families: DataFrame, join: JaccardJoin) -> DataFrame:
    """Verify each set in a multi-block family against that family's pivot set.

    The pivot is the set with the fewest unshared segments. Sets that match it, including the pivot
    itself, form a ``cluster`` identified by its ``set_id``.
    """
    pivot_id = F.min(struct("oddity", "set_id"))["set_id"].alias("cluster")
    family_totals = families.groupBy("family").agg(
        F.sum("weight").alias("weight"), pivot_id
    )
    large_families = family_totals.where(col("weight") > join.block_shingles).drop(
        "weight"
    )
    large_family_sets = lookup(families, large_families, "family", how="inner")
    pairs = stage_small_table(large_family_sets.select("set_id", "cluster"))
    threshold = join.ratio

    def is_similar(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        def meets_threshold(left_set: pa.Scalar, right_set: pa.Scalar) -> bool:
            left, right = (
                np.frombuffer(cell.as_buffer(), np.uint64)
                for cell in (left_set, right_set)
            )
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            return overlap >= threshold * (len(left) + len(right) - overlap)

        return pa.array(map(meets_threshold, left_sets, right_sets), pa.bool_())

    # Filter to these sets first to avoid shuffling the shingles of all other sets.
    hinted_pairs = broadcast_if_small(
        pairs, pairs.agg(estimate_broadcast_size(pairs)).first()[0]
    )
    members = sets.select("set_id", "doc_id", "shingles").join(hinted_pairs, "set_id")
    pivots = members.where(col("set_id") == col("cluster")).select(
        "cluster", "doc_id", "shingles"
    )
    candidates = lookup(
        members, pivots.toDF("cluster", "other_id", "others"), "cluster", how="inner"
    )
    matches = candidates.where(arrow_udf(is_similar, "boolean")("shingles", "others"))
    return matches.select("set_id", "cluster", "doc_id", "other_id")


def _build_blocks(sets: DataFrame, families: DataFrame, join: JaccardJoin) -> DataFrame:
    """Group sets into blocks of ``members``, by connected cluster if present, otherwise by family.

    The blocks of a cluster form one ``unit``, which needs no further internal comparisons. Every
    other block is its own unit. Blocks and units are identified by one of their set ids.
    """
    keyed_sets = families.withColumn("team", coalesce("cluster", "family"))
    bucket_counts = keyed_sets.groupBy("team").agg(
        ceil(F.sum("weight") / join.block_shingles).alias("parts")
    )
    bucket = pmod(xxhash64("set_id"), col("parts"))
    bucketed = lookup(keyed_sets, bucket_counts, "team").select(
        "set_id", "team", "cluster", bucket.alias("part")
    )
    blocks = (
        bucketed.join(sets.select("set_id", "doc_id", "shingles"), "set_id")
        .groupBy("team", "cluster", "part")
        .agg(
            F.min("set_id").alias("block"),
            collect_list(struct("doc_id", "shingles")).alias("members"),
        )
    )
    unit = coalesce("cluster", "block").alias("unit")
    return materialize(blocks.select(unit, "block", "cluster", "members"))
