"""Candidate generation and verification for a Jaccard similarity join over blocks of sets.

A block is one row with a ``block`` id and a list of ``members``, each a ``doc_id`` with sorted
``shingles``. Blocks in the same ``unit`` are not compared with each other, and the members of a
block with a non-null ``cluster`` are already known to be connected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from wardlens.llm.arrays import (
    find_in_sorted,
    from_binary,
    mix64,
    is_run_start,
    parent_indices,
)
from wardlens.llm.components import spanning_edges
from wardlens.llm.exchange import (
    Records,
    pack,
    packed_schema,
    reduce_groups,
    find_duplicate_keys,
)
from wardlens.llm.frames import shuffle_partitions, staged, stage_small_table
from wardlens.llm.segments import Segments

_SHINGLES_PER_PRODUCT = 4096
_ROWS_PER_BATCH = 1 << 16
_POSTINGS_PER_BATCH = 1 << 18
_SHINGLE_BYTES_PER_GROUP = 2 << 20
_POSTING_LAYOUT = {
    "unit": np.int64,
    "block": np.int64,
    "signature": np.int64,
    "whole": np.int32,
    "deleted": np.int32,
}
_SHUFFLED_POSTING_LAYOUT = {**_POSTING_LAYOUT, "known": np.bool_}


def find_verified_edges(
    blocks: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Return the edges within and between blocks that meet the Jaccard ``threshold``.

    If ``spanning`` is set, return only enough edges to preserve the connected components.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def verify(
        left_members: pa.ListScalar, right_members: pa.ListScalar
    ) -> list[np.ndarray]:
        left = _Block.of(left_members)
        right = _Block.of(right_members) if right_members.is_valid else left
        overlaps = left.overlaps(right)
        unions = np.add.outer(left.sizes, right.sizes) - overlaps
        matches = np.nonzero(denominator * overlaps >= numerator * unions)
        edges = left.doc_ids[matches[0]], right.doc_ids[matches[1]]
        if spanning:
            return list(spanning_edges(*edges))
        return [
            np.maximum(*edges),
            np.minimum(*edges),
            overlaps[matches] / unions[matches],
        ]

    def select_join_side(unit_col: str, members_col: str) -> DataFrame:
        return blocks.select(
            col("unit").alias(unit_col), col("members").alias(members_col)
        )

    pairs = _candidate_units(blocks, threshold)
    inter_block = pairs.join(select_join_side("one", "ones"), "one").join(
        select_join_side("other", "others"), "other"
    )
    intra_block = blocks.where(col("cluster").isNull() & (size("members") > 1))
    block_pairs = inter_block.select("ones", "others").union(
        intra_block.select("members", lit(None))
    )
    schema = "doc_id long, other_id long" + ("" if spanning else ", similarity double")
    return _flat_map(block_pairs, verify, schema).where(
        col("doc_id") != col("other_id")
    )


class _Block(NamedTuple):
    """The ``members`` of a block within a task, with their shingles flattened into one array."""

    doc_ids: np.ndarray
    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, members: pa.ListScalar) -> _Block:
        doc_ids, shingles = members.values.flatten()
        return cls(doc_ids.to_numpy(), *from_binary(shingles, np.uint64))

    def segments(self, threshold: Fraction) -> Segments:
        return Segments.of(self.shingles, self.sizes, threshold)

    def incidences(self, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the set-by-shingle incidence matrix for a sorted vocabulary, in column chunks."""
        rows = parent_indices(self.sizes)
        columns = find_in_sorted(vocabulary, self.shingles)
        for start in range(0, len(vocabulary), _SHINGLES_PER_PRODUCT):
            stop = min(start + _SHINGLES_PER_PRODUCT, len(vocabulary))
            in_chunk = (columns >= start) & (columns < stop)
            matrix = np.zeros((len(self.sizes), stop - start), np.float32)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix

    def overlaps(self, other: _Block) -> np.ndarray:
        """Return the pairwise intersection sizes between the sets of this block and ``other``.

        Computed as a product of incidence matrices, restricted to shingles that occur in at least
        two sets. If ``other`` is this block, only the strict upper triangle is populated.
        """
        sorted_shingles = np.sort(self.shingles)
        candidates = (
            sorted_shingles[~is_run_start(sorted_shingles)]
            if other is self
            else sorted_shingles
        )
        common = candidates[is_run_start(candidates)]
        common = common[find_in_sorted(np.sort(other.shingles), common) >= 0]
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for left, right in zip(
            self.incidences(common), other.incidences(common), strict=True
        ):
            counts += (left @ right.T).astype(np.int64)
        return np.triu(counts, 1) if other is self else counts


def _expand_batches(
    batches: Iterator[pa.RecordBatch],
    expand: Callable[..., list[np.ndarray]],
    batch_size: int,
) -> Iterator[list[np.ndarray]]:
    """Apply ``expand`` to each row and yield its columns in batches of about ``batch_size``."""
    results, n_rows = [], 0
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            results.append(expand(*row))
            n_rows += len(results[-1][0]) + 1
            if n_rows >= batch_size:
                yield [np.concatenate(parts) for parts in zip(*results, strict=True)]
                results, n_rows = [], 0
    if results:
        yield [np.concatenate(parts) for parts in zip(*results, strict=True)]


def _flat_map(
    df: DataFrame, expand: Callable[..., list[np.ndarray]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows, which ``expand`` returns as column arrays."""
    column_names = [field.split()[0] for field in schema.split(",")]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _expand_batches(batches, expand, _ROWS_PER_BATCH):
            yield pa.record_batch(columns, column_names)

    return df.mapInArrow(map_partition, schema)


def _shared_postings(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return postings for signatures that are a segment in one block and also occur in another.

    Most signatures occur once, so the full index is shuffled only here, as packed records. A
    signature that repeats within a batch is always kept. To avoid skew from frequent signatures,
    only one of its records is partitioned by signature and the rest are salted by block.
    """
    shingle_bytes = blocks.select(explode("members.shingles")).agg(
        F.sum(octet_length("col"))
    )
    min_groups = math.ceil((shingle_bytes.first()[0] or 0) / _SHINGLE_BYTES_PER_GROUP)
    n_groups = max(shuffle_partitions(blocks), min_groups)

    def build_postings(
        unit: pa.Scalar, block: pa.Scalar, members: pa.ListScalar
    ) -> list[np.ndarray]:
        segments = _Block.of(members).segments(threshold)
        all_signatures = np.concatenate(
            [segments.signatures, segments.deletions()]
        ).view(np.int64)
        signatures, inverse = np.unique(all_signatures, return_inverse=True)
        indices_by_kind = np.split(inverse, [len(segments.signatures)])
        counts = [
            np.bincount(idx, minlength=len(signatures)).astype(np.int32)
            for idx in indices_by_kind
        ]
        id_columns = [
            np.full(len(signatures), value.as_py(), np.int64) for value in (unit, block)
        ]
        return [*id_columns, signatures, *counts]

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in _expand_batches(batches, build_postings, _POSTINGS_PER_BATCH):
            records = dict(zip(_POSTING_LAYOUT, columns, strict=True))
            is_repeated, duplicate_idx = find_duplicate_keys(records["signature"])
            partition_hashes = mix64(records["signature"])
            partition_hashes[duplicate_idx] ^= mix64(records["block"][duplicate_idx])
            yield pack(partition_hashes, n_groups, **records, known=is_repeated)

    def filter_shared(records: Records) -> pa.RecordBatch:
        signatures = records["signature"]
        is_shared = records["known"] | (
            find_duplicate_keys(signatures)[0] & (records["whole"] > 0)
        )
        keep_mask = find_in_sorted(np.unique(signatures[is_shared]), signatures) >= 0
        return pa.record_batch(
            {name: records[name][keep_mask] for name in _POSTING_LAYOUT}
        )

    block_members = blocks.select("unit", "block", "members")
    packed = block_members.mapInArrow(
        partition_postings, packed_schema(_SHUFFLED_POSTING_LAYOUT)
    )
    schema = "unit long, block long, signature long, whole int, deleted int"
    return staged(
        reduce_groups(packed, n_groups, _SHUFFLED_POSTING_LAYOUT, filter_shared, schema)
    )


def _cross_unit_postings(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the inverted index of segments and their one-deletion neighbours.

    Posting lists confined to a single unit are dropped. ``whole`` and ``deleted`` count the sets in
    a block that have the signature as a segment and as a one-deletion neighbour, respectively.
    ``other_whole`` and ``other_deleted`` are the same counts over all other blocks.
    """
    postings = _shared_postings(blocks, threshold)
    signature_stats = postings.groupBy("signature").agg(
        F.sum("whole").alias("all_whole"),
        F.sum("deleted").alias("all_deleted"),
        (F.min("unit") < F.max("unit")).alias("spans_units"),
    )
    # Materialize so the join shares neither of its shuffles and a skewed posting list can be split.
    cross_unit = stage_small_table(
        signature_stats.where(col("spans_units") & (col("all_whole") > 0))
    )
    return stage_small_table(
        postings.join(cross_unit, "signature").select(
            *postings.columns,
            (col("all_whole") - col("whole")).alias("other_whole"),
            (col("all_deleted") - col("deleted")).alias("other_deleted"),
        )
    )


def _candidate_units(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return unit pairs whose index probes hit each other. True matches hit in both directions."""

    def build_probes(
        unit: pa.Scalar, members: pa.ListScalar, list_stats: pa.ListScalar
    ) -> list[np.ndarray]:
        segments = _Block.of(members).segments(threshold)
        signatures, *list_lengths = (
            column.to_numpy() for column in list_stats.values.flatten()
        )
        # A signature with no posting list gets index -1, which selects the zero cost appended here.
        whole_costs, deletion_costs = (
            np.append(lengths, 0) for lengths in list_lengths
        )
        segment_idx = find_in_sorted(signatures, segments.signatures.view(np.int64))
        deletion_idx = find_in_sorted(signatures, segments.deletions().view(np.int64))
        neighbour_costs = deletion_costs[segment_idx] + np.bincount(
            segments.homes, whole_costs[deletion_idx], len(segment_idx)
        )
        allocation = segments.allocate(whole_costs[segment_idx], neighbour_costs)

        whole_probes = np.unique(
            np.append(
                segment_idx[allocation > 0],
                deletion_idx[allocation[segments.homes] == 2],
            )
        )
        deletion_probes = np.unique(segment_idx[allocation == 2])
        probe_indices = [
            whole_probes[whole_costs[whole_probes] > 0],
            deletion_probes[deletion_costs[deletion_probes] > 0],
        ]
        is_whole = np.repeat([True, False], [len(idx) for idx in probe_indices])
        return [
            np.full(len(is_whole), unit.as_py()),
            signatures[np.concatenate(probe_indices)],
            is_whole,
        ]

    postings = _cross_unit_postings(blocks, threshold)
    cost_entry = struct("signature", "other_whole", "other_deleted")
    costs = postings.groupBy("block").agg(
        sort_array(collect_list(cost_entry)).alias("lists")
    )
    probes = _flat_map(
        blocks.join(costs, "block").select("unit", "members", "lists"),
        build_probes,
        "unit long, signature long, is_whole boolean",
    ).distinct()
    posting_kinds = array(when(col("whole") > 0, True), when(col("deleted") > 0, False))
    entries = postings.select(
        col("unit").alias("found"),
        "signature",
        explode(posting_kinds).alias("is_whole"),
    ).distinct()
    hits = probes.join(entries, ["signature", "is_whole"]).where(
        col("unit") != col("found")
    )
    pairs = hits.groupBy(
        least("unit", "found").alias("one"), greatest("unit", "found").alias("other")
    ).agg((F.min("unit") < F.max("unit")).alias("is_mutual"))
    return pairs.where("is_mutual").drop("is_mutual")
