"""Packed shuffles and duplicate key detection for small records, one per word of a corpus.

As individual rows, these records would be several times larger than the source text. Instead, they
are shuffled as one row per input chunk and destination group, with a binary column for each field.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from wardlens.llm.arrays import (
    from_binary,
    mix64,
    is_run_start,
    concat_ranges,
    segment_sums,
    to_binary,
)
from wardlens.llm.frames import map_chunks, shuffle_partitions, stage_small_table
from wardlens.operators.joins import lookup

Layout = Mapping[str, type]
Records = dict[str, np.ndarray]
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

TEXT_BYTES_PER_GROUP = 8 << 20

_GROUPS_PER_TASK = 16
_SCREEN_CHUNK_BYTES = 5 << 20
_POSITION_LAYOUT = {"doc_id": np.int64, "position": np.int32}
_KEYED_POSITION_LAYOUT = {**_POSITION_LAYOUT, "key": np.uint32, "known": np.bool_}


def packed_schema(layout: Layout) -> str:
    """Return the DDL schema of the rows that :func:`pack` produces for this layout."""
    return ", ".join(["group int", *(f"{name} binary" for name in layout)])


def pack(
    hashes: np.ndarray, n_groups: int, **fields: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Hash-partition records into one row per group. Values of a binary field are concatenated."""
    destinations = (hashes % np.uint64(n_groups)).astype(np.min_scalar_type(n_groups))
    order = np.argsort(destinations, kind="stable")
    group_starts = np.flatnonzero(is_run_start(destinations[order]))
    group_sizes = np.diff(group_starts, append=len(order))

    def pack_field(field: np.ndarray | pa.Array) -> pa.Array:
        if isinstance(field, np.ndarray):
            return to_binary(field[order], group_sizes)
        data, lengths = from_binary(field.take(order))
        return to_binary(data, segment_sums(lengths, group_sizes))

    group_ids = destinations[order[group_starts]].astype(np.int32)
    return pa.record_batch(
        {"group": group_ids, **{name: pack_field(f) for name, f in fields.items()}}
    )


def reduce_groups(
    packed: DataFrame,
    n_groups: int,
    layout: Layout,
    reducer: Callable[[Records], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Unpack each group's records and apply ``reducer``, spreading groups evenly across tasks."""

    def reduce_group(table: pa.Table) -> pa.Table:
        records = {
            name: from_binary(table[name], dtype)[0] for name, dtype in layout.items()
        }
        return pa.Table.from_batches([reducer(records)])

    n_tasks = max(shuffle_partitions(packed), math.ceil(n_groups / _GROUPS_PER_TASK))
    return (
        packed.repartitionById(n_tasks, "group")
        .groupBy("group")
        .applyInArrow(reduce_group, schema)
    )


def with_shared_positions(
    texts: DataFrame, extract_keys: KeyExtractor, how: str
) -> DataFrame:
    """Add a ``shared`` column with the positions of each text's keys that repeat in the corpus.

    ``extract_keys`` returns the 64-bit keys of a batch of texts and the key count per text.
    ``shared`` holds ascending 32-bit positions. It has no false negatives but may have false
    positives, since keys are only partially compared and rows with the same ``doc_id`` have their
    positions merged. Rows with a null id are excluded from matching.

    A key that repeats within a chunk is already known to be shared. To avoid skew from hot keys,
    only one of its records is partitioned by key and the rest are partitioned by document.
    """
    texts_with_id = texts.where(col("doc_id").isNotNull())
    text_bytes = texts_with_id.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_groups = max(
        shuffle_partitions(texts), math.ceil(text_bytes / TEXT_BYTES_PER_GROUP)
    )

    def partition_by_key(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = extract_keys(batch["text"])
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        is_repeated, duplicate_idx = find_duplicate_keys(keys)
        partition_hashes = keys >> np.uint64(32)
        partition_hashes[duplicate_idx] = mix64(doc_ids[duplicate_idx])
        positions = concat_ranges(0, counts).astype(np.int32)
        truncated_keys = keys.astype(np.uint32)
        return pack(
            partition_hashes,
            n_groups,
            doc_id=doc_ids,
            position=positions,
            key=truncated_keys,
            known=is_repeated,
        )

    def partition_by_doc(records: Records) -> pa.RecordBatch:
        is_shared = records["known"] | find_duplicate_keys(records["key"])[0]
        doc_ids = records["doc_id"][is_shared]
        return pack(
            mix64(doc_ids),
            n_groups,
            doc_id=doc_ids,
            position=records["position"][is_shared],
        )

    # Sort for determinism, so a retried task sends every record to the same group.
    sorted_texts = texts_with_id.sortWithinPartitions("doc_id", "text")
    by_key = map_chunks(
        sorted_texts,
        partition_by_key,
        packed_schema(_KEYED_POSITION_LAYOUT),
        _SCREEN_CHUNK_BYTES,
    )
    position_schema = packed_schema(_POSITION_LAYOUT)
    by_doc = reduce_groups(
        by_key, n_groups, _KEYED_POSITION_LAYOUT, partition_by_doc, position_schema
    )
    output_schema = "doc_id long, shared binary"
    positions = stage_small_table(
        reduce_groups(
            by_doc, n_groups, _POSITION_LAYOUT, _group_positions_by_doc, output_schema
        )
    )
    return lookup(texts, positions, "doc_id", how=how)


def find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the repeated keys, and the indices of all but one record per key."""
    order = np.argsort(keys)
    duplicate_ranks = np.flatnonzero(~is_run_start(keys[order]))
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[duplicate_ranks]] = is_repeated[order[duplicate_ranks - 1]] = True
    return is_repeated, order[duplicate_ranks]


def _group_positions_by_doc(records: Records) -> pa.RecordBatch:
    doc_ids, doc_idx = np.unique(records["doc_id"], return_inverse=True)
    doc_positions = np.sort(doc_idx << 32 | records["position"])
    doc_positions = doc_positions[is_run_start(doc_positions)]
    shared = to_binary(doc_positions.astype(np.int32), np.bincount(doc_positions >> 32))
    return pa.record_batch({"doc_id": doc_ids, "shared": shared})
