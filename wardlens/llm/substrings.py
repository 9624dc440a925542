"""Exact substring deduplication across documents, using prefix-partitioned suffix trees.

The word-level suffix tree of the corpus is never fully materialized. As in ERa (Mansour et al.,
2011), each prefix is extended one word at a time until its suffix count is small enough, and the
subtrees under those prefixes are built in groups that fit in a task's memory. An internal node at
depth ``min_words`` is a repeat, and runs of adjacent leaves under such nodes are a document's
maximal repeats. Deeper levels are not needed, so suffixes are truncated to that depth.

Two lossless optimizations keep the trees small: a fingerprint prefilter drops suffixes that would
become leaves above that depth, and identical candidate spans are inserted only once. The trees
compare the actual words, so a fingerprint collision cannot cause text to be removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.llm.arrays import (
    sizes_to_offsets,
    iter_chunk_slices,
    find_in_sorted,
    from_binary,
    mix64,
    is_run_start,
    concat_ranges,
    to_binary,
)
from wardlens.llm.exchange import (
    Records,
    pack,
    packed_schema,
    reduce_groups,
    with_shared_positions,
)
from wardlens.llm.frames import (
    CHUNK_BYTES,
    select_id_and_text,
    keeping_only_the_result,
    map_chunks,
    shuffle_partitions,
    staged,
    unused_column_name,
    with_min_per_key,
)
from wardlens.llm.words import Words

GROUP_WORDS = 4 << 20

_PATH_WORDS_PER_BATCH = 1 << 20
# A candidate span holds consecutive words from a document, each followed by one space.
_CANDIDATE_SPAN_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "text_hash", "start", "end"), pa.int64()),
        "text": pa.binary(),
    }
)
_LEAF_LAYOUT = {"doc_id": np.int64, "text_hash": np.int64, "position": np.int32}
_SUFFIX_LAYOUT = {**_LEAF_LAYOUT, "known": np.bool_, "path": np.uint8}


def deduplicate_substrings(
    docs: DataFrame, min_words: int = 13, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words also found in a lower ``doc_id``.

    All rows and columns are preserved. Adds or replaces ``n_words`` (the original word count) and
    ``n_removed`` (the number of words removed). Words are compared without normalization, and
    whitespace between retained words is preserved. Null text stays null and has zero words.
    Repeats within one text, or between rows that share a ``doc_id``, are not removed. Rows with a
    null id are neither deduplicated nor matched against. Texts are never truncated, and empty
    input produces empty output.
    """
    temp_name = unused_column_name(docs)
    spans = (
        repeated_spans(docs, min_words, group_words)
        .groupBy("doc_id", "text_hash")
        .agg(collect_list(array("start", "end")).alias("spans"))
        .select(struct("*").alias(temp_name))
    )
    text = col("text").cast("string")
    temp_col = col(temp_name)
    join_condition = (col("doc_id") == temp_col["doc_id"]) & (
        xxhash64(text) == temp_col["text_hash"]
    )
    # Mark as nondeterministic so a filter on the output does not rerun the UDF in a second worker.
    remove_udf = arrow_udf(
        _remove_spans, "text binary, n_words long, n_removed long"
    ).asNondeterministic()
    output_cols = {
        "text": temp_col["text"].cast("string"),
        "n_words": temp_col["n_words"],
        "n_removed": temp_col["n_removed"],
    }
    joined = docs.join(spans, join_condition, "left")
    return (
        joined.withColumn(temp_name, remove_udf(text, temp_col["spans"]))
        .withColumns(output_cols)
        .drop(temp_name)
    )


@keeping_only_the_result
def repeated_spans(
    docs: DataFrame, min_words: int = 13, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return duplicate spans as ``doc_id``, ``text_hash`` and word offsets ``start`` and ``end``.

    A span is a maximal sequence in which every window of ``min_words`` words occurs in a document
    with a lower id, so two spans can overlap by fewer than ``min_words`` words. ``text_hash`` is
    the ``xxhash64`` of the text and distinguishes rows that share an id. Each task builds subtrees
    from about ``group_words`` words at a time.
    """
    candidates = staged(_find_candidate_spans(select_id_and_text(docs), min_words))
    hashed = candidates.withColumn("digest", unhex(sha2("text", 256)))
    with_first_doc = with_min_per_key(hashed, "digest", col("doc_id"), "first_doc")
    is_first = col("doc_id") == col("first_doc")
    span_cols = ["doc_id", "text_hash", "start", "end"]
    spans = staged(
        with_first_doc.select(*span_cols, when(is_first, col("text")).alias("text"))
    )

    exact_duplicates = spans.where(col("text").isNull()).select(*span_cols)
    first_occurrences = spans.where(col("text").isNotNull())
    return exact_duplicates.union(
        _find_duplicate_spans(first_occurrences, min_words, group_words)
    ).distinct()


def _find_candidate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return maximal spans in which every window's fingerprint is repeated in the corpus."""

    def extract_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        candidates = []
        for row in batch.to_pylist():
            words = row["text"].split()
            positions = np.frombuffer(row["shared"], np.int32)
            positions = positions[positions <= len(words) - width]
            is_start = is_run_start(positions - np.arange(len(positions)))
            starts = positions[is_start].tolist()
            ends = (positions[np.roll(is_start, -1)] + width).tolist()
            for start, end in zip(starts, ends, strict=True):
                text = b" ".join(words[start:end]) + b" "
                candidates.append({**row, "start": start, "end": end, "text": text})
        return pa.RecordBatch.from_pylist(candidates, _CANDIDATE_SPAN_SCHEMA)

    prefiltered = with_shared_positions(
        texts.dropna(), lambda batch: Words.of(batch).windows(width), how="inner"
    )
    candidate_docs = prefiltered.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        col("text").cast("binary"),
        "shared",
    )
    return map_chunks(
        candidate_docs, extract_spans, from_arrow_schema(_CANDIDATE_SPAN_SCHEMA)
    )


@dataclass(frozen=True)
class _FrequentPrefixes:
    """Prefixes with too many suffixes for one subtree, stored as sorted hashes per prefix length.

    ``first_docs`` holds the minimum ``doc_id`` for each prefix at the deepest level.
    """

    width: int
    crowded: tuple[np.ndarray, ...] = ()
    first_docs: np.ndarray | None = None

    def descend(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each suffix's starting word index and the hash of its shortest infrequent prefix.

        The third array indexes the suffixes that match a frequent prefix at every level.
        """
        hashes = words.hashes()
        starts = concat_ranges(
            sizes_to_offsets(words.counts)[:-1], words.counts - self.width + 1
        )
        prefixes = hashes[starts]
        matched = np.arange(len(starts))
        for depth, frequent_hashes in enumerate(self.crowded, start=1):
            matched = matched[
                find_in_sorted(frequent_hashes, prefixes[matched].view(np.int64)) >= 0
            ]
            if depth < self.width:
                prefixes[matched] = mix64(
                    mix64(prefixes[matched]) + hashes[starts[matched] + depth]
                )
        return starts, prefixes, matched


def _find_frequent_prefixes(
    candidates: DataFrame, width: int, max_suffixes: int
) -> _FrequentPrefixes:
    """Extend and count prefixes until none exceeds ``max_suffixes`` or they reach ``width`` words.

    Only frequent prefixes are collected to the driver: at most a few per subtree group and length.
    """

    def collect_next_level(frequent: _FrequentPrefixes) -> pa.Table:
        def count_prefixes(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = Words.of(batch["text"])
            _, prefixes, matched = frequent.descend(words)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), words.counts - width + 1)
            unique_prefixes, nodes = np.unique(
                prefixes[matched].view(np.int64), return_inverse=True
            )
            columns = [
                unique_prefixes,
                np.bincount(nodes),
                _min_doc_id_per_node(nodes, doc_ids[matched]),
            ]
            return pa.record_batch(columns, ["prefix", "suffixes", "doc_id"])

        counts = map_chunks(
            candidates, count_prefixes, "prefix long, suffixes long, doc_id long"
        )
        totals = counts.groupBy("prefix").agg(
            F.sum("suffixes").alias("suffixes"), F.min("doc_id").alias("doc_id")
        )
        return totals.where(col("suffixes") > max_suffixes).toArrow().sort_by("prefix")

    frequent = _FrequentPrefixes(width)
    while (
        len(frequent.crowded) < width
        and (level := collect_next_level(frequent)).num_rows
    ):
        levels = (*frequent.crowded, level["prefix"].to_numpy())
        frequent = _FrequentPrefixes(width, levels, level["doc_id"].to_numpy())
    return frequent


def _find_duplicate_spans(
    candidates: DataFrame, width: int, group_words: int
) -> DataFrame:
    n_suffixes = (
        candidates.agg(F.sum(col("end") - col("start") - width + 1)).first()[0] or 0
    )
    n_groups = max(
        shuffle_partitions(candidates), math.ceil(n_suffixes * width / group_words)
    )
    # Subtrees are hash-partitioned into groups. Cap each at a fraction of a group to avoid skew.
    max_suffixes = max(1, group_words // width // 4)
    frequent = (
        _find_frequent_prefixes(candidates, width, max_suffixes)
        if n_suffixes > max_suffixes
        else _FrequentPrefixes(width)
    )

    def partition_by_prefix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                yield from partition_chunk(batch[chunk])

    def partition_chunk(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words.of(batch["text"])
        starts, prefixes, matched = frequent.descend(words)
        counts = words.counts - width + 1
        leaves = {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
            "text_hash": np.repeat(batch["text_hash"].to_numpy(), counts),
            "position": concat_ranges(batch["start"].to_numpy(), counts).astype(
                np.int32
            ),
        }
        is_known_duplicate = np.zeros(len(starts), bool)
        if len(frequent.crowded) == width:
            # A full-depth frequent prefix is a known repeat, so its leaves need not be co-located.
            nodes = find_in_sorted(
                frequent.crowded[-1], prefixes[matched].view(np.int64)
            )
            is_known_duplicate[matched] = (
                leaves["doc_id"][matched] > frequent.first_docs[nodes]
            )
            prefixes[matched] = mix64(
                leaves["doc_id"][matched] + leaves["position"][matched]
            )
        path_words = _words_with_trailing_space(from_binary(batch["text"])[0])
        batch_size = math.ceil(_PATH_WORDS_PER_BATCH / width)
        for chunk in (
            slice(offset, offset + batch_size)
            for offset in range(0, len(starts), batch_size)
        ):
            data, sizes = from_binary(
                path_words.take((starts[chunk, None] + range(width)).ravel())
            )
            paths = to_binary(data, sizes.reshape(-1, width).sum(axis=1))
            fields = {name: values[chunk] for name, values in leaves.items()}
            yield pack(
                prefixes[chunk],
                n_groups,
                **fields,
                known=is_known_duplicate[chunk],
                path=paths,
            )

    def find_duplicate_leaves(records: Records) -> pa.RecordBatch:
        leaves, nodes = _find_nodes_at_depth(
            _words_with_trailing_space(records["path"]), width
        )
        doc_ids = records["doc_id"][leaves]
        is_duplicate = records["known"].copy()
        is_duplicate[leaves[doc_ids > _min_doc_id_per_node(nodes, doc_ids)[nodes]]] = (
            True
        )
        duplicates = {name: records[name][is_duplicate] for name in _LEAF_LAYOUT}
        return pack(mix64(duplicates["doc_id"]), n_groups, **duplicates)

    def merge_adjacent_windows(records: Records) -> pa.RecordBatch:
        order = np.lexsort([records[name] for name in reversed(_LEAF_LAYOUT)])
        doc_ids, hashes, positions = (
            records[name][order].astype(np.int64) for name in _LEAF_LAYOUT
        )
        is_start = (
            is_run_start(doc_ids)
            | is_run_start(hashes)
            | (np.diff(positions, prepend=0) > 1)
        )
        ends = positions[np.roll(is_start, -1)] + width
        columns = [doc_ids[is_start], hashes[is_start], positions[is_start], ends]
        return pa.record_batch(columns, ["doc_id", "text_hash", "start", "end"])

    by_prefix = candidates.mapInArrow(
        partition_by_prefix, packed_schema(_SUFFIX_LAYOUT)
    )
    duplicates = reduce_groups(
        by_prefix,
        n_groups,
        _SUFFIX_LAYOUT,
        find_duplicate_leaves,
        packed_schema(_LEAF_LAYOUT),
    )
    span_schema = "doc_id long, text_hash long, start long, end long"
    return reduce_groups(
        duplicates, n_groups, _LEAF_LAYOUT, merge_adjacent_windows, span_schema
    )


def _find_nodes_at_depth(words: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build subtrees top-down, one level at a time, from suffixes of ``depth`` words each.

    Each node's suffixes are partitioned by their next word, and singletons become leaves. Return
    the indices of suffixes still under an internal node at full depth, and their node ids.
    """
    suffixes = np.arange(len(words) // depth)
    nodes = np.zeros(len(suffixes), np.int64)
    for level in range(depth):
        edges = (
            words.take(suffixes * depth + level).dictionary_encode().indices.to_numpy()
        )
        children = pa.array(nodes << 32 | edges).dictionary_encode().indices.to_numpy()
        is_internal = np.bincount(children)[children] > 1
        suffixes = suffixes[is_internal]
        nodes = children[is_internal].astype(np.int64)
    return suffixes, nodes


def _min_doc_id_per_node(nodes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the minimum ``doc_id`` under each node, indexed by node id."""
    min_doc_ids = np.full(nodes.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, nodes, doc_ids)
    return min_doc_ids


def _words_with_trailing_space(data: np.ndarray) -> pa.Array:
    """Split candidate span bytes into words, keeping each word's trailing space."""
    return to_binary(data, np.diff(np.flatnonzero(data == 0x20), prepend=-1))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts, n_words, n_removed = [], [], []
    for chunk in iter_chunk_slices(texts, CHUNK_BYTES):
        words = Words.of(texts[chunk])
        word_offsets = sizes_to_offsets(words.counts)
        raw_texts = texts[chunk].cast(pa.binary()).to_pylist()
        n_words += words.counts.tolist()
        for i, (text, text_spans) in enumerate(
            zip(raw_texts, spans[chunk].to_pylist(), strict=True)
        ):
            is_removed = np.zeros(words.counts[i], bool)
            for start, end in text_spans or ():
                is_removed[start:end] = True
            cleaned_texts.append(
                _join_remaining_words(words, word_offsets[i], is_removed)
                if text_spans
                else text
            )
            n_removed.append(np.count_nonzero(is_removed))
    counts = [pa.array(values, pa.int64()) for values in (n_words, n_removed)]
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.binary()), *counts],
        ["text", "n_words", "n_removed"],
    )


def _join_remaining_words(
    words: Words, word_offset: int, is_removed: np.ndarray
) -> bytes:
    """Join the retained segments of one text, using the whitespace character that followed each."""
    boundaries = (
        np.flatnonzero(np.diff(is_removed, prepend=True, append=True)) + word_offset
    )
    starts = words.starts[boundaries[0::2]].tolist()
    ends = words.ends[boundaries[1::2] - 1].tolist()
    segments = (
        words.data[start : end + 1] for start, end in zip(starts, ends, strict=True)
    )
    return b"".join(segments)[:-1]
