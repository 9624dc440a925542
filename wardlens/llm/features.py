"""Sparse feature matrices and size-bounded sampling of training data for classifiers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, xxhash64

from wardlens.llm.arrays import (
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
    segment_sums,
)
from wardlens.llm.frames import stage_small_table
from wardlens.operators.joins import lookup
from wardlens.sources.literals import from_rows

# Oversampling margin, so that random variation does not leave even a tiny sample short of rows.
_SAMPLE_RANK_MARGIN = 100


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: flattened ``columns`` and ``values``, plus per-row ``sizes``."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def count(
        cls, n_rows: int, bits: int, *occurrences: tuple[np.ndarray, np.ndarray]
    ) -> SparseRows:
        """Build a count matrix with ``2 ** bits`` columns from (row indices, hashes) pairs."""
        dtype = np.uint32 if n_rows << bits < 1 << 32 else np.uint64
        mask = (1 << bits) - 1
        flat_idx = np.concatenate(
            [
                rows.astype(dtype) << bits | hashes.astype(dtype) & mask
                for rows, hashes in occurrences
            ]
        )
        flat_idx.sort()
        run_starts = np.flatnonzero(is_run_start(flat_idx))
        counts = np.diff(run_starts, append=len(flat_idx)).astype(np.float32)
        flat_idx = flat_idx[run_starts]
        row_starts = np.searchsorted(flat_idx, np.arange(n_rows, dtype=dtype) << bits)
        return cls(
            np.diff(row_starts, append=len(flat_idx)),
            (flat_idx & mask).astype(np.int32),
            counts,
        )

    @classmethod
    def stack(cls, matrices: Iterable[SparseRows]) -> SparseRows:
        """Stack matrices vertically."""
        empty = (np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.float32))
        fields = zip(
            empty, *((m.sizes, m.columns, m.values) for m in matrices), strict=True
        )
        return cls(*map(np.concatenate, fields))

    def __len__(self) -> int:
        return len(self.sizes)

    def with_values(self, values: np.ndarray) -> SparseRows:
        """Return a matrix with the same sparsity pattern and the given values."""
        return replace(self, values=values.astype(np.float32, copy=False))

    def unit_length(self) -> SparseRows:
        """Return a matrix with each row L2-normalized."""
        norms = np.sqrt(segment_sums(self.values**2, self.sizes))
        return self.with_values(self.values / np.repeat(norms, self.sizes))

    def beside(self, other: SparseRows) -> SparseRows:
        """Concatenate each row with the same row of ``other``, leaving column indices unchanged."""
        row_ends = np.repeat(np.cumsum(self.sizes), other.sizes)
        return SparseRows(
            self.sizes + other.sizes,
            np.insert(self.columns, row_ends, other.columns),
            np.insert(self.values, row_ends, other.values),
        )

    def take(self, row_idx: np.ndarray) -> SparseRows:
        """Select rows by index."""
        entry_idx = concat_ranges(
            sizes_to_offsets(self.sizes)[row_idx], self.sizes[row_idx]
        )
        return SparseRows(
            self.sizes[row_idx], self.columns[entry_idx], self.values[entry_idx]
        )

    def renumbered(self, column_index: np.ndarray) -> SparseRows:
        """Reindex columns using ``column_index``, dropping those mapped to -1."""
        columns = column_index[self.columns]
        valid_idx = np.flatnonzero(columns >= 0)
        sizes = np.diff(np.searchsorted(valid_idx, sizes_to_offsets(self.sizes)))
        return SparseRows(sizes, columns[valid_idx], self.values[valid_idx])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return ``weights @ X.T`` for this matrix X. ``weights`` has one column per feature."""
        columns = self.columns.astype(np.intp)
        products = [
            segment_sums(row.take(columns) * self.values, self.sizes) for row in weights
        ]
        return np.array(products).reshape(len(weights), len(self))

    def transposed_times(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return ``weights @ X`` for this matrix X. ``weights`` has one column per row of X."""
        columns = self.columns.astype(np.intp)
        weighted = (np.repeat(row, self.sizes) * self.values for row in weights)
        totals = [np.bincount(columns, values, n_columns) for values in weighted]
        return np.array(totals).reshape(len(weights), n_columns)


def build_column_index(columns: np.ndarray, n_columns: int) -> np.ndarray:
    """Map ``columns`` to indices from 0 and all others to -1, for :meth:`SparseRows.renumbered`."""
    column_index = np.full(n_columns, -1, np.int32)
    column_index[columns] = np.arange(len(columns))
    return column_index


def shuffled_batches(
    n_rows: int, batch_size: int, steps: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield row indices for ``steps`` mini-batches, reshuffling all rows each epoch."""
    rng = np.random.default_rng(seed)
    while steps > 0:
        batches = np.array_split(rng.permutation(n_rows), max(1, n_rows // batch_size))
        yield from batches[:steps]
        steps -= len(batches)


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of documents and bytes of text in a training sample.

    If ``rows_per_label`` is set, sampling is balanced across labels, up to about that many rows each.
    """

    rows: int = 20_000
    text_bytes: int = 32 << 20
    rows_per_label: int | None = None


def collect_training_sample(
    docs: DataFrame, inputs: Column, label: Column | DataFrame, limits: SampleLimits
) -> pa.Table:
    """Collect a bounded sample of untruncated examples: the fields of ``inputs``, plus ``label``.

    ``inputs`` is a struct over ``docs`` with a ``text`` field. ``label`` is a column of ``docs``,
    or a DataFrame of ``doc_id`` and a label. Null labels are dropped, and identical inputs are
    deduplicated, keeping their most frequent label. Examples are sampled by content hash, so the
    sample does not depend on partitioning or row order, and only sampled texts are transferred.
    """
    sample_hash = xxhash64(inputs).alias("draw")
    metadata_cols = [sample_hash, octet_length(inputs["text"]).alias("bytes")]
    if isinstance(label, DataFrame):
        # Pre-aggregate to avoid a many-to-many join explosion on ids that repeat in both tables.
        doc_labels = label.toDF("doc_id", "label").groupBy("doc_id", "label").count()
        labelled = docs.select("doc_id", *metadata_cols).join(doc_labels, "doc_id")
    else:
        labelled = docs.select(
            *metadata_cols, label.alias("label"), lit(1).alias("count")
        )
    grouped = labelled.dropna(subset="label").groupBy("draw", "bytes", "label")
    label_counts = grouped.agg(F.sum("count").alias("count"))
    most_frequent_label = F.max(struct("count", "label"))["label"].alias("label")
    examples = stage_small_table(
        label_counts.groupBy("draw", "bytes").agg(most_frequent_label)
    )

    selected, remaining_bytes = [], limits.text_bytes
    for example in _bottom_k_sample(examples, limits).collect():
        if example.bytes <= remaining_bytes:
            selected.append((example.draw, example.label))
            remaining_bytes -= example.bytes
    selected_df = from_rows(
        docs.sparkSession, selected, examples.select("draw", "label").schema
    )
    sample = docs.select(sample_hash, inputs.alias("inputs")).join(
        broadcast(selected_df), "draw"
    )
    table = sample.select("draw", "inputs.*", "label").distinct().toArrow()
    return table.sort_by("draw").drop_columns("draw")


def _bottom_k_sample(examples: DataFrame, limits: SampleLimits) -> DataFrame:
    """Return the examples with the lowest ``draw`` hash, overall or per label, in rank order.

    Hashes are uniform, so rank can be estimated without a sort. Examples are pre-filtered on that
    estimate, since ``orderBy().limit()`` alone would fetch the full limit from every partition.
    """
    quantile = col("draw") / 2.0**64 + 0.5
    if limits.rows_per_label:
        examples = lookup(examples, examples.groupBy("label").count(), "label")
        approx_rank = col("count") * quantile
        max_rank = limits.rows_per_label
    else:
        approx_rank = examples.count() * quantile
        max_rank = 2 * limits.rows + _SAMPLE_RANK_MARGIN
    return (
        examples.where(approx_rank <= max_rank)
        .orderBy(approx_rank, "draw")
        .limit(limits.rows)
    )
