"""Approximate nearest neighbour search by inner product, using collision-counting LSH.

Implements query-aware LSH (Huang et al., 2015). Each hash function is a single random projection,
and the vectors are sorted by their projected values. A vector collides with a query when it falls
in a window centred on the query's projection, and is scored exactly once it reaches the collision
threshold. Virtual rehashing widens the windows, without rebuilding the index, until the top
candidates lie within the search radius.

Maximum inner product search is reduced to Euclidean nearest neighbour search by adding a dimension
that gives all vectors the same norm (Bachrach et al., 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
)

from wardlens.operators.ordering import top_n

# Each sorted projection is split into pages. A page index must fit in one byte.
_PAGES = 256
# Window half-width as a multiple of the radius. Best separates distances about a third apart.
_SEARCH_RADIUS_FACTOR = 1.55
_DIAMETER = 2.0
_RADII = (0.5, 1.0, _DIAMETER)
_PROJECTIONS_PER_BATCH = 12


@dataclass(frozen=True)
class LshConfig:
    """Configuration for the LSH index.

    ``miss_rate`` bounds the probability of missing a true neighbour. More ``projections`` reduce
    the number of false positives to verify. Each task processes about ``shard_rows`` vectors and
    at most about ``query_rows`` queries.
    """

    projections: int = 192
    miss_rate: float = 0.03
    shard_rows: int = 32768
    query_rows: int = 8192
    seed: int = 0

    def min_collisions(self) -> int:
        """Return the highest collision threshold that meets ``miss_rate`` at the search radius."""
        m = self.projections
        p = math.erf(_SEARCH_RADIUS_FACTOR / math.sqrt(2))
        pmf = (math.comb(m, n) * p**n * (1 - p) ** (m - n) for n in range(m))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, config: LshConfig | None = None
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    inner product in double precision, with ties broken by ascending id. All vectors with the same
    dimension as the query and a different id are eligible, and all are returned if there are at
    most ``k``. Rows are deduplicated. Null ids are dropped, as are vectors that are null, all zero
    or contain a null or non-finite component. The result is empty if either input is empty.

    Vectors are hash-partitioned into shards of bounded size. Every query block is searched against
    every shard, and only each shard's top ``k`` per query are merged.
    """
    config = config or LshConfig()
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_shards = max(1, math.ceil(vectors.count() / config.shard_rows))
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(queries.count() / config.query_rows), math.ceil(n_cores / n_shards)
    )

    def hash_bucket(n_buckets: int) -> Column:
        return pmod(F.hash("vec_id", "embedding"), lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, config)

    group_keys = ("length", "shard", "block")
    index_df = vectors.withColumn("shard", hash_bucket(n_shards)).withColumn(
        "block", explode_buckets(n_blocks)
    )
    query_df = queries.withColumn("shard", explode_buckets(n_shards)).withColumn(
        "block", hash_bucket(n_blocks)
    )
    candidates = (
        index_df.groupBy(*group_keys)
        .cogroup(query_df.groupBy(*group_keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    top_k = top_n(candidates, k, [desc("score"), asc("vec_id")], by=["query_id"])
    return top_k.withColumnRenamed("position", "rank")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_non_zero = exists("embedding", lambda x: x != 0)
    valid_df = df.where(col("vec_id").isNotNull() & is_finite & is_non_zero)
    return valid_df.distinct().withColumn("length", size("embedding"))


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, config: LshConfig
) -> pa.Table:
    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
        )

    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if shard.num_rows and block.num_rows:
        shard = shard.sort_by("vec_id")
        index = SortedProjections(shard["vec_id"].to_numpy(), to_matrix(shard), config)
        for query_id, query in zip(
            block["vec_id"].to_numpy(), to_matrix(block), strict=True
        ):
            ids, scores = index.verified(query_id, query, k)
            top_k = np.flatnonzero(scores >= np.sort(scores)[-k:].min(initial=np.inf))
            top_k = top_k[np.lexsort((ids[top_k], -scores[top_k]))[:k]]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


class SortedProjections:
    """LSH index for one shard, sorted along each projection and split into equal-sized pages."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LshConfig):
        self._ids, self._vectors = ids, vectors
        self._min_collisions = config.min_collisions()
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._longest = norms.max()
        extra_dim = np.sqrt(1 - (norms / self._longest) ** 2)
        unit_vectors = np.column_stack([vectors / self._longest, extra_dim])

        rng = np.random.default_rng(config.seed)
        self._directions = rng.standard_normal(
            (config.projections, unit_vectors.shape[1])
        )
        page_size = math.ceil(len(ids) / _PAGES)
        starts = np.arange(0, len(ids), page_size)
        ends = np.minimum(starts + page_size, len(ids)) - 1
        self._page_of = np.empty((config.projections, len(ids)), np.uint8)
        self._lows, self._highs = np.empty((2, config.projections, len(starts)))
        for i, direction in enumerate(self._directions):
            projected = unit_vectors @ direction
            order = np.argsort(projected)
            self._page_of[i, order] = np.arange(len(ids)) // page_size
            self._lows[i], self._highs[i] = (
                projected[order[starts]],
                projected[order[ends]],
            )

    def verified(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of all candidates verified in a top-``k`` search."""
        norm = np.hypot.reduce(query, initial=0)
        centres = self._directions[:, :-1] @ (query / norm)
        unvisited = self._ids != query_id
        rows, scores = np.empty(0, np.int64), np.empty(0)
        required_radius = _DIAMETER
        for max_radius in _RADII:
            radius = min(max_radius, required_radius)
            collisions = self._collisions(centres, radius) * unvisited
            is_candidate = collisions >= self._min_collisions
            if radius < required_radius:
                # Verify the vectors with the most collisions early: their scores bound the radius.
                is_candidate[np.argsort(collisions, kind="stable")[-2 * k :]] = True
            new_rows = np.flatnonzero(is_candidate & unvisited)
            unvisited[new_rows] = False
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate(
                [scores, np.einsum("ij,j", self._vectors.take(new_rows, 0), query)]
            )
            if len(rows) >= k:
                cosine = np.partition(scores, -k)[-k] / norm / self._longest
                required_radius = math.sqrt(max(0.0, 2 - 2 * cosine))
            if required_radius <= radius:
                break
        return self._ids[rows], scores

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count the windows containing each vector. At the full diameter, every window matches."""
        if radius >= _DIAMETER:
            return np.full(len(self._ids), len(centres))
        first = (self._highs < (centres - _SEARCH_RADIUS_FACTOR * radius)[:, None]).sum(
            axis=1
        )
        last = (self._lows <= (centres + _SEARCH_RADIUS_FACTOR * radius)[:, None]).sum(
            axis=1
        ) - 1
        # A window that falls between two pages includes both. Page indices below the window
        # underflow in the uint8 subtraction, so they fail the range check.
        low = np.minimum(first, last).clip(0).astype(np.uint8)[:, None]
        width = np.abs(last - first).astype(np.uint8)[:, None]
        collisions = np.zeros(len(self._ids), np.min_scalar_type(len(centres)))
        for start in range(0, len(centres), _PROJECTIONS_PER_BATCH):
            batch = slice(start, start + _PROJECTIONS_PER_BATCH)
            in_window = self._page_of[batch] - low[batch] <= width[batch]
            collisions += in_window.view(np.uint8).sum(axis=0, dtype=np.uint8)
        return collisions
