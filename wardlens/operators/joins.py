"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from wardlens.functions.columns import null_to_zero
from wardlens.session import materialize, run_concurrently

LabelGroups = Sequence[Sequence[str]]

MAX_BROADCAST_BYTES = 128 * 1024 * 1024
MAX_CODEBOOK_BYTES = 16 * 1024 * 1024

_KEY_HASH = "_key_hash"
_CODE = "_code"
_LABELS = "_labels"
_BYTES_PER_HASHED_ROW = 64


def lookup(
    facts: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a fact table with potentially skewed keys to a lookup table with one row per key.

    Spark broadcasts the lookup table if its measured size allows. Otherwise, adaptive query
    execution (AQE) splits the partition of a hot key (such as a shared patient ID or null) across
    tasks, but only if no other operator depends on either of the join's shuffles. A join that
    shares its partitioning with an upstream or downstream aggregation on the same key is not
    split. Adding the key hash to the join keys prevents both cases, and lets the sort compare an
    integer before any strings.

    Join keys must have the same types on both sides. Null keys never match.
    """
    key_hash = xxhash64(*keys)
    joined = facts.withColumn(_KEY_HASH, key_hash).join(
        table.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    lookup_cols = [
        name for name in joined.columns if name not in (_KEY_HASH, *facts.columns)
    ]
    return joined.select(*facts.columns, *lookup_cols)


def estimate_broadcast_size(df: DataFrame) -> Column:
    """Build an aggregate that estimates the broadcast size of ``df`` in bytes per executor."""
    return null_to_zero(
        F.sum(octet_length(concat_ws("", *df.columns)) + _BYTES_PER_HASHED_ROW)
    )


def broadcast_if_small(df: DataFrame, size: int, among: int = 1) -> DataFrame:
    """Hint a broadcast join if ``size`` is within the limit, and a sort-merge join otherwise.

    Use this when the other side is so expensive to shuffle that Spark's own broadcast threshold is
    too low. ``size`` comes from :func:`estimate_broadcast_size`, and ``among`` is the number of
    tables in the query that share the limit.
    """
    return broadcast(df) if size * among <= MAX_BROADCAST_BYTES else df.hint("merge")


def filter_known_keys(facts: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Semi join ``facts`` to ``table``, optimized for the case where nearly all keys match.

    Unmatched keys are computed eagerly from the key columns alone. The fact table is shuffled
    only if those keys are too large to broadcast.
    """
    non_null_facts = facts.where(col(key).isNotNull())
    unmatched_keys = materialize(
        non_null_facts.select(key).distinct().join(table.select(key), key, "left_anti")
    )
    size = unmatched_keys.agg(estimate_broadcast_size(unmatched_keys)).first()[0]
    return lookup(
        non_null_facts, broadcast_if_small(unmatched_keys, size), key, how="left_anti"
    )


def dictionary_encoded_lookup(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    fact_labels: LabelGroups = (),
    table_labels: LabelGroups = (),
    max_bytes: int = MAX_CODEBOOK_BYTES,
) -> DataFrame:
    """Run a left :func:`lookup` with each group of label columns dictionary-encoded as an integer.

    This avoids shuffling the full label values in every row. Each group's codebook of distinct
    combinations is built eagerly and broadcast. A group whose codebook exceeds ``max_bytes`` is
    shuffled unencoded.
    """
    encoded_facts, decode_facts = _dictionary_encode(facts, fact_labels, max_bytes)
    encoded_table, decode_table = _dictionary_encode(table, table_labels, max_bytes)
    joined = decode_table(decode_facts(lookup(encoded_facts, encoded_table, key)))
    return joined.select(*facts.columns, *table.drop(key).columns)


def _dictionary_encode(
    df: DataFrame, groups: LabelGroups, max_bytes: int
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return ``df`` with each column group replaced by an integer code, and a decode function."""

    def build_codebook(label_cols: Sequence[str]) -> DataFrame | None:
        entries = (
            df.select(*label_cols)
            .distinct()
            .withColumn(_CODE, monotonically_increasing_id())
        )
        codebook = materialize(entries)
        if codebook.agg(estimate_broadcast_size(codebook)).first()[0] > max_bytes:
            return None
        code = col(_CODE).alias(f"{_CODE}_{label_cols[0]}")
        return broadcast(codebook.select(code, struct(*label_cols).alias(_LABELS)))

    candidates = zip(
        groups, run_concurrently(df.sparkSession, build_codebook, groups), strict=True
    )
    codebooks = [
        (label_cols, codebook)
        for label_cols, codebook in candidates
        if codebook is not None
    ]

    def decode(result: DataFrame) -> DataFrame:
        for _, codebook in codebooks:
            joined = result.join(codebook, codebook.columns[0], "left")
            result = joined.select("*", f"{_LABELS}.*").drop(*codebook.columns)
        return result

    encoded = df
    for label_cols, codebook in codebooks:
        # Struct equality is null-safe per field, so every row matches a codebook entry.
        packed = encoded.withColumn(_LABELS, struct(*label_cols))
        encoded = packed.join(codebook, _LABELS, "left").drop(_LABELS, *label_cols)
    return encoded, decode


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def outer_join_aggregates(
    aggregates: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Combine aggregated DataFrames that each have one row per key.

    This is equivalent to a null-safe full outer join of any number of tables in a single shuffle.
    """
    if len(aggregates) == 1:
        return aggregates[0]
    unioned = stack(aggregates)
    agg_exprs = [
        F.max(name).alias(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*agg_exprs)
