"""Deterministic train/test splits of an exact size.

Each key is hashed with a seed, and the keys with the lowest hashes are held out. The result is
independent of row order and partitioning, so a recomputed task produces the same split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from wardlens.functions.columns import is_true
from wardlens.operators.risk.features import STAY_KEY

SEED = 42
TEST_FRACTION = 0.2

_BLOCK_BITS = 16


def stratified_holdout(
    stays: DataFrame,
    name: str = "is_holdout",
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Flag ``fraction`` of stays as holdout, stratified by label. The input is read three times."""
    return _flag_lowest_draws(
        stays, stays, STAY_KEY, col("label") == 1, name, fraction, seed
    )


def patient_holdout(
    stays: DataFrame,
    name: str = "is_holdout",
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Flag all stays of ``fraction`` of patients as holdout, so no patient is in both splits."""
    patients = stays.select("patient_id").distinct()
    return _flag_lowest_draws(
        stays, patients, "patient_id", lit(True), name, fraction, seed
    )


def assign_splits(stays: DataFrame) -> DataFrame:
    """Label each stay ``train`` or ``test`` in ``stay_split`` and in ``patient_split``."""
    flagged_stays = stratified_holdout(stays, "stay_split")
    flagged_stays = patient_holdout(flagged_stays, "patient_split")
    return flagged_stays.withColumns(
        {
            name: when(col(name), "test").otherwise("train")
            for name in ("stay_split", "patient_split")
        }
    )


def fold_number(num_folds: int, seed: int = SEED) -> Column:
    """Assign each stay a cross-validation fold, using a hash independent of the holdout split."""
    return pmod(xxhash64(lit("fold"), lit(seed), STAY_KEY), lit(num_folds))


def _flag_lowest_draws(
    df: DataFrame,
    sampling_units: DataFrame,
    key: str,
    stratum: Column,
    name: str,
    fraction: float,
    seed: int,
) -> DataFrame:
    """Flag rows whose key hash is in the lowest ``fraction`` within their boolean ``stratum``.

    Finding the cutoff does not require a global sort. Hashes are uniformly distributed, so they are
    bucketed by their leading bits and counted, and only the bucket containing the cutoff is ranked.
    """
    key_hash = xxhash64(lit(seed), key)
    sort_key = struct(key_hash.alias("number"), col(key).alias("key"))
    hashed_units = sampling_units.select(
        stratum.alias("stratum"),
        shiftright(key_hash, 64 - _BLOCK_BITS).alias("block"),
        sort_key.alias("draw"),
    )

    stratum_window = Window.partitionBy("stratum")
    holdout_size = floor(F.sum("count").over(stratum_window) * fraction + 0.5)
    preceding_count = F.sum("count").over(stratum_window.orderBy("block")) - col(
        "count"
    )
    cutoff_buckets = (
        hashed_units.groupBy("stratum", "block")
        .count()
        .withColumn("remaining", holdout_size - preceding_count)
        .where(col("remaining").between(1, col("count")))
    )
    rank = row_number().over(Window.partitionBy("stratum", "block").orderBy("draw"))
    # Safe to broadcast and collect: each of the two strata has at most one cutoff bucket and row.
    cutoff_rows = (
        hashed_units.join(broadcast(cutoff_buckets), ["stratum", "block"])
        .withColumn("rank", rank)
        .where(col("rank") == col("remaining"))
        .collect()
    )
    is_holdout = lit(False)
    for row in cutoff_rows:
        cutoff = struct(*map(lit, row.draw)).cast(hashed_units.schema["draw"].dataType)
        is_holdout |= (stratum == row.stratum) & (sort_key <= cutoff)
    return df.withColumn(name, is_true(is_holdout))
