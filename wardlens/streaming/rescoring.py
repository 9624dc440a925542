"""Update each stay's readmission risk score as new vital signs are charted."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wardlens.operators import silver
from wardlens.operators.risk.features import (
    ID_COLUMNS,
    STAY_KEY,
    VITALS_FEATURES,
    cast_features,
    vitals_features,
)
from wardlens.operators.risk.model import SCORE_COLUMN, RiskModel
from wardlens.session import materialize
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming.sinks import StreamJob, upsert_into

STATIC_FEATURES_TABLE = "readmission_standing_features"
STAYS_PER_BUCKET = 50_000


def rescore_stays(
    vitals: DataFrame, training_df: DataFrame, model: RiskModel, warehouse: Warehouse
) -> StreamJob:
    """Maintain a current risk score for every stay with charted vitals.

    Streaming state holds the vital-sign features of each encounter. Only encounters updated in a
    batch are joined to their static features from ``training_df`` and rescored, so the join has one
    row per encounter regardless of its number of readings. The static features are rewritten at
    startup, partitioned by hash bucket, and each batch reads only the buckets for its encounters.
    """
    num_buckets = max(1, math.ceil(training_df.count() / STAYS_PER_BUCKET))
    bucket = pmod(xxhash64(STAY_KEY), lit(num_buckets)).alias("bucket")
    static_df = (
        training_df.drop(*VITALS_FEATURES)
        .select("*", bucket)
        .hint("rebalance", "bucket")
    )
    bucketed_warehouse = replace(
        warehouse, partitions={STATIC_FEATURES_TABLE: ["bucket"]}
    )
    schema = bucketed_warehouse.write(STATIC_FEATURES_TABLE, static_df).schema

    def score_batch(updates_df: DataFrame) -> DataFrame:
        updates_df = materialize(
            updates_df.select(STAY_KEY, *cast_features(VITALS_FEATURES))
        )
        bucket_ids = [
            row.bucket for row in updates_df.select(bucket).distinct().collect()
        ]
        lookup_df = warehouse.read_partitions(
            STATIC_FEATURES_TABLE, schema, "bucket", bucket_ids
        )
        stays = updates_df.join(lookup_df, STAY_KEY)
        return model.score(stays).select(
            *ID_COLUMNS,
            col("vitals_reading_count").cast("long"),
            SCORE_COLUMN,
            "risk_tier",
        )

    features = vitals_features(silver.vitals(vitals))
    return upsert_into(
        warehouse, "live_readmission_risk", features, [STAY_KEY], finish=score_batch
    )
