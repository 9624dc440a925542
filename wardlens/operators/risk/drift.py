"""Feature drift detection between a model's training and scoring populations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_samp, when

from wardlens.functions.columns import is_true

# Standardized mean difference commonly used in clinical studies as the cutoff for group imbalance.
DRIFT_THRESHOLD = 0.1


def feature_drift(
    stays: DataFrame,
    features: Sequence[str],
    is_later: Column,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute each feature's earlier and later means and their standardized mean difference (SMD).

    The SMD is measured in pooled standard deviations, so it is comparable across features. It is
    null when both periods have zero variance. Stays where ``is_later`` is null are ignored.
    """
    feature_values = stays.withColumn("is_later", is_later).unpivot(
        "is_later", list(features), "feature", "value"
    )
    earlier, later = (
        when(col("is_later") == flag, col("value")) for flag in (False, True)
    )
    pooled_stddev = sqrt((var_samp(earlier) + var_samp(later)) / 2)
    smd = try_divide(avg(later) - avg(earlier), pooled_stddev)
    return feature_values.groupBy("feature").agg(
        avg(earlier).alias("earlier_mean"),
        avg(later).alias("later_mean"),
        smd.alias("standardized_difference"),
        is_true(F.abs(smd) > threshold).alias("has_drifted"),
    )
