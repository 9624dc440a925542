"""Chronic disease co-occurrence and associated patient costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    concat_ws,
    create_map,
    explode,
    getbit,
    lit,
    sequence,
    try_divide,
    try_element_at,
    when,
)

from wardlens.functions.clinical import CATEGORY_BY_CODE_PREFIX, CATEGORY_BY_WHOLE_CODE
from wardlens.functions.columns import null_to_zero
from wardlens.functions.exact import CENTS, to_cents
from wardlens.operators.joins import stack
from wardlens.session import materialize

DISEASES = sorted({*CATEGORY_BY_CODE_PREFIX.values(), *CATEGORY_BY_WHOLE_CODE.values()})

_TOTALS = ("patients", "cents", "stays", "readmitted")


def comorbidity_clusters(
    patients: DataFrame,
    conditions: DataFrame,
    encounters: DataFrame,
    readmissions: DataFrame,
) -> DataFrame:
    """Return one row per combination of chronic diseases found among known patients.

    A patient counts toward every subset of their diseases. ``lift`` is the observed prevalence
    divided by the prevalence expected if the diseases were independent. Each patient's diseases
    are encoded as a bitmask, and patients are aggregated by bitmask before subsets are exploded,
    so that step does not grow with the input size.
    """
    bit_map = create_map(
        *(lit(x) for i, name in enumerate(DISEASES) for x in (name, 1 << i))
    )
    chronic = conditions.where(col("condition_type") == "Chronic")
    readmitted = col("was_readmitted").cast("int").alias("readmitted")
    facts = [
        patients.select("patient_id", lit(1).alias("patients")),
        chronic.select(
            "patient_id", try_element_at(bit_map, "condition_category").alias("bits")
        ),
        encounters.select("patient_id", to_cents("total_charges").alias("cents")),
        readmissions.select("patient_id", lit(1).alias("stays"), readmitted),
    ]
    totals = [null_to_zero(F.sum(name)).alias(name) for name in _TOTALS]
    mask = col("bits")
    subsets = F.filter(
        sequence(lit(0), mask), lambda subset: subset.bitwiseAND(mask) == subset
    )
    clusters = materialize(
        stack(facts)
        .groupBy("patient_id")
        .agg(null_to_zero(bit_or("bits")).alias("bits"), *totals)
        .where(col("patients") > 0)
        .groupBy("bits")
        .agg(*totals)
        .withColumn("bits", explode(subsets))
        .groupBy("bits")
        .agg(*totals)
    )

    # The empty subset (mask 0) includes every patient, so its count is the population size.
    counts = dict(
        clusters.where(bit_count(mask) <= 1).select("bits", "patients").collect()
    )
    population_size = counts.get(0, 1)

    def when_bit_set(bit: int, value: object) -> Column:
        return when(getbit(mask, lit(bit)) == 1, value)

    expected = lit(1.0)
    for bit in range(len(DISEASES)):
        expected *= when_bit_set(
            bit, counts.get(1 << bit, 0) / population_size
        ).otherwise(1.0)
    disease_names = [when_bit_set(*item) for item in enumerate(DISEASES)]
    prevalence = col("patients") / population_size
    return clusters.where(mask > 0).select(
        concat_ws(" + ", *disease_names).alias("cluster"),
        bit_count(mask).alias("disease_count"),
        col("patients").alias("patient_count"),
        prevalence.alias("prevalence"),
        (prevalence / expected).alias("lift"),
        (col("cents") / (CENTS * col("patients"))).alias("charges_per_patient"),
        col("stays").alias("stay_count"),
        try_divide("readmitted", "stays").alias("readmission_rate"),
    )
