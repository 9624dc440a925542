"""Encounter volume reports by period, facility and diagnosis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    try_divide,
)

from wardlens.functions import dates
from wardlens.functions.clinical import (
    INPATIENT,
    is_encounter_type,
    overnight_stay_days,
)
from wardlens.functions.columns import is_true, null_to_zero
from wardlens.functions.exact import (
    CENTS,
    to_cents,
    divide_or_zero,
    rounded_mean,
    rounded_ratio,
)
from wardlens.operators.grouping import aggregate_grouping_sets
from wardlens.operators.measures import measure
from wardlens.operators.ordering import top_n, with_descending_ranks
from wardlens.session import materialize
from wardlens.sources.literals import from_rows

DIAGNOSIS = "primary_diagnosis_description"


def volume_report(encounters: DataFrame) -> DataFrame:
    """Aggregate encounter counts and average length of stay.

    The grouping sets are the grand total, month and type, facility and type, and weekday.
    """
    grouping_sets = {
        "month_type": ("encounter_month", "encounter_type"),
        "facility_type": ("facility_name", "encounter_type"),
        "weekday": ("day_of_week",),
    }
    measure_names = (
        "total_encounters",
        "ed_visits",
        "inpatient_admissions",
        "avg_length_of_stay",
    )
    return aggregate_grouping_sets(
        encounters, grouping_sets, [measure(name) for name in measure_names]
    ).select(
        "breakdown",
        "encounter_month",
        "facility_name",
        "encounter_type",
        "day_of_week",
        *measure_names,
    )


def monthly_volume(encounters: DataFrame) -> DataFrame:
    """Count encounters per month, in total and by type. Undated rows group under a null month."""
    return encounters.groupBy("encounter_month").agg(
        measure("total_encounters"),
        measure("ed_visits"),
        measure("inpatient_admissions").alias("inpatient"),
        measure("outpatient_visits").alias("outpatient"),
    )


def top_diagnoses(encounters: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent primary diagnoses across all encounters."""
    counts = encounters.groupBy(DIAGNOSIS).agg(count("*").alias("encounter_count"))
    return top_n(counts, n, [desc("encounter_count"), asc_nulls_last(DIAGNOSIS)])


def top_alos_diagnoses(
    encounters: DataFrame, min_stays: int = 3, n: int = 10
) -> DataFrame:
    """Return the ``n`` diagnoses with the highest average length of stay.

    ``overall_avg_los`` averages the rounded means reported per diagnosis code and facility, so
    facilities are weighted equally. ``weighted_avg_los`` is the mean over individual stays.
    """
    los_days = col("length_of_stay_days")
    per_facility = (
        encounters.where(is_encounter_type(INPATIENT) & (los_days > 0))
        .groupBy("primary_diagnosis_code", DIAGNOSIS, "facility_name")
        .agg(
            count("*").alias("stays"),
            F.sum(los_days).alias("days"),
            rounded_mean(los_days, places=1).alias("avg_los"),
        )
    )
    per_diagnosis = per_facility.groupBy(DIAGNOSIS).agg(
        F.sum("stays").alias("total_admissions"),
        rounded_mean("avg_los", places=1, units=10).alias("overall_avg_los"),
        rounded_ratio(F.sum("days"), F.sum("stays"), places=1).alias(
            "weighted_avg_los"
        ),
    )
    return top_n(
        per_diagnosis.where(col("total_admissions") >= min_stays),
        n,
        [desc("overall_avg_los"), asc_nulls_last(DIAGNOSIS)],
    )


def diagnosis_burden(encounters: DataFrame, long_stay_z: float = 2.0) -> DataFrame:
    """Rank inpatient diagnoses by bed-days and by charges.

    ``los_z`` is the z-score of a diagnosis's average length of stay across all diagnoses.
    Values above ``long_stay_z`` are flagged as long stays.
    """
    per_diagnosis = materialize(
        encounters.where(is_encounter_type(INPATIENT))
        .groupBy(DIAGNOSIS)
        .agg(
            count("*").alias("admissions"),
            null_to_zero(F.sum("length_of_stay_days")).alias("bed_days"),
            null_to_zero(F.sum(to_cents("total_charges"))).alias("cents"),
            avg(overnight_stay_days()).alias("avg_los"),
        )
    )
    los_stats = per_diagnosis.agg(
        struct(avg("avg_los").alias("mean"), stddev_samp("avg_los").alias("stddev"))
    ).scalar()
    los_z = try_divide(col("avg_los") - los_stats["mean"], los_stats["stddev"])
    ranks = {"bed_days_rank": "bed_days", "charges_rank": "cents"}
    return (
        with_descending_ranks(per_diagnosis, ranks)
        .withColumn("los_z", los_z)
        .select(
            DIAGNOSIS,
            "admissions",
            "bed_days",
            (col("cents") / CENTS).alias("total_charges"),
            *ranks,
            "avg_los",
            "los_z",
            is_true(col("los_z") > long_stay_z).alias("is_long_stay"),
        )
    )


def bed_occupancy(encounters: DataFrame, beds: Mapping[str, int]) -> DataFrame:
    """Compute the nightly inpatient ``census`` and bed occupancy rate per facility.

    A stay occupies a bed through the night before discharge, capped at the latest admission date
    in the table. To avoid exploding stays into nights, each emits +1 on admission and -1 on
    discharge, and the census is the running total of a facility's daily changes.
    """
    max_encounter_date = encounters.agg(F.max("encounter_date")).scalar()
    stays = (
        encounters.where(
            is_encounter_type(INPATIENT) & (col("length_of_stay_days") > 0)
        )
        .where(col("discharge_date") > col("encounter_date"))
        .withColumn("left_on", least("discharge_date", date_add(max_encounter_date, 1)))
    )
    admission_event = struct(col("encounter_date").alias("day"), lit(1).alias("change"))
    discharge_event = struct(col("left_on").alias("day"), lit(-1).alias("change"))
    daily_changes = (
        stays.select("facility_id", inline(array(admission_event, discharge_event)))
        .groupBy("facility_id", "day")
        .agg(F.sum("change").alias("change"))
    )

    facility_window = Window.partitionBy("facility_id").orderBy("day")
    nightly_census = (
        daily_changes.withColumns(
            {
                "census": F.sum("change").over(facility_window),
                "next_change": lead("day").over(facility_window),
            }
        )
        .where(col("census") > 0)
        .select(
            "facility_id",
            explode(sequence("day", date_sub("next_change", 1))).alias("census_date"),
            "census",
        )
    )
    capacity = from_rows(
        encounters.sparkSession, beds.items(), "facility_id string, beds int"
    )
    return nightly_census.join(capacity, "facility_id", "left").withColumn(
        "occupancy", try_divide("census", "beds")
    )


def volume_forecast(encounters: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Forecast monthly encounters per facility using least-squares linear regression.

    Months are indexed from the earliest in the table. A month with no encounters at a facility
    counts as 0; it contributes nothing to the regression sums, so no gap filling is needed.
    """
    monthly_counts = (
        encounters.dropna(subset="encounter_date")
        .groupBy("facility_name", dates.month_number("encounter_date").alias("month"))
        .count()
    )
    month_range = monthly_counts.agg(
        struct(F.min("month").alias("first"), F.max("month").alias("last"))
    )
    regression_sums = (
        monthly_counts.groupBy("facility_name")
        .agg(
            F.sum("count").alias("total"),
            F.sum(col("count") * col("month")).alias("month_weighted"),
        )
        .withColumn("span", month_range.scalar())
    )

    first_month = col("span.first")
    last_month = col("span.last")
    total = col("total")
    num_months = (last_month - first_month + 1).cast("long")
    twice_covariation = 2 * col("month_weighted") - (first_month + last_month) * total
    slope = divide_or_zero(
        twice_covariation * 6.0, num_months * (num_months * num_months - 1)
    )
    intercept = total / num_months - slope * (num_months - 1) / 2
    month = col("month")
    return regression_sums.withColumn(
        "month", explode(sequence(last_month + 1, last_month + months_ahead))
    ).select(
        "facility_name",
        dates.month_label(dates.month_start(month)).alias("forecast_month"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        (intercept + slope * (month - first_month)).alias("forecast_encounters"),
    )
