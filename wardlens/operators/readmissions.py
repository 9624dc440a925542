"""Match each inpatient stay to the patient's next admission."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    coalesce,
    col,
    collect_list,
    create_map,
    datediff,
    explode,
    expr,
    first,
    inline,
    lit,
    map_concat,
    sort_array,
    struct,
    try_element_at,
    when,
)

from wardlens.functions.clinical import INPATIENT, is_encounter_type
from wardlens.functions.columns import null_to_zero
from wardlens.functions.exact import CENTS, to_cents
from wardlens.operators import silver
from wardlens.operators.joins import lookup, stack
from wardlens.operators.ordering import top_n
from wardlens.session import materialize

WINDOW_DAYS = 30

# Discharge dispositions for which a later admission does not count as a readmission.
EXCLUDED_DISPOSITIONS = ("Expired", "Against Medical Advice")

# Maps encounter columns to their index stay names in the readmissions table.
INDEX_NAMES = {
    "encounter_id": "index_encounter_id",
    "patient_id": "patient_id",
    "encounter_date": "index_admission_date",
    "discharge_date": "index_discharge_date",
    "primary_diagnosis_code": "index_diagnosis_code",
    "primary_diagnosis_description": "index_diagnosis",
    "facility_name": "index_facility",
    "attending_provider": "index_provider",
    "length_of_stay_days": "index_los",
    "discharge_disposition": "index_disposition",
}
OUTCOME_COLUMNS = (
    "readmit_encounter_id",
    "readmit_date",
    "was_readmitted",
    "days_to_readmission",
)


def match_readmissions(
    encounters: DataFrame,
    window_days: int = WINDOW_DAYS,
    excluded_dispositions: Sequence[str] = EXCLUDED_DISPOSITIONS,
    drop_excluded: bool = False,
) -> DataFrame:
    """Return inpatient encounters with outcome columns describing their first readmission.

    A readmission is another stay of the same patient that starts 1 to ``window_days`` days after
    discharge. The earliest is used, with ties broken by lowest ID. Stays with an excluded or null
    disposition are never matched, but are retained unless ``drop_excluded`` is set.

    To avoid a pairwise self-join of stays, the next admission is computed once per patient and
    discharge date and then joined back.
    """
    stays = encounters.where(is_encounter_type(INPATIENT))
    disposition = col("discharge_disposition")
    is_eligible = disposition.isNotNull() & ~disposition.isin(*excluded_dispositions)
    matched = lookup(
        stays.where(is_eligible) if drop_excluded else stays,
        _next_admissions(stays, window_days),
        "patient_id",
        "discharge_date",
    )

    # A stay whose discharge date precedes its admission date can match itself.
    is_self_match = col("_next.id") == col("encounter_id")
    candidate = when(is_self_match, col("_next_but_one")).otherwise(col("_next"))
    is_in_window = datediff(candidate["day"], "discharge_date") <= window_days
    return matched.withColumn(
        "_return", when(is_eligible & is_in_window, candidate)
    ).select(
        *stays.columns,
        col("_return.id").alias("readmit_encounter_id"),
        col("_return.day").alias("readmit_date"),
        col("_return").isNotNull().alias("was_readmitted"),
        datediff("_return.day", "discharge_date").alias("days_to_readmission"),
    )


def readmissions(encounters: DataFrame, **rule) -> DataFrame:
    """Build the readmissions table, with one row per stay.

    ``rule`` is forwarded to :func:`match_readmissions`.
    """
    index_columns = [col(name).alias(alias) for name, alias in INDEX_NAMES.items()]
    return match_readmissions(encounters, **rule).select(
        *index_columns, *OUTCOME_COLUMNS
    )


def with_encounter_names(readmission_table: DataFrame) -> DataFrame:
    """Restore the index stay's encounter columns so both tables share the same grouping keys."""
    renamed = {name: col(alias) for name, alias in INDEX_NAMES.items()}
    return silver.encounters(
        readmission_table.withColumns({**renamed, "encounter_type": lit(INPATIENT)})
    )


def readmission_chains(encounters: DataFrame) -> DataFrame:
    """Return the final encounter, length and total charges of each stay's readmission chain.

    A stay links to its readmission only if the readmission has a later admission date. Links
    always point to the lowest ID admitted on a date, so each patient has at most one link target
    per day, regardless of their stay count. Only these targets are traversed, latest first; each
    stay is then prepended to its target's chain.
    """
    has_later_readmission = col("readmit_date") > col("encounter_date")
    stays = materialize(
        match_readmissions(encounters).select(
            "patient_id",
            col("encounter_date").alias("day"),
            col("encounter_id").alias("id"),
            when(has_later_readmission, col("readmit_encounter_id")).alias("next_id"),
            null_to_zero(to_cents("total_charges")).alias("cents"),
        )
    )
    stay = struct("day", "id", "next_id", "cents")

    def add_chain(acc: Column, target: Column) -> Column:
        chain = _prepend_to_chain(target, try_element_at(acc, target["next_id"]))
        return map_concat(create_map(target["id"], chain), acc)

    empty_map = create_map().cast(
        "map<string,struct<id:string,day:date,links:int,cents:double>>"
    )
    target_ids = stays.select(col("next_id").alias("id")).dropna().distinct()
    chains = (
        stays.join(target_ids, "id", "left_semi")
        .groupBy("patient_id")
        .agg(sort_array(collect_list(stay), asc=False).alias("targets"))
        .select(
            explode(aggregate("targets", empty_map, add_chain)).alias("next_id", "rest")
        )
    )
    # Most stays are unlinked. They bypass the join so their null keys do not skew one partition.
    is_linked = col("next_id").isNotNull()
    return (
        stack(
            [lookup(stays.where(is_linked), chains, "next_id"), stays.where(~is_linked)]
        )
        .withColumn("chain", _prepend_to_chain(stay, col("rest")))
        .select(
            col("id").alias("index_encounter_id"),
            "patient_id",
            col("chain.id").alias("final_encounter_id"),
            col("chain.day").alias("final_admission_date"),
            col("chain.links").alias("later_readmissions"),
            (col("chain.cents") / CENTS).alias("chain_charges"),
        )
    )


def _prepend_to_chain(stay: Column, tail: Column) -> Column:
    """Prepend ``stay`` to the chain summary ``tail``, which is null for the final stay."""
    return struct(
        coalesce(tail["id"], stay["id"]).alias("id"),
        coalesce(tail["day"], stay["day"]).alias("day"),
        null_to_zero(tail["links"] + 1).alias("links"),
        (null_to_zero(tail["cents"]) + stay["cents"]).alias("cents"),
    )


def _next_admissions(stays: DataFrame, window_days: int) -> DataFrame:
    """Return the next two admissions per patient and discharge date.

    Only discharges followed by an admission within ``window_days`` are included. Admissions and
    discharges are each limited to two per patient and day before the shuffle, so window partition
    size is bounded by the date range rather than the patient's stay count.
    """

    def make_event(date_column: str, is_discharge: bool) -> Column:
        return struct(
            col(date_column).alias("day"), lit(is_discharge).alias("is_discharge")
        )

    events = stays.select(
        "patient_id",
        inline(
            array(
                make_event("encounter_date", False), make_event("discharge_date", True)
            )
        ),
        col("encounter_id").alias("id"),
    ).dropna()
    timeline = top_n(
        events, 2, [asc("id")], by=["patient_id", "day", "is_discharge"]
    ).withColumn("admission", when(~col("is_discharge"), struct("day", "id")))

    # Discharges sort after admissions on the same day, so a same-day admission is never matched.
    window = Window.partitionBy("patient_id").orderBy("day", "is_discharge", "id")
    return (
        timeline.withColumns(
            {
                "_next": expr("lead(admission, 1) IGNORE NULLS").over(window),
                "_next_but_one": expr("lead(admission, 2) IGNORE NULLS").over(window),
            }
        )
        .where(col("is_discharge") & (datediff("_next.day", "day") <= window_days))
        .groupBy("patient_id", col("day").alias("discharge_date"))
        .agg(*(first(name).alias(name) for name in ("_next", "_next_but_one")))
    )
