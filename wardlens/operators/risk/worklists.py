"""High-risk worklists for care managers, built from any DataFrame of scored stays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, lit

from wardlens.functions.clinical import risk_tier
from wardlens.functions.dates import week_start
from wardlens.operators.joins import lookup
from wardlens.operators.ordering import top_n, with_position
from wardlens.operators.risk.features import ID_COLUMNS, STAY_KEY
from wardlens.operators.risk.model import SCORE_COLUMN


def high_risk_worklist(scored_stays: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` stays in the High tier by risk score."""
    return top_n(
        _filter_high_tier(scored_stays).select(
            *ID_COLUMNS, SCORE_COLUMN, "actual_readmission"
        ),
        n,
        _descending_risk_order(),
    )


def discharge_worklist(
    scored_stays: DataFrame,
    readmissions: DataFrame,
    patients: DataFrame,
    week_of: date | None = None,
) -> DataFrame:
    """Rank discharged stays in the High tier by descending risk score per week and facility.

    If ``week_of`` is set, return only the week containing that date; otherwise return all weeks.
    """
    if week_of is not None:
        in_week = week_start("index_discharge_date") == week_start(lit(week_of))
        readmissions = readmissions.where(in_week)
    discharges = readmissions.select(
        STAY_KEY,
        week_start("index_discharge_date").alias("week_start"),
        "index_facility",
        "index_discharge_date",
        "index_diagnosis",
    ).dropna(subset="index_discharge_date")
    stays = lookup(
        _filter_high_tier(scored_stays)
        .select(*ID_COLUMNS, SCORE_COLUMN)
        .join(discharges, STAY_KEY),
        patients.select("patient_id", "first_name", "last_name"),
        "patient_id",
    )
    return with_position(
        stays, _descending_risk_order(), by=["week_start", "index_facility"]
    ).select(
        "week_start",
        "index_facility",
        col("position").cast("int"),
        *ID_COLUMNS,
        "first_name",
        "last_name",
        "index_discharge_date",
        "index_diagnosis",
        SCORE_COLUMN,
    )


def _filter_high_tier(scored_stays: DataFrame) -> DataFrame:
    return scored_stays.dropna(subset=SCORE_COLUMN).where(
        risk_tier(col(SCORE_COLUMN)) == "High"
    )


def _descending_risk_order() -> list[Column]:
    return [desc(SCORE_COLUMN), asc(STAY_KEY)]
