"""Measures over time: monthly trends, quarterly comparisons and KPI statuses.

Window functions here run over one row per calendar period, regardless of fact table size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, floor, try_divide

from wardlens.functions import dates
from wardlens.functions.columns import case_when, null_to_zero
from wardlens.operators.grouping import fill_missing_periods
from wardlens.operators.measures import kpis

_HAS_YEAR_FILTER = {"encounter_year": lambda year: year.isNotNull()}


@dataclass(frozen=True)
class WarningBand:
    """Inclusive range in which a KPI has warning (yellow) status."""

    low: float
    high: float
    higher_is_better: bool = False

    def status(self, value: Column) -> Column:
        """Classify ``value`` as green, yellow or red. Returns null for null input."""
        below, above = ("red", "green") if self.higher_is_better else ("green", "red")
        return case_when(
            [
                (value < self.low, below),
                (value > self.high, above),
                (value.isNotNull(), "yellow"),
            ]
        )


# Warning thresholds for the five KPIs that are assigned a status.
KPI_BANDS = {
    "readmission_rate": WarningBand(0.12, 0.15),
    "avg_los": WarningBand(4, 6),
    "denial_rate": WarningBand(0.10, 0.15),
    "collection_rate": WarningBand(0.70, 0.85, higher_is_better=True),
    "ed_growth": WarningBand(0.05, 0.10),
}


def monthly_trend(
    tables: Mapping[str, DataFrame],
    rolling_months: int = 3,
    last_months: int | None = None,
) -> DataFrame:
    """Return monthly volume, readmissions, length of stay and revenue, including empty months.

    Claims are attributed to their encounter month. The last column is the rolling average of
    admissions, which uses a partial window at the start of the series. ``last_months`` limits the
    result to the most recent months.
    """
    metric_aliases = {
        "total_encounters": "total_encounters",
        "ed_visits": "ed_visits",
        "inpatient_admissions": "inpatient",
        "outpatient_visits": "outpatient",
        "readmission_ratio": "readmission_rate",
        "avg_length_of_stay": "avg_los",
        "total_revenue": "revenue",
        "collection_rate": "collection_rate",
    }
    monthly = (
        kpis(
            tables, list(metric_aliases), by=["encounter_month"], where=_HAS_YEAR_FILTER
        )
        .withColumn("month", dates.month_number(col("encounter_month").cast("date")))
        .withColumnsRenamed(metric_aliases)
    )
    rolling_window = Window.orderBy("month").rowsBetween(1 - rolling_months, 0)
    trend = (
        fill_missing_periods(monthly, "month")
        .fillna(0, [name for name in metric_aliases.values() if name != "avg_los"])
        .select(
            dates.month_label(dates.month_start(col("month"))).alias("encounter_month"),
            *metric_aliases.values(),
            avg("inpatient")
            .over(rolling_window)
            .alias(f"inpatient_{rolling_months}m_avg"),
        )
    )
    return (
        trend.orderBy(desc("encounter_month")).limit(last_months)
        if last_months
        else trend
    )


def quarter_over_quarter(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the quarterly readmission rate and ED volume with their QoQ and YoY changes."""
    quarterly = kpis(
        tables,
        ["total_index_admissions", "readmission_ratio", "ed_visits"],
        by=["encounter_year", "encounter_quarter"],
        where=_HAS_YEAR_FILTER,
    ).withColumn("quarter", _quarter_number())

    def lag(metric: Column, quarters: int) -> Column:
        return F.lag(metric, quarters).over(Window.orderBy("quarter"))

    quarter = col("quarter")
    rate = null_to_zero("readmission_ratio")
    visits = null_to_zero("ed_visits")
    return fill_missing_periods(quarterly, "quarter").select(
        floor(quarter / 4).cast("int").alias("encounter_year"),
        (quarter % 4 + 1).alias("encounter_quarter"),
        null_to_zero("total_index_admissions").alias("index_admissions"),
        rate.alias("readmission_rate"),
        visits.alias("ed_visits"),
        (rate - lag(rate, 1)).alias("rate_change_qoq"),
        (rate - lag(rate, 4)).alias("rate_change_yoy"),
        _growth_rate(visits, lag(visits, 1)).alias("ed_growth_qoq"),
        _growth_rate(visits, lag(visits, 4)).alias("ed_growth_yoy"),
    )


def kpi_status(
    tables: Mapping[str, DataFrame], bands: Mapping[str, WarningBand] = KPI_BANDS
) -> DataFrame:
    """Return five KPIs per facility and quarter, each with a green, yellow or red status."""
    keys = ["facility_name", "encounter_year", "encounter_quarter"]
    quarterly = kpis(
        tables,
        [
            "readmission_ratio",
            "avg_length_of_stay",
            "denial_rate",
            "collection_rate",
            "ed_visits",
        ],
        by=keys,
        where=_HAS_YEAR_FILTER,
    )
    lag_window = (
        Window.partitionBy("facility_name")
        .orderBy(_quarter_number())
        .rangeBetween(-1, -1)
    )
    kpi_values = quarterly.withColumns(
        {
            "readmission_rate": col("readmission_ratio"),
            "avg_los": col("avg_length_of_stay"),
            "ed_growth": _growth_rate(
                col("ed_visits"), F.sum("ed_visits").over(lag_window)
            ),
        }
    )
    status = case_when(
        (col("kpi") == name, band.status(col("kpi_value")))
        for name, band in bands.items()
    )
    return kpi_values.unpivot(keys, list(bands), "kpi", "kpi_value").withColumn(
        "status", status
    )


def _quarter_number() -> Column:
    return col("encounter_year") * 4 + col("encounter_quarter") - 1


def _growth_rate(current: Column, previous: Column) -> Column:
    return try_divide(current - previous, previous)
