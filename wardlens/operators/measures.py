"""Dashboard measures that can be grouped and filtered across the fact tables.

Each measure aggregates one fact table and can be grouped or filtered by columns of that table or
of the related encounter or patient. Claims are attributed to the patient on their encounter.
Rates are fractions, recomputed for every group and never averaged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from wardlens.functions import clinical
from wardlens.functions.clinical import (
    EMERGENCY,
    INPATIENT,
    OUTPATIENT,
    is_encounter_type,
)
from wardlens.functions.exact import CENTS, to_cents
from wardlens.operators.joins import lookup, stack
from wardlens.operators.readmissions import with_encounter_names

# Fact table names. The first two refer to the silver tables or the gold tables that extend them.
ENCOUNTERS = "encounter_facts"
CLAIMS = "claim_facts"
STAYS = "gold_readmissions"
POPULATION = "gold_population_health"


class UnreachableColumnError(ValueError):
    """Raised when a grouping or filter column has no relationship to a requested measure."""


# Base aggregates for the measures, keyed by fact table. Each is additive across patients.
TOTALS: dict[str, dict[str, Callable[[], Column]]] = {
    ENCOUNTERS: {
        "encounters": lambda: count("*"),
        "patients_seen": lambda: count_distinct("patient_id"),
        "emergencies": lambda: count_if(is_encounter_type(EMERGENCY)),
        "admissions": lambda: count_if(is_encounter_type(INPATIENT)),
        "outpatients": lambda: count_if(is_encounter_type(OUTPATIENT)),
        "overnight_stays": lambda: count(clinical.overnight_stay_days()),
        "overnight_days": lambda: F.sum(clinical.overnight_stay_days()),
    },
    STAYS: {
        "stays": lambda: count("*"),
        "readmitted": lambda: count_if("was_readmitted"),
        "days_to_return": lambda: F.sum("days_to_readmission"),
    },
    CLAIMS: {
        "claims": lambda: count("*"),
        "denials": lambda: count_if("is_denied"),
        "paid_cents": lambda: F.sum(to_cents("paid_amount")),
        "billed_cents": lambda: F.sum(to_cents("claim_amount")),
        "denied_cents": lambda: F.sum(when(col("is_denied"), to_cents("claim_amount"))),
    },
    POPULATION: {
        "patients": lambda: count("*"),
        "multimorbid": lambda: count_if(
            col("multimorbidity") == clinical.MULTIMORBIDITY_HIGH
        ),
        "diabetic": lambda: count_if("has_diabetes"),
    },
}


@dataclass(frozen=True)
class Measure:
    """A fact table total, optionally divided by ``per`` (another total or a constant).

    ``when_empty`` is the default value for empty input or an otherwise null result.
    """

    fact: str
    total: str
    per: str | int | None = None
    when_empty: int | None = 0

    def value(self, get_total: Callable[[str], Column]) -> Column:
        """Build the measure expression, using ``get_total`` to look up aggregates by name."""
        value = get_total(self.total)
        if self.per is not None:
            divisor = (
                get_total(self.per) if isinstance(self.per, str) else lit(self.per)
            )
            value = try_divide(value, divisor)
        return coalesce(value, lit(self.when_empty))


DASHBOARD_MEASURES = {
    "total_encounters": Measure(ENCOUNTERS, "encounters"),
    "total_patients": Measure(ENCOUNTERS, "patients_seen"),
    "ed_visits": Measure(ENCOUNTERS, "emergencies"),
    "inpatient_admissions": Measure(ENCOUNTERS, "admissions"),
    "avg_length_of_stay": Measure(
        ENCOUNTERS, "overnight_days", "overnight_stays", None
    ),
    "total_index_admissions": Measure(STAYS, "stays"),
    "total_readmissions": Measure(STAYS, "readmitted"),
    "readmission_ratio": Measure(STAYS, "readmitted", "stays"),
    "avg_days_to_readmission": Measure(STAYS, "days_to_return", "readmitted", None),
    "total_revenue": Measure(CLAIMS, "paid_cents", CENTS),
    "total_billed": Measure(CLAIMS, "billed_cents", CENTS),
    "collection_rate": Measure(CLAIMS, "paid_cents", "billed_cents"),
    "denial_rate": Measure(CLAIMS, "denials", "claims"),
    "revenue_lost_to_denials": Measure(CLAIMS, "denied_cents", CENTS),
    "patients_with_multimorbidity": Measure(POPULATION, "multimorbid"),
    "diabetes_prevalence": Measure(POPULATION, "diabetic", "patients"),
}

MEASURES = {
    **DASHBOARD_MEASURES,
    "outpatient_visits": Measure(ENCOUNTERS, "outpatients"),
    "total_claims": Measure(CLAIMS, "claims"),
    "denied_claims": Measure(CLAIMS, "denials"),
    # Aliases used by the report pages.
    "readmitted_patients": DASHBOARD_MEASURES["total_readmissions"],
    "total_collections": DASHBOARD_MEASURES["total_revenue"],
    "total_charges": DASHBOARD_MEASURES["total_billed"],
}


def measure(name: str) -> Column:
    """Return a measure as an aliased aggregate expression over its fact table."""
    totals = TOTALS[MEASURES[name].fact]
    return MEASURES[name].value(lambda total_name: totals[total_name]()).alias(name)


def kpis(
    tables: Mapping[str, DataFrame],
    measures: Sequence[str] = tuple(DASHBOARD_MEASURES),
    by: Sequence[str] = (),
    where: Mapping[str, object] | None = None,
) -> DataFrame:
    """Compute measures grouped by the ``by`` columns, over rows that match all filters.

    ``where`` maps a column to a value, a list of values or a function that builds a predicate,
    e.g. ``{"insurance_type": "Medicare", "age": lambda age: age > 65}``. A column with no join
    path to one of the measures raises :class:`UnreachableColumnError`, because ignoring it would
    mix filtered and unfiltered metrics.

    Each fact table is joined only to the columns that the request needs. If it needs patient
    columns, the facts are pre-aggregated per patient before a single join to the patient table,
    so patients with many rows do not skew the join.
    """
    where = where or {}
    unknown = [name for name in measures if name not in MEASURES]
    if unknown or not measures:
        raise ValueError(
            f"choose measures from {', '.join(MEASURES)}; got {list(measures)}"
        )

    def apply_filters(df: DataFrame, columns: Collection[str]) -> DataFrame:
        for column in (name for name in where if name in columns):
            df = df.where(_build_filter_condition(col(column), where[column]))
        return df

    specs = [MEASURES[name] for name in measures]
    required_cols = frozenset({*by, *where})
    required_totals = {operand for spec in specs for operand in (spec.total, spec.per)}
    facts_by_patient_cols: dict[frozenset[str], list[DataFrame]] = defaultdict(list)
    for fact in dict.fromkeys(spec.fact for spec in specs):
        df, patient_cols = _resolve_fact_columns(tables, fact, required_cols)
        keys = [name for name in by if name not in patient_cols] + [
            "patient_id"
        ] * bool(patient_cols)
        totals = [
            build_agg().alias(f"_{name}")
            for name, build_agg in TOTALS[fact].items()
            if name in required_totals
        ]
        grouped = apply_filters(df, required_cols - patient_cols).groupBy(
            *dict.fromkeys(keys)
        )
        facts_by_patient_cols[patient_cols].append(grouped.agg(*totals))

    partial_aggregates = [
        apply_filters(
            _with_patient_columns(tables, stack(facts), patient_cols), patient_cols
        )
        for patient_cols, facts in facts_by_patient_cols.items()
    ]
    agg_exprs = (
        MEASURES[name].value(lambda t: F.sum(f"_{t}")).alias(name) for name in measures
    )
    return stack(partial_aggregates).groupBy(*by).agg(*agg_exprs)


def _build_filter_condition(column: Column, filter_spec: object) -> Column:
    if callable(filter_spec):
        return filter_spec(column)
    values = (
        list(filter_spec)
        if isinstance(filter_spec, list | tuple | set)
        else [filter_spec]
    )
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def _resolve_fact_columns(
    tables: Mapping[str, DataFrame], fact: str, columns: frozenset[str]
) -> tuple[DataFrame, frozenset[str]]:
    """Join the required encounter columns onto a fact table.

    Return the result and the columns that must still be joined from the patient table.
    """
    df = tables[fact]
    if fact == STAYS:
        df = with_encounter_names(df)
    if fact == CLAIMS:
        df = df.drop("patient_id")
    missing = columns.difference(df.columns)
    if not missing:
        return df, missing

    def join_encounter_columns(table_name: str, cols: Collection[str]) -> DataFrame:
        encounters = tables[table_name].select("encounter_id", *sorted(cols))
        return lookup(df, encounters, "encounter_id") if cols else df

    if fact == CLAIMS and missing.issubset(tables[ENCOUNTERS].columns):
        return join_encounter_columns(ENCOUNTERS, missing), frozenset()
    if fact != POPULATION:
        encounter_cols = {*missing, "patient_id"}.intersection(
            tables["silver_encounters"].columns
        )
        df = join_encounter_columns(
            "silver_encounters", encounter_cols.difference(df.columns)
        )
        missing -= encounter_cols
    if missing and (
        unreachable := missing.difference(
            _select_patient_table(tables, missing).columns
        )
    ):
        names = ", ".join(sorted(unreachable))
        raise UnreachableColumnError(f"{names} cannot reach the measures of {fact}")
    return df, missing


def _select_patient_table(
    tables: Mapping[str, DataFrame], columns: frozenset[str]
) -> DataFrame:
    """Return ``silver_patients`` if it has all ``columns``, otherwise the population table."""
    patients = tables["silver_patients"]
    return patients if columns.issubset(patients.columns) else tables[POPULATION]


def _with_patient_columns(
    tables: Mapping[str, DataFrame], df: DataFrame, columns: frozenset[str]
) -> DataFrame:
    if not columns:
        return df
    patients = _select_patient_table(tables, columns).select(
        "patient_id", *sorted(columns)
    )
    return lookup(df, patients, "patient_id")
