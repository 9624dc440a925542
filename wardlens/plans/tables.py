"""Table definitions, their dependencies, and table lookup by name."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import gold, measures, readmissions, silver
from wardlens.operators.notes import replies
from wardlens.operators.risk import features
from wardlens.sources.schemas import EXPORT_SCHEMAS, INPUT_SCHEMAS
from wardlens.sources.warehouse import Location, Warehouse
from wardlens.streaming import ingest


@dataclass(frozen=True)
class TableDefinition:
    """A transformation and the names of its input tables.

    ``can_compact`` means the transformation accepts a ``compact`` option, which is enabled when
    its full result is written to storage.
    """

    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    can_compact: bool = False

    def build(
        self, tables: Mapping[str, DataFrame], to_store: bool = False
    ) -> DataFrame:
        """Apply the transformation to its inputs."""
        options = {"compact": True} if to_store and self.can_compact else {}
        return self.transform(*(tables[name] for name in self.inputs), **options)


def _define_table(
    transform: Callable[..., DataFrame], *inputs: str, can_compact: bool = False
) -> TableDefinition:
    return TableDefinition(transform, inputs, can_compact)


TABLE_DEFINITIONS = {
    "silver_patients": _define_table(silver.patients, "patients"),
    "silver_encounters": _define_table(silver.encounters, "encounters"),
    "silver_conditions": _define_table(silver.conditions, "conditions"),
    "silver_medications": _define_table(silver.medications, "medications"),
    "silver_vitals": _define_table(silver.vitals, "vitals"),
    "silver_clinical_notes": _define_table(silver.clinical_notes, "clinical_notes"),
    "silver_claims": _define_table(silver.claims, "claims"),
    "gold_readmissions": _define_table(readmissions.readmissions, "silver_encounters"),
    "gold_ed_utilization": _define_table(
        gold.ed_utilization, "silver_encounters", "silver_patients"
    ),
    "gold_alos": _define_table(gold.alos, "silver_encounters"),
    "gold_encounter_summary": _define_table(
        gold.encounter_summary, "silver_encounters", "silver_patients", can_compact=True
    ),
    "gold_financial": _define_table(
        gold.financial, "silver_claims", "silver_encounters", can_compact=True
    ),
    "gold_population_health": _define_table(
        gold.population_health, "silver_patients", "silver_conditions"
    ),
    "gold_patient_360": _define_table(
        gold.patient_360,
        "gold_population_health",
        "silver_encounters",
        "silver_claims",
        can_compact=True,
    ),
    "gold_facility_summary": _define_table(
        gold.facility_summary, "silver_encounters", "gold_readmissions"
    ),
    "gold_chronic_conditions": _define_table(
        gold.chronic_conditions, "gold_population_health"
    ),
    "gold_provider_scorecard": _define_table(
        gold.provider_scorecard,
        "silver_encounters",
        "silver_patients",
        "gold_readmissions",
    ),
    "gold_clinical_ai_insights": _define_table(
        replies.note_insights, "silver_clinical_notes", "note_replies"
    ),
    "gold_readmission_training": _define_table(
        features.training_table,
        "gold_readmissions",
        "silver_patients",
        "silver_encounters",
        "silver_conditions",
        "silver_medications",
        "silver_vitals",
        "silver_claims",
    ),
}

# Fact tables for the measures. Prefer the materialized gold table, which is already joined.
# Otherwise fall back to silver so that a query performs only the joins it needs.
FACTS = {
    measures.ENCOUNTERS: ("gold_encounter_summary", "silver_encounters"),
    measures.CLAIMS: ("gold_financial", "silver_claims"),
}

TABLE_NAMES = (*INPUT_SCHEMAS, *TABLE_DEFINITIONS, *FACTS)


class Tables(Mapping[str, DataFrame]):
    """Catalog of a directory's input, silver and gold tables, keyed by name.

    Tables that exist in the directory are read directly; the rest are derived lazily from their
    definitions as part of the calling query. The same report can therefore run on raw inputs or,
    more cheaply, on a refreshed warehouse, where exports resolve to their bronze tables and monitor
    readings resolve to the history table.
    """

    def __init__(self, spark: SparkSession, data_dir: Warehouse | str):
        self._folder = Warehouse.at(spark, data_dir)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)

    def sql(self, query: str) -> DataFrame:
        """Register each referenced table as a temp view, then run the SQL query.

        The query can also reference any other table in the directory, such as the risk scores.
        """
        for name in set(re.findall(r"\w+", query.lower())) & {
            *self,
            *self._folder.names(),
        }:
            df = self[name] if name in TABLE_NAMES else self._folder.read(name)
            df.createOrReplaceTempView(name)
        return self._folder.spark.sql(query)

    def _open(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(name)
        if name in FACTS:
            gold_name, silver_name = FACTS[name]
            return self[gold_name if self._folder.holds(gold_name) else silver_name]
        if name in TABLE_DEFINITIONS and not self._folder.holds(name):
            return TABLE_DEFINITIONS[name].build(self)
        if name in EXPORT_SCHEMAS and self._folder.holds(f"bronze_{name}"):
            return self._folder.read(f"bronze_{name}")
        if name == "monitor_readings" and self._only_history():
            return ingest.landed_readings(self._folder.read(ingest.HISTORY_TABLE))
        return self._folder.read(name)

    def _only_history(self) -> bool:
        return not self._folder.holds("monitor_readings") and self._folder.holds(
            ingest.HISTORY_TABLE
        )


def build_table(
    spark: SparkSession,
    data_dir: Warehouse | str,
    name: str,
    warehouse: Location = None,
) -> DataFrame:
    """Rebuild a silver or gold table, overwrite it in the warehouse and return the saved table."""
    df = TABLE_DEFINITIONS[name].build(Tables(spark, data_dir), to_store=True)
    return Warehouse.at(spark, warehouse).write(name, df)
