"""Data-quality jobs to run after each load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlens.operators import quality
from wardlens.operators.grouping import value_counts
from wardlens.operators.joins import stack
from wardlens.plans.tables import Tables
from wardlens.session import run_concurrently
from wardlens.sources.schemas import EXPORT_SCHEMAS
from wardlens.sources.warehouse import Warehouse

AUDITED_TABLES = (
    "gold_readmissions",
    "gold_ed_utilization",
    "gold_encounter_summary",
    "gold_alos",
    "gold_financial",
    "gold_population_health",
)

# Each entry is (child table, foreign key column, parent table, referenced key).
FOREIGN_KEYS = (
    ("gold_readmissions", "index_encounter_id", "silver_encounters", "encounter_id"),
    ("gold_financial", "encounter_id", "silver_encounters", "encounter_id"),
    ("gold_population_health", "patient_id", "silver_patients", "patient_id"),
    ("gold_ed_utilization", "patient_id", "silver_patients", "patient_id"),
    ("gold_readmissions", "patient_id", "silver_patients", "patient_id"),
)

# Each export's primary key should be unique, and an encounter should have one claim.
UNIQUE_KEYS = (
    *((name, schema.names[0]) for name, schema in EXPORT_SCHEMAS.items()),
    ("claims", "encounter_id"),
)

CATEGORY_COLUMNS = {
    "silver_patients": ("insurance_type", "gender"),
    "silver_encounters": ("encounter_type", "facility_name"),
    "silver_claims": ("claim_status",),
    "silver_clinical_notes": ("note_type",),
    "silver_conditions": ("condition_category",),
    "gold_ed_utilization": ("ed_visit_count",),
    "gold_population_health": ("multimorbidity",),
}


def gold_quality_audit(
    spark: SparkSession, data_dir: str, names: Sequence[str] = AUDITED_TABLES
) -> DataFrame:
    """Grade each gold table on completeness, reporting read errors without failing the job.

    If ``data_dir`` contains any of the tables, they are audited as stored and a missing table is
    reported as an error. Otherwise they are first derived from the inputs.
    """
    source = Warehouse.at(spark, data_dir)
    is_warehouse = any(source.holds(name) for name in names)
    read_table = source.read if is_warehouse else Tables(spark, source).__getitem__
    return quality.audit_tables(spark, read_table, names)


def gold_null_profile(
    spark: SparkSession, data_dir: str, names: Sequence[str] = AUDITED_TABLES
) -> DataFrame:
    """List and grade the gold columns that contain nulls."""
    tables = Tables(spark, data_dir)
    return quality.union_check_results(
        {name: quality.null_profile(tables[name]) for name in names}
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounter and patient foreign keys in the gold tables that have no match in silver."""
    tables = Tables(spark, data_dir)
    return stack(
        quality.orphan_keys(
            tables[child], foreign_key, tables[parent], parent_key
        ).select(
            lit(child).alias("child_table"),
            lit(foreign_key).alias("child_column"),
            lit(parent).alias("parent_table"),
            "*",
        )
        for child, foreign_key, parent, parent_key in FOREIGN_KEYS
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the exports, and encounters with more than one claim."""
    tables = Tables(spark, data_dir)

    def find_duplicates(table_and_key: tuple[str, str]) -> DataFrame:
        table_name, key = table_and_key
        return quality.duplicate_keys(
            tables[table_name], key, among=len(UNIQUE_KEYS)
        ).select(
            lit(table_name).alias("table_name"), lit(key).alias("column_name"), "*"
        )

    return stack(run_concurrently(spark, find_duplicates, UNIQUE_KEYS))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values for each vital sign in charted vitals and monitor readings."""
    tables = Tables(spark, data_dir)
    ranges_by_table = {
        "vitals": quality.CHARTED_RANGES,
        "monitor_readings": quality.MONITOR_RANGES,
    }
    return quality.union_check_results(
        {
            name: quality.range_violations(tables[name], ranges)
            for name, ranges in ranges_by_table.items()
        }
    )


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value distribution of the main categorical columns."""
    tables = Tables(spark, data_dir)
    return value_counts(
        *(tables[name].select(*columns) for name, columns in CATEGORY_COLUMNS.items())
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each export."""
    tables = Tables(spark, data_dir)
    return quality.table_counts({name: tables[name] for name in EXPORT_SCHEMAS})
