"""Nightly full refresh of the bronze, silver and gold tables from CSV exports.

Every table is overwritten from its stored upstream tables, so the refresh is idempotent and a
failed run can be recovered by rerunning it. Independent tables are written concurrently.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from wardlens.operators import quality
from wardlens.plans.tables import TABLE_DEFINITIONS
from wardlens.session import run_concurrently
from wardlens.sources.exports import read_csv
from wardlens.sources.schemas import EXPORT_SCHEMAS
from wardlens.sources.warehouse import Location, Warehouse

log = logging.getLogger(__name__)

EXPORTS = tuple(EXPORT_SCHEMAS)

# Each stage reads only tables written by earlier stages.
REFRESH_STAGES = (
    tuple(f"silver_{name}" for name in EXPORTS),
    (
        "gold_readmissions",
        "gold_ed_utilization",
        "gold_alos",
        "gold_encounter_summary",
        "gold_financial",
        "gold_population_health",
    ),
    ("gold_patient_360", "gold_facility_summary", "gold_chronic_conditions"),
)

# Partition columns for a warehouse with a long history. Partitioning slows writes of the large
# fact tables, but enables partition pruning for single-year reports.
PARTITION_COLUMNS = dict.fromkeys(
    ("silver_encounters", "gold_encounter_summary", "gold_financial"),
    ("encounter_year",),
)


class RefreshFailed(RuntimeError):
    """Raised when a table fails to build; ``table`` is the name of that table."""

    def __init__(self, table: str, cause: Exception):
        super().__init__(f"building {table} failed: {cause}")
        self.table = table


def bronze_ingest(
    spark: SparkSession,
    raw_dir: str,
    warehouse: Location = None,
    names: Sequence[str] = EXPORTS,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Ingest the CSV exports unchanged into bronze tables and profile each stored column.

    Each export is read from ``<raw_dir>/<name>.csv``, a file or a directory of part files. Each
    file is read by one task, unless its export is listed in ``single_line`` as having no line
    breaks inside fields.
    """
    bronze_tables = _ingest_bronze(
        Warehouse.at(spark, warehouse), raw_dir, names, single_line
    )
    return quality.union_check_results(
        {name: quality.column_profile(df) for name, df in bronze_tables.items()}
    )


def nightly_refresh(
    spark: SparkSession,
    raw_dir: str,
    warehouse: Location = None,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Rebuild all bronze, silver and gold tables from the CSV exports and count their rows."""
    target = Warehouse.at(spark, warehouse)
    stored_tables = _ingest_bronze(target, raw_dir, EXPORTS, single_line)

    def build_from_upstream(name: str) -> DataFrame:
        inputs = {
            table_name.removeprefix("bronze_"): df
            for table_name, df in stored_tables.items()
        }
        return TABLE_DEFINITIONS[name].build(inputs, to_store=True)

    for names in REFRESH_STAGES:
        stored_tables |= _write_tables(target, names, build_from_upstream)
    return quality.table_counts(stored_tables).select(
        "table_name", substring_index("table_name", "_", 1).alias("layer"), "row_count"
    )


def _ingest_bronze(
    target: Warehouse, raw_dir: str, names: Sequence[str], single_line: Collection[str]
) -> dict[str, DataFrame]:
    def read_export(table_name: str) -> DataFrame:
        export_name = table_name.removeprefix("bronze_")
        path = f"{raw_dir}/{export_name}.csv"
        schema = EXPORT_SCHEMAS[export_name]
        return read_csv(
            target.spark, path, schema, multi_line=export_name not in single_line
        )

    return _write_tables(target, [f"bronze_{name}" for name in names], read_export)


def _write_tables(
    target: Warehouse, names: Sequence[str], build_fn: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    def write_table(name: str) -> DataFrame:
        try:
            df = target.write(name, build_fn(name))
        except Exception as error:
            raise RefreshFailed(name, error) from error
        log.info("stored %s", name)
        return df

    return dict(
        zip(names, run_concurrently(target.spark, write_table, names), strict=True)
    )
