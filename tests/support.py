"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardlens.plans import expected_sql
from wardlens.site import Site
from wardlens.sources.schemas import INPUT_SCHEMAS, TEXT

BASE_DATE = date(2025, 1, 1)
NOW = datetime(2026, 4, 1, 2, 0)
SAMPLE_SITE = Site(
    facility_beds={"F01": 650, "F02": 280, "F03": 180},
    watchlist=("RT-P001", "RT-P002", "RT-P003"),
    frozen_clock=NOW,
    validation_cutoff=date(2025, 10, 1),
)


def date_at(days: int | None) -> date | None:
    """Return ``BASE_DATE`` (a Wednesday) plus ``days``, or None if ``days`` is None."""
    return None if days is None else BASE_DATE + timedelta(days=days)


def timestamp_at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after the sample site's frozen clock."""
    return NOW + timedelta(seconds=seconds)


def make_stay(
    encounter_id: str, admit_day: int | None, discharge_day: int | None, **overrides
) -> dict:
    """Build an encounter row, defaulting to an inpatient stay for patient P1, discharged home."""
    return {
        "encounter_id": encounter_id,
        "patient_id": "P1",
        "encounter_type": "Inpatient",
        "encounter_date": date_at(admit_day),
        "discharge_date": date_at(discharge_day),
        "discharge_disposition": "Home",
        **overrides,
    }


def make_reading(seconds: float | None, alerting: bool = False, **overrides) -> dict:
    """Build a monitor reading for patient M1. If ``alerting``, two vitals meet the alert rule."""
    return {
        "patient_id": "M1",
        "facility_name": "North",
        "department": "ICU",
        "reading_time": None if seconds is None else timestamp_at(seconds),
        "received_at": NOW,
        "temperature_f": 98.6,
        "heart_rate": 120 if alerting else 70,
        "respiratory_rate": 25 if alerting else 14,
        "spo2_percent": 97,
        **overrides,
    }


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows. IDs default to a sequence, other columns to null."""
    schema = INPUT_SCHEMAS[name]
    id_field = schema[0]
    rows_with_ids = [
        {
            id_field.name: (
                f"{name}-{row_number}" if id_field.dataType == TEXT else row_number
            ),
            **row,
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    unknown_columns = {column for row in rows_with_ids for column in row}.difference(
        schema.names
    )
    assert not unknown_columns, f"{name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(
        rows_with_ids, to_arrow_schema(schema, timestamp_utc=False)
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build an input DataFrame from partial rows, with the defaults of ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def run_expected_sql(folder: str, name: str) -> pa.Table:
    """Run the named reference query against the input tables in ``folder``."""
    return run_sql(folder, expected_sql.load(name))


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def column(df: DataFrame, name: str) -> list:
    """Collect one column as a list, preserving row order."""
    return [row[name] for row in collect_records(df.select(name))]


def collect_by_key(
    result: DataFrame | pa.Table, key_col: str, value_col: str | None = None
) -> dict:
    """Map each key to its row, or to its ``value_col`` value if given. Keys must be unique."""
    rows = collect_records(result)
    by_key = {row[key_col]: row[value_col] if value_col else row for row in rows}
    assert len(by_key) == len(rows), f"{key_col} is not unique"
    return by_key


def collect_single_row(df: DataFrame) -> dict:
    """Return the only row as a dict, raising unless there is exactly one."""
    (row,) = collect_records(df)
    return row


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats to nine digits."""
    tables = [t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)]
    assert tables[0].column_names == tables[1].column_names
    assert tables[0].num_rows == tables[1].num_rows
    actual_rows, expected_rows = (
        sorted(collect_records(table), key=_sort_key) for table in tables
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        mismatched = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n  got  {actual_row}\n  want {expected_row}"


def _to_naive_utc(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [value for value in row.values() if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
