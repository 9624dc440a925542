"""Generate a copy of the input tables with synthetic data quality issues.

Keys are skewed so that a single patient, encounter, monitor, note and assistant each account for a
third of their tables' rows. Nullable columns get nulls and edge-case values, stays overlap or end
before they start, and some rows are duplicated.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

from tests.support import read_rows, make_reading, write_tables
from wardlens.sources.schemas import INPUT_SCHEMAS

NON_NULLABLE_COLUMNS = {
    "monitor_readings": {"received_at"},
    "monitor_messages": {"message_id", "received_at"},
    "note_replies": {"reply_id", "note_id", "task", "replied_at"},
    "clinical_terms": {"term_id", "term", "term_kind", "preferred_name"},
    "eval_cases": {"case_id", "evaluation_id", "agent_name", "run_at", "question"},
}
TABLES_ALLOWING_DUPLICATES = ("conditions", "medications", "vitals", "monitor_readings")
EDGE_CASE_VALUES = {
    str: ("", " ", "None", "😀", "\uffef", "a\r\nb", '"', "\\", "a=b/c"),
    int: (0, -1, 99_999),
}
EDGE_CASE_TEMPERATURES = (3.4e38, 5e14, -7e10, 98.123456, 37.1 * 1.8 + 32)


def write_dirty_copy(source: str, folder: Path, seed: int = 7) -> str:
    """Copy the tables in ``source`` to ``folder``, injecting data quality issues."""
    rng = random.Random(seed)
    tables = {name: read_rows(source, name) for name in INPUT_SCHEMAS}
    _skew_keys(tables, rng)
    _overlap_stays(tables["encounters"], rng)
    for row in tables["monitor_readings"]:
        if row["reading_time"] and rng.random() < 0.5:
            row["reading_time"] = row["reading_time"].replace(microsecond=0)

    for name, rows in tables.items():
        columns = INPUT_SCHEMAS[name].names
        nullable = [
            c for c in columns if c not in NON_NULLABLE_COLUMNS.get(name, columns[:1])
        ]
        for row in rows:
            target_column = rng.choice(nullable)
            if rng.random() < 0.1 and type(row[target_column]) in EDGE_CASE_VALUES:
                row[target_column] = rng.choice(
                    EDGE_CASE_VALUES[type(row[target_column])]
                )
            if "temperature_f" in row and rng.random() < 0.004:
                row["temperature_f"] = rng.choice(EDGE_CASE_TEMPERATURES)
            row.update({column: None for column in nullable if rng.random() < 0.06})
        if name == "monitor_readings":
            # The injected values break up most consecutive alerts, so add a clean monitor afterwards.
            rows += [
                make_reading(-seconds_ago, alerting=True)
                for seconds_ago in range(0, 1200, 40)
            ]
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return write_tables(folder, **tables)


def _skew_keys(tables: dict[str, list[dict]], rng: random.Random) -> None:
    inpatient_stay = next(
        row for row in tables["encounters"] if row["encounter_type"] == "Inpatient"
    )
    hot_keys = {
        "patient_id": tables["patients"][1]["patient_id"],
        "encounter_id": inpatient_stay["encounter_id"],
        "note_id": tables["clinical_notes"][0]["note_id"],
        "agent_name": tables["eval_cases"][0]["agent_name"],
    }
    for name, rows in tables.items():
        keys = {c: hot_keys[c] for c in INPUT_SCHEMAS[name].names[1:] if c in hot_keys}
        if name == "monitor_readings":
            keys = {"patient_id": "RT-P001"}
        for row in rows:
            row.update(
                {column: key for column, key in keys.items() if rng.random() < 1 / 3}
            )


def _overlap_stays(encounters: list[dict], rng: random.Random) -> None:
    for row in encounters:
        if rng.random() < 0.3:
            row["encounter_type"] = "Inpatient"
        if row["encounter_date"] and rng.random() < 0.3:
            row["encounter_date"] = row["encounter_date"].replace(day=15)
            row["discharge_date"] = row["encounter_date"] + timedelta(
                days=rng.randint(-35, 35)
            )
