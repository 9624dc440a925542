"""Tests that data quality checks detect and grade injected defects."""

from pathlib import Path

import pytest

from tests.support import (
    collect_by_key,
    collect_single_row,
    collect_records,
    make_stay,
    write_tables,
)
from wardlens.operators import quality
from wardlens.plans import layers
from wardlens.plans.quality import gold_quality_audit
from wardlens.sources.literals import from_rows


@pytest.mark.parametrize(
    "nulls, grade, status",
    [
        (49, "green", "ok"),
        (50, "green", "warn"),
        (200, "yellow", "fail"),
        (201, "red", "fail"),
    ],
)
def test_column_grade_and_table_status_at_null_thresholds(spark, nulls, grade, status):
    rows = [(None if n < nulls else n, "") for n in range(1000)]
    df = from_rows(spark, rows, "gappy int, blank string")
    assert collect_single_row(quality.null_profile(df)) == {
        "column_name": "gappy",
        "null_count": nulls,
        "null_pct": nulls / 10,
        "grade": grade,
    }
    assert collect_single_row(quality.completeness(df))["status"] == status


def test_audit_continues_after_unreadable_tables(spark, warehouse):
    warehouse.write("gold_alos", from_rows(spark, [(1,)], "admission_count int"))
    # Simulate a corrupt Parquet file.
    Path(warehouse.path("gold_financial")).write_text("not a Parquet file")

    table_names = ["gold_financial", "gold_alos", "gold_readmissions"]
    rows = collect_by_key(
        gold_quality_audit(spark, warehouse.root, table_names), "table_name"
    )
    assert {name: (row["status"], row["row_count"]) for name, row in rows.items()} == {
        "gold_financial": ("error", None),
        "gold_alos": ("ok", 1),
        "gold_readmissions": ("error", None),
    }


def test_missing_warehouse_table_is_an_error_even_if_derivable(spark, tmp_path):
    warehouse_dir = write_tables(
        tmp_path, encounters=[make_stay("E1", 0, 2, length_of_stay_days=2)]
    )
    layers.gold_alos(spark, warehouse_dir, warehouse_dir)
    audit_df = gold_quality_audit(
        spark, warehouse_dir, ["gold_alos", "gold_readmissions"]
    )
    assert collect_by_key(audit_df, "table_name", "row_count") == {
        "gold_alos": 1,
        "gold_readmissions": None,
    }


def test_orphan_count_uses_distinct_keys_and_includes_null(spark):
    child_df = from_rows(
        spark, [("a",), ("gone",), ("gone",), (None,), (None,)], "ref string"
    )
    parent_df = from_rows(spark, [("a",), ("unused",), (None,)], "id string")
    counts = collect_single_row(quality.orphan_keys(child_df, "ref", parent_df, "id"))
    assert counts == {"distinct_keys": 3, "orphan_count": 2}


def test_distinguishes_exact_duplicates_from_conflicting_rows(spark):
    rows = [("copy", None)] * 3 + [
        ("clash", 1),
        ("clash", 2),
        ("single", 1),
        (None, 1),
        (None, 1),
    ]
    duplicates = collect_records(
        quality.duplicate_keys(from_rows(spark, rows, "id string, value int"), "id")
    )
    assert {
        r["key_value"]: (r["row_count"], r["distinct_rows"]) for r in duplicates
    } == {
        "copy": (3, 1),
        "clash": (2, 2),
    }


def test_range_bounds_are_inclusive(spark):
    heart_rates_df = from_rows(
        spark, [(39,), (40,), (180,), (181,), (300,), (None,)], "heart_rate int"
    )
    row = collect_single_row(
        quality.range_violations(heart_rates_df, {"heart_rate": (40, 180)})
    )
    assert (row["null_count"], row["below_count"], row["above_count"]) == (1, 1, 2)
