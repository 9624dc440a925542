"""Tests for the optimizations that reduce table storage and shuffle size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, make_df
from tests.test_sources import EDGE_CASE_NOTES
from wardlens.operators import joins
from wardlens.plans.tables import Tables, build_table
from wardlens.sources.exports import read_csv, write_csv
from wardlens.sources.literals import from_rows


@pytest.fixture
def facts(spark):
    rows = [
        ("a", "x", 1),
        ("a", None, 1),
        ("b", "", None),
        ("c", None, None),
        (None, "x", 2),
    ]
    return from_rows(
        spark, [*rows * 2, ("unknown", "x", 1)], "id string, kind string, days int"
    )


@pytest.fixture
def table(spark):
    rows = [
        ("a", "p", None),
        *[("b", None, "p")] * 2,
        ("c", None, None),
        (None, "q", ""),
    ]
    return from_rows(spark, rows, "id string, place string, ward string")


@pytest.mark.parametrize("max_bytes", [joins.MAX_CODEBOOK_BYTES, 0])
def test_dictionary_encoded_lookup_matches_plain_lookup(facts, table, max_bytes):
    actual_df = joins.dictionary_encoded_lookup(
        facts, table, "id", [("kind", "days")], [("place", "ward")], max_bytes
    )
    expected_df = joins.lookup(facts, table, "id")
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("max_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_filter_known_keys_matches_semi_join(facts, table, max_bytes, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    assert_same_rows(
        joins.filter_known_keys(facts, table, "id"),
        facts.join(table, "id", "left_semi"),
    )


@pytest.mark.parametrize("name", ["gold_encounter_summary", "gold_financial"])
def test_fact_table_build_excludes_label_columns_from_join(
    spark, rough_tables, name, monkeypatch
):
    original_lookup = joins.lookup
    joined_columns = set()

    def lookup_spy(facts, table, key):
        joined_columns.update(facts.columns, table.columns)
        return original_lookup(facts, table, key)

    monkeypatch.setattr(joins, "lookup", lookup_spy)
    stored_df = build_table(spark, rough_tables, name)
    derived_df = Tables(spark, rough_tables)[name]
    assert joined_columns and not joined_columns & {
        "facility_name",
        "primary_diagnosis_description",
        "payer",
    }
    assert stored_df.dtypes == derived_df.dtypes
    assert_same_rows(stored_df, derived_df)


def test_gzipped_csv_export_round_trips(spark, tmp_path):
    notes_df = make_df(spark, "clinical_notes", EDGE_CASE_NOTES)
    write_csv(notes_df, str(tmp_path / "notes.csv"), compression="gzip")
    assert {part.suffix for part in tmp_path.glob("notes.csv/part-*")} == {".gz"}
    assert_same_rows(
        read_csv(spark, str(tmp_path / "notes.csv"), notes_df.schema), notes_df
    )


def test_compression_defaults_to_zstd_unless_set_in_session(warehouse, facts, settings):
    def write_and_get_codecs():
        warehouse.write("facts", facts.coalesce(1))
        parts = Path(warehouse.path("facts")).glob("part-*")
        return {
            pq.read_metadata(part).row_group(0).column(0).compression for part in parts
        }

    assert write_and_get_codecs() == {"ZSTD"}
    settings({"spark.sql.parquet.compression.codec": "snappy"})
    assert write_and_get_codecs() == {"SNAPPY"}
