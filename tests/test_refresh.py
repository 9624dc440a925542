"""Tests for the nightly refresh from CSV files and the CLI commands that use its output."""

import csv
import re
import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_same_rows,
    run_expected_sql,
    collect_by_key,
    read_rows,
    collect_records,
    write_tables,
)
from wardlens import cli
from wardlens.operators.measures import kpis
from wardlens.plans import refresh, reports
from wardlens.plans.catalog import JOBS, get_job_summary
from wardlens.plans.tables import Tables
from wardlens.sources.schemas import EXPORT_SCHEMAS
from wardlens.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def exports(rough_tables):
    """Return each export's rows, with empty strings set to null to match a CSV round trip."""
    return {
        name: [
            {column: None if value == "" else value for column, value in row.items()}
            for row in read_rows(rough_tables, name)
        ]
        for name in refresh.EXPORTS
    }


@pytest.fixture(scope="module")
def source_tables(exports, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("source"), **exports)


@pytest.fixture(scope="module")
def raw_dir(exports, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("raw")
    for name, rows in exports.items():
        with open(csv_dir / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, EXPORT_SCHEMAS[name].names)
            writer.writeheader()
            writer.writerows(rows)
    return str(csv_dir)


@pytest.fixture(scope="module")
def refreshed(spark, raw_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    row_counts_df = refresh.nightly_refresh(spark, raw_dir, warehouse)
    return warehouse, collect_by_key(row_counts_df, "table_name", "row_count")


def test_refreshed_tables_match_expected_rows(spark, refreshed, source_tables):
    warehouse, row_counts = refreshed
    assert len(row_counts) == 23
    for name, row_count in row_counts.items():
        if name.startswith("bronze_"):
            expected = Tables(spark, source_tables)[
                name.removeprefix("bronze_")
            ].toArrow()
        else:
            expected = run_expected_sql(source_tables, name)
        assert row_count == expected.num_rows
        assert_same_rows(warehouse.read(name), expected)


def test_refresh_reports_failed_table_and_recovers_on_restart(
    spark, raw_dir, refreshed, tmp_path, warehouse
):
    ignore_claims = shutil.ignore_patterns("claims*")
    incomplete_dir = shutil.copytree(raw_dir, tmp_path / "raw", ignore=ignore_claims)
    with pytest.raises(refresh.RefreshFailed, match="bronze_claims") as exc_info:
        refresh.nightly_refresh(spark, str(incomplete_dir), warehouse)
    assert exc_info.value.table == "bronze_claims"
    assert warehouse.holds("bronze_patients") and not warehouse.holds("silver_patients")

    row_counts = collect_by_key(
        refresh.nightly_refresh(spark, raw_dir, warehouse), "table_name", "row_count"
    )
    assert row_counts == refreshed[1]
    assert spark.table("gold_patient_360").count() == row_counts["gold_patient_360"]


def test_bronze_ingest_profiles_selected_tables(spark, raw_dir, exports, warehouse):
    profile_df = refresh.bronze_ingest(spark, raw_dir, warehouse, ["patients"])
    column_profiles = collect_by_key(profile_df, "column_name")
    last_names = [row["last_name"] for row in exports["patients"]]
    assert column_profiles["last_name"] == {
        "table_name": "bronze_patients",
        "column_name": "last_name",
        "row_count": len(last_names),
        "null_count": last_names.count(None),
        "total_chars": sum(len(name) for name in last_names if name),
    }
    assert column_profiles["age"]["total_chars"] is None


def test_warehouse_reports_read_materialized_gold_tables(
    spark, refreshed, source_tables
):
    report_df = reports.readmission_by_diagnosis(spark, refreshed[0].root)
    assert all("gold_readmissions" in file for file in report_df.inputFiles())
    assert_same_rows(
        report_df, run_expected_sql(source_tables, "readmission_by_diagnosis")
    )


@pytest.mark.parametrize(
    "name",
    [
        "kpis_by_segment",
        "kpis_sliced",
        "kpi_status",
        "monthly_trend",
        "ground_truth_answers",
    ],
)
def test_measures_from_materialized_gold_tables_match_expected(
    spark, refreshed, source_tables, name
):
    assert_same_rows(
        JOBS[name](spark, refreshed[0].root), run_expected_sql(source_tables, name)
    )


@pytest.mark.parametrize(
    "by", [["facility_id", "gender"], ["patient_id"], ["multimorbidity"]]
)
def test_kpis_group_by_dimensions_missing_from_gold_facts(
    spark, refreshed, source_tables, by
):
    measures = ["total_encounters", "total_billed", "total_readmissions"]
    stored_tables = Tables(spark, refreshed[0])
    derived_tables = Tables(spark, source_tables)
    assert_same_rows(
        kpis(stored_tables, measures, by), kpis(derived_tables, measures, by)
    )


def test_monthly_trend_on_warehouse_requires_no_join(spark, refreshed, capsys):
    reports.monthly_trend(spark, refreshed[0].root).explain()
    assert "Join" not in capsys.readouterr().out


def test_cli_lists_every_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_documentation_lists_every_job():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    jobs = [refresh.bronze_ingest, refresh.nightly_refresh, *JOBS.values()]
    assert re.findall(r"\| `(\w+)` \| (.*) \|", text) == [
        (j.__name__, get_job_summary(j)) for j in jobs
    ]


def test_cli_ingests_and_queries(spark, raw_dir, exports, tmp_path, capsys):
    cli.main(["ingest", raw_dir, str(tmp_path), "--tables", "encounters"])
    cli.main(["sql", str(tmp_path), "SELECT 'n=' || count(*) FROM silver_encounters"])
    assert f"n={len(exports['encounters'])}" in capsys.readouterr().out

    output_path = str(tmp_path / "result")
    filter_args = [
        "--where",
        "encounter_type=ED",
        "encounter_year=2024",
        "encounter_year=2025",
    ]
    measure_args = ["--measures", "total_encounters"]
    cli.main(
        ["kpis", str(tmp_path), *measure_args, *filter_args, "--output", output_path]
    )
    dated_encounters = [row for row in exports["encounters"] if row["encounter_date"]]
    ed_visits = [
        r
        for r in dated_encounters
        if r["encounter_type"] == "ED" and r["encounter_date"].year < 2026
    ]
    assert collect_records(spark.read.parquet(output_path)) == [
        {"total_encounters": len(ed_visits)}
    ]


def test_cli_passes_typed_options_to_job(spark, small_tables, tmp_path):
    output_path = str(tmp_path / "result")
    options = ['patient_ids=["RT-P002"]', "as_of=2026-04-01T01:30:00"]
    cli.main(
        ["run", "watchlist_heart_rate", small_tables, *options, "--output", output_path]
    )
    rows = collect_records(spark.read.parquet(output_path))
    assert {row["patient_id"] for row in rows} == {"RT-P002"}
    assert all(20 <= row["reading_time"].minute <= 30 for row in rows)

    with pytest.raises(SystemExit, match="no option colour"):
        cli.main(["run", "top_diagnoses", small_tables, "colour=red"])


def test_cli_filters_and_sorts_report(spark, small_tables, tmp_path, capsys):
    cli.main(["run", "monthly_trend", small_tables, "last_months=2", "--order-by", "1"])
    assert re.findall(r"\d{4}-\d\d", capsys.readouterr().out) == ["2026-02", "2026-03"]

    worklist = collect_records(run_expected_sql(small_tables, "discharge_worklist"))
    output_path = str(tmp_path / "result")
    discharge_date = worklist[0]["index_discharge_date"]
    cli.main(
        [
            "run",
            "discharge_worklist",
            small_tables,
            f"week_of={discharge_date}",
            "--output",
            output_path,
        ]
    )
    assert collect_by_key(spark.read.parquet(output_path), "index_encounter_id") == {
        r["index_encounter_id"]: r
        for r in worklist
        if r["week_start"] == worklist[0]["week_start"]
    }


def test_cli_accepts_model_and_site_config(
    spark, small_tables, tmp_path, capsys, monkeypatch
):
    with pytest.raises(SystemExit, match="needs assistant and judge"):
        cli.main(["run", "assistant_evaluation_run", small_tables])
    cli.main(["run", "judge_answers", small_tables, "judge=builtins:repr"])
    assert "builtins.repr" in capsys.readouterr().out

    monkeypatch.setattr("wardlens.site._site", None)
    site_path = tmp_path / "site.json"
    site_path.write_text('{"frozen_clock": "2026-04-01T02:03:00"}')
    cli.main(["board", small_tables, str(tmp_path / "board"), "--site", str(site_path)])
    assert "2026-04-01 02:03:00" in capsys.readouterr().out


def test_partially_written_bronze_table_raises_instead_of_reading_as_empty(
    spark, warehouse
):
    Path(warehouse.path("bronze_claims"), "_temporary").mkdir(parents=True)
    with pytest.raises(AnalysisException):
        reports.revenue_cycle(spark, warehouse.root)
