"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha1, spark_partition_id, to_date, when

from tests.support import NOW, assert_same_rows, run_expected_sql, make_df, make_reading
from wardlens.operators import monitoring
from wardlens.operators.joins import lookup
from wardlens.operators.measures import kpis
from wardlens.plans.catalog import JOBS
from wardlens.plans.refresh import PARTITION_COLUMNS
from wardlens.plans.tables import TABLE_DEFINITIONS, Tables
from wardlens.sources.warehouse import Warehouse

# Simulate large tables by disabling auto-broadcast and lowering the AQE skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_lookup_against_aggregate_splits_skewed_key(spark, settings):
    settings(LARGE_SCALE_CONF)
    row_count = 300_000
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 10_000).alias("key")
    facts_df = spark.range(row_count, numPartitions=16).select(
        join_key, sha1(F.hex("id")).alias("payload")
    )
    lookup_df = spark.range(20_000).groupBy((col("id") % 10_000).alias("key")).count()

    def get_max_partition_fraction(joined_df):
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            count("count"), F.max("payload")
        )
        return max(row[1] for row in partition_stats_df.collect()) / row_count

    assert get_max_partition_fraction(facts_df.join(lookup_df, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(lookup(facts_df, lookup_df, "key")) < 0.05


@pytest.mark.parametrize("name", TABLE_DEFINITIONS)
def test_table_plans_avoid_broadcasts_cartesian_joins_and_python_udfs(
    spark, settings, plan, small_tables, name
):
    settings(LARGE_SCALE_CONF)
    plan_text = plan(Tables(spark, small_tables)[name])
    assert not re.search(
        "Broadcast|Cartesian|Python|InArrow|InPandas|SinglePartition", plan_text
    )
    if name.startswith("silver_"):
        assert "Exchange" not in plan_text


def test_readmission_report_prunes_columns_and_filters_before_shuffle(
    spark, plan, small_tables
):
    plan_text = plan(JOBS["readmission_by_diagnosis"](spark, small_tables))
    scans = [line for line in plan_text.splitlines() if "FileScan" in line]
    assert scans and all("EqualTo(encounter_type,Inpatient)" in scan for scan in scans)
    assert not any(
        "attending_provider" in scan or "total_charges" in scan for scan in scans
    )
    assert re.search(r"WindowGroupLimit .* 2, Partial", plan_text)


@pytest.mark.parametrize(
    "name, unused",
    [("features_stay", "WindowGroupLimit"), ("high_utilizers", "claims.parquet")],
)
def test_unused_gold_table_subplans_are_pruned(spark, plan, small_tables, name, unused):
    assert unused not in plan(JOBS[name](spark, small_tables))


@pytest.mark.parametrize("name", ["note_entities", "duplicate_keys"])
def test_broadcast_depends_on_measured_size(
    spark, plan, monkeypatch, rough_tables, name
):
    assert "Broadcast" in plan(JOBS[name](spark, rough_tables))
    monkeypatch.setattr("wardlens.operators.joins.MAX_BROADCAST_BYTES", 0)
    shuffled_df = JOBS[name](spark, rough_tables)
    assert "Broadcast" not in plan(shuffled_df)
    assert_same_rows(shuffled_df, run_expected_sql(rough_tables, name))


def test_snapshot_prunes_date_partitions(spark, plan, warehouse):
    readings_df = make_df(
        spark, "monitor_readings", [make_reading(0), make_reading(-200_000)]
    )
    dated_df = readings_df.withColumn("reading_date", to_date("reading_time"))
    warehouse.append("history", dated_df, partition_by=["reading_date"])
    plan_text = plan(monitoring.active_alerts(warehouse.read("history"), NOW))
    assert re.search(
        r"PartitionFilters: \[[^\]]*reading_date#\d+ >= 2026-04-01", plan_text
    )
    assert "GreaterThan(reading_time" in plan_text


def test_kpi_year_filter_prunes_partitions(spark, plan, small_tables, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), partitions=PARTITION_COLUMNS)
    JOBS["silver_encounters"](spark, small_tables, warehouse)
    visits_df = kpis(
        Tables(spark, warehouse), ["ed_visits"], where={"encounter_year": 2025}
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*encounter_year#\d+ = 2025", plan(visits_df)
    )


def test_chain_join_filters_null_keys_before_shuffle(
    spark, settings, plan, small_tables
):
    settings(LARGE_SCALE_CONF)
    plan_text = plan(JOBS["readmission_chains"](spark, small_tables))
    shuffle_input_pattern = (
        r"hashpartitioning\(_key_hash#\d+L, next_id#.*\n.*Project.*\n(.*)"
    )
    assert "Filter isnotnull(next_id" in re.search(shuffle_input_pattern, plan_text)[1]


def test_facts_are_aggregated_per_patient_before_join(
    spark, settings, plan, small_tables
):
    settings(LARGE_SCALE_CONF)
    measures = ["total_encounters", "total_billed"]
    plan_text = plan(
        kpis(Tables(spark, small_tables), measures, by=["gender", "age_group"])
    )
    assert plan_text.count("patients.parquet") == 1
    join_subplan = re.split(r"Join \[_key_hash#\d+L, patient_id", plan_text)[1]
    assert (
        len(re.findall(r"keys=\[patient_id#\d+\], functions=\[partial_", join_subplan))
        == 2
    )
