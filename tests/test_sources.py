"""Tests for CSV exports, warehouse tables and the shared checkpoint directory."""

import csv
import os
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_same_rows,
    column,
    make_df,
    collect_by_key,
    timestamp_at,
    collect_single_row,
)
from wardlens.session import (
    new_run_dir,
    get_checkpoint_dir,
    repartition_for_parallelism,
    unless_set,
)
from wardlens.sources.exports import read_csv, write_csv
from wardlens.sources.keyed_table import KeyedTable
from wardlens.sources.literals import from_rows
from wardlens.sources.schemas import EXPORT_SCHEMAS
from wardlens.sources.warehouse import Warehouse

# Synthetic strings that cover CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    "07302",
    "09:05",
    "  padded  ",
    " ",
    'said "fine", then left',
    '"',
    '",',
    "back\\slash\\",
    '\\"',
    "literal\\nbreak",
    "real\nbreak",
    "windows\r\nbreak",
    "\n",
    "#hash",
    "null",
    "Ünïcode 通訳 😀",
    "blank\n\n\r\n\r\nlines",
    None,
]
EDGE_CASE_NOTES = [
    {"provider": text, "note_text": text}
    for text in [*EDGE_CASE_TEXTS * 50, "long " * 40_000, "many\r\nlines" * 4000]
]


@pytest.fixture(params=["128m", "7001"])
def read(spark, request, settings):
    """Return a CSV reader, parametrized with split sizes above and well below the file size."""
    split_conf = {"spark.sql.files.maxPartitionBytes": request.param}
    settings({**split_conf, "spark.sql.files.openCostInBytes": "1"})
    return lambda path, schema, **options: read_csv(spark, str(path), schema, **options)


def test_csv_round_trip_is_lossless(spark, tmp_path, read):
    notes = make_df(spark, "clinical_notes", EDGE_CASE_NOTES)
    write_csv(notes, str(tmp_path / "notes.csv"))
    assert_same_rows(read(tmp_path / "notes.csv", notes.schema), notes)


@pytest.mark.parametrize("line_end, encoding", [("\n", "utf-8-sig"), ("\r\n", "utf-8")])
@pytest.mark.parametrize(
    "rows", [EDGE_CASE_NOTES, [{"note_text": "bare\nfeed\rreturn"}] * 999]
)
def test_reads_csv_from_external_writer(
    spark, tmp_path, read, line_end, encoding, rows
):
    notes = make_df(spark, "clinical_notes", rows)
    with open(tmp_path / "notes.csv", "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [notes.columns, *notes.collect()]
        )
    assert_same_rows(read(tmp_path / "notes.csv", notes.schema), notes)


def test_unescaped_quotes_and_blank_lines_parse_consistently_across_split_sizes(
    spark, tmp_path, read, capsys
):
    schema = from_rows(spark, [], "id string, text string, more string").schema
    lines = '1,wound 5" long,x\n2" a,"real\nbreak",3" b\n   \n'
    (tmp_path / "t.csv").write_text("id,text,more\n" + lines * 500)
    expected_rows = [
        ("1", 'wound 5" long', "x"),
        ('2" a', "real\nbreak", '3" b'),
        ("   ", None, None),
    ]
    df = read(tmp_path / "t.csv", schema)
    assert df.collect() == expected_rows * 500
    df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_csv_without_multiline_records_is_splittable(spark, tmp_path, read):
    notes = make_df(
        spark, "clinical_notes", [{"note_text": 'said "fine", then left'}] * 2000
    )
    write_csv(notes.coalesce(1), str(tmp_path / "notes.csv"))
    df = read(tmp_path / "notes.csv", notes.schema, multi_line=False)
    assert df.rdd.getNumPartitions() > 1
    assert_same_rows(df, notes)


def test_malformed_values_become_null_without_dropping_rows(spark, tmp_path, read):
    schema = from_rows(
        spark, [], "id string, day date, days int, charges double"
    ).schema
    (tmp_path / "t.csv").write_text(
        'id,day,days,charges\na,2025-02-30,three,n/a\n"",2025-1-5,2.5,\nc,2025-01-05,-3,1.50\n'
    )
    rows = read(tmp_path / "t.csv", schema).collect()
    assert [tuple(row) for row in rows] == [
        ("a", None, None, None),
        (None, None, None, None),
        ("c", date(2025, 1, 5), -3, 1.5),
    ]


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    schema = from_rows(spark, [], "vital_id string, reading_time string").schema
    path = tmp_path / "vitals.csv"
    path.write_text("timestamp,extra,vital_id\n2025-01-01 10:00:00,x,V1\n")
    assert collect_single_row(read_csv(spark, str(path), schema)) == {
        "vital_id": "V1",
        "reading_time": "2025-01-01 10:00:00",
    }
    with pytest.raises(ValueError, match="lacks the columns patient_id"):
        read_csv(spark, str(path), EXPORT_SCHEMAS["vitals"])


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text("name,beds\nNorth,650\n")
    assert read_csv(spark, str(tmp_path / "t.csv")).dtypes == [
        ("name", "string"),
        ("beds", "int"),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_catalog_tables_are_overwritten_and_readable_by_qualified_name(
    spark, tmp_path, file_format
):
    warehouse = Warehouse(
        spark, str(tmp_path), database="hospital", file_format=file_format
    )
    warehouse.write("beds", from_rows(spark, [(1,), (2,)], "n int"))
    warehouse.write("beds", from_rows(spark, [(3,)], "n int"))
    assert column(spark.table("spark_catalog.hospital.beds"), "n") == [3]
    assert column(warehouse.read("beds"), "n") == [3]


@pytest.mark.parametrize("database", [None, "by_year"])
def test_overwrite_removes_stale_partitions(spark, settings, tmp_path, database):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    warehouse = Warehouse(
        spark, str(tmp_path), database, partitions={"visits": ["year"]}
    )
    for years in ([2024, 2025], [2025, None], [None], []):
        df = from_rows(
            spark, [(year, "visit") for year in years], "year int, kind string"
        )
        assert_same_rows(warehouse.write("visits", df), df)
        assert_same_rows(warehouse.read("visits").select("year", "kind"), df)


def test_catalog_table_supports_relative_warehouse_path(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path), "relative")
    warehouse.write("numbers", spark.range(3))
    assert spark.table("relative.numbers").count() == 3
    assert (tmp_path / "numbers.parquet").is_dir()


def test_keyed_table_handles_replays_compaction_and_partial_writes(spark, warehouse):
    def make_changes(**values):
        pairs = [
            (None if key == "null" else key, value) for key, value in values.items()
        ]
        return from_rows(spark, pairs, "key string, value int")

    def get_scanned_dirs():
        return {Path(file).parent.name for file in table.read().inputFiles()}

    table = KeyedTable(
        warehouse, "current", ["key"], make_changes().schema, merge_every=2
    )
    assert table.read().isEmpty()
    for version, changes in enumerate(
        [make_changes(a=1, null=1), make_changes(b=2, null=2), make_changes(a=None)]
    ):
        table.upsert(changes, version)
        table.upsert(changes, version)
    assert get_scanned_dirs() == {"versions-0-1", "versions-2-2"}
    for value in (3, 4, 5):
        table.upsert(make_changes(c=value))
    assert get_scanned_dirs() == {"versions-0-3", "versions-4-5"}

    (Path(warehouse.path("current")) / "versions-4-5" / "_SUCCESS").unlink()
    assert collect_by_key(table.read(), "key", "value") == {
        "a": None,
        "b": 2,
        None: 2,
        "c": 4,
    }
    assert get_scanned_dirs() == {"versions-0-3", "versions-4-4"}


def test_keyed_table_compacts_and_deletes_only_its_own_directories(spark, warehouse):
    def make_changes(day):
        return from_rows(
            spark, [(timestamp_at(day * 86_400), day)], "time timestamp, value int"
        )

    def open_table():
        options = {"time_column": "time", "merge_every": 2, "grace": timedelta(0)}
        return KeyedTable(
            warehouse, "days", ["time"], make_changes(0).schema, **options
        )

    open_table().upsert(make_changes(0))
    table = open_table()
    table_dir = Path(warehouse.path("days"))
    for day in range(1, 21):
        table.upsert(make_changes(day), day)
        if day == 15:
            table.upsert(make_changes(day), day)
    retained_versions = {
        path.name.removeprefix("versions-") for path in table_dir.iterdir()
    }
    assert retained_versions == {"0-0", "0-15", "16-19", "20-20"}
    assert sorted(column(table.read(), "value")) == list(range(21))
    recent_df = table.read(since=timestamp_at(19 * 86_400))
    assert sorted(column(recent_df, "value")) == [19, 20]
    assert len(recent_df.inputFiles()) == 2


def test_repartitions_only_when_partition_count_is_low(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df, multi_partition_df = (
        spark.range(1000, numPartitions=n) for n in (1, cores + 1)
    )
    assert repartition_for_parallelism(
        single_partition_df, "id"
    ).rdd.getNumPartitions() == min(cores, 16)
    assert repartition_for_parallelism(multi_partition_df, "id") is multi_partition_df


def test_temporary_defaults_do_not_override_user_config(spark, settings):
    configured_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.files.minPartitionNum"
    settings({configured_key: "7"})
    with unless_set(spark, {configured_key: "1", unset_key: "2"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("7", "2")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "7",
        None,
    )


def test_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_run_dir(spark)
    second_dir = new_run_dir(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(get_checkpoint_dir(spark) + "/")


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
