"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import json
import os
import random
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import (
    NOW,
    make_arrow_table,
    assert_same_rows,
    run_expected_sql,
    make_df,
    collect_by_key,
    timestamp_at,
    collect_single_row,
    read_rows,
    make_reading,
    collect_records,
    write_tables,
)
from wardlens import cli
from wardlens.operators import monitoring
from wardlens.operators.risk import model
from wardlens.plans import monitoring as snapshots
from wardlens.plans import streams
from wardlens.plans.tables import Tables
from wardlens.sources.keyed_table import KeyedTable
from wardlens.sources.warehouse import Warehouse
from wardlens.streaming import dashboards, ingest, rescoring


class FileStreamSource:
    """A streaming source directory that receives Parquet files for one input table."""

    def __init__(self, folder, name):
        self.folder, self.name = str(folder), name
        self.table = folder / f"{name}.parquet"
        self.table.mkdir(parents=True)

    def deliver(self, rows):
        part_number = len(list(self.table.iterdir()))
        pq.write_table(
            make_arrow_table(self.name, rows),
            self.table / f"part-{part_number}.parquet",
        )


def delete_last_commit(warehouse):
    """Simulate a crash between writing the last batch's output and committing its checkpoint."""
    commit_dirs = list(Path(warehouse.root).glob("checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(file.name) for file in commit_dir.iterdir() if file.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_restarts(run_job, source, rows, warehouse):
    """Process the rows in random order across three separate runs, replaying one batch."""
    shuffled = random.Random(5).sample(rows, len(rows))
    for part in range(3):
        source.deliver(shuffled[part::3])
        result = run_job()
        if part == 1:
            delete_last_commit(warehouse)
    return result


@pytest.fixture
def restarted(spark, rough_tables, tmp_path, warehouse):
    def run(job, table_name="monitor_readings"):
        source = FileStreamSource(tmp_path / "feed", table_name)
        rows = read_rows(rough_tables, table_name)
        return run_with_restarts(
            lambda: job(spark, source.folder, warehouse), source, rows, warehouse
        )

    return run


def test_stateful_dedup_removes_duplicates_within_watermark(restarted, rough_tables):
    deduplicated_df = restarted(
        partial(streams.stream_dedup_vitals, lateness=timedelta(days=2))
    )
    assert_same_rows(
        deduplicated_df, run_expected_sql(rough_tables, "stream_dedup_vitals")
    )


def test_uncommitted_staging_files_do_not_duplicate_readings(
    spark, tmp_path, warehouse
):
    source = FileStreamSource(tmp_path / "feed", "monitor_readings")
    source.deliver([make_reading(0)])
    streams.stream_dedup_vitals(spark, source.folder, warehouse)

    # Move the output back to staging, as if the task had finished but the job had not committed.
    (partition_dir,) = Path(warehouse.path("monitor_readings_unique")).glob("period=*")
    staging_dir = partition_dir.parent / ".spark-staging-killed" / "_temporary" / "0"
    task_dir = staging_dir / "task_202601010000000000_0001_m_000000"
    task_dir.mkdir(parents=True)
    partition_dir.rename(task_dir / partition_dir.name)
    delete_last_commit(warehouse)

    assert streams.stream_dedup_vitals(spark, source.folder, warehouse).count() == 1


def test_landed_and_quarantined_messages_reconcile_with_input(
    spark, restarted, rough_tables
):
    landed_df = restarted(streams.stream_land_vitals, "monitor_messages")
    quarantined_df = ingest.quarantined_messages(spark.table("monitor_history"))
    assert_same_rows(landed_df, run_expected_sql(rough_tables, "stream_land_vitals"))
    assert_same_rows(
        quarantined_df, run_expected_sql(rough_tables, "stream_quarantine")
    )
    assert landed_df.count() + quarantined_df.count() == len(
        read_rows(rough_tables, "monitor_messages")
    )


def test_census_of_small_departments_is_exact(restarted, rough_tables):
    census_df = restarted(streams.stream_department_census)
    assert_same_rows(census_df, run_expected_sql(rough_tables, "exact_sliding_census"))


def test_census_of_large_department_is_within_tolerance(spark, tmp_path):
    source = FileStreamSource(tmp_path, "monitor_readings")
    source.deliver(
        make_reading(n % 60, n % 3 == 0, patient_id=f"M{n}") for n in range(60_000)
    )
    window = collect_by_key(
        streams.stream_department_census(spark, source.folder), "window_start"
    )[NOW]
    assert window["patient_count"] == pytest.approx(60_000, rel=0.06)
    assert window["sirs_alerts"] == pytest.approx(20_000, rel=0.06)
    assert window["critical_spo2"] == 0


def test_percentile_estimates_are_within_one_percent_rank_error(
    restarted, rough_tables
):
    groups = defaultdict(list)
    for row in read_rows(rough_tables, "monitor_readings"):
        if event_time := row["reading_time"]:
            start = event_time.replace(
                minute=event_time.minute // 10 * 10, second=0, microsecond=0
            )
            groups[start, row["facility_name"]].append(row)

    estimates = collect_records(restarted(streams.stream_vital_percentiles))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        readings = groups[estimate["window_start"], estimate["facility_name"]]
        assert estimate["reading_count"] == len(readings)
        for name, (vital_sign, percentile) in monitoring.PERCENTILES.items():
            values = [
                row[vital_sign] for row in readings if row[vital_sign] is not None
            ]
            assert estimate[name] in (values or [None])
            assert sum(v <= estimate[name] for v in values) * 100 >= (
                percentile - 1
            ) * len(values)
            assert sum(v < estimate[name] for v in values) * 100 <= (
                percentile + 1
            ) * len(values)


def test_late_alert_merges_two_short_episodes(spark, tmp_path, warehouse):
    source = FileStreamSource(tmp_path, "monitor_readings")
    source.deliver(
        make_reading(seconds, alerting=True)
        for seconds in range(0, 961, 60)
        if seconds != 480
    )
    assert streams.stream_alert_episodes(spark, source.folder, warehouse).isEmpty()

    source.deliver([make_reading(86_400, alerting=True)])
    streams.stream_alert_episodes(spark, source.folder, warehouse)
    source.deliver([make_reading(480, alerting=True)])
    assert collect_single_row(
        streams.stream_alert_episodes(spark, source.folder, warehouse)
    ) == {
        "patient_id": "M1",
        "episode_start": NOW,
        "episode_end": timestamp_at(960),
        "alert_count": 17,
    }


@pytest.mark.parametrize(
    "job, owner, reader",
    [
        (streams.stream_alert_episodes, KeyedTable, "read"),
        (streams.stream_dedup_vitals, Warehouse, "read_partitions"),
    ],
)
def test_files_read_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, warehouse, monkeypatch, job, owner, reader
):
    original_read = getattr(owner, reader)
    file_counts = []

    def read_and_count_files(*args, **kwargs):
        df = original_read(*args, **kwargs)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(owner, reader, read_and_count_files)
    monkeypatch.setattr("wardlens.sources.warehouse.BATCH_BYTES_PER_CORE", 1)
    source = FileStreamSource(tmp_path / "feed", "monitor_readings")
    for batch in range(10):
        source.deliver([make_reading(batch // 2 * 86_400 + batch % 2, alerting=True)])
        os.utime(source.table / f"part-{batch}.parquet", (batch + 1, batch + 1))
    job(spark, source.folder, warehouse)
    assert set(file_counts[:9]) == {0, 1}


def test_dashboard_handles_restarts_and_out_of_order_data(
    spark, rough_tables, tmp_path, warehouse
):
    source = FileStreamSource(tmp_path / "feed", "monitor_messages")
    FileStreamSource(tmp_path / "feed", "monitor_readings").deliver(
        read_rows(rough_tables, "monitor_readings")
    )
    run_job = partial(streams.stream_dashboard_refresh, spark, source.folder, warehouse)
    tiles_df = run_with_restarts(
        run_job, source, read_rows(rough_tables, "monitor_messages"), warehouse
    )
    assert_same_rows(
        tiles_df, run_expected_sql(rough_tables, "stream_dashboard_refresh")
    )


def test_manual_refresh_excludes_messages_received_after_as_of(
    spark, tmp_path, warehouse
):
    alert_message = message(patient_id="RT-P002", heart_rate=120, respiratory_rate=30)
    source = FileStreamSource(tmp_path / "feed", "monitor_messages")
    source.deliver(
        [alert_message, {**alert_message, "received_at": timestamp_at(8)}, message()]
    )
    tiles_df = streams.refresh_board(
        spark, source.folder, warehouse, as_of=timestamp_at(7)
    )
    assert collect_by_key(tiles_df, "tile", "alerts") == {
        "active_alerts": 1,
        "department_census": 1,
    }
    assert collect_single_row(warehouse.read("board_alert_count")) == {
        "alert_patients": 1
    }
    assert collect_single_row(warehouse.read("board_watchlist"))["heart_rate"] == 120
    assert collect_single_row(warehouse.read("board_heatmap"))["alert_pct"] == 50.0


def test_counts_dropped_future_dated_and_late_rows(spark, tmp_path, warehouse):
    source = FileStreamSource(tmp_path, "monitor_readings")
    stream = Warehouse(spark, source.folder).read_stream("monitor_readings")
    job = dashboards.all_jobs(stream, warehouse, timedelta(hours=1))[
        "live_alert_timeline"
    ]
    query = job.start("0 seconds")
    try:
        for time_offsets in ([0, 10**9], [1], [-86_400]):
            source.deliver(
                make_reading(seconds, alerting=True) for seconds in time_offsets
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert list(ingest.get_dropped_counts(query).values()) == [(1, 0), (0, 1)]


def test_watermark_evicts_old_window_state_and_keeps_output_rows(
    spark, tmp_path, warehouse
):
    source = FileStreamSource(tmp_path, "monitor_readings")
    stream = Warehouse(spark, source.folder).read_stream("monitor_readings")
    job = dashboards.alert_timeline(
        stream.withWatermark("reading_time", "1 hour"), warehouse
    )
    query = job.start("0 seconds")
    try:
        for seconds in (0, 7200, 7260):
            source.deliver([make_reading(seconds, alerting=True)])
            query.processAllAvailable()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    finally:
        query.stop()
    assert set(collect_by_key(job.read(), "window_start")) == {
        NOW,
        timestamp_at(7200),
        timestamp_at(7260),
    }


def test_far_future_timestamp_does_not_advance_watermark(spark, tmp_path, warehouse):
    source = FileStreamSource(tmp_path, "monitor_readings")
    stream = Warehouse(spark, source.folder).read_stream("monitor_readings")
    job = dashboards.all_jobs(stream, warehouse, timedelta(hours=1))[
        "live_alert_timeline"
    ]
    for time_offsets in ([0, 3600, 10**9], [-3540]):
        source.deliver(make_reading(seconds, alerting=True) for seconds in time_offsets)
        counts_df = job.catch_up()
    assert set(collect_by_key(counts_df, "window_start")) == {
        timestamp_at(-3540),
        NOW,
        timestamp_at(3600),
    }


def test_file_with_old_modification_time_is_processed(spark, tmp_path, warehouse):
    source = FileStreamSource(tmp_path / "feed", "monitor_readings")
    source.deliver([make_reading(0, alerting=True)])
    streams.stream_alert_feed(spark, source.folder, warehouse)
    source.deliver([make_reading(1, alerting=True)])
    last_year = time.time() - 365 * 86_400
    os.utime(source.table / "part-1.parquet", (last_year, last_year))
    assert streams.stream_alert_feed(spark, source.folder, warehouse).count() == 2


def test_backlog_is_split_into_micro_batches(spark, tmp_path, warehouse, monkeypatch):
    monkeypatch.setattr("wardlens.sources.warehouse.BATCH_BYTES_PER_CORE", 1)
    source = FileStreamSource(tmp_path / "feed", "monitor_readings")
    for seconds in range(3):
        source.deliver([make_reading(seconds, alerting=True)])
    counts_df = streams.stream_alert_timeline(spark, source.folder, warehouse)
    assert collect_single_row(counts_df)["alert_count"] == 3
    assert len({Path(file).parent for file in counts_df.inputFiles()}) == 3


def test_rescoring_converges_to_batch_scores(spark, rough_tables, tmp_path, warehouse):
    stays_df = warehouse.write(
        "stays", Tables(spark, rough_tables)["gold_readmission_training"]
    )
    fitted_model = model.fit_model(stays_df)
    source = FileStreamSource(tmp_path / "feed", "vitals")
    vitals_stream = Warehouse(spark, source.folder).read_stream("vitals")
    job = rescoring.rescore_stays(vitals_stream, stays_df, fitted_model, warehouse)

    live_df = run_with_restarts(
        job.catch_up, source, read_rows(rough_tables, "vitals"), warehouse
    )
    count = col("vitals_reading_count").cast("long")
    batch_df = (
        fitted_model.score(stays_df)
        .withColumn("vitals_reading_count", count)
        .where(count > 0)
    )
    assert_same_rows(live_df, batch_df.select(*live_df.columns))


@pytest.mark.parametrize("vitals", [[], [{"encounter_id": "unknown"}]])
def test_rescoring_without_stays_returns_no_rows(spark, tmp_path, vitals):
    assert streams.stream_risk_rescoring(
        spark, write_tables(tmp_path, vitals=vitals)
    ).isEmpty()


def message(**fields):
    payload = {"patient_id": "M1", "timestamp": "2026-04-01T02:00:00Z", **fields}
    return {"received_at": NOW, "body": json.dumps(payload)}


def test_decoding_assigns_quarantine_reasons(spark):
    # Synthetic malformed messages.
    valid_body = message()["body"]
    unterminated_string = valid_body.replace("{", '{"department": "ICU\n,')
    cases = [
        (message(timestamp="2026-04-01T02:00:00.123456Z", extra={"a": [1]}), "landed"),
        (message(patient_id=7), "no_patient_id"),
        (message(patient_id=None), "no_patient_id"),
        (message(timestamp="2026-02-30T02:00:00Z"), "bad_timestamp"),
        (message(timestamp="2026-04-01T02:00:00"), "bad_timestamp"),
        (message(timestamp="2026-04-01T02:00:00.1234567Z"), "bad_timestamp"),
        (message(timestamp=1775008800), "bad_timestamp"),
        *(
            ({"received_at": NOW, "body": body}, "not_a_json_object")
            for body in (
                valid_body[:-1],
                valid_body + valid_body,
                f"[{valid_body}]",
                unterminated_string,
                "null",
                "",
                None,
            )
        ),
    ]
    decoded_df = ingest.decode_messages(
        make_df(spark, "monitor_messages", [row for row, _ in cases])
    )
    assert [(row["outcome"], row["body"]) for row in collect_records(decoded_df)] == [
        (outcome, None if outcome == "landed" else row["body"])
        for row, outcome in cases
    ]


def test_vital_sign_with_wrong_type_decodes_to_null(spark):
    vitals = {
        "heart_rate": "120",
        "systolic_bp": 120.5,
        "diastolic_bp": True,
        "temperature_f": 103,
        "respiratory_rate": 30,
        "spo2_percent": [88],
        "pain_level": 10**12,
    }
    row = collect_single_row(
        ingest.decode_messages(make_df(spark, "monitor_messages", [message(**vitals)]))
    )
    assert [row[name] for name in vitals] == [None, None, None, 103.0, 30, None, None]
    assert (row["sirs_criteria_met"], row["sirs_alert"]) == (2, True)


def test_live_tables_update_from_message_stream(spark, tmp_path, warehouse):
    source = FileStreamSource(tmp_path / "feed", "monitor_messages")
    queries = streams.start_monitoring(
        spark, source.folder, warehouse, every="1 second"
    )
    try:
        source.deliver(
            [message(heart_rate=120, respiratory_rate=30), message(timestamp="unset")]
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    assert collect_single_row(warehouse.read("live_alert_feed"))["heart_rate"] == 120
    history_df = ingest.landed_readings(warehouse.read("monitor_history"))
    assert (
        collect_single_row(monitoring.active_alerts(history_df, NOW))["alert_count"]
        == 1
    )
    assert (
        collect_single_row(snapshots.active_alerts(spark, warehouse.root))[
            "alert_count"
        ]
        == 1
    )

    live_tables = streams.live_tables(spark, warehouse.root)
    assert collect_single_row(live_tables["live_latest_vitals"])["sirs_alert"]
    assert [
        row["sirs_alerts"]
        for row in collect_records(live_tables["live_department_census"])
    ] == [1] * 10
    assert (
        streams.live_tables(spark, warehouse, timestamp_at(-30))[
            "live_active_alerts"
        ].count()
        == 2
    )


def test_cli_watch_runs_until_any_query_terminates(spark, tmp_path, warehouse, capsys):
    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not watch_future.done()
            time.sleep(0.5)

    def live_output_contains_patient():
        cli.main(["live", warehouse.root, "SELECT patient_id FROM live_latest_vitals"])
        return "M1" in capsys.readouterr().out

    source = FileStreamSource(tmp_path / "feed", "monitor_messages")
    with ThreadPoolExecutor(1) as pool:
        command = [
            "watch",
            source.folder,
            warehouse.root,
            "--every=1 second",
            "--lateness=2 days",
        ]
        watch_future = pool.submit(cli.main, command)
        try:
            wait_for(lambda: len(spark.streams.active) == 9)
            source.deliver([message()])
            wait_for(live_output_contains_patient)
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
        watch_future.result()
    assert not spark.streams.active
