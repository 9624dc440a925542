"""Tests for features, train/test splits, the readmission model and its metrics."""

import json
from collections import Counter
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    SAMPLE_SITE,
    assert_same_rows,
    column,
    date_at,
    run_expected_sql,
    collect_by_key,
    collect_single_row,
    collect_records,
    make_stay,
    write_tables,
)
from wardlens.operators.risk import drift, features, metrics, model, split
from wardlens.operators.risk.features import STAY_KEY
from wardlens.operators.risk.model import SCORE_COLUMN
from wardlens.plans import risk, streams
from wardlens.plans.tables import Tables
from wardlens.sources.literals import from_rows
from wardlens.sources.warehouse import Warehouse


def make_scored_df(spark, score_label_pairs):
    rows = [
        (f"E{n}", "P1", score, int(score > 0.5), label)
        for n, (score, label) in enumerate(score_label_pairs)
    ]
    schema = (
        f"{STAY_KEY} string, patient_id string, {SCORE_COLUMN} double, "
        "predicted_readmission int, actual_readmission int"
    )
    return from_rows(spark, rows, schema)


def pairwise_auc(rows):
    positives = [row[SCORE_COLUMN] for row in rows if row["actual_readmission"]]
    negatives = [row[SCORE_COLUMN] for row in rows if not row["actual_readmission"]]
    return fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)


def test_prior_utilization_lookback_is_1_to_365_days(spark, tmp_path):
    visits = [
        make_stay(
            f"V{days_ago}",
            -days_ago,
            -days_ago,
            encounter_type="ED",
            total_charges=float(days_ago),
        )
        for days_ago in (-1, 0, 1, 365, 366)
    ]
    input_dir = write_tables(tmp_path, encounters=[make_stay("index", 0, 3), *visits])
    row = collect_single_row(risk.features_prior_utilization(spark, input_dir))
    assert (row["prior_ed_visits_12m"], row["prior_total_charges_12m"]) == (2.0, 366.0)


def test_point_in_time_features_exclude_post_discharge_rows(spark, tmp_path):
    def make_tables(*event_dates):
        return {
            "encounters": [make_stay("E1", 0, 3), make_stay("open", 0, None)],
            "conditions": [
                {
                    "patient_id": "P1",
                    "condition_type": "Chronic",
                    "date_diagnosed": str(event_date),
                }
                for event_date in event_dates
            ],
            "medications": [
                {
                    "patient_id": "P1",
                    "medication_name": name,
                    "start_date": str(event_date),
                }
                for event_date in event_dates
                for name in ("repeat", f"new on {event_date}")
            ],
            "vitals": [
                {"encounter_id": "E1", "reading_time": f"{event_date} 23:59:59"}
                for event_date in event_dates
            ],
        }

    baseline_dir = write_tables(
        tmp_path / "known", **make_tables(date_at(-400), date_at(3))
    )
    post_discharge_dir = write_tables(
        tmp_path / "later",
        **make_tables(date_at(-400), date_at(3), date_at(4), "unknown"),
    )
    features_df = risk.features_point_in_time(spark, post_discharge_dir)
    assert_same_rows(features_df, risk.features_point_in_time(spark, baseline_dir))

    count_columns = (
        "chronic_condition_count",
        "unique_medication_count",
        "vitals_reading_count",
    )
    assert {
        stay_id: [row[c] for c in count_columns]
        for stay_id, row in collect_by_key(features_df, STAY_KEY).items()
    } == {
        "E1": [2, 3, 2],
        "open": [0, 0, 0],
    }


@pytest.mark.parametrize("tables", ["medium_tables", "rough_tables", "empty_tables"])
def test_splits_hold_out_20_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    result = risk.stratified_split(spark, input_dir).toArrow()
    assert collect_by_key(result, STAY_KEY, "label") == collect_by_key(
        run_expected_sql(input_dir, "gold_readmissions"), STAY_KEY, "was_readmitted"
    )
    rows = collect_records(result)
    for label in (0, 1):
        split_counts = Counter(
            row["stay_split"] for row in rows if row["label"] == label
        )
        assert abs(split_counts["test"] - split_counts.total() / 5) <= 0.5

    patient_splits = {(row["patient_id"], row["patient_split"]) for row in rows}
    assert len(patient_splits) == len({row["patient_id"] for row in rows})
    assert (
        abs(
            sum(split_name == "test" for _, split_name in patient_splits)
            - len(patient_splits) / 5
        )
        <= 0.5
    )


def test_large_split_is_exact_and_depends_only_on_keys_and_seed(spark):
    stays = spark.range(400_000).select(
        "id",
        col("id").cast("string").alias(STAY_KEY),
        (col("id") % 4 == 0).cast("int").alias("label"),
    )

    def get_holdout_stats(df, **options):
        holdout_df = split.stratified_holdout(df, **options).where("is_holdout")
        return tuple(holdout_df.agg(F.count("*"), F.sum("label"), F.sum("id")).first())

    count, readmitted_count, id_sum = get_holdout_stats(stays)
    assert (count, readmitted_count) == (80_000, 20_000)
    assert id_sum / count == pytest.approx(200_000, rel=0.01)
    assert get_holdout_stats(stays.repartition(5)) == get_holdout_stats(stays)
    assert get_holdout_stats(stays, seed=1)[2] != id_sum


def test_ranking_metrics_match_known_values(spark):
    metrics_df = metrics.ranking_metrics(
        make_scored_df(spark, [(0.1, 0), (0.6, 0), (0.3, 1), (0.9, 1)])
    )
    assert collect_single_row(metrics_df) == pytest.approx(
        {"roc_auc": 0.75, "average_precision": 5 / 6}
    )


def test_risk_curves_with_single_class(spark):
    point = collect_single_row(
        metrics.risk_curves(make_scored_df(spark, [(0.4, 1), (0.4, 1)]))
    )
    assert (point["fpr"], point["roc_auc"], point["average_precision"]) == (
        None,
        None,
        1.0,
    )


def test_risk_tier_and_calibration_bin_boundaries(spark):
    stays = make_scored_df(
        spark, [(score, 0) for score in (0.0, 0.2, 0.3, 0.5, 0.501, 1.0)]
    )
    assert collect_by_key(
        metrics.risk_tier_summary(stays), "risk_tier", "avg_risk_score"
    ) == {
        "Low": 0.1,
        "Medium": 0.4,
        "High": 0.751,
    }
    bins = collect_by_key(metrics.risk_calibration(stays), "score_bin", "stay_count")
    assert bins == {0: 1, 2: 1, 3: 1, 5: 2, 9: 1}


def test_drift_is_measured_in_standard_deviations(spark):
    rows = [
        (late, age + 5.0 * late, 1.0) for late in (False, True) for age in (50, 60, 70)
    ]
    stays = from_rows(
        spark, [*rows, (None, 999.0, 0.0)], "late boolean, age double, flat double"
    )
    drift_rows = collect_records(
        drift.feature_drift(stays, ["age", "flat"], col("late"))
    )
    assert {
        r["feature"]: (r["standardized_difference"], r["has_drifted"])
        for r in drift_rows
    } == {
        "age": (0.5, True),
        "flat": (None, False),
    }


@pytest.fixture(scope="module")
def trained(spark, large_tables, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("model")))
    return warehouse, risk.readmission_risk_scores(spark, large_tables, warehouse)


def test_model_meets_holdout_auc_threshold_and_is_calibrated(trained, large_tables):
    rows = collect_records(trained[1])
    assert len(rows) == run_expected_sql(large_tables, "gold_readmissions").num_rows
    assert pairwise_auc([row for row in rows if row["is_holdout"]]) >= 0.70
    readmission_rate = fmean(row["actual_readmission"] for row in rows)
    assert fmean(row[SCORE_COLUMN] for row in rows) == pytest.approx(
        readmission_rate, abs=0.05
    )
    assert all(
        row["predicted_readmission"] == (row["risk_tier"] == "High") for row in rows
    )


def test_saved_scores_are_queryable_in_sql(spark, trained):
    count_df = Tables(spark, trained[0]).sql(
        "SELECT count(*) n FROM gold_readmission_risk_scores"
    )
    assert collect_single_row(count_df) == {"n": trained[1].count()}


def test_holdout_evaluation_matches_brute_force(spark, trained, large_tables):
    holdout_rows = [row for row in collect_records(trained[1]) if row["is_holdout"]]
    row = collect_single_row(
        risk.model_holdout_evaluation(spark, large_tables, trained[0])
    )
    assert row["roc_auc"] == pytest.approx(pairwise_auc(holdout_rows))
    assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == len(holdout_rows)
    assert abs(row["tp"] + row["fn"] - row["total_readmitted"] / 5) <= 0.5
    assert row["average_precision"] > row["total_readmitted"] / row["total_stays"]
    assert row["grade"] != "poor"


def test_saved_model_streaming_scores_match_batch(spark, trained, large_tables):
    warehouse, batch_scores = trained
    stream_scores = streams.stream_risk_rescoring(spark, large_tables, warehouse)
    stays_with_vitals = (
        warehouse.read(risk.TRAINING_TABLE)
        .where("vitals_reading_count > 0")
        .select(STAY_KEY)
    )
    assert_same_rows(
        stream_scores.select(STAY_KEY, SCORE_COLUMN),
        batch_scores.join(stays_with_vitals, STAY_KEY).select(STAY_KEY, SCORE_COLUMN),
    )


def test_top_features_include_a_patient_risk_factor(spark, trained, large_tables):
    fitted_model = risk.load_or_train_model(
        trained[0].read(risk.TRAINING_TABLE), trained[0]
    )
    assert tuple(fitted_model.importances()) == features.FEATURES
    assert sum(fitted_model.importances().values()) == pytest.approx(1)
    top_features = column(
        risk.feature_importance(spark, large_tables, trained[0]), "feature"
    )
    assert len(top_features) == 15
    assert {"risk_score", "age", "chronic_condition_count"} & set(top_features[:5])


@pytest.mark.parametrize(
    "report",
    [
        risk.risk_curves,
        risk.confusion_matrix,
        risk.classification_report,
        risk.risk_tier_summary,
        risk.risk_calibration,
        risk.fairness_audit,
        risk.high_risk_worklist,
        risk.discharge_worklist,
    ],
)
def test_reports_accept_model_scores(spark, trained, large_tables, report):
    result = report(spark, large_tables, trained[1])
    assert result.dtypes == report(spark, large_tables).dtypes
    assert not result.isEmpty()


def test_prospective_validation(spark, large_tables):
    rows = collect_records(risk.prospective_validation(spark, large_tables))
    last_labeled_date = date(2026, 3, 31) - timedelta(days=30)
    discharges = collect_by_key(
        run_expected_sql(large_tables, "gold_readmissions"),
        STAY_KEY,
        "index_discharge_date",
    )
    assert {row[STAY_KEY]: row["discharge_date"] for row in rows} == {
        stay_id: discharge_date
        for stay_id, discharge_date in discharges.items()
        if discharge_date
        and SAMPLE_SITE.validation_cutoff <= discharge_date <= last_labeled_date
    }
    assert pairwise_auc(rows) >= 0.70


def test_prospective_validation_excludes_stays_with_incomplete_follow_up(
    spark, tmp_path
):
    stays = [
        make_stay("known_return", -33, -31),
        make_stay("too_recent", -30, -30),
        make_stay("scored", 0, 0, patient_id="P2"),
        make_stay("outcome_open", 30, 1, patient_id="P3"),
    ]
    scores = risk.prospective_validation(
        spark, write_tables(tmp_path, encounters=stays), date_at(0)
    )
    assert collect_by_key(scores, STAY_KEY, SCORE_COLUMN) == {"scored": 1.0}


def test_model_selection_stops_at_time_budget_and_saves_trials(
    spark, rough_tables, warehouse
):
    trials = collect_records(
        risk.model_selection(spark, rough_tables, warehouse, budget_seconds=0)
    )
    assert {trial["learner"] for trial in trials} == set(model.LEARNERS) and len(
        trials
    ) == 2
    (best,) = [trial for trial in trials if trial["is_best"]]
    assert best["cv_auc"] == max(trial["cv_auc"] for trial in trials)
    assert abs(best["train_rows"] - best["total_stays"] * 0.8) <= 1
    assert "maxDepth" in json.loads(best["parameters"])
    assert warehouse.read("readmission_model_trials").count() == 2


def test_model_trained_on_single_class_predicts_that_class(spark, tmp_path, warehouse):
    stays = [make_stay(f"E{n}", 0, 1, patient_id=f"P{n}") for n in range(10)]
    nan_risk_patients = [{"patient_id": "P1", "risk_score": float("nan")}]
    input_dir = write_tables(tmp_path, encounters=stays, patients=nan_risk_patients)
    assert (
        column(risk.readmission_risk_scores(spark, input_dir, warehouse), SCORE_COLUMN)
        == [0.0] * 10
    )
    saved_model = risk.load_or_train_model(
        warehouse.read(risk.TRAINING_TABLE), warehouse
    )
    assert set(saved_model.importances().values()) == {0.0}


def test_model_jobs_handle_empty_input(spark, empty_tables):
    evaluation = collect_single_row(risk.model_holdout_evaluation(spark, empty_tables))
    assert list(evaluation.values()) == [0] * 6 + [None] * 4
    top_features = column(risk.feature_importance(spark, empty_tables), "feature")
    assert top_features == sorted(features.FEATURES)[:15]


def test_scores_are_independent_of_input_partitioning(spark, medium_tables, warehouse):
    stays = risk.readmission_training_table(spark, medium_tables, warehouse)
    baseline_scores, *repartitioned_scores = (
        risk.train(
            warehouse.write(f"in_{num_partitions}", stays.repartition(num_partitions))
        ).scores()
        for num_partitions in (1, 4, 5)
    )
    for scores in repartitioned_scores:
        assert_same_rows(scores, baseline_scores)


def test_stay_admitted_after_training_is_rescored_with_saved_model(
    spark, tmp_path, warehouse
):
    vitals = [{"encounter_id": "old"}, {"encounter_id": "new"}]
    stays = [make_stay("old", 0, 1), make_stay("new", 5, 6)]
    training_dir = write_tables(
        tmp_path / "before", encounters=stays[:1], vitals=vitals[:1]
    )
    risk.readmission_risk_scores(spark, training_dir, warehouse)
    scoring_dir = write_tables(tmp_path / "after", encounters=stays, vitals=vitals)
    stream_scores = streams.stream_risk_rescoring(spark, scoring_dir, warehouse)
    assert collect_by_key(stream_scores, STAY_KEY, SCORE_COLUMN) == {
        "old": 0.0,
        "new": 0.0,
    }


def test_avg_temperature_is_not_capped_or_rounded(spark, tmp_path):
    temperatures = [
        ("A", 100.0),
        ("A", 3.4e38),
        ("B", 5e14),
        ("B", 5e14),
        ("C", 98.123456),
    ]
    input_dir = write_tables(
        tmp_path,
        encounters=[make_stay(stay_id, 0, 1) for stay_id in "ABC"],
        vitals=[
            {"encounter_id": stay_id, "temperature_f": value}
            for stay_id, value in temperatures
        ],
    )
    means = collect_by_key(
        risk.features_stay(spark, input_dir), STAY_KEY, "avg_temperature"
    )
    assert means == pytest.approx({"A": 1.7e38, "B": 5e14, "C": 98.123456}, rel=1e-14)
