"""Tests for clinical note enrichment. All notes and model replies are synthetic."""

import json
import sys
import time

import pytest
from pyspark import cloudpickle

from tests.support import (
    NOW,
    assert_same_rows,
    column,
    run_expected_sql,
    make_df,
    collect_by_key,
    collect_single_row,
    collect_records,
    write_tables,
)
from wardlens.operators.model_calls import CallLimits
from wardlens.operators.notes import replies, vocabulary
from wardlens.plans import notes as jobs
from wardlens.sources.warehouse import Warehouse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TERMS = [
    ("heart failure", "diagnosis", "Heart failure", "I50.9", "medium"),
    ("Acute heart failure", "diagnosis", "Acute heart failure", "I50.9", "high"),
    ("HF", "diagnosis", "Heart failure", "I50.9", None),
    ("HF", "diagnosis", "Hay fever", "J30.1", "low"),
    ("Beled-É", "medication", "Beledé", None, None),
    ("nut", "allergen", "Nuts", None, None),
    ("???", "procedure", "Nothing", None, None),
]


@pytest.fixture(scope="module")
def terms(spark):
    columns = ("term", "term_kind", "preferred_name", "code", "confidence")
    return make_df(
        spark, "clinical_terms", [dict(zip(columns, term)) for term in TERMS]
    )


def make_note_df(spark, text):
    return make_df(spark, "clinical_notes", [{"note_text": text}])


def make_reply(task, text, **overrides):
    return {
        "note_id": "N1",
        "task": task,
        "reply_text": text,
        "replied_at": NOW,
        **overrides,
    }


def terse(request):
    return {"summary": "Fine.", "entities": "{}", "codes": "[]"}[request.task]


def run_enrichment(
    spark, input_dir, warehouse=None, model=terse, limits=CallLimits(), name="test"
):
    options = {"model": model, "model_name": name, "limits": limits}
    return jobs.note_model_enrichment(spark, input_dir, warehouse, **options)


def test_extracts_entities(spark, terms):
    text = (
        "No ACUTE heart,\\nfailure. Given beled é, not beled-e; ate a doughnut.\\n"
        "HR 88, THR 5, hr 70, BP 120/80, Temp 98.6F, SpO2  91, HR 88.\\n"
        "No follow-up: none\\n \tFOLLOW-UP:  in a week \r\nFollow-up: never"
    )
    row = collect_single_row(
        vocabulary.extract_entities(make_note_df(spark, text), terms).drop("note_id")
    )
    assert row == {
        "diagnoses": ["Acute heart failure", "Heart failure"],
        "medications": ["Beledé"],
        "procedures": [],
        "allergies": [],
        "vitals_mentioned": ["HR 88", "BP 120/80", "Temp 98.6", "HR 88"],
        "follow_up": "in a week",
    }


def test_matches_term_at_end_of_long_note(spark, terms):
    long_note_df = make_note_df(spark, "heart " * 100_000 + "failure")
    assert (
        collect_single_row(vocabulary.suggest_codes(long_note_df, terms))["evidence"]
        == "heart failure"
    )


def test_code_evidence_uses_highest_confidence_term(spark, terms):
    codes_df = vocabulary.suggest_codes(
        make_note_df(spark, "hf; acute heart failure"), terms
    )
    assert collect_by_key(codes_df, "code", "evidence") == {
        "I50.9": "Acute heart failure",
        "J30.1": "HF",
    }


@pytest.mark.parametrize(
    "text, count, summary",
    [
        (
            "Slept. HF again! Ate.\\nHF again! Nut rash? More HF.",
            6,
            "HF again! HF again! Nut rash?",
        ),
        ("Weak heart. Failure to eat. Slept.", 3, "Weak heart. Failure to eat."),
        (" \\n ", 0, None),
        (None, 0, None),
    ],
)
def test_summarizes_notes(spark, terms, text, count, summary):
    row = collect_single_row(
        vocabulary.summarize_notes(make_note_df(spark, text), terms)
    )
    assert (row["sentence_count"], row["summary"]) == (count, summary)


def test_malformed_replies_do_not_affect_other_rows(spark):
    cases = [
        (make_reply("entities", '{"diagnoses": ["a"], "remark": 1}'), "parsed"),
        (
            make_reply(
                "entities", '\n```json\n{"diagnoses": ["a"]}\n```\nHope this helps!'
            ),
            "parsed",
        ),
        (make_reply("entities", '```\n{"diagnoses": ["a"]}'), "parsed"),
        (
            make_reply("entities", '{"allergies": {"x": [1]}, "diagnoses": ["a"]}'),
            "parsed",
        ),
        (
            make_reply(
                "entities", '{"procedures": "", "diagnoses": ["a"], "follow_up": [2]}'
            ),
            "parsed",
        ),
        (make_reply("entities", '```{"diagnoses": ["a"]}```'), "unparsed"),
        (make_reply("entities", 'Sure: {"diagnoses": ["a"]}'), "unparsed"),
        (make_reply("entities", '{"diagnoses": ["a"]} Anything else?'), "unparsed"),
        (make_reply("entities", '[{"diagnoses": ["a"]}]'), "unparsed"),
        (make_reply("codes", '{"code": "a"}'), "unparsed"),
        (make_reply("codes", '[{"code": "a"}, null]'), "unparsed"),
        (make_reply("codes", '["a"]'), "unparsed"),
        (make_reply("codes", ""), "unparsed"),
        (
            make_reply("entities", '{"diagnoses": ["a"]}', error_text="timeout"),
            "call_failed",
        ),
        (make_reply("codes", None), "call_failed"),
    ]
    parsed = collect_records(
        replies.parse_replies(make_df(spark, "note_replies", [r for r, _ in cases]))
    )
    assert [(row["outcome"], row["diagnoses"], row["raw_text"]) for row in parsed] == [
        (
            outcome,
            ["a"] if outcome == "parsed" else [],
            row["reply_text"] if outcome == "unparsed" else None,
        )
        for row, outcome in cases
    ]


def test_insights_use_latest_reply_even_if_it_failed(spark):
    suggestions = [
        {"code": "A", "error": None},
        {"error": "unsure"},
        {"confidence": "low"},
    ]
    reply_log = [
        make_reply("summary", "Old summary."),
        make_reply("summary", None, error_text="timeout"),
        make_reply("codes", "garbage"),
        make_reply("codes", json.dumps(suggestions)),
    ]
    notes_df = make_df(spark, "clinical_notes", [{"note_id": "N1"}])
    row = collect_single_row(
        replies.note_insights(notes_df, make_df(spark, "note_replies", reply_log))
    )
    assert (row["ai_summary"], row["failed_tasks"]) == (None, ["entities", "summary"])
    assert row["suggested_icd10_codes"] == ["A", ""]


@pytest.mark.parametrize("tables", ["medium_tables", "rough_tables", "empty_tables"])
def test_model_calls_match_pending_tasks(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    calls_df = run_enrichment(spark, input_dir)
    assert_same_rows(
        calls_df.drop("reply_text", "error_text"),
        run_expected_sql(input_dir, "pending_note_calls"),
    )


def test_replies_are_tracked_per_model_name(spark, tmp_path, warehouse):
    input_dir = write_tables(tmp_path, clinical_notes=[{"note_text": "text"}])
    run_enrichment(spark, input_dir, warehouse, name="rehearsal")
    real_calls_df = run_enrichment(
        spark, input_dir, warehouse, lambda request: "Real.", name="real"
    )
    assert column(real_calls_df, "reply_text") == ["Real."] * 3
    assert (
        collect_single_row(jobs.note_insights(spark, input_dir, warehouse))[
            "ai_summary"
        ]
        == "Real."
    )

    run_enrichment(spark, input_dir, warehouse, name="another rehearsal")
    assert (
        collect_single_row(jobs.note_insights(spark, input_dir, warehouse, "real"))[
            "ai_summary"
        ]
        == "Real."
    )
    with pytest.raises(ValueError, match="give the model a name"):
        run_enrichment(spark, input_dir, warehouse, lambda request: "?", name=None)


def test_batch_size_targets_five_minute_duration():
    assert CallLimits().batch_size(cores=8) == 600
    assert CallLimits(calls_in_flight=10).batch_size(cores=1000) == 750_000
    assert CallLimits(calls_per_second=2).batch_size(cores=1000) == 600


def test_restart_retries_only_failed_calls_and_updates_insights(
    spark, tmp_path, warehouse
):
    notes = [
        {"note_id": f"N{n}", "note_type": "ED Note", "note_text": "a\\nb"}
        for n in range(1, 9)
    ]
    input_dir = write_tables(
        tmp_path, clinical_notes=notes, note_replies=[make_reply("codes", "[]")]
    )

    def failing_model(request):
        if request.task == "codes":
            raise ConnectionError()
        return request.message if request.task == "summary" else None

    def working_model(request):
        return {"codes": '[{"code": "Z"}]', "entities": "{}", "summary": "repeated"}[
            request.task
        ]

    first_run = collect_records(
        run_enrichment(spark, input_dir, warehouse, failing_model)
    )
    assert {call["error_text"] for call in first_run} == {
        None,
        "ConnectionError",
        "the model returned NoneType instead of text",
    }
    second_run = collect_records(
        run_enrichment(spark, input_dir, warehouse, working_model)
    )
    assert len(first_run) == len(second_run) == 23
    assert {(call["task"], call["earlier_attempts"]) for call in second_run} == {
        ("summary", 0),
        ("entities", 1),
        ("codes", 1),
    }

    insights = collect_by_key(
        jobs.note_insights(spark, input_dir, warehouse), "note_id"
    )
    summaries = {row["ai_summary"] for row in insights.values()}
    assert summaries == {"note_type:\nED Note\n\nnote:\na\nb"}
    assert [insights[note_id]["suggested_icd10_codes"] for note_id in ("N1", "N2")] == [
        [],
        ["Z"],
    ]


def test_first_run_succeeds_without_reply_log(spark, warehouse):
    warehouse.write("bronze_clinical_notes", make_note_df(spark, "Slept well."))
    assert run_enrichment(spark, warehouse.root, warehouse).count() == 3
    assert (
        collect_single_row(jobs.note_insights(spark, warehouse.root, warehouse))[
            "failed_tasks"
        ]
        == []
    )
    assert (
        column(jobs.parse_model_replies(spark, warehouse.root), "outcome")
        == ["parsed"] * 2
    )


def test_restart_skips_batches_persisted_before_crash(spark, tmp_path, warehouse):
    input_dir = write_tables(tmp_path, clinical_notes=[{"note_text": "text"}] * 20)

    class FailAfterFirstWriteWarehouse(Warehouse):
        def append(self, name, df, partition_by=()):
            if self.holds(name):
                raise OSError("disk full")
            super().append(name, df, partition_by)

    failing_warehouse = FailAfterFirstWriteWarehouse(spark, warehouse.root)
    limits = CallLimits(calls_per_batch=20)
    with pytest.raises(OSError):
        run_enrichment(
            spark, input_dir, failing_warehouse, lambda request: "before", limits
        )
    saved_count = warehouse.read(jobs.NEW_REPLIES_TABLE).count()
    calls_df = run_enrichment(
        spark, input_dir, warehouse, lambda request: "after", limits
    )

    assert 0 < saved_count < 60
    assert (
        sorted(column(calls_df, "reply_text"))
        == ["after"] * (60 - saved_count) + ["before"] * saved_count
    )
    assert len(collect_by_key(warehouse.read(jobs.NEW_REPLIES_TABLE), "reply_id")) == 60


@pytest.mark.parametrize("calls_in_flight", [1, 4])
def test_calls_respect_rate_limit(spark, tmp_path, calls_in_flight):
    input_dir = write_tables(tmp_path, clinical_notes=[{"note_text": "text"}] * 20)
    limits = CallLimits(calls_per_second=30, workers=3, calls_in_flight=calls_in_flight)
    calls_df = run_enrichment(
        spark, input_dir, None, lambda _: str(time.time()), limits
    )
    start_times = [float(text) for text in column(calls_df, "reply_text")]
    assert len(start_times) == 60
    assert (
        max(
            sum(0 <= other - start < 0.95 for other in start_times)
            for start in start_times
        )
        <= 30
    )


def test_calls_run_concurrently_and_replies_match_requests(spark, tmp_path):
    notes = [{"note_id": f"N{n}", "note_text": f"N{n}"} for n in range(4)]

    def slow_model(request):
        start_time = time.time()
        time.sleep(0.3)
        return json.dumps(
            [request.inputs["note"], request.task, start_time, time.time()]
        )

    input_dir = write_tables(tmp_path, clinical_notes=notes)
    limits = CallLimits(workers=1, calls_in_flight=4)
    calls = collect_records(run_enrichment(spark, input_dir, None, slow_model, limits))
    payloads = [json.loads(call["reply_text"]) for call in calls]
    assert [payload[:2] for payload in payloads] == [
        [call["note_id"], call["task"]] for call in calls
    ]
    intervals = [payload[2:] for payload in payloads]
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        == 4
    )


def test_hallucinated_entities_count_as_unsupported(spark, tmp_path):
    notes = [
        {
            "note_id": "N1",
            "note_date": "2025-03-04",
            "note_text": "HEART\\nfailure, doughnut",
        }
    ]
    entities = {"diagnoses": ["Heart failure", "gout"], "allergies": ["nut"]}
    reply_log = [make_reply("entities", json.dumps(entities))]
    input_dir = write_tables(tmp_path, clinical_notes=notes, note_replies=reply_log)
    assert collect_by_key(
        jobs.entity_grounding(spark, input_dir), "entity_kind", "unsupported_rate"
    ) == {
        "diagnoses": 0.5,
        "medications": None,
        "procedures": None,
        "allergies": 1.0,
    }
