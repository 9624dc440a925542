"""Prompts and pending language model requests for clinical notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    length,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
)

from wardlens.functions.columns import is_true, null_to_zero
from wardlens.functions.text import restore_line_breaks
from wardlens.operators.model_calls import Prompt
from wardlens.operators.notes.replies import CODE_FIELDS, ENTITY_FIELDS

NOTE_PROMPTS = {
    "summary": Prompt(
        "Write a handover for the next clinician in two or three sentences: why the patient is "
        "here, what was found and what happens next. Use only what the note says.",
        max_tokens=200,
        temperature=0.3,
    ),
    "entities": Prompt(
        "Answer with one JSON object and nothing else. Give it the lists of strings "
        f"{', '.join(ENTITY_FIELDS)}, and the string follow_up. Leave a list empty, and follow_up "
        "null, where the note says nothing.",
        max_tokens=500,
        temperature=0.1,
    ),
    "codes": Prompt(
        "Answer with one JSON array and nothing else. Put in one object for each ICD-10 code that "
        f"the note supports, with the fields {', '.join(CODE_FIELDS)}. Confidence is high, medium "
        "or low; evidence quotes the words of the note that justify the code.",
        max_tokens=600,
        temperature=0.2,
    ),
}


def pending_requests(notes: DataFrame, replies: DataFrame) -> DataFrame:
    """Build a request with the full note text for each note and task without a successful reply.

    Notes with null text are skipped. ``earlier_attempts`` counts the calls already logged. The log
    is aggregated to one row per note before the join, so each text is shuffled once rather than
    once per task.
    """
    succeeded = col("reply_text").isNotNull() & col("error_text").isNull()
    progress = [
        struct(
            count_if(col("task") == task).alias("attempts"),
            bool_or((col("task") == task) & succeeded).alias("done"),
        )
        for task in NOTE_PROMPTS
    ]
    tasks = lit(list(NOTE_PROMPTS))
    progress_by_note = replies.groupBy("note_id").agg(
        map_from_arrays(tasks, array(*progress)).alias("progress")
    )

    task_progress = try_element_at("progress", col("task"))
    note_text = restore_line_breaks("note_text")
    return (
        notes.dropna(subset="note_text")
        .join(progress_by_note, "note_id", "left")
        .withColumn("task", explode(tasks))
        .where(~is_true(task_progress["done"]))
        .select(
            "note_id",
            "task",
            null_to_zero(task_progress["attempts"]).alias("earlier_attempts"),
            length(note_text).alias("input_chars"),
            struct("note_type", note_text.alias("note")).alias("inputs"),
        )
    )
