"""Jobs that process clinical notes using a language model or the medical coding vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from wardlens.functions.columns import null_to_zero
from wardlens.operators.joins import stack
from wardlens.operators.model_calls import (
    CallLimits,
    Model,
    call_in_batches,
    resolve_model_name,
)
from wardlens.operators.notes import coding, replies, requests, vocabulary
from wardlens.operators.ordering import top_n
from wardlens.plans.tables import Tables
from wardlens.session import repartition_for_parallelism
from wardlens.sources.schemas import INPUT_SCHEMAS
from wardlens.sources.warehouse import Location, Warehouse

INSIGHTS_TABLE = "gold_clinical_ai_insights"

_REPLY_LOG_TABLE = "note_replies"
# Replies generated by these jobs, which extend the input reply log.
NEW_REPLIES_TABLE = "note_model_replies"
_NEW_REPLIES_SCHEMA = (
    StructType(list(INPUT_SCHEMAS[_REPLY_LOG_TABLE]))
    .add("earlier_attempts", "long")
    .add("input_chars", "integer")
    .add("model_name", "string")
)


def note_model_enrichment(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    *,
    model: Model,
    model_name: str | None = None,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Call a model for each summary, entity list and code list that has no successful reply yet.

    Raw replies and errors are appended to the warehouse after each batch, tagged with the model
    name, so a rerun retries only calls that failed or were not persisted. Other models' replies in
    the warehouse are ignored. Returns this model's latest call for each note and task.
    """
    tables = Tables(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    model_name = resolve_model_name(model, model_name)
    next_reply_id = (
        _read_reply_log(data_dir, target)
        .agg(null_to_zero(F.max("reply_id")) + 1)
        .scalar()
    )
    reply_log = _read_reply_log(data_dir, target, model_name)
    pending_requests = requests.pending_requests(
        tables["silver_clinical_notes"], reply_log
    ).withColumn("reply_id", next_reply_id + monotonically_increasing_id())
    for batch_df in call_in_batches(
        pending_requests, model, requests.NOTE_PROMPTS, limits
    ):
        audit_cols = {"replied_at": current_timestamp(), "model_name": lit(model_name)}
        target.append(
            NEW_REPLIES_TABLE,
            batch_df.withColumns(audit_cols).select(*_NEW_REPLIES_SCHEMA.names),
        )

    stored_replies = target.read_or_empty(NEW_REPLIES_TABLE, _NEW_REPLIES_SCHEMA)
    model_replies = stored_replies.where(col("model_name") == model_name)
    return top_n(model_replies, 1, [desc("reply_id")], by=["note_id", "task"]).select(
        "note_id", "task", "earlier_attempts", "input_chars", "reply_text", "error_text"
    )


def note_insights(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    model_name: str | None = None,
) -> DataFrame:
    """Write each note's summary, entities and codes from the latest logged replies.

    If ``model_name`` is set, other models' replies in the warehouse are ignored.
    """
    tables = Tables(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    notes = repartition_for_parallelism(tables["silver_clinical_notes"], "note_id")
    reply_log = _read_reply_log(data_dir, target, model_name)
    return target.write(INSIGHTS_TABLE, replies.note_insights(notes, reply_log))


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logged entity and code replies, keeping the raw text of malformed ones."""
    reply_log = _read_reply_log(data_dir, Warehouse.at(spark, data_dir))
    return replies.parse_replies(repartition_for_parallelism(reply_log, "reply_id"))


def code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fifteen codes that the model suggested most often."""
    return replies.code_frequency(Tables(spark, data_dir)[INSIGHTS_TABLE])


def code_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's codes with the recorded primary diagnoses, grouped by confidence."""
    tables = Tables(spark, data_dir)
    return replies.code_agreement(
        tables[INSIGHTS_TABLE],
        tables["silver_clinical_notes"],
        tables["silver_encounters"],
    )


def coding_review_queue(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Write a coder review queue of diagnosis code mismatches between the model and the record."""
    tables = Tables(spark, data_dir)
    input_names = (
        "silver_clinical_notes",
        "silver_encounters",
        "silver_conditions",
        "clinical_terms",
    )
    queue = coding.review_queue(
        tables[INSIGHTS_TABLE], *(tables[name] for name in input_names)
    )
    return Warehouse.at(spark, warehouse).write("coding_review_queue", queue)


def entity_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rate of model-extracted entities not found in the source note."""
    tables = Tables(spark, data_dir)
    notes = repartition_for_parallelism(tables["silver_clinical_notes"], "note_id")
    return replies.entity_grounding(tables[INSIGHTS_TABLE], notes)


def note_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each note by extracting the first sentences that contain a clinical term."""
    return vocabulary.summarize_notes(*_load_notes_and_terms(spark, data_dir))


def note_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each note's diagnoses, drugs, procedures, allergies, vital signs and follow-up."""
    return vocabulary.extract_entities(*_load_notes_and_terms(spark, data_dir))


def note_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest codes for the diagnoses mentioned in each note, with confidence and evidence."""
    return vocabulary.suggest_codes(*_load_notes_and_terms(spark, data_dir))


def _read_reply_log(
    data_dir: str, target: Warehouse, model_name: str | None = None
) -> DataFrame:
    """Union the input reply log with the warehouse replies of ``model_name``, or of all models.

    A missing table is read as empty, since no replies exist before the first model call.
    """
    logged_replies = Warehouse.at(target.spark, data_dir).read_or_empty(
        _REPLY_LOG_TABLE, INPUT_SCHEMAS[_REPLY_LOG_TABLE]
    )
    new_replies = target.read_or_empty(NEW_REPLIES_TABLE, _NEW_REPLIES_SCHEMA)
    if model_name:
        new_replies = new_replies.where(col("model_name") == model_name)
    return stack([logged_replies, new_replies])


def _load_notes_and_terms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return (
        repartition_for_parallelism(tables["silver_clinical_notes"], "note_id"),
        tables["clinical_terms"],
    )
