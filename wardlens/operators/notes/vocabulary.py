"""Rule-based summaries, entities and code suggestions using the coding vocabulary.

A term matches where its words appear consecutively in the text, ignoring case and separators.
Negation is not detected: "no sign of sepsis" counts as a mention of sepsis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wardlens.functions import text
from wardlens.functions.columns import case_when, null_to_empty_array
from wardlens.operators.joins import broadcast_if_small, estimate_broadcast_size

CONFIDENCE_LEVELS = ("high", "medium", "low")

# Output entity column for each term kind.
ENTITY_LISTS = {
    "diagnosis": "diagnoses",
    "medication": "medications",
    "procedure": "procedures",
    "allergen": "allergies",
}

# Both patterns start with a cheap single-character check, so they fail fast at most positions.
_VITAL_SIGN = r"(?=[A-Z])(?<![\p{L}\p{N}])(?:HR|BP|Temp|RR|SpO2) [0-9]+(?:[./][0-9]+)?"
_FOLLOW_UP_LINE = r"[\r\n](?iU)[^\S\r\n]*+follow-up:([^\r\n]*)"


def find_mentions(passages: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per ``term`` mention in ``text``, with the other columns of both inputs.

    Each word is zipped with the words that follow it. An initial join on the first word of each
    term gives the candidate positions and lengths, so only those n-grams are built and looked up.
    """
    vocabulary = terms.withColumn("_words", text.words("term")).where(
        size("_words") > 0
    )
    max_words, broadcast_size = vocabulary.agg(
        F.max(size("_words")), estimate_broadcast_size(vocabulary)
    ).first()
    first_words = vocabulary.select(
        get("_words", 0).alias("_word0"), size("_words").alias("_length")
    ).distinct()
    phrases = vocabulary.select(
        array_join("_words", " ").alias("_phrase"), *terms.columns
    )

    passthrough_cols = passages.drop("text").columns
    offsets = range(max_words or 1)
    shifted = [
        F.slice("_words", n + 1, size("_words")).alias(f"_word{n}") for n in offsets
    ]
    ngram_words = [when(col("_length") > n, col(f"_word{n}")) for n in offsets]
    return (
        passages.withColumn("_words", text.words("text"))
        .select(*passthrough_cols, inline(arrays_zip(*shifted)))
        .join(broadcast_if_small(first_words, broadcast_size), "_word0")
        .select(*passthrough_cols, concat_ws(" ", *ngram_words).alias("_phrase"))
        .join(broadcast_if_small(phrases, broadcast_size), "_phrase")
        .drop("_phrase")
    )


def summarize_notes(
    notes: DataFrame, terms: DataFrame, max_relevant: int = 3, fallback_count: int = 2
) -> DataFrame:
    """Summarize each note with its first ``max_relevant`` sentences that mention a term.

    Notes with no mentions use their first ``fallback_count`` sentences.
    """
    sentences = text.sentences(text.restore_line_breaks("note_text"))
    indexed_sentences = notes.select(
        "note_id", posexplode(sentences).alias("number", "text")
    )
    relevant_indices = (
        find_mentions(indexed_sentences, terms.select("term"))
        .groupBy("note_id")
        .agg(F.slice(sort_array(collect_set("number")), 1, max_relevant).alias("picks"))
    )
    summary_sentences = coalesce(
        transform("picks", lambda index: get("sentences", index)),
        F.slice("sentences", 1, fallback_count),
    )
    return (
        notes.select("note_id", null_to_empty_array(sentences).alias("sentences"))
        .join(relevant_indices, "note_id", "left")
        .select(
            "note_id",
            size("sentences").alias("sentence_count"),
            when(size("sentences") > 0, array_join(summary_sentences, " ")).alias(
                "summary"
            ),
        )
    )


def extract_entities(notes: DataFrame, terms: DataFrame) -> DataFrame:
    """Extract each note's entities (preferred names by kind), vital signs and follow-up line."""
    aggregates = [
        sort_array(
            collect_set(when(col("term_kind") == kind, col("preferred_name")))
        ).alias(column)
        for kind, column in ENTITY_LISTS.items()
    ]
    passages = _to_passages(notes)
    entities = find_mentions(passages, terms).groupBy("note_id").agg(*aggregates)
    padded_text = concat(lit("\n"), "text")
    follow_up = get(regexp_extract_all(padded_text, lit(_FOLLOW_UP_LINE), 1), 0)
    regex_matches = passages.select(
        "note_id",
        null_to_empty_array(regexp_extract_all("text", lit(_VITAL_SIGN), 0)).alias(
            "vitals_mentioned"
        ),
        text.strip(follow_up).alias("follow_up"),
    )
    return regex_matches.join(entities, "note_id", "left").select(
        "note_id",
        *(
            null_to_empty_array(column).alias(column)
            for column in ENTITY_LISTS.values()
        ),
        "vitals_mentioned",
        "follow_up",
    )


def suggest_codes(notes: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per note and mentioned diagnosis code, using the highest-confidence term.

    An ambiguous abbreviation suggests all of its codes. Ties are broken by lowest term id.
    """
    diagnosis_terms = terms.where(
        (col("term_kind") == "diagnosis") & col("code").isNotNull()
    )
    confidence_rank = case_when(
        (
            (col("confidence") == level, rank)
            for rank, level in enumerate(CONFIDENCE_LEVELS)
        ),
        len(CONFIDENCE_LEVELS),
    )
    suggestion = struct(
        col("preferred_name").alias("description"),
        "confidence",
        col("term").alias("evidence"),
    )
    return (
        find_mentions(_to_passages(notes), diagnosis_terms)
        .groupBy("note_id", "code")
        .agg(min_by(suggestion, struct(confidence_rank, "term_id")).alias("best"))
        .select("note_id", "code", "best.*")
    )


def _to_passages(notes: DataFrame) -> DataFrame:
    return notes.select("note_id", text.restore_line_breaks("note_text").alias("text"))
