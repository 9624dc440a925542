"""Tokenization, sentence splitting and whitespace handling for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
)

from wardlens.functions.columns import ColumnOrName

_TRIMMED_TEXT_PATTERN = r"(?sU)\S(?:.*\S)?"
_SPECIAL_CHAR_PATTERN = r"[^ \p{L}\p{N}]"
# Matches non-whitespace tokens on one line, separated by whitespace that does not follow . ! or ?
_SENTENCE_PATTERN = r"(?U)\S++(?:(?<![.!?])[^\S\r\n]++\S++)*+"


def strip(text: ColumnOrName) -> Column:
    """Trim whitespace, including tabs and newlines; Spark's ``trim`` only removes spaces."""
    return regexp_extract(text, _TRIMMED_TEXT_PATTERN, 0)


def restore_line_breaks(text: ColumnOrName) -> Column:
    """Replace escaped newlines in exported text with newline characters."""
    return replace(text, lit("\\n"), lit("\n"))


def words(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    cleaned = regexp_replace(text, _SPECIAL_CHAR_PATTERN, " ")
    return array_remove(split(lower(cleaned), " "), "")


def sentences(text: ColumnOrName) -> Column:
    """Split text into trimmed, non-empty sentences at newlines or whitespace following ``.!?``."""
    return regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)
