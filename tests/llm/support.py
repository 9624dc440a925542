"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlens.sources.literals import from_rows

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_work",
        "_WORK_",
        "_salt",
        "_key_hash",
        "group",
        "shared",
        "shingles",
        "words",
        "digest",
    ),
    *("start", "count", "label", "draw", "payload", "file", "length", "shard", "a.b"),
)


def random_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words. Different seeds share no long n-grams unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(words: Sequence[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, edited = random.Random(seed), list(words)
    for i in range(n_edits):
        position = rng.randrange(len(edited))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        edited[position : position + n_deleted] = [f"edit{seed}x{i}"] * n_inserted
    return edited


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, joining word lists into text."""
    text_rows = [
        (i, " ".join(t) if isinstance(t, list) else t, *rest) for i, t, *rest in rows
    ]
    return with_conflicting_columns(
        from_rows(spark, text_rows, f"doc_id long, text string{extra_schema}")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name and coalesce to at most three partitions."""
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    ).coalesce(3)
