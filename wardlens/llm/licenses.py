"""Licence detection for files in a directory tree, using only built-in Spark functions.

In-file notices and whole licence files are matched to templates by cosine similarity of sparse
TF-IDF vectors. A file without a notice inherits from the nearest licence file in its own directory
or an ancestor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from wardlens.llm.frames import staged
from wardlens.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from wardlens.operators.joins import lookup
from wardlens.sources.literals import from_rows

UNRECOGNIZED = "NOASSERTION"
MAX_TEMPLATE_CHARS = 16 << 20

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-._][^/]*)?$"
# A term is a word or a dotted number, so version numbers are not split.
_TERM_PATTERN = r"[0-9]+(?:\.[0-9]+){0,3}|[\p{L}\p{N}]+"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Detect each file's licence from ``doc_id``, ``path`` and ``text``, ignoring other columns.

    Returns ``doc_id``, ``path``, ``license``, the cosine ``similarity``, the ``evidence``
    (``header``, ``license_file`` or ``inherited``) and the ``evidence_path``. The last four are
    null if no licence applies. Notices are detected anywhere in the text. A named licence takes
    precedence over a bare "all rights reserved"; ties are broken by highest similarity, then by
    name and path in ascending order. A licence file that matches no template gets ``NOASSERTION``,
    as do the files that inherit from it. A null or empty text has no notice, and a row without a
    path neither inherits nor propagates a licence. Duplicate rows are preserved, and empty input
    produces empty output.

    ``templates`` holds (licence name, text) pairs. Their size is limited as they are broadcast.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"templates may hold at most {MAX_TEMPLATE_CHARS} characters")
    path = col("path").cast("string")
    text = col("text").cast("string")
    rows = files.select(
        "doc_id",
        path,
        text,
        xxhash64(coalesce(path, lit("")), text).alias("file"),
        coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False)).alias(
            "is_license_file"
        ),
    )
    matches = _best_matches(
        rows, _template_vectors(files.sparkSession, templates), min_similarity
    )
    fallback = when(
        col("is_license_file"), _license_match_struct(lit(UNRECOGNIZED), lit(None))
    )
    scanned = staged(
        lookup(rows.drop("text"), matches, "file").select(
            "doc_id",
            "path",
            "is_license_file",
            _directory().alias("directory"),
            coalesce("own", fallback).alias("own"),
        )
    )

    has_own_match = col("own").isNotNull()
    has_inherited_match = col("above").isNotNull()
    resolved_match = coalesce("own", "above.own")
    evidence = (
        when(col("is_license_file"), "license_file")
        .when(has_own_match, "header")
        .when(has_inherited_match, "inherited")
    )
    return lookup(scanned, _nearest_license_files(scanned), "directory").select(
        "doc_id",
        "path",
        resolved_match["license"].alias("license"),
        (-resolved_match["negated_similarity"]).alias("similarity"),
        evidence.alias("evidence"),
        when(has_own_match, col("path"))
        .otherwise(col("above.path"))
        .alias("evidence_path"),
    )


def _extract_terms(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per template and term, with its ``idf`` and L2-normalized ``weight``.

    Document frequency is counted over licences rather than templates, so terms that identify a
    licence outweigh the surrounding boilerplate.
    """
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    texts = from_rows(spark, template_rows, "template int, license string, text string")
    terms = texts.select(
        "template", "license", explode(_extract_terms("text")).alias("term")
    )
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    idf = 1 + log((1 + len({name for name, _ in templates})) / (1 + doc_freq))
    weight = (1 + log("count")) * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    counts = terms.groupBy("template", "license", "term").count()
    return staged(
        counts.withColumn("idf", idf).withColumn("weight", weight / norm).drop("count")
    )


def _extract_candidate_passages(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return the terms of candidate notices, with their ``file`` and ``passage``.

    A line is a candidate if most of its terms occur in the templates. The passages are each
    candidate line, each run of consecutive candidate lines, all candidate lines in a file combined,
    and the full text of each licence file.
    """
    lines = rows.select("file", posexplode(split("text", "\n")).alias("number", "line"))
    # Emit the terms through a generator so Spark does not recompute them for the filter below.
    lines = lines.select(
        "file", "number", explode(array(_extract_terms("line"))).alias("terms")
    )
    n_known_terms = size(F.filter("terms", lambda term: term.isin(vocabulary)))
    candidate_lines = lines.where(2 * n_known_terms > size("terms"))

    paragraph_id = col("number") - row_number().over(
        Window.partitionBy("file").orderBy("number")
    )
    paragraph_lines = candidate_lines.distinct().withColumn("paragraph", paragraph_id)
    passage_keys = array(
        struct(lit("line").alias("kind"), "number"),
        struct(lit("paragraph").alias("kind"), col("paragraph").alias("number")),
        struct(lit("wording").alias("kind"), lit(0).alias("number")),
    )
    notices = paragraph_lines.select(
        "file", explode(passage_keys).alias("passage"), "terms"
    )
    whole_file_key = struct(lit("file").alias("kind"), lit(0).alias("number"))
    license_files = (
        rows.where("is_license_file")
        .select("file", whole_file_key, _extract_terms("text"))
        .distinct()
    )
    return notices.union(license_files).select(
        "file", "passage", explode("terms").alias("term")
    )


def _best_matches(
    rows: DataFrame, vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best template match per ``file`` that meets ``min_similarity``, as ``own``."""
    idf = dict(vectors.select("term", "idf").distinct().collect())
    idf_lookup = from_rows(rows.sparkSession, idf.items(), "term string, idf double")
    counts = (
        _extract_candidate_passages(rows, list(idf))
        .groupBy("file", "passage", "term")
        .count()
    )
    # Out-of-vocabulary terms get the highest IDF of any template term.
    weight = (1 + log("count")) * coalesce("idf", lit(max(idf.values(), default=1.0)))
    passage_window = Window.partitionBy("file", "passage")
    sq_norm = F.sum(weight * weight).over(passage_window)
    known_sq_norm = F.sum(when(col("idf").isNotNull(), weight * weight)).over(
        passage_window
    )
    passages = counts.join(broadcast(idf_lookup), "term", "left").select(
        "file",
        "passage",
        "term",
        (weight / sqrt(sq_norm)).alias("share"),
        sqrt(known_sq_norm / sq_norm).alias("best_possible"),
    )
    similarities = (
        passages.where(col("best_possible") >= min_similarity)
        .join(broadcast(vectors), "term")
        .groupBy("file", "passage", "template", "license")
        .agg(
            F.round(F.sum(col("share") * col("weight")), 9).alias("similarity"),
            count("*").alias("terms"),
        )
    )
    # Require multiple matching terms: "mit" alone is more likely a German word than a licence.
    matches = similarities.where(
        (col("similarity") >= min_similarity) & (col("terms") > 1)
    )
    best_match = F.min(_license_match_struct(col("license"), col("similarity")))
    return matches.groupBy("file").agg(best_match.alias("own"))


def _license_match_struct(name: Column, similarity: Column) -> Column:
    """Build a struct of a licence and its similarity, ordered so that better matches sort first."""
    rank = (
        when(name == UNRECOGNIZED, 2).when(name == ALL_RIGHTS_RESERVED, 1).otherwise(0)
    )
    return struct(
        rank.alias("rank"),
        (-similarity.cast("double")).alias("negated_similarity"),
        name.alias("license"),
    )


def _directory() -> Column:
    """Return the directory of ``path`` with a leading slash, or an empty string for the root."""
    parts = F.filter(split("path", "/"), lambda name: ~name.isin("", "."))
    return regexp_replace(concat(lit("/"), array_join(parts, "/")), r"/[^/]*\z", "")


def _nearest_license_files(scanned: DataFrame) -> DataFrame:
    """Return, as ``above``, the best licence file for each ``directory``.

    It is taken from the directory itself or, failing that, the nearest ancestor that has one.
    """
    license_files = (
        scanned.where("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min(struct("own", "path")).alias("above"))
    )
    depths = sequence(lit(1), size(split("directory", "/")))
    directories = scanned.select("directory").dropna().distinct()
    ancestors = directories.select(
        "directory", explode(depths).alias("depth")
    ).withColumn("ancestor", expr("substring_index(directory, '/', depth)"))
    licensed_ancestors = lookup(ancestors, license_files, "ancestor", how="inner")
    return licensed_ancestors.groupBy("directory").agg(
        max_by("above", "depth").alias("above")
    )
