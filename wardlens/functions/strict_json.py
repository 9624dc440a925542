"""Strict JSON parsing that accepts exactly one well-formed value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}


def with_json(
    df: DataFrame, output_col: str, text: Column, data_type: str
) -> DataFrame:
    """Parse ``text`` as JSON of type ``data_type`` and add the result as ``output_col``.

    The result is null unless the text is exactly one JSON value of that type. Fields with a type
    mismatch are null: for example, ``"88"``, ``88.5`` and ``true`` are not valid integers.

    Spark's parser ignores trailing content after the first value, so the text is wrapped in an
    array followed by a ``closed`` sentinel field. Two kinds of malformed input can still pass this
    check: text that closes the wrapper array itself, and text with a syntax error inside a field,
    which the parser treats as a type mismatch. Input that could be either is parsed again in an
    object wrapper, using a schema with only the sentinel. No input can close both wrappers, and
    only a syntax error can fail the second parse.
    """
    raw_json = col("_json")
    parsed = col("_parsed")
    array_wrapped = concat(lit('{"values":['), raw_json, lit('],"closed":true}'))
    object_wrapped = concat(lit('{"value":'), raw_json, lit(',"closed":true}'))
    schema = f"values array<{data_type}>, closed boolean, doubtful string"
    can_skip_reparse = parsed["doubtful"].isNull() & ~raw_json.contains("]")
    is_well_formed = (
        can_skip_reparse
        | from_json(object_wrapped, "closed boolean", _STRICT_JSON_OPTIONS)["closed"]
    )
    is_valid = parsed["closed"] & (size(parsed["values"]) == 1) & is_well_formed
    return (
        df.withColumn("_json", text)
        .withColumn("_parsed", from_json(array_wrapped, schema, _STRICT_JSON_OPTIONS))
        .withColumn(output_col, when(is_valid, get(parsed["values"], 0)))
        .drop("_json", "_parsed")
    )


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
