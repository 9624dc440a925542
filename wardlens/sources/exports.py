"""Read and write the records system's CSV exports (UTF-8, header row, double-quote escaping)."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StringType, StructField, StructType

from wardlens.functions.dates import strict_date

_CSV_OPTIONS = {"header": True, "escape": '"'}

# Maps CSV header names to table column names where they differ.
_HEADER_ALIASES = {"timestamp": "reading_time"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV export from a single file or a directory of part files.

    With a schema, columns are matched by header name. Empty strings and values that cannot be cast
    become null, and the row is kept. Without a schema, types are inferred.

    Fields may contain line breaks, so each file is parsed once, by a single task. For exports
    without embedded line breaks, ``multi_line=False`` lets Spark split a file across tasks.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    if schema is None:
        return reader.csv(path, inferSchema=True, multiLine=multi_line)

    header_line, line_sep = _read_header(spark, path) or (",".join(schema.names), "\n")
    header = next(csv.reader([header_line]))
    names = [_HEADER_ALIASES.get(name, name) for name in header]
    missing_columns = [name for name in schema.names if name not in names]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")

    string_schema = StructType([StructField(name, StringType()) for name in header])
    # Set lineSep explicitly: auto-detection also normalizes line endings inside quoted fields.
    reader = reader.options(lineSep=line_sep, multiLine=multi_line, enforceSchema=False)
    df = reader.csv(path, string_schema)
    return df.toDF(*names).select(
        *(_try_cast_field(field).alias(field.name) for field in schema)
    )


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a new directory of CSV part files that round-trip through :func:`read_csv`.

    With ``compression="gzip"`` the files are several times smaller but are not splittable.
    """
    df.write.options(**_CSV_OPTIONS, compression=compression).csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def _read_header(spark: SparkSession, path: str) -> tuple[str, str] | None:
    """Return the header line and its line separator, or None if the export is empty."""
    lines = spark.read.text(path, lineSep="\n")
    header = lines.where(col("_metadata.file_block_start") == 0).first()
    if header is None:
        return None
    return header.value.removesuffix("\r"), (
        "\r\n" if header.value.endswith("\r") else "\n"
    )


def _try_cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, DateType):
        return strict_date(field.name)
    return col(field.name).try_cast(field.dataType)
