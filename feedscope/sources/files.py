"""File sources and sinks: JSON Lines, text lines, CSV and Parquet.

Writers refuse an existing output folder, so no call replaces data it did not
make.  CSV is written so that it
reads back unchanged: fields are quoted with ``"``
and embedded quotes doubled, leading and trailing spaces are kept, and a NULL is
an unquoted empty field while an empty string is ``""``.  Reading back uses the
same options, ``multiLine`` for quoted newlines, and a declared schema so
64-bit ids keep every digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.sources.schema import POST

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# Stands for an unquoted empty field while reading; no captured text holds it.
NULL_MARK = "\x01null\x02"


def read_posts_json(spark: SparkSession, path: str, schema: T.StructType = POST) -> DataFrame:
    """Post records from JSON Lines files, with the declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``value`` row per line."""
    return spark.read.text(path)


def write_lines(df: DataFrame, path: str) -> None:
    """Writes a one-string-column frame as text part files."""
    df.write.text(path)


def on_one_line(text: Column) -> Column:
    """``text`` with backslashes and line breaks written as ``\\s``, ``\\n`` and ``\\r``."""
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def from_one_line(text: Column) -> Column:
    """The text that ``on_one_line`` was given."""
    return F.replace(F.replace(F.replace(text, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")), F.lit("\\s"), F.lit("\\"))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV part files with a header row that read back unchanged with ``read_csv``."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).option("nullValue", NULL_MARK).option("multiLine", "true").schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
