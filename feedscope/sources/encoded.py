"""The collector's encoded archive: payloads as JSON string literals, one after another without separators.

A file may hold the whole capture, so it must be read in pieces.  The literal of a
payload object ends in ``}"`` and the next begins with ``"{\\"``.  Two bare quotes cannot
stand inside a literal, so Spark can cut a file wherever these meet.  Blank and broken
payloads stay in the piece of their neighbour.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.session import ship_library
from feedscope.sources.files import write_lines
from feedscope.sources.raw import json_string_literal

BETWEEN_PAYLOADS = '}""{\\"'


def write_encoded_archive(lines: DataFrame, path: str) -> None:
    """Writes each ``value`` as an ASCII JSON string literal, with nothing between them."""
    literal = json_string_literal(F.coalesce("value", F.lit("")))
    # The quote that ends a literal is written as the end of its line.
    lines.select(F.regexp_replace(literal, '"$', "").alias("value")).write.option("lineSep", '"').text(path)


def payloads(piece: str, opening: bool) -> Iterator[str]:
    """The payloads in a piece of a file; only the ``opening`` one was not cut at its beginning."""
    piece = piece if opening else '"{\\"' + piece
    decoder, at = json.JSONDecoder(strict=False), 0
    while at < len(piece):
        try:
            text, at = decoder.raw_decode(piece, at)
        except json.JSONDecodeError:  # the last literal lost its end to the cut
            text, at = json.loads(piece[at:] + '}"', strict=False), len(piece)
        yield text


def read_encoded_archive(spark: SparkSession, path: str) -> DataFrame:
    """``value``: the payload of every literal in the files at ``path``."""
    ship_library(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            found = []
            for piece, file, start in zip(*(column.to_pylist() for column in batch.columns)):
                found += payloads(piece, start == 0 and last != (file, start))
                last = file, start
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["value"])

    pieces = spark.read.option("lineSep", BETWEEN_PAYLOADS).text(path)
    return pieces.select("value", "_metadata.file_path", "_metadata.file_block_start").mapInArrow(decode, "value string")


def restore_encoded_archive(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Writes the payloads of an encoded archive as text with one payload on a line; returns them."""
    found = read_encoded_archive(spark, path)
    write_lines(found, out)
    return found
