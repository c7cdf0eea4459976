"""The live feed as a streaming DataFrame, and the good posts in it.

The feed is a landing folder of files holding raw payload lines
(``value``, ``received_at``).  Lines are classified with the same rule as the
batch jobs, so a stream and a batch run over the same lines agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedscope.functions.time import event_time
from feedscope.sources.raw import classify
from feedscope.sources.schema import POST, RAW_LINE


def read_feed(spark: SparkSession, folder: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Streams the raw lines of files landing in ``folder`` (Parquet by default, or text)."""
    reader = spark.readStream
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        return reader.text(folder).withColumn("received_at", F.current_timestamp())
    return reader.schema(RAW_LINE).format(fmt).load(folder)


def good_posts(lines: DataFrame, fields: StructType | str = POST) -> DataFrame:
    """Good post lines, flattened to the post ``fields`` plus ``created_ts`` (NULL when unreadable)."""
    c = classify(lines, fields=fields).where(F.col("good"))
    return c.select("value", "received_at", "post.*").withColumn("created_ts", event_time("created_at"))


def dated_posts(lines: DataFrame, delay: str = "24 hours", fields: StructType | str = POST) -> DataFrame:
    """Good posts with a readable event time, watermarked ``delay`` behind the latest seen.

    The time is tested after the watermark, which a missing time never moves: a test before it
    would run on the unparsed line and parse that again for every use of the time.
    """
    return good_posts(lines, fields).withWatermark("created_ts", delay).where(F.col("created_ts").isNotNull())
