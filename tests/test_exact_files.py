"""Raw lines, text outputs and streams keep every row exactly. All lines and texts here are made up."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedscope.functions.time import event_time
from feedscope.operators import graphs
from feedscope.plans.exports import export_posts_csv, hashtag_url_word_count
from feedscope.sources.raw import split_rejects
from feedscope.streaming.jobs import capture_source

RAW = "value string, received_at timestamp"


def lines(spark, *values):
    return spark.createDataFrame([(v, datetime(2024, 3, 5)) for v in values], RAW)


@pytest.mark.parametrize("value, reason", [
    ('{"id":1}{"id":2}', "malformed"), ('{"id":3}}', "malformed"), ('{"id":4} junk }', "malformed"), ('{"id":5}] }', "malformed"),
    ('{"id":6},{"id":7}', "malformed"), (' {"id":8, "text":"a } ] {"} ', None)])
def test_a_line_is_one_object(spark, value, reason):
    assert split_rejects(lines(spark, value)).first()["reason"] == reason


def test_time_needs_a_space_after_the_weekday(spark):
    df = spark.createDataFrame([("Tue Mar 05 14:03:09 +0000 2024",), ("TueXMar 05 14:03:09 +0000 2024",)], "t string")
    assert [r[0] is None for r in df.select(event_time("t")).collect()] == [False, True]


def test_feed_reads_a_file_and_a_folder_alike(spark, tmp_path):
    found = []
    for name, parts in (("one", 1), ("many", 4)):
        folder = tmp_path / name
        lines(spark, *[f'{{"id":{i}}}' for i in range(20)]).repartition(parts).write.parquet(str(folder / "raw_posts.parquet"))
        if name == "one":  # the same table as a single file
            part = next((folder / "raw_posts.parquet").glob("part-*"))
            (tmp_path / "file").mkdir()
            (tmp_path / "file" / "raw_posts.parquet").write_bytes(part.read_bytes())
            folder = tmp_path / "file"
        query = (capture_source(str(folder)).lines(spark).writeStream.format("memory").queryName(f"feed_{name}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        found.append(sorted(r["value"] for r in spark.table(f"feed_{name}").collect()))
    assert found[0] == found[1] and len(found[0]) == 20


def test_unfinished_graph_jobs_raise(spark):
    edges = spark.range(12).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    both = edges.union(edges.select("dst", "src"))
    with pytest.raises(RuntimeError):
        graphs.connected_components(spark.range(13), both, max_iter=1)
    with pytest.raises(RuntimeError):
        graphs.pagerank(edges.withColumn("w", F.lit(1.0)), max_iter=1)
