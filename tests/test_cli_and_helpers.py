"""The command line and the small shared helpers."""

from __future__ import annotations

import uuid

from feedscope.__main__ import available_jobs, main
from feedscope.functions.common import first_per_key, with_share
from feedscope.session import checkpoint_root
from pyspark.sql import functions as F


def test_cli_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert set(listed) == set(available_jobs())
    assert {"trending_hashtags", "capture_stream_archive", "near_duplicate_texts"} <= set(listed)


def test_cli_runs_a_job_and_writes_its_result(spark, small_dir):
    out = f"{checkpoint_root(spark)}/cli-{uuid.uuid4().hex[:8]}"
    assert main(["top_languages", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_share_of_total(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3)], "k string, n long")
    assert {r.k: r.pct for r in with_share(df, "n").collect()} == {"a": 25.0, "b": 75.0}
    zeros = spark.createDataFrame([("a", 0)], "k string, n long")
    assert with_share(zeros, "n").first().pct is None


def test_first_per_key_takes_the_first_in_order(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 9, "y"), (2, 1, "z")], "k int, v int, s string")
    got = {r.k: r.s for r in first_per_key(df, ["k"], [F.desc("v")]).collect()}
    assert got == {1: "y", 2: "z"}
