"""Every query with reference SQL returns what the SQL states, on two captures."""

from __future__ import annotations

import pytest

from feedscope import jobs
from feedscope.streaming import jobs as stream_jobs

from .reference_sql import compare, sql_files

NAMES = sorted(sql_files())


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, small_dir, name):
    problem = compare(_job(name)(spark, small_dir), small_dir, sql_files()[name].read_text())
    assert problem is None, problem


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    problem = compare(_job(name)(spark, odd_dir), odd_dir, sql_files()[name].read_text())
    assert problem is None, problem


@pytest.fixture
def three_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("name", [n for n in NAMES if not n.startswith(("stream_", "capture_"))])
def test_result_does_not_depend_on_partition_count(three_partitions, small_dir, name):
    problem = compare(_job(name)(three_partitions, small_dir), small_dir, sql_files()[name].read_text())
    assert problem is None, problem
