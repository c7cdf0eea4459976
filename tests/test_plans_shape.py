"""Physical plans: no Python evaluation, one scan for pattern counts, bounded top-k."""

from __future__ import annotations

import pytest

from feedscope import jobs
from feedscope.plans.exports import seventeen_analyses
from feedscope.sources.tables import read_lexicon, read_modifiers, read_posts

TOP_K = ["top_verified_authors", "top_influencers", "trending_hashtags", "top_languages",
         "posts_by_account_creation", "top_authors_by_friends", "top_mentions", "top_countries",
         "top_located_authors", "top_reposted_texts", "top_link_domains", "top_influencers_by_original"]


def plan(df) -> str:
    """The executed plan after running it (the final adaptive plan only)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_report_analyses_run_without_python(spark, small_dir):
    for name, df in seventeen_analyses(read_posts(spark, small_dir), read_lexicon(spark, small_dir),
                                       read_modifiers(spark, small_dir)).items():
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p, name


@pytest.mark.parametrize("name", ["device_counts", "keyword_counts"])
def test_pattern_counts_scan_once(spark, small_dir, name):
    assert plan(getattr(jobs, name)(spark, small_dir)).count("FileScan parquet") == 1


@pytest.mark.parametrize("name", TOP_K)
def test_top_k_is_bounded(spark, small_dir, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, small_dir))


def test_nested_columns_are_pruned_at_the_scan(spark, small_dir):
    p = jobs.trending_hashtags(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<entities:struct<hashtags:array<struct<text:string>>>>" in p
