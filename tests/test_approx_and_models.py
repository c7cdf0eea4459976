"""Estimates within their stated bounds, and the learned models against simple baselines."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedscope.functions.time import event_time, utc_date
from feedscope.operators import accounts, activity, hashtags
from feedscope.sources.tables import  read_posts


def test_author_count_estimate_within_five_percent(spark, small_dir):
    posts = read_posts(spark, small_dir)
    est = activity.approx_author_count(posts).first()
    exact = posts.select("user.id").where("id IS NOT NULL").distinct().count()
    assert est.post_count == posts.count()
    assert abs(est.author_estimate - exact) <= 0.05 * exact


def test_daily_distinct_estimates(spark, small_dir):
    posts = read_posts(spark, small_dir)
    exact = {r.day: (r.posts, r.authors) for r in posts.select(
        utc_date(event_time("created_at")).alias("day"), F.col("user.id").alias("u"))
        .where("day IS NOT NULL").groupBy("day").agg(F.count("*").alias("posts"),
                                                     F.count_distinct("u").alias("authors")).collect()}
    got = activity.approx_daily_distinct_authors(posts).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        posts_n, authors_n = exact[r.day]
        assert r.posts == posts_n
        assert abs(r.authors_estimate - authors_n) <= 0.05 * authors_n
        assert r.authors_estimate <= r.posts


def test_follower_quantiles_within_rank_error(spark, small_dir):
    posts = read_posts(spark, small_dir)
    values = sorted(r.followers_count for r in accounts.latest_profiles(posts).collect()
                    if r.followers_count is not None)
    n = len(values)
    for r in accounts.approx_follower_quantiles(posts).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.followers]
        assert ranks, r
        assert min(abs(k - r.q * n) for k in ranks) <= 0.01 * n + 1


def test_top_hashtags_match_exact_counts(spark, small_dir):
    posts = read_posts(spark, small_dir)
    got = hashtags.approx_top_hashtags(posts).collect()
    exact = dict(hashtags.hashtag_occurrences(posts).where("hashtag IS NOT NULL")
                 .groupBy("hashtag").count().collect())
    assert len(got) == min(20, len(exact))
    for r in got:
        assert r.n_est == exact[r.hashtag]
