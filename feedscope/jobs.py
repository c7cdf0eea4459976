"""Runnable jobs: each reads a capture folder and returns its result DataFrame.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the
capture's Parquet tables (``posts``, ``raw_posts``, ``token_lines``,
``lexicon``, ``modifiers``).  Jobs that also write files (exports, ingest,
streams, iterative graph jobs) write below the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedscope.operators import (accounts, activity, bursts, content, gaps, geo, hashtags, reposts, sentiment, snapshots,
                                 wordcount)
from feedscope.session import fresh_work_dir
from feedscope.sources import raw
from feedscope.sources.tables import (read_lexicon, read_modifiers, read_posts, read_raw_posts,
                                      read_token_lines)


def _p(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_posts(spark, base_dir)


def _lex(spark: SparkSession, base_dir: str):
    return read_lexicon(spark, base_dir), read_modifiers(spark, base_dir)


# Accounts
def author_profiles(spark, base_dir):
    """The author profile table: one latest snapshot per posting account."""
    return accounts.author_profiles(_p(spark, base_dir))


def top_verified_authors(spark, base_dir):
    """Verified authors with a name, by followers (latest snapshot), top 20."""
    return accounts.top_verified_authors(_p(spark, base_dir))


def top_authors_by_friends(spark, base_dir):
    """Authors following the most accounts, top 20."""
    return accounts.top_authors_by_friends(_p(spark, base_dir))


def top_located_authors(spark, base_dir):
    """Authors with a stated location, by followers over all locations, top 10."""
    return accounts.top_located_authors(_p(spark, base_dir))


def top_authors_per_location(spark, base_dir):
    """For each stated location, its 10 authors with the most followers."""
    return accounts.top_authors_per_location(_p(spark, base_dir))


def follower_band_counts(spark, base_dir):
    """Authors per follower band (number of decimal digits) and how many are verified."""
    return accounts.follower_band_counts(_p(spark, base_dir))


def approx_follower_quantiles(spark, base_dir):
    """Approximate follower-count quantiles over authors (rank error about 1/accuracy)."""
    return accounts.approx_follower_quantiles(_p(spark, base_dir))


def background_image_counts(spark, base_dir):
    """Background image counts."""
    return accounts.background_image_counts(_p(spark, base_dir))


def geo_enabled_counts(spark, base_dir):
    """Geo enabled counts."""
    return accounts.geo_enabled_counts(_p(spark, base_dir))


def distinct_account_flags(spark, base_dir):
    """Distinct accounts per flag value, counting posting and reposted authors once each."""
    return accounts.distinct_account_flags(_p(spark, base_dir))


def author_activity_summary(spark, base_dir):
    """Per posting account: rows, reposts, distinct hashtags, active period, peak followers."""
    return accounts.author_activity_summary(_p(spark, base_dir))


# Hashtags
def trending_hashtags(spark, base_dir):
    """The 20 most used hashtags ignoring case; null texts form one null key."""
    return hashtags.trending_hashtags(_p(spark, base_dir))


def extract_hashtags(spark, base_dir):
    """One row per hashtag occurrence with its post id, case and script kept."""
    return hashtags.extract_hashtags(_p(spark, base_dir))


def daily_trending_hashtags(spark, base_dir):
    """The 10 most used hashtags of each UTC day."""
    return hashtags.daily_trending_hashtags(_p(spark, base_dir))


def hashtag_day_growth(spark, base_dir):
    """Daily use of each hashtag with the previous calendar day's use and the change."""
    return hashtags.hashtag_day_growth(_p(spark, base_dir))


def hashtag_first_seen(spark, base_dir):
    """First time and first post of each hashtag, and its total occurrences (dated rows only)."""
    return hashtags.hashtag_first_seen(_p(spark, base_dir))


def top_hashtags_per_country(spark, base_dir):
    """The 5 most used hashtags within each place country (exact country string)."""
    return hashtags.top_hashtags_per_country(_p(spark, base_dir))


def top_hashtags_per_language(spark, base_dir):
    """The 5 most used hashtags within each post language."""
    return hashtags.top_hashtags_per_language(_p(spark, base_dir))


def hashtag_cooccurrence(spark, base_dir):
    """Rows containing each unordered pair of distinct hashtags."""
    return hashtags.hashtag_cooccurrence(_p(spark, base_dir))


def approx_top_hashtags(spark, base_dir):
    """Heavy-hitter hashtags with their counts."""
    return hashtags.approx_top_hashtags(_p(spark, base_dir))


# Content
def keyword_counts(spark, base_dir):
    """Rows whose text contains each keyword (case-sensitive); one row per keyword, zeros kept."""
    return content.keyword_counts(_p(spark, base_dir))


def longest_post_per_keyword(spark, base_dir):
    """For each keyword, its longest matching post (code points), ties to the smallest id."""
    return content.longest_post_per_keyword(_p(spark, base_dir))


def top_mentions(spark, base_dir):
    """The 20 most mentioned display names; accounts sharing a name merge."""
    return content.top_mentions(_p(spark, base_dir))


def mention_pairs(spark, base_dir):
    """Mentions from each posting account to each mentioned account id."""
    return content.mention_pairs(_p(spark, base_dir))


def post_entities(spark, base_dir):
    """Each post's hashtag texts, mention names and short URLs as plain string arrays."""
    return content.post_entities(_p(spark, base_dir))


def extract_urls(spark, base_dir):
    """One row per link occurrence with its post id; ``field`` is ``url`` or ``expanded_url``."""
    return content.extract_urls(_p(spark, base_dir))


def top_link_domains(spark, base_dir):
    """The 20 web hosts that shared links point to most often."""
    return content.top_link_domains(_p(spark, base_dir))


def clean_text(spark, base_dir):
    """Every post's text without non-ASCII characters."""
    return content.clean_text(_p(spark, base_dir))


def track_filter(spark, base_dir):
    """Posts whose text matches any tracked term by whole words, with the matching terms."""
    return content.track_filter(_p(spark, base_dir))


# Activity
def device_counts(spark, base_dir):
    """Rows with a named author per client family; always one row per family."""
    return activity.device_counts(_p(spark, base_dir))


def device_by_language(spark, base_dir):
    """Rows per client family and post language (named authors, non-null language)."""
    return activity.device_by_language(_p(spark, base_dir))


def top_languages(spark, base_dir):
    """The 10 most frequent post languages (``und`` included)."""
    return activity.top_languages(_p(spark, base_dir))


def language_shares(spark, base_dir):
    """The top 10 languages with each one's percent of those 10 rows (pie-chart labels)."""
    return activity.language_shares(_p(spark, base_dir))


def country_language_counts(spark, base_dir):
    """Rows per (place country, post language), exact strings."""
    return activity.country_language_counts(_p(spark, base_dir))


def posts_by_account_creation(spark, base_dir):
    """Posts per author account-creation time, labelled by its first ten characters."""
    return activity.posts_by_account_creation(_p(spark, base_dir))


def posts_per_day(spark, base_dir):
    """Rows per UTC day of posting; undated rows form one NULL day."""
    return activity.posts_per_day(_p(spark, base_dir))


def repost_share_per_day(spark, base_dir):
    """Daily rows, reposts and the repost percentage (dated rows only)."""
    return activity.repost_share_per_day(_p(spark, base_dir))


def hourly_activity(spark, base_dir):
    """Rows, reposts and distinct authors per UTC hour of day over the whole capture."""
    return activity.hourly_activity(_p(spark, base_dir))


def corpus_totals(spark, base_dir):
    """All rows, and distinct non-null posting-account ids."""
    return activity.corpus_totals(_p(spark, base_dir))


def approx_author_count(spark, base_dir):
    """Exact rows and a HyperLogLog++ estimate of distinct authors, in one pass."""
    return activity.approx_author_count(_p(spark, base_dir))


def approx_daily_distinct_authors(spark, base_dir):
    """Per UTC day: exact rows and an estimate of distinct authors (never above the rows)."""
    return activity.approx_daily_distinct_authors(_p(spark, base_dir))


# Geography
def geotagged_posts(spark, base_dir):
    """Every post with a geo struct, duplicates kept, with its author and coordinates."""
    return geo.geotagged_posts(_p(spark, base_dir))


def top_countries(spark, base_dir):
    """The 10 place countries with the most rows, names as written."""
    return geo.top_countries(_p(spark, base_dir))


def geo_points_wkt(spark, base_dir):
    """Each geotagged post as a well-known-text point, longitude first."""
    return geo.geo_points_wkt(_p(spark, base_dir))


def geo_density(spark, base_dir):
    """Rows per latitude/longitude grid cell of ``cell_deg`` degrees."""
    return geo.geo_density(_p(spark, base_dir))


# Reposts
def reposted_records(spark, base_dir):
    """The embedded original of every row, flattened; all NULL but ``post_id`` for non-reposts."""
    return reposts.reposted_records(_p(spark, base_dir))


def top_influencers(spark, base_dir):
    """Original authors by the summed running repost total of every captured repost."""
    return reposts.top_influencers(_p(spark, base_dir))


def top_influencers_by_original(spark, base_dir):
    """Original authors by the sum over their originals of each one's highest running total."""
    return reposts.top_influencers_by_original(_p(spark, base_dir))


def top_reposted_texts(spark, base_dir):
    """The 10 most repeated repost texts in one language, compared byte for byte."""
    return reposts.top_reposted_texts(_p(spark, base_dir))


def original_spread(spark, base_dir):
    """Per reposted original: author, reposts, distinct reposters, first/last time, peak total."""
    return reposts.original_spread(_p(spark, base_dir))


def verified_repost_reach(spark, base_dir):
    """Reposts, distinct originals and distinct reposters by the original author's verified flag."""
    return reposts.verified_repost_reach(_p(spark, base_dir))


# Sentiment
def post_polarity(spark, base_dir):
    """Hits, score, polarity and label for every post."""
    return sentiment.post_polarity(_p(spark, base_dir), *_lex(spark, base_dir))


def sentiment_shares(spark, base_dir):
    """Share of each label among posts mentioning covid or coronavirus; always three rows."""
    return sentiment.sentiment_shares(_p(spark, base_dir), *_lex(spark, base_dir))


def sentiment_by_language(spark, base_dir):
    """Negative, neutral and positive rows per post language."""
    return sentiment.sentiment_by_language(_p(spark, base_dir), *_lex(spark, base_dir))


def sentiment_per_day(spark, base_dir):
    """Daily label counts among dated posts mentioning covid or coronavirus."""
    return sentiment.sentiment_per_day(_p(spark, base_dir), *_lex(spark, base_dir))


def keyword_sentiment_shares(spark, base_dir):
    """For each keyword and label: matching rows with that label and their share; 15 rows always."""
    return sentiment.keyword_sentiment_shares(_p(spark, base_dir), *_lex(spark, base_dir))


# Raw lines and tokens
def split_rejects(spark, base_dir):
    """Every line with ``good``, its ``reason`` (NULL when good) and the post id of good lines."""
    return raw.split_rejects(read_raw_posts(spark, base_dir))


def encode_archive_lines(spark, base_dir):
    """The encoded-archive form of each raw line, next to its arrival time."""
    return raw.encode_archive_lines(read_raw_posts(spark, base_dir))


def post_event_time(spark, base_dir):
    """Every post with its UTC event time and date."""
    return raw.typed_posts(_p(spark, base_dir)).select("id", "created_ts", "created_date")


def entity_token_counts(spark, base_dir):
    """Occurrences of every distinct hashtag or short-URL token, compared exactly."""
    return wordcount.entity_token_counts(_p(spark, base_dir))


def token_line_word_count(spark, base_dir):
    """Words of the token file split on single spaces, counted exactly."""
    return wordcount.word_count(read_token_lines(spark, base_dir))


# Jobs that write files below the session's shared checkpoint folder.

def ingest_posts(spark, base_dir):
    """Parses raw_posts into the date-partitioned post table; returns the table."""
    from feedscope.plans.ingest import ingest_raw_lines, read_ingested_posts
    result = ingest_raw_lines(spark, read_raw_posts(spark, base_dir), fresh_work_dir(spark, "ingest_posts"))
    return read_ingested_posts(spark, result.table_path)


def export_posts_csv(spark, base_dir):
    """Writes posts as CSV part files and returns them read back."""
    from feedscope.plans.exports import export_posts_csv as export
    return export(spark, _p(spark, base_dir), fresh_work_dir(spark, "export_posts_csv"))


def dedup_posts(spark, base_dir):
    """Writes one record per post id as a table and returns the table."""
    from feedscope.plans.exports import write_dedup_posts
    return write_dedup_posts(spark, _p(spark, base_dir), fresh_work_dir(spark, "dedup_posts"))


def hashtag_url_word_count(spark, base_dir):
    """Writes the hashtag/URL token file and the token counts; returns the counts read back."""
    from feedscope.plans.exports import hashtag_url_word_count as count
    return count(spark, _p(spark, base_dir), fresh_work_dir(spark, "hashtag_url_word_count"))


def token_file_word_count(spark, base_dir):
    """Counts the words of the token file and writes the pairs; returns them read back."""
    from feedscope.plans.exports import token_file_word_count as count
    return count(spark, read_token_lines(spark, base_dir), fresh_work_dir(spark, "token_file_word_count"))


def analysis_report(spark, base_dir):
    """Writes the seventeen analyses as CSV files; returns an index of what was written."""
    from feedscope.plans.exports import analysis_report as report
    return report(spark, _p(spark, base_dir), *_lex(spark, base_dir), fresh_work_dir(spark, "analysis_report"))


def capture_report(spark, base_dir):
    """Lands the raw capture as full posts and writes the seventeen analyses of them; returns the index."""
    from feedscope.plans.exports import analysis_report as report
    from feedscope.plans.ingest import land_full_posts
    out = fresh_work_dir(spark, "capture_report")
    posts = land_full_posts(spark, read_raw_posts(spark, base_dir), f"{out}/posts")
    return report(spark, posts, *_lex(spark, base_dir), f"{out}/report")


def report_shares(spark, base_dir):
    """The percentages of the report's pie charts."""
    from feedscope.plans.exports import report_shares as shares
    return shares(_p(spark, base_dir))


def capture_word_count(spark, base_dir):
    """Writes the hashtags and links of the raw capture as text files and counts the words in them."""
    from feedscope.plans.exports import capture_word_count as count
    return count(spark, raw.good_posts(read_raw_posts(spark, base_dir)), fresh_work_dir(spark, "capture_word_count"))


def refresh_daily_totals(spark, base_dir):
    """Adds raw_posts to stored daily totals as one batch for each day of arrival; returns the totals."""
    from feedscope.plans.daily_totals import refresh_by_day
    return refresh_by_day(spark, read_raw_posts(spark, base_dir), fresh_work_dir(spark, "refresh_daily_totals"))


def apply_delete_notices(spark, base_dir):
    """Stores the capture without the posts that its deletion notices name; returns what is left."""
    from feedscope.plans.deletions import apply_delete_notices as apply
    return apply(spark, read_raw_posts(spark, base_dir), fresh_work_dir(spark, "apply_delete_notices"))


def capture_gaps(spark, base_dir):
    """Half hours and more in which no line arrived."""
    return gaps.capture_gaps(read_raw_posts(spark, base_dir))


def upsert_author_profiles(spark, base_dir):
    """Merges raw_posts into the author table one arrival day at a time; returns the final table."""
    from feedscope.plans.upsert import upsert_feed_by_day
    return upsert_feed_by_day(spark, read_raw_posts(spark, base_dir), fresh_work_dir(spark, "upsert_author_profiles"))


# Graphs and similarity

def repost_graph_pagerank(spark, base_dir):
    from feedscope.operators import graphs
    return graphs.repost_graph_pagerank(_p(spark, base_dir))


def mention_graph_components(spark, base_dir):
    from feedscope.operators import graphs
    return graphs.mention_graph_components(_p(spark, base_dir))


def near_duplicate_texts(spark, base_dir):
    from feedscope.operators import similarity
    return similarity.near_duplicate_texts(_p(spark, base_dir))


def near_duplicate_groups(spark, base_dir):
    """Every distinct post text with its group of near duplicates."""
    from feedscope.operators import similarity
    return similarity.near_duplicate_groups(_p(spark, base_dir))


# Learned models

def learned_sentiment(spark, base_dir):
    from feedscope.operators import models
    return models.learned_sentiment(_p(spark, base_dir), *_lex(spark, base_dir))


def post_topic_clusters(spark, base_dir):
    from feedscope.operators import models
    return models.post_topic_clusters(_p(spark, base_dir))


def hashtag_sentiment(spark, base_dir):
    """Label counts per hashtag with the lexicon scorer."""
    return sentiment.hashtag_sentiment(_p(spark, base_dir), *_lex(spark, base_dir))


def reposts_per_original_hour(spark, base_dir):
    """Reposts and reposters of each original per UTC hour of post time."""
    return reposts.reposts_per_original_hour(_p(spark, base_dir))


def mention_reciprocity(spark, base_dir):
    """Account pairs that mention each other, with the mentions each way."""
    return content.mention_reciprocity(_p(spark, base_dir))


def activity_subtotals(spark, base_dir):
    """Posts and distinct accounts by day, language and country, with every subtotal."""
    return activity.activity_subtotals(_p(spark, base_dir))


def repost_follower_gain(spark, base_dir):
    """Followers gained by each reposted post's author in the day after its first repost."""
    return snapshots.repost_follower_gain(_p(spark, base_dir))


def hashtag_bursts(spark, base_dir):
    """Periods in which a hashtag was used far more than usual."""
    return bursts.hashtag_bursts(_p(spark, base_dir))


def mention_graph_cores(spark, base_dir):
    """Each account's neighbours and core number in the mention graph."""
    from feedscope.operators import graphs
    return graphs.mention_graph_cores(_p(spark, base_dir))


def active_accounts(spark, base_dir):
    """Stores a sketch of each day's accounts; returns the accounts active in the week and four weeks up to each day."""
    from feedscope.plans.active_accounts import summarise_by_day
    return summarise_by_day(spark, _p(spark, base_dir), fresh_work_dir(spark, "active_accounts"))


def geo_hot_spots(spark, base_dir):
    """Every geotagged point with the hot spot it belongs to."""
    from feedscope.operators import hotspots
    return hotspots.geo_hot_spots(_p(spark, base_dir))


def payload_fields(spark, base_dir):
    """Every field of the raw payloads with its types."""
    from feedscope.sources.fields import payload_fields as fields
    return fields(read_raw_posts(spark, base_dir))


def shareable_posts(spark, base_dir):
    """Writes a copy of the posts without the people behind them; returns it."""
    from feedscope.plans.sharing import write_shareable_posts
    return write_shareable_posts(spark, _p(spark, base_dir), fresh_work_dir(spark, "shareable_posts"))


def restore_encoded_archive(spark, base_dir):
    """Writes raw_posts as the collector's encoded archive, then restores the payloads from its files."""
    from feedscope.sources import encoded
    out = fresh_work_dir(spark, "restore_encoded_archive")
    encoded.write_encoded_archive(read_raw_posts(spark, base_dir), f"{out}/encoded")
    return encoded.restore_encoded_archive(spark, f"{out}/encoded", f"{out}/lines")
