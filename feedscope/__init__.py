"""Spark analytics over a captured social-media feed.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own functions, so the same code runs on a laptop or a cluster.
Sub-packages:

* ``sources``   - the post schema, table readers, raw-line parsing, file sinks
* ``functions`` - column expressions shared by operators (event time, text, sentiment)
* ``operators`` - the analyses: accounts, hashtags, content, activity, geography,
                  sentiment, reposts, graphs, word counts
* ``plans``     - multi-step batch jobs: ingest, reports, exports, incremental upserts
* ``streaming`` - Structured Streaming jobs over the live feed
"""

__version__ = "0.1.0"
