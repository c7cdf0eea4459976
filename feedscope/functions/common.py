"""Small helpers shared by the operators: ordered top-k and pattern counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans it as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                rank_col: str = "rank") -> DataFrame:
    """Keeps ranks 1..k inside each group.

    ``row_number`` with a ``<= k`` filter lets Spark insert a per-partition group
    limit before the shuffle, so a hot group sends at most k rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order`` (any one of tied rows).

    Planned as ``row_number() == 1`` with a partial group limit on every map
    task before the shuffle, so a key holding a third of all rows sends one row
    per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def count_matches(df: DataFrame, subject: Column, patterns: Sequence[tuple[str, str]],
                  label_col: str, count_col: str = "n", extra: Column | None = None) -> DataFrame:
    """Rows whose ``subject`` contains each pattern, as one row per label.

    All patterns are counted in a single aggregate over one scan and then
    unpivoted, so the result always has one row per label, zero counts included.
    """
    def hit(pattern: str) -> Column:
        test = subject.contains(pattern)
        return F.coalesce(test if extra is None else test & extra, F.lit(False))

    aggs = [F.count_if(hit(p)).alias(f"c{i}") for i, (_, p) in enumerate(patterns)]
    counts = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(label).alias(label_col), F.col(f"c{i}").alias(count_col))
        for i, (label, _) in enumerate(patterns)]))
    return counts.select(stacked.alias("r")).select("r.*")


def with_share(df: DataFrame, measure: str, out: str = "pct") -> DataFrame:
    """Adds each row's percent of the column total of ``measure``.

    Meant for small results (a top-k, a handful of labels): the total is a
    window over the whole frame, which Spark evaluates in one partition.  An
    all-zero total gives NULL.
    """
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(out, F.when(total != 0, F.col(measure) * 100.0 / total))
