"""Repeats or thins out documents so that sources reach target shares of the corpus.

Each document gets a number of copies drawn from a Poisson distribution whose
mean is its source's target share over its present share.  The draw inverts the
distribution at a number hashed from the document, so a rerun gives the same
copies.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Means above this are drawn as a sum of equal parts, which keeps exp(-mean) well above 0.
PART_MEAN = 16.0


def uniform(*seeds: Column) -> Column:
    """A number in (0, 1) hashed from the seeds."""
    return (F.call_function("shiftrightunsigned", F.xxhash64(*seeds), F.lit(11)) + 0.5) / float(2**53)


def poisson_steps(mean: Column) -> Column:
    """The distribution's cumulative chances P(X <= 0), P(X <= 1), ... as far as they differ from 1."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    grown = F.aggregate(F.sequence(F.lit(1), last), start, lambda s, k: F.struct(
        (s["p"] * mean / k).alias("p"),
        F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * mean / k)).alias("sums")))
    return grown["sums"]


def source_rates(docs: DataFrame, targets: dict[str, float] | None, temper: float, total: float) -> DataFrame:
    """``source, parts, steps``: how each source's copies are drawn."""
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    if targets is None:
        weight = F.pow("n", F.lit(temper))
    else:
        weight = F.coalesce(F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])[F.col("source")], F.lit(0.0))
    counts = counts.withColumn("weight", weight.cast("double"))
    everything = counts.agg(F.sum("n"), F.sum("weight")).first()
    rows, weights = (float(x or 0) for x in everything)
    mean = F.col("weight") * (total * rows / weights if weights else 0.0) / F.col("n")
    parts = F.greatest(F.ceil(mean / PART_MEAN), F.lit(1)).cast("int")
    return counts.select("source", parts.alias("parts"), poisson_steps(mean / parts).alias("steps"))


def mix_sources(docs: DataFrame, targets: dict[str, float] | None = None, temper: float = 0.5, total: float = 1.0,
                seed: int = 17) -> DataFrame:
    """Copies of ``docs`` with sources in the target proportions, in random order.

    ``targets`` maps sources to weights (a source left out gets none); without
    it a source with n documents weighs n to the power ``temper``.  ``total`` is
    the size of the result as a multiple of the input.  All columns stay as they
    are, and ``copy`` (from 0) is added unless there is one.  Null sources count as a source of their own;
    equal rows get equal numbers of copies; an empty table stays empty.
    """
    rates = source_rates(docs, targets, temper, total).withColumnRenamed("source", "name")
    document = [F.col("document.doc_id"), F.col("document.text")]
    draw = lambda part: F.size(F.filter("steps", lambda step: step < uniform(F.lit(seed), part, *document)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + draw(part))
    drawn = (docs.select(F.struct("*").alias("document")).join(rates, F.col("document.source").eqNullSafe(F.col("name")))
             .select("document", copies.alias("copies")).where(F.col("copies") > 0)
             .select("document", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")))
    extra = [] if "copy" in docs.columns else ["copy"]
    return drawn.orderBy(F.xxhash64(F.lit(seed + 1), "copy", *document)).select("document.*", *extra)
