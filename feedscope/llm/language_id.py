"""Names the language of texts, by known words first and by their letters otherwise.

A known word votes with its log frequency in each language.  An unseen word is
judged by its longest character n-grams that occur in known words, then by
shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.session import ship_library

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 5
UNKNOWN = "und"


def words_of(text: str | None) -> Counter:
    """The lower-cased words of a text with a letter in them, counted; signs such as ``½`` are no words."""
    found = Counter(WORD.findall((text or "").lower()))
    return Counter({w: n for w, n in found.items() if w.isalpha() or any(map(str.isalpha, w))})


def grams(word: str, n: int) -> list[str]:
    """Runs of ``n`` characters of the word between its edges; single letters have no edge."""
    marked = f"<{word}>" if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequency of words and n-grams (``order`` 0: words) in each language."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        self.rows: dict[int, dict[str, int]] = {}
        votes = [np.zeros((0, len(self.languages)))]
        for order, part in counts.groupby("order"):
            row, names = pd.factorize(part["gram"])
            n = np.zeros((len(names), len(self.languages)))
            np.add.at(n, (row, np.searchsorted(self.languages, part["lang"])), part["n"])
            first = sum(map(len, votes))
            votes.append(np.log((n + 0.5) / (n.sum(0) + 0.5 * len(names))))
            self.rows[order] = dict(zip(names, range(first, first + len(names))))
        self.votes = np.concatenate(votes)

    def judges(self, word: str) -> list[int]:
        """Rows of ``votes`` that speak for the word: its own, or its longest known n-grams'."""
        if (row := self.rows.get(0, {}).get(word)) is not None:
            return [row]
        for order in range(LONGEST, 0, -1):
            known = self.rows.get(order, {})
            if rows := [known[g] for g in grams(word, order) if g in known]:
                return rows
        return []

    def read(self, text: str | None) -> tuple[str, float]:
        """The text's language and that language's probability."""
        words = words_of(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        rows, weights = [], []
        for word, n in words.items():
            if judges := self.judges(word):
                rows += judges
                weights += [n / len(judges)] * len(judges)
        total = np.array(weights) @ self.votes[rows] if rows else np.zeros(len(self.languages))
        chance = np.exp(total - total.max())
        return self.languages[int(total.argmax())], float(chance.max() / chance.sum())


def fit(labelled: DataFrame, sample_docs: int = 1000) -> LanguageModel:
    """Learns from about ``sample_docs`` documents of each ``lang``, picked by a hash of id and text.

    The sample bounds the model, so every task can hold it.
    """
    ship_library(labelled.sparkSession)
    labelled = labelled.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel(pd.DataFrame({"lang": [], "order": [], "gram": [], "n": []}))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))])
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(place < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words[lang].update(words_of(text))
        for lang, found in words.items():
            for order in range(LONGEST + 1):
                counts: Counter = Counter()
                if order:
                    for word, n in found.items():
                        for gram in grams(word, order):
                            counts[gram] += n
                else:
                    counts = found
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(counts), pa.string()), "order": pa.array([order] * len(counts), pa.int32()),
                    "gram": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

    counts = sample.mapInArrow(count, "lang string, order int, gram string, n long")
    return LanguageModel(counts.groupBy("lang", "order", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score``: each text's language and its probability among the learned ones.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if the model learned no language.  Of equally likely languages the first by
    name is taken.  Every row gives one row.
    """
    ship_library(docs.sparkSession)
    model_ = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model_.value.read(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "lang_pred": pa.array([x for x, _ in found], pa.string()),
                "score": pa.array([x for _, x in found], pa.float64())})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(read, "doc_id long, lang_pred string, score double")
