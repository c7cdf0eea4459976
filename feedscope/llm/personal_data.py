"""Finds personal data and credentials in texts, by labelers whose reliability is learned.

Exact patterns give the spans that always count.  Looser patterns give further
candidates.  Four labelers vote on every candidate or abstain: its format, its
checksum or make-up, a list of known prefixes and endings, and the words before
it.  Expectation-maximisation estimates each labeler's reliability from their
agreement, and a logistic classifier of span features, trained on the resulting
probabilities, decides which further candidates to report.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.session import ship_library

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A run of digits is tried from its start only: a later start can match no more.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Looser patterns; a group marks the span where the match holds more.
LOOSE = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: at | ?\[at\] ?|\(at\))[A-Za-z0-9-]++(?: dot | ?\[dot\] ?|\(dot\))[A-Za-z]{2,}+\b"),
    "card": re.compile(r"(?<![0-9.+-])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{2,7}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "secret": re.compile(r"(?i)(?:password|passwd|pwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?([^\s\"']{6,}+)"
                         r"|(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_-]{16,}+)"),
}
#: Beginnings or endings known for each kind.
KNOWN = {
    "email": re.compile(r"(?:com|org|net|edu|gov|io|de|fr|es|uk)$"),
    "ip": re.compile(r"^(?!0)"),
    "card": re.compile(r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"),
    "phone": re.compile(r"^\+|^\("),
    "secret": re.compile(r"^(?:AKIA|ASIA|ghp_|gho_|sk-|xox[abp]-|AIza)"),
}
#: Words that announce each kind.
CUES = {
    "email": re.compile(r"(?i)mail|contact|write"), "ip": re.compile(r"(?i)\bip\b|host|server|address"),
    "card": re.compile(r"(?i)card|visa|credit|account"), "phone": re.compile(r"(?i)tel|phone|call|mobile|fax"),
    "secret": re.compile(r"(?i)password|passwd|pwd|token|secret|key"),
}
CUE_CHARS = 24


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def exact_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the matches that always count, by start."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            out.append((start, done, "email"))
        else:
            done = at + 1
        at = text.find("@", done)
    out += [(m.start(), m.end(), "ip") for m in IP.finditer(text)
            if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = digits_of(m.group()) if m.end() - m.start() < 40 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), m.end(), "card"))
    out += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits_of(m.group())) <= 15]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def loose_spans(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Further candidates, none overlapping ``taken`` or each other."""
    out = []
    marks = sorted((a, b) for a, b, _ in taken)
    for kind, pattern in LOOSE.items():
        for m in pattern.finditer(text):
            start, end = next((m.span(i) for i in range(1, (pattern.groups or 0) + 1) if m.group(i)), m.span())
            if kind == "secret" and not (re.search("[0-9]", text[start:end]) and re.search("[A-Za-z]", text[start:end])):
                continue
            out.append((start, end, kind))
    kept = []
    i, edge = 0, 0
    for start, end, kind in sorted(out, key=lambda s: (s[0], KINDS.index(s[2]))):
        while i < len(marks) and marks[i][1] <= start:
            i += 1
        if start >= edge and (i == len(marks) or marks[i][0] >= end):
            kept.append((start, end, kind))
            edge = end
    return kept


def votes(text: str, span: tuple[int, int, str], exact: bool) -> tuple[int, int, int, int]:
    """Format, make-up, known endings and cue words: 1 for, -1 against, 0 abstains."""
    start, end, kind = span
    found, digits = text[start:end], digits_of(text[start:end])
    if kind == "card":
        sound = 1 if luhn(digits) else -1
    elif kind == "phone":
        sound = 1 if len(set(digits)) > 2 else -1
    elif kind == "secret":
        sound = 1 if len(set(found)) >= 10 else -1
    else:
        sound = 0
    known = 1 if KNOWN[kind].search(found) else (0 if kind == "secret" else -1)
    cue = 1 if CUES[kind].search(text[max(0, start - CUE_CHARS):start]) else 0
    return 1 if exact else 0, sound, known, cue


def features(text: str, span: tuple[int, int, str]) -> tuple[int, ...]:
    """Small whole numbers: kind, length class, digit share in fifths, case mix, variety of characters."""
    start, end, kind = span
    found = text[start:end]
    digits = sum("0" <= c <= "9" for c in found)
    return (KINDS.index(kind), min(7, len(found) // 6), 5 * digits // len(found),
            (found != found.lower()) + 2 * (found != found.upper()), min(7, len(set(found)) // 3))


def estimate(table: np.ndarray, n: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Each vote pattern's probability of being right, and each labeler's reliability.

    Reliability is the chance that a vote agrees with the truth; abstaining says
    nothing.  Starts from 0.8 and an even prior, and counts each reliability and
    the prior as if seen in ten earlier cases.
    """
    right, prior = np.full(table.shape[1], 0.8), 0.5
    truth = np.full(len(table), 0.5)
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + table @ np.log(right / (1 - right))
        truth = 1 / (1 + np.exp(-odds))
        agree = np.where(table > 0, truth[:, None], 1 - truth[:, None]) * (table != 0) * n[:, None]
        right = np.clip((agree.sum(0) + 8) / (((table != 0) * n[:, None]).sum(0) + 10), 0.55, 0.99)
        prior = np.clip((truth @ n + 5) / (n.sum() + 10), 0.05, 0.95)
    return truth, right


def one_hot(rows: np.ndarray) -> np.ndarray:
    sizes = (len(KINDS), 8, 6, 4, 8)
    return np.concatenate([np.eye(k)[rows[:, i]] for i, k in enumerate(sizes)], 1)


@dataclass
class SpanModel:
    """Reliabilities of the labelers and weights of the span classifier."""

    reliability: np.ndarray
    weights: np.ndarray

    def keeps(self, rows: list[tuple[int, ...]]) -> np.ndarray:
        return one_hot(np.array(rows)) @ self.weights > 0


def fit(docs: DataFrame) -> SpanModel:
    """Learns from the candidates of all documents, counted by votes and features."""
    ship_library(docs.sparkSession)
    names = [f"v{i}" for i in range(4)] + [f"f{i}" for i in range(5)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                text, exact, loose = candidates(text.as_py())
                seen.update(votes(text, s, True) + features(text, s) for s in exact)
                seen.update(votes(text, s, False) + features(text, s) for s in loose)
        columns = zip(*[k + (n,) for k, n in seen.items()]) if seen else [[]] * 10
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*names, "n"])

    schema = ", ".join(f"{c} long" for c in [*names, "n"])
    seen = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, schema)
    # At most 3^4 vote patterns for each of the 7,680 feature values.
    table: pd.DataFrame = seen.groupBy(*names).agg(F.sum("n").alias("n")).toArrow().to_pandas()
    n = table["n"].to_numpy(float)
    truth, reliability = estimate(table[names[:4]].to_numpy(float), n)
    x = one_hot(table[names[4:]].to_numpy(int))
    weights = np.zeros(x.shape[1])
    for _ in range(300):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (n * (truth - chance)) - 0.01 * weights
        weights += slope / (0.25 * len(KINDS) * (x.T @ n) + 1)
    return SpanModel(reliability, weights)


def candidates(text: str | None) -> tuple[str, list, list]:
    text = text or ""
    if not re.search("[0-9@]", text) and "dot" not in text:
        return text, [], []
    exact = exact_spans(text)
    return text, exact, loose_spans(text, exact)


def found_spans(text: str | None, model: SpanModel) -> tuple[list, list]:
    """The exact spans, and all spans to report."""
    text, exact, loose = candidates(text)
    if loose:
        keep = model.keeps([features(text, s) for s in loose])
        loose = [s for s, k in zip(loose, keep) if k]
    return exact, sorted(exact + loose, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id``, ``exact`` and ``spans``: arrays of ``kind, start, end`` in characters, end exclusive.

    A null text counts as empty and has no spans; every row gives one row.
    """
    ship_library(docs.sparkSession)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [found_spans(text.as_py(), model) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | {
                name: pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in f[i]] for f in found], span)
                for i, name in enumerate(("exact", "spans"))})

    kind = "array<struct<kind: string, start: long, end: long>>"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(find, f"doc_id long, exact {kind}, spans {kind}")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with each reported span of ``text`` replaced by its kind, as ``<email>``.

    Where spans overlap, the text they cover together gets the first one's kind.
    Null texts stay null and other columns are untouched.
    """
    ship_library(docs.sparkSession)
    place = docs.columns.index("text")

    def masked(text: str | None) -> str | None:
        out, done = [], 0
        for start, end, kind in found_spans(text, model)[1]:
            if start >= done:
                out += [text[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join([*out, text[done:]]) if out else text

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(place, "text", pa.array([masked(x.as_py()) for x in batch["text"]], batch["text"].type))

    return docs.mapInArrow(mask, docs.schema)
