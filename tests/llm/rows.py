"""Small invented documents for the operators' tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, learn string, key string, links int"
WORDS = {"en": "the of and house river walks slowly morning green paper window table light under stone garden".split(),
         "fr": "le la des maison rivière marche lentement matin vert papier fenêtre table lumière sous pierre jardin".split()}


def prose(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))


def documents(spark, n: int = 60):
    """Prose, copies, near copies, shared passages, nulls in every column, and columns the operators also use inside."""
    rng = random.Random(3)
    rows = [(i, prose(rng, "fr" if i % 3 == 0 else "en", rng.randint(5, 90)), "fr" if i % 3 == 0 else "en") for i in range(n)]
    rows += [(n, rows[1][1], "en"), (n + 1, rows[1][1], "en"), (n + 1, rows[1][1], "en")]
    long = prose(rng, "en", 4000)
    rows += [(n + 2, long, "en"), (n + 3, long[:9000] + " changed " + long[9000:], "en"), (n + 4, "x" * 5000, None)]
    rows += [(n + 5, None, None), (n + 6, "", "en"), (n + 7, " \n\t ", None), (None, "text without an id", "en"), (None, None, None),
             (n + 8, "word", "en"), (n + 9, "12 345 ... !", None), (n + 10, "Ünïcode 🙂 漢字 é\x0bnext\x85line", "fr")]
    return spark.createDataFrame(
        [(i, t, lang, None if k % 7 == 0 else f"s{k % 3 * k % 2}", None if t is None else len(t), "a", "b", k) for k, (i, t, lang) in enumerate(rows)], SCHEMA)


def ordered(rows):
    """Rows sorted with nulls first."""
    return sorted(rows, key=lambda r: [(x is not None, x) for x in r])
