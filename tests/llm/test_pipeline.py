"""The corpus pipeline on the smallest capture."""

from __future__ import annotations

import random

import corpus_pipeline
from feedscope.llm.blocks import saved
from tests.llm.rows import prose


def test_stages_keep_the_columns_of_documents(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    assert corpus_pipeline.run(spark, folder).where("length > 2048").count() == 0


ODD_COLUMNS = {"kept": "7", "n_bytes": "8L", "perplexity": "9D", "copy": "'x'", "_text": "10", "document": "11", "k1": "12L", "_usual": "13"}


def odd_folder(spark, path, rows) -> str:
    """Made-up documents with null texts and columns named like those the stages use inside."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.selectExpr("*", *[f"{value} AS {name}" for name, value in ODD_COLUMNS.items()]).write.parquet(f"{path}/documents.parquet")
    docs.where("doc_id % 2 = 0").selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_columns_of_any_name_come_through(spark, tmp_path):
    rng = random.Random(1)
    texts = [prose(rng, "en", 60) for _ in range(60)]
    rows = [(i, text, "en", f"s{i % 2}", len(text)) for i, text in enumerate(texts)]
    rows += [rows[3], rows[3], (100, texts[5], None, None, None), (101, None, "en", "s0", None), (102, None, None, "s0", None), (103, "", "en", "s1", 0)]
    folder = odd_folder(spark, tmp_path, rows)
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, saved(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        assert docs.select(*ODD_COLUMNS).distinct().count() == 1
        left.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
    assert {101, 102, 103} <= set(left[0]) and left[0].count(3) == 3
    assert left[1] == sorted({*left[0]} - {100, 102, 103})


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, odd_folder(spark, tmp_path, [])).count() == 0
