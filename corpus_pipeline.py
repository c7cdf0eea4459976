"""Turns a table of crawled documents into packed training sequences.

Each stage works on all that the one before it kept:

1. drop documents that a model of trusted texts finds unlikely,
2. keep one document of each group of near duplicates,
3. replace personal data and credentials by their kind,
4. repeat or thin out documents so that large sources weigh less,
5. place the tokens in sequences.

``run(spark, folder)`` reads ``documents`` and ``labels`` in the folder.  A stage
takes and returns a DataFrame with the columns of ``documents``, whatever they are
called; the last returns a row for each placed piece.

A null text counts as empty: it is kept by the first stage, and one of all empty texts
is left by the second.  Repeated rows are near duplicates of each other.  An empty
table gives empty sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm import best_fit_packing, near_duplicates, personal_data, source_mixing, trusted_perplexity
from feedscope.llm.blocks import saved
from feedscope.llm.jobs import read_documents, tokenizer_file


def keep_trusted_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity stays within their language's threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return trusted_perplexity.keep_good_documents(docs, labels)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked and ``n_chars`` brought up to date."""
    clean = personal_data.redact(docs, personal_data.fit(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out by their source's weight, in random order."""
    return source_mixing.mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every document's tokens lie in the training sequences."""
    return best_fit_packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_trusted_quality),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mixing", balance_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents; every stage's result is stored before the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
