"""One job per operator over the ``documents`` table of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm import (best_fit_packing, bit_fingerprints, context_tree, language_id, near_duplicates, personal_data,
                           quality_rules, repeated_passages, source_mixing, spot_signatures, trusted_perplexity)


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def context_tree_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document's text, and of the same text under word frequencies."""
    return context_tree.score_texts(read_documents(spark, base_dir))


def tokenizer_file() -> str:
    """The word tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 2,048."""
    return best_fit_packing.pack_documents(read_documents(spark, base_dir), tokenizer_file())


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, learned from the four fifths of documents not held out."""
    docs = read_documents(spark, base_dir)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    found = language_id.identify_language(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, a digest and a list of the personal data in every document."""
    docs = read_documents(spark, base_dir)
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    count = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("exact")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order."""
    return source_mixing.mix_sources(read_documents(spark, base_dir))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint, by which ``spot_signatures.similar_documents`` groups them."""
    return spot_signatures.fingerprint(read_documents(spark, base_dir))


def voted_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents the quality rules keep, and what they counted."""
    return quality_rules.filter_by_rules(read_documents(spark, base_dir))


def trusted_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's perplexity under trusted texts, and whether its language's threshold allows it."""
    return trusted_perplexity.judge_quality(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's class of near duplicates, and how many documents it is linked to."""
    return near_duplicates.link_documents(read_documents(spark, base_dir))


def linked_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near ones it belongs to."""
    return bit_fingerprints.link_fingerprints(read_documents(spark, base_dir))


def texts_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of the rest."""
    found = repeated_passages.remove_repeats(read_documents(spark, base_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
