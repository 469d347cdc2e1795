"""Jobs that apply the operators to whole tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.decontamination import find_contamination
from sunledger.llm.language_model import score_language
from sunledger.llm.lexical_search import search_documents
from sunledger.llm.line_quality import score_quality
from sunledger.llm.main_text import extract_main_text
from sunledger.llm.mixing import mix_sources
from sunledger.llm.near_duplicates import group_near_duplicates
from sunledger.llm.quality_rules import apply_quality_rules
from sunledger.llm.secret_scan import KINDS, find_secrets, label_samples, learn_log_ratios
from sunledger.llm.tables import read_table
from sunledger.llm.token_counts import count_tokens
from sunledger.llm.toxicity import tag_toxicity
from sunledger.llm.url_filters import filter_urls


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _predictions(scored: DataFrame, score: str, threshold: float) -> DataFrame:
    """Scores with the fold of each document and the label that they predict."""
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), F.col(score).alias("score"), (F.col(score) >= threshold).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return apply_quality_rules(read_table(spark, tables, "documents"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    labelled = read_table(spark, tables, "labels").where(~_held_out(5, 0))
    return _predictions(tag_toxicity(read_table(spark, tables, "documents"), labelled), "toxicity", 0.5)


def line_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    labelled = read_table(spark, tables, "labels").where(~_held_out(5, 0))
    return _predictions(score_quality(read_table(spark, tables, "documents"), labelled), "line_quality", 0.3)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group of every document by pairs of words, and whether it stands for its group."""
    groups = group_near_duplicates(read_table(spark, tables, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in an order that interleaves their sources by target weight."""
    return mix_sources(read_table(spark, tables, "documents"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that repeat benchmark items, with a digest of those items."""
    found = find_contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    scored = score_language(read_table(spark, tables, "documents"), ~_held_out(7, 2), ranks)
    return scored.select("doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its address and its aliases."""
    return filter_urls(read_table(spark, tables, "pages"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, tables, "pages"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document under the byte-level vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables, "documents"), vocabulary)


def lexical_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return search_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def secret_columns(found: DataFrame) -> DataFrame:
    """Counts, texts and a digest of the spans of each document."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document; the models of random strings learn from all documents."""
    documents = read_table(spark, tables, "documents")
    return secret_columns(find_secrets(documents, learn_log_ratios(label_samples(documents))))
