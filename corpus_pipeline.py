"""From crawled documents to a mixed training corpus, in stages that each store their result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.llm.decontamination import find_contamination
from sunledger.llm.mixing import mix_sources
from sunledger.llm.near_duplicates import group_near_duplicates
from sunledger.llm.quality_rules import apply_quality_rules
from sunledger.llm.tables import read_table, stored
from sunledger.llm.toxicity import toxicity_tagger


def _with_ids(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is among ``verdicts``; a null id matches a null one."""
    ids = verdicts.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def keep_by_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return _with_ids(docs, apply_quality_rules(docs).where("kept"))


def keep_harmless(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a toxic span."""
    tagged = toxicity_tagger(docs, read_table(spark, tables, "labels"))
    return docs.where(tagged("text")["toxicity"] < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Of several rows with that id, one stays. Rows without an id all stay: nothing tells
    which of them is the first.
    """
    kept = _with_ids(docs, group_near_duplicates(docs).where("component_id is null or doc_id = component_id"))
    same_id = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    numbered = kept.select(F.struct("*").alias("doc"), F.when(F.col("doc_id").isNotNull(), F.row_number().over(same_id)).otherwise(1).alias("number"))
    return numbered.where("number = 1").select("doc.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    return _with_ids(docs, find_contamination(docs, read_table(spark, tables, "benchmark")).where("not contaminated"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, sources interleaved by target weight."""
    return mix_sources(docs)


#: (name, function) of each stage; a function takes (spark, docs, tables).
STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_by_quality_rules),
    ("toxicity", keep_harmless),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the last result."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
