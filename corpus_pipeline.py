"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents its predecessor
kept and returns those it keeps, with the columns of ``documents``; the last
returns the packing.  ``run`` writes every step's result to the shared scratch
folder and reads it back, so a step never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.jaccard_join import materialized, near_duplicate_components
from ledgerline.llm.line_dedup import drop_shared_lines
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality_classifier import quality_score
from ledgerline.llm.quality_rules import QualityLimits, apply_quality_rules
from ledgerline.llm.text import words
from ledgerline.session import scratch_dir
from ledgerline.sources.files import read_source

LEAST_QUALITY = 0.7


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that are too short, repetitive or mostly boilerplate."""
    rejected = apply_quality_rules(docs).where(~F.col("kept")).select("doc_id", "text_hash").distinct().alias("r")
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.xxhash64("d.text") == F.col("r.text_hash"))
    return docs.alias("d").join(rejected, same, "left_anti").select(docs.columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that the learned rules score below ``LEAST_QUALITY``."""
    return docs.where(quality_score(docs, read_source(spark, sf_dir, "labels")) >= LEAST_QUALITY)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without lines that three documents or more share, but for one of them, which counts these lines in ``n_last``.

    A document that this leaves with fewer words than the quality rules ask for
    goes too, unless it has the last copy of a shared line.
    """
    left = drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    cut_short = (F.col("n_dropped") > 0) & (F.col("n_last") == 0) & (F.size(words(F.col("text"))) < QualityLimits().min_words)
    return left.where(~cut_short).select(*docs.columns, "n_last")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles have a Jaccard similarity of 0.8 or more.

    A document with the last copy of a shared line always stays, so that no
    shared line is lost; in a group without one, the largest id stays.  Rows
    without an id stay, and rows that share one stay or go together.
    """
    last_copies = docs.where("n_last > 0").select("doc_id", F.lit(True).alias("needed")).distinct()
    members = near_duplicate_components(docs).join(last_copies, "doc_id", "left").select("doc_id", "component_id", F.coalesce("needed", F.lit(False)).alias("needed"))
    members = materialized(members, "near-copies")
    chosen = members.groupBy("component_id").agg(F.max(F.struct("needed", "doc_id")).alias("best")).select("best.doc_id")
    copies = members.where("NOT needed").join(chosen, "doc_id", "left_anti").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").drop("n_last")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
