"""The corpus operators applied to the tables of a folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.class_lm import score_documents
from ledgerline.llm.collocations import collocations
from ledgerline.llm.jaccard_join import near_duplicate_components
from ledgerline.llm.license_scan import scan_licenses
from ledgerline.llm.line_dedup import drop_shared_lines
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality_classifier import score_quality
from ledgerline.llm.quality_rules import apply_quality_rules
from ledgerline.llm.segmentation import digest, sample_segmentations
from ledgerline.llm.sharding import assign_shards
from ledgerline.llm.token_files import ids_digest, read_token_files, write_token_files
from ledgerline.llm.vector_dedup import near_duplicate_vectors
from ledgerline.session import scratch_dir
from ledgerline.sources.files import read_source


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    return apply_quality_rules(read_source(spark, tables, "documents"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence names and notices found in every document."""
    return scan_licenses(read_source(spark, tables, "documents"))


def documents_without_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts of every document and a digest of the text left after line deduplication."""
    cleaned = drop_shared_lines(read_source(spark, tables, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def document_language_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probabilities of every document under single-word and class-based models of the corpus."""
    return score_documents(read_source(spark, tables, "documents"))


def document_token_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place, length and digest, as read back from packed token files.

    ``tokenizers`` is the folder of vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    path = scratch_dir(spark, "token-files")
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_source(spark, tables, "documents"), vocabulary, path)
    return read_token_files(spark, path, ids_digest, "ids_crc32 long")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near copies: three-word shingles, Jaccard similarity of 0.9 or more."""
    return near_duplicate_components(read_source(spark, tables, "documents"), width=3, percent=90)


def document_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is a good one, learned from the labelled documents."""
    return score_quality(read_source(spark, tables, "documents"), read_source(spark, tables, "labels"))


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and group of every embedding: cosine similarity of 0.9 or more."""
    return near_duplicate_vectors(read_source(spark, tables, "embeddings"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 words, sources and copies kept apart."""
    return pack_documents(read_source(spark, tables, "documents"))


def sampled_segmentations(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Two distinct random segmentations of every document, with their scores and digests of their piece ids.

    ``tokenizers`` is the folder of vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(read_source(spark, tables, "documents"), vocabulary, k=2, describe=digest, schema="ids_crc32 long, decodes boolean")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes; equal texts share a shard."""
    placed = assign_shards(read_source(spark, tables, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, by how much more often their words meet than they occur."""
    return collocations(read_source(spark, tables, "documents"))
