"""Removal of lines that many documents share, as keep bitmaps per document.

A line's key is the line without blanks at its ends, in ASCII lower case.  A
long enough key held by three documents or more stays only in the
document with the largest id; the others lose all their lines with that key.

Only hashes travel, never lines: they are range-partitioned with a secondary
sort by document, newest first, and decisions are streamed off that order.  A
line found in a third of all documents would fill one range, so each key is
first dealt into ``SPREAD`` parts by document.  A document that isn't among
the newest three of its part has three newer holders or more before it, so it
loses the line at once; the newest three of each part meet in a second, small
pass over the whole key.

The result per document is a run-length-coded bitmap: the line numbers at
which keeping turns off and on again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import BLANKS, ascii_lower, let, lines

MIN_KEY_CHARS = 20
MIN_DOCS = 3
SPREAD = 32


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def flip_positions(dropped: Column) -> Column:
    """Sorted dropped line numbers as a run-length-coded keep bitmap: first dropped, first kept again, ..."""
    starts = lambda p: F.filter(p, lambda x, i: F.coalesce(F.get(p, i - 1) != x - 1, F.lit(True)))
    ends = lambda p: F.transform(F.filter(p, lambda x, i: F.coalesce(F.get(p, i + 1) != x + 1, F.lit(True))), lambda x: x + 1)
    return let(dropped, lambda p: F.sort_array(F.concat(starts(p), ends(p))))


def kept_lines(all_lines: Column, flips: Column) -> Column:
    """The lines that a keep bitmap leaves."""
    pieces = lambda x, e: F.transform(
        F.sequence(F.lit(0), F.size(e) - 2, F.lit(2)),
        lambda k: F.slice(x, F.get(e, k) + 1, F.get(e, k + 1) - F.get(e, k)),
    )
    edges = lambda x: F.concat(F.array(F.lit(0)), flips, F.array(F.size(x)))
    return let(all_lines, lambda x: F.flatten(let(edges(x), lambda e: pieces(x, e))))


def line_keep_bitmaps(docs: DataFrame) -> DataFrame:
    """Keep bitmaps of the documents that hold shared lines.

    Returns ``doc_id``, ``text_hash`` (which tells apart rows that share an
    id), ``flips`` (see ``flip_positions``), ``n_dropped``, and ``n_last``: the
    shared lines that stay in this document only.
    """
    hashed = F.transform(
        lines(F.col("text")),
        lambda x, i: let(line_key(x), lambda k: F.struct(i.alias("position"), (F.length(k) >= MIN_KEY_CHARS).alias("long"), F.xxhash64(k).alias("key"), F.xxhash64(F.lit(1), k).alias("key2"))),
    )
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(F.filter(hashed, lambda x: x["long"]))).drop("long")
    parted = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)))

    newest = F.col("doc_id").desc_nulls_last()
    in_part = Window.partitionBy("key", "key2", "part").orderBy(newest)
    first_pass = parted.repartitionByRange("key", "key2", "part").withColumn("rank", F.dense_rank().over(in_part))

    # One row for each holder and its lines, so a line repeated within a document stays one row.
    ranked = first_pass.groupBy("key", "key2", "part", "rank", "doc_id", "text_hash").agg(F.collect_set("position").alias("positions"))
    whole_key = Window.partitionBy("key", "key2")
    top = ranked.where(F.col("rank") <= MIN_DOCS).withColumn("place", F.dense_rank().over(whole_key.orderBy(newest)))
    shared = top.withColumn("holders", F.max("place").over(whole_key)).where(F.col("holders") >= MIN_DOCS)
    lost_early = ranked.where(F.col("rank") > MIN_DOCS)
    decided = lost_early.withColumn("last", F.lit(False)).unionByName(shared.withColumn("last", F.col("place") == 1).select(*lost_early.columns, "last"))
    by_row = decided.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.flatten(F.collect_list(F.when(~F.col("last"), F.col("positions"))))).alias("dropped"),
        F.sum(F.when(F.col("last"), F.size("positions")).otherwise(0)).alias("n_last"),
    )
    return by_row.select("doc_id", "text_hash", flip_positions(F.col("dropped")).alias("flips"), F.size("dropped").cast("long").alias("n_dropped"), "n_last")


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with shared lines removed from ``text``.

    Adds ``n_lines`` (before), ``n_dropped`` and ``n_last`` (shared lines that
    now stand in this document only); other columns pass through.  A null text
    counts as one empty line and comes back empty.  Rows that share a
    ``doc_id`` count as one holder of a line, and a null id as the oldest.
    """
    lost = line_keep_bitmaps(docs).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("flips").alias("_flips"), F.col("n_dropped").alias("_dropped"), F.col("n_last").alias("_last"))
    same_row = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    before = lines(F.col("text"))
    after = F.when(F.col("_flips").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept_lines(before, F.col("_flips")), "\n"))
    return (
        docs.join(lost, same_row, "left")
        .withColumn("n_lines", F.size(before).cast("long"))
        .withColumn("n_dropped", F.coalesce("_dropped", F.lit(0).cast("long")))
        .withColumn("n_last", F.coalesce("_last", F.lit(0).cast("long")))
        .withColumn("text", after)
        .drop("_id", "_hash", "_flips", "_dropped", "_last")
    )
