"""Rule-based document filter with cross-document line frequency.

Two kinds of rule decide whether a document stays:

* **rules on the text itself**: too few words, or most words lying in repeated
  three-word windows;
* **boilerplate**: lines are normalised and hashed, and the documents holding
  each line are counted per host.  A line above the limit is taken out
  of the text; a document left with too small a part of its words is rejected.

A copied document repeats all of its lines, yet it isn't boilerplate.  So each
line is counted together with the words that border it: real boilerplate
turns up between ever different neighbours, while in copies one
pair of neighbours prevails, and such lines stay.

A menu or footer of several lines is judged as a whole, since its inner lines
always have the same neighbours.  Frequent lines in a row form a block, up to
a side on which a line's neighbours vary.  A block is boilerplate if its
neighbours vary on both sides, or on one with the text's start or end on the
other.  Copies with a changed word here and there, or below a menu, have blocks
too, but these end beside neighbours that prevail.

Everything is a column expression or a grouped count.  Counts combine before
the shuffle, so a host with a third of the documents, or a line in all of
them, doesn't burden one task, and no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.jaccard_join import materialized
from ledgerline.llm.text import BLANKS, let, lines, total, words
from ledgerline.operators.joins import broadcast_if_small

SYMBOLS = "#*$%&|<>"
WINDOW = 3


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the filter.

    A line is frequent on a host when more than ``line_docs`` of its documents
    hold it, however many others the host has.  It is boilerplate if no single
    pair of bordering words accounts for more than ``neighbour_share`` of them, or
    if more than ``block_share`` of its places are in blocks of boilerplate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_docs: int = 10
    neighbour_share: float = 0.5
    block_share: float = 0.5
    min_left_percent: int = 20


def repeated_window_words(w: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the array ``w``.

    Windows are hashed, and each hash carries its position in its low bits, so
    one sort of plain numbers brings equal windows together.
    """
    window = F.lit(WINDOW).cast("long")
    slots = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(w).cast("double"))) + 1).cast("long")

    def covered(hashes: Column, m: Column) -> Column:
        keyed = F.sort_array(F.transform(hashes, lambda h, i: h - F.pmod(h, m) + i))
        close = lambda x, other: F.coalesce(x.bitwiseXOR(other).between(F.lit(0), m - 1), F.lit(False))
        near = let(keyed, lambda s: F.filter(s, lambda x, k: close(x, F.get(s, k + 1)) | close(x, F.get(s, k - 1))))
        place = lambda x: F.pmod(x, m).cast("int")
        full = lambda x: F.get(hashes, place(x))
        equal = lambda s: F.filter(s, lambda x, k: F.coalesce(full(x) == full(F.get(s, k + 1)), F.lit(False)) | F.coalesce(full(x) == full(F.get(s, k - 1)), F.lit(False)))
        places = F.sort_array(F.transform(let(near, equal), place))
        return let(places, lambda p: total(F.transform(p, lambda x, k: F.least(window, F.coalesce(F.get(p, k + 1) - x, window)))))

    windows = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return F.when(F.size(w) < WINDOW, F.lit(0).cast("long")).otherwise(let(windows, lambda h: let(slots, lambda m: covered(h, m))))


def text_statistics(text: Column) -> Column:
    """A struct of the counts that the rules on the text itself use."""
    whole = F.coalesce(text, F.lit(""))
    with_word = F.filter(lines(text), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_window_words(w).alias("n_repeat_words"),
        ),
    )


def tidy_lines(text: Column) -> Column:
    """The normalised lines of a text that aren't blank."""
    return F.filter(F.transform(lines(text), lambda x: F.lower(F.btrim(x, F.lit(BLANKS)))), lambda v: v != "")


def line_records(text: Column) -> Column:
    """Each normalised line of a text that isn't blank: hash, words, bordering words, place, and whether it is the first or last."""

    def records(x: Column) -> Column:
        before = lambda i: F.substring_index(F.coalesce(F.get(x, i - 1), F.lit("")), " ", -1)
        after = lambda i: F.substring_index(F.coalesce(F.get(x, i + 1), F.lit("")), " ", 1)
        return F.transform(
            x,
            lambda v, i: F.struct(
                F.xxhash64(v).alias("line"), F.size(words(v)).cast("long").alias("words"), F.xxhash64(before(i), after(i)).alias("border"),
                F.xxhash64(before(i)).alias("before"), F.xxhash64(after(i)).alias("after"),
                i.alias("place"), (i == 0).alias("first"), (i == F.size(x) - 1).alias("last"),
            ),
        )

    return let(tidy_lines(text), records)


def frequent_lines(rows: DataFrame, limits: QualityLimits) -> DataFrame:
    """The (host, line) pairs that more than ``line_docs`` documents hold."""
    records = rows.select("doc_id", "host", F.explode(F.transform(tidy_lines(F.col("text")), lambda v: F.xxhash64(v))).alias("line")).distinct()
    return records.groupBy("host", "line").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") > limits.line_docs).select("host", "line")


def varied_neighbours(placed: DataFrame, limits: QualityLimits) -> DataFrame:
    """Whether each (host, line) pair has no prevailing neighbours: as a pair (``varied``), before and after it."""
    # One row per document and line; the document's first bordering words stand for all.
    records = placed.groupBy("doc_id", "host", "line").agg(F.min(F.struct("border", "before", "after")).alias("b"))
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"b.{side}").alias("value")) for side in ("border", "before", "after")])).alias("s")
    counts = records.select("host", "line", sides).groupBy("host", "line", "s.side", "s.value").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side: F.when(F.col("side") == side, F.col("n"))
    varied = lambda side: F.max(of(side)) <= F.sum(of(side)) * limits.neighbour_share
    return counts.groupBy("host", "line").agg(varied("border").alias("varied"), varied("before").alias("varied_before"), varied("after").alias("varied_after"))


def boilerplate_lines(placed: DataFrame, limits: QualityLimits) -> DataFrame:
    """The (host, line) pairs that are boilerplate.  ``placed`` has every place of the frequent lines."""
    neighbours, _ = broadcast_if_small(materialized(varied_neighbours(placed, limits), "line-neighbours"))
    text = ["doc_id", "text_hash", "host"]
    places = placed.select(*text, "line", "place", "first", "last").distinct().join(neighbours, ["host", "line"])
    in_text = Window.partitionBy(*text).orderBy("place")
    starts = F.col("varied_before") | F.coalesce(F.lag("varied_after").over(in_text) | (F.lag("place").over(in_text) < F.col("place") - 1), F.lit(True))
    blocks = places.withColumn("starts", starts.cast("int")).withColumn("block", F.sum("starts").over(in_text))
    block = Window.partitionBy(*text, "block")
    top = F.min(F.struct("place", "first", "varied_before")).over(block)
    bottom = F.max(F.struct("place", "last", "varied_after")).over(block)
    ends = blocks.withColumn("top", top).withColumn("bottom", bottom)
    varied_top, varied_bottom = F.col("top.varied_before"), F.col("bottom.varied_after")
    enclosed = (varied_top & varied_bottom) | (varied_top & F.col("bottom.last")) | (F.col("top.first") & varied_bottom)
    per_line = ends.groupBy("host", "line").agg(F.max("varied").alias("varied"), F.avg(enclosed.cast("int")).alias("share"))
    return per_line.where(F.col("varied") | (F.col("share") > limits.block_share)).select("host", "line")


def apply_quality_rules(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Statistics and verdict for each row of ``docs`` (``doc_id``, ``text``, ``source`` as the host).

    Null texts count as empty and fail on their length; a null source is a
    host of its own.  Every row has a row in the result, also when its ``doc_id``
    is repeated or null; ``text_hash`` tells such rows apart.  Other columns are ignored.

    Returns ``doc_id``, the statistics, ``base_failed`` (the text's own rules),
    ``boilerplate_words`` (words in lines taken out) and ``kept``.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("source"), F.lit("")).alias("host"))
    stats = rows.select("doc_id", F.xxhash64("text").alias("text_hash"), text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*", "text_hash")

    found = rows.select("doc_id", F.xxhash64("text").alias("text_hash"), "host", F.inline(line_records(F.col("text"))))
    frequent, _ = broadcast_if_small(materialized(frequent_lines(rows, limits), "frequent-lines"))
    placed = materialized(found.join(frequent, ["host", "line"]), "frequent-line-places")
    boilerplate, _ = broadcast_if_small(materialized(boilerplate_lines(placed, limits), "boilerplate-lines"))
    removed = placed.join(boilerplate, ["host", "line"]).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.sum("words").alias("boilerplate_words"))

    too_short = F.col("n_words") < limits.min_words
    repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    left = F.col("n_words") - F.col("boilerplate_words")
    depleted = 100 * left < limits.min_left_percent * F.col("n_words")
    return (
        stats.join(removed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
        .drop("_id", "_hash")
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0).cast("long")))
        .withColumn("base_failed", too_short | repetitive)
        .withColumn("kept", ~(F.col("base_failed") | depleted))
    )
