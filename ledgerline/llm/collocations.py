"""Phrases whose words stand together more often than their frequencies suggest.

Texts are lower-cased and cut at punctuation and line ends into pieces; a
phrase is two or three neighbouring words of a piece.  Counting all phrases
exactly takes these steps, each a job over all texts of a language:

1. Texts become word numbers, in chunks with their own vocabularies, and words
   are counted.
2. Candidates grow by the Apriori rule: a phrase can be frequent only if its
   first and last words (then pairs) are.  Hash sums tell which of those
   phrases may be frequent; unequal phrases can share a hash, so a sum is never
   too small and no frequent phrase is missed.
3. The candidates that a chunk holds go into double-array tries of its own.
   NumPy moves all positions of the chunk through a trie together, word by word,
   and counts the states that end a phrase; Spark adds up the chunks.  Each chunk
   is read once, however many candidates the whole corpus has.

Frequencies of the words a task must know are held as bit filters of a fixed
size.  A filter that fills up lets more candidates through, which costs time
and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.double_array import build
from ledgerline.llm.jaccard_join import materialized
from ledgerline.llm.word_codes import MIX, mixed
from ledgerline.session import scratch_dir, setting

CHUNK_BYTES = 5_000_000
FILTER_BITS = 27
FILTER_PARTS = 64
PHRASES_PER_TRIE = 500_000
LONGEST = 3
NO_LANGUAGE = "und"
# A-Z to a-z; each of .,;:!? and the line ends to a newline, the border of pieces; tab to space.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")


def word_numbers(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as places in a vocabulary, -1 between pieces; and the vocabulary."""
    data = np.frombuffer(b"\n".join(texts).translate(FOLDED), np.uint8)
    inside = (data != 32) & (data != 10)
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    letters = data[inside]
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    piece = np.cumsum(data == 10, dtype=np.int32)[starts]
    borders = np.flatnonzero(np.diff(piece)) + 1
    return np.insert(words.indices.to_numpy(zero_copy_only=False).astype(np.int32), borders, -1), words.dictionary


def chunked_words(docs: DataFrame) -> DataFrame:
    """``docs`` (``text``, ``lang``) as chunks of one language: word numbers, and the vocabulary's words, hashes and counts."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch.column("text").filter(pc.equal(langs.indices, k)).cast(pa.binary())
                seed = pd.util.hash_array(np.array([lang], object), categorize=False)[0]
                chunk_of = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1) // CHUNK_BYTES
                borders = [0, *(np.flatnonzero(np.diff(chunk_of)) + 1).tolist(), len(texts)]
                for start, end in pairwise(borders):
                    codes, words = word_numbers(texts.slice(start, end - start).to_pylist())
                    hashes = mixed(pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) * MIX + seed) if len(words) else np.empty(0, np.uint64)
                    counts = np.bincount(codes[codes >= 0], minlength=len(words))
                    whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                    columns = [pa.array([lang]), pa.array([codes.tobytes()]), whole(words), whole(pa.array(hashes.view(np.int64))), whole(pa.array(counts, pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "codes", "words", "hashes", "counts"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    chunks = texts.mapInArrow(encode, "lang string, codes binary, words array<string>, hashes array<long>, counts array<long>")
    path = scratch_dir(docs.sparkSession, "word-chunks")
    chunks.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def one_chunk_at_a_time(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs that run meanwhile hand chunks to Python one by one: a chunk is a single row, but a large one."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(CHUNK_BYTES // 10))


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bit for every remainder by ``2 ** FILTER_BITS`` that a row of ``hashes`` (``hash``) has."""
    size = 2**FILTER_BITS // FILTER_PARTS

    def set_bits(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(size, bool)
        bits[rows["place"].to_numpy() % size] = True
        return pd.DataFrame({"part": [rows["place"].iloc[0] // size], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    places = hashes.select(F.col("hash").bitwiseAND(F.lit(2**FILTER_BITS - 1)).alias("place")).distinct()
    bits = np.zeros((FILTER_PARTS, size // 8), np.uint8)
    for r in places.groupBy(F.floor(F.col("place") / size)).applyInPandas(set_bits, "part long, bits binary").collect():
        bits[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return bits.ravel()


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(2**FILTER_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return mixed(hashes * MIX + words)


def phrases_of(row, width: int, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chunk's phrases of ``width`` words whose parts pass the filter ``shorter``: first places, hashes, and the words' hashes by place."""
    codes = np.frombuffer(row.codes, np.int32)
    hashes = np.asarray(row.hashes, np.int64).view(np.uint64)
    words = hashes[codes] if len(hashes) else np.empty(0, np.uint64)
    at = np.flatnonzero(codes >= 0)
    if width == 2:
        at = at[passes(shorter, words[at])]
    else:
        at = at[at + 1 < len(codes)]
        at = at[codes[at + 1] >= 0]
        at = at[passes(shorter, longer(words[at], words[at + 1]))]
    at = at[np.flatnonzero(np.diff(at) == 1)]  # the part that starts one word later passes too
    own = words[at]
    for k in range(1, width):
        own = longer(own, words[at + k])
    return at, own, words


def maybe_frequent(chunks: DataFrame, width: int, shorter: Broadcast, least: int) -> DataFrame:
    """Hashes of the phrases of ``width`` words that may occur ``least`` times."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found, n = np.unique(phrases_of(row, width, shorter.value)[1], return_counts=True)
                yield pd.DataFrame({"hash": found.view(np.int64), "n": n})

    counted = chunks.select("codes", "hashes").mapInPandas(count, "hash long, n long")
    return counted.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def count_candidates(chunks: DataFrame, filters: list[Broadcast]) -> DataFrame:
    """How often each phrase that passes the filters occurs: ``width``, ``h1``, ``h2``, ``h3`` (word hashes, 0 after the end), ``n``.

    ``filters`` has one for each number of words, from 1 on.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                codes = np.append(np.frombuffer(row.codes, np.int32), np.full(LONGEST, -1, np.int32))
                sequences = []
                for width in range(2, LONGEST + 1):
                    at, hashes, _ = phrases_of(row, width, filters[width - 2].value)
                    first = np.unique(hashes, return_index=True)[1]
                    at = at[first[passes(filters[width - 1].value, hashes[first])]]
                    sequences.append(np.stack([codes[at + k] if k < width else np.full(len(at), -1, np.int32) for k in range(LONGEST)], axis=1))
                sequences = np.concatenate(sequences)
                words = np.append(np.asarray(row.hashes, np.int64), 0)  # the last for places after a phrase's end
                for start in range(0, len(sequences), PHRASES_PER_TRIE):
                    part = sequences[start : start + PHRASES_PER_TRIE]
                    columns = {f"h{k + 1}": words[part[:, k]] for k in range(LONGEST)}
                    yield pd.DataFrame({"width": (part >= 0).sum(axis=1)} | columns | {"n": occurrences(part, codes, len(words))})

    counted = chunks.select("codes", "hashes").mapInPandas(count, "width int, h1 long, h2 long, h3 long, n long")
    return counted.groupBy("width", "h1", "h2", "h3").agg(F.sum("n").alias("n"))


def occurrences(sequences: np.ndarray, codes: np.ndarray, items: int) -> np.ndarray:
    """How often each of the distinct ``sequences`` stands in ``codes``, which ends with ``LONGEST`` borders."""
    trie, last = build(sequences, items)
    phrase = np.full(len(trie.base), -1, np.int32)  # of each state that ends one
    phrase[last] = np.arange(len(last))
    total = np.zeros(len(last), np.int64)
    at = np.flatnonzero(codes >= 0)
    states = np.zeros(len(at), np.int64)
    for k in range(LONGEST):
        item = codes[at + k]
        states = np.where(item >= 0, trie.step(states, np.maximum(item, 0)), -1)
        at, states = at[states >= 0], states[states >= 0]
        ended = phrase[states]
        total += np.bincount(ended[ended >= 0], minlength=len(total))
    return total


def cut_score(whole: str, left: str, right: str) -> Column:
    """``floor(1000000 * whole * whole / (left * right))``, exact also beyond 64 bits."""
    return F.expr(f"CAST(1000000 AS DECIMAL(7,0)) * CAST({whole} AS DECIMAL(15,0)) * CAST({whole} AS DECIMAL(15,0)) div (CAST({left} AS DECIMAL(18,0)) * CAST({right} AS DECIMAL(18,0)))")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``text``, ``lang``).

    A phrase of two or three words counts if it occurs ``least`` times.  Each cut
    into two parts has the score a * a / (l * r) in millionths, of the frequencies
    of the whole and the parts; the cut with the lowest counts, the first of
    equals.  A phrase is left out if a longer one that holds it is at least
    ``covered_percent`` as frequent.  Null texts are empty; null languages are
    ``und``; repeated rows count each time; other columns are ignored.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the
    language's words) and ``score``.
    """
    share = docs.sparkSession.sparkContext.broadcast
    chunks = chunked_words(docs)
    each = chunks.select("lang", F.explode(F.arrays_zip("words", "hashes", "counts")).alias("w")).select("lang", "w.*")
    words = materialized(each.groupBy("lang", F.col("words").alias("word")).agg(F.first("hashes").alias("hash"), F.sum("counts").alias("n")), "words")
    frequent = words.where(F.col("n") >= least)

    filters = [share(hash_filter(frequent))]
    with one_chunk_at_a_time(docs.sparkSession):
        for width in range(2, LONGEST + 1):
            filters.append(share(hash_filter(maybe_frequent(chunks, width, filters[-1], least))))
        counted = materialized(count_candidates(chunks, filters).where(F.col("n") >= least), "phrase-counts")

    word = lambda k: frequent.select(F.col("hash").alias(f"h{k}"), F.col("word").alias(f"word{k}"), F.col("n").alias(f"f{k}"), *(["lang"] if k == 1 else []))
    pairs = counted.where("width = 2").drop("width", "h3").withColumnRenamed("n", "a").join(word(1), "h1").join(word(2), "h2")
    pairs = materialized(pairs, "pairs")
    second = pairs.select(F.col("h1").alias("h2"), F.col("h2").alias("h3"), F.col("a").alias("f23"), F.col("word2").alias("word3"), F.col("f2").alias("f3"))
    triples = counted.where("width = 3").drop("width").withColumnRenamed("n", "whole").join(pairs, ["h1", "h2"]).join(second, ["h2", "h3"])
    cut = lambda whole, left, right, k: F.struct(cut_score(whole, left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
    triples = materialized(triples.withColumn("cut", F.least(cut("whole", "f1", "f23", 1), cut("whole", "a", "f3", 2))), "triples")

    holders = triples.select("h1", "h2", "whole").unionByName(triples.select(F.col("h2").alias("h1"), F.col("h3").alias("h2"), "whole"))
    largest = holders.groupBy("h1", "h2").agg(F.max("whole").alias("holder"))
    free = pairs.join(largest, ["h1", "h2"], "left").where(100 * F.coalesce("holder", F.lit(0)) < covered_percent * F.col("a"))
    listed = free.select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", cut("a", "f1", "f2", 1).alias("cut")).unionByName(
        triples.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.col("whole").alias("a"), "cut")
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = listed.withColumn("rank", rank).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
