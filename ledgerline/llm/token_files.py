"""Token ids of a corpus in packed binary form, in document order.

``write_token_files`` sorts the documents by id into ranges, encodes each
range's texts and writes the ids as records of packed 64-bit words (see
``word_packing``) with the documents' ids and lengths.  The records are rows
of a Parquet table, so Spark's committer makes the write safe to repeat after
a lost executor and any file system that Spark reaches will do.
``read_token_files`` turns records back into ids.

Texts of a language repeat their words, so a worker encodes each distinct
piece of text between single spaces once and looks it up after that.  The
vocabulary's own splitting never joins text across such a space.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.word_packing import Packed, pack, unpack

RECORD_SCHEMA = "file int, record int, doc_ids binary, no_id binary, lengths binary, words binary, offsets binary, escapes binary, n_tokens long"
END_ID = 2
PIECES_PER_TEXT = 1000


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of pieces."""

    def __init__(self, tokenizer_json: str, most_pieces: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that start with a space
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.most_pieces = most_pieces
        self.forget()

    def forget(self) -> None:
        self.pieces, self.ids = pa.array([], pa.large_string()), np.empty(0, np.int32)
        self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, pieces: pa.Array) -> None:
        """Encode new pieces.  Those that start with a space are joined to longer texts, whose ids such tokens cut again."""
        joined = pc.match_substring_regex(pieces, r"^ [^ ]*\S$").to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(pieces), np.int64)
        texts = pieces.filter(pa.array(joined)).to_pylist()
        groups = ["".join(texts[i : i + PIECES_PER_TEXT]) for i in range(0, len(texts), PIECES_PER_TEXT)]
        found = [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)]
        ids = np.concatenate([np.empty(0, np.int32), *found])
        lengths[joined] = np.diff(np.append(np.flatnonzero(self.spaced[ids]), len(ids)))
        others = [x.ids for x in self.tokenizer.encode_batch_fast(pieces.filter(pa.array(~joined)).to_pylist(), add_special_tokens=False)]
        lengths[~joined] = [len(x) for x in others]
        order = np.argsort(~joined, kind="stable")  # as the ids lie: joined pieces first
        starts = np.empty(len(pieces), np.int64)
        starts[order] = len(self.ids) + np.cumsum(lengths[order]) - lengths[order]
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(others), np.int32)])
        self.starts, self.lengths = np.append(self.starts, starts), np.append(self.lengths, lengths)
        self.pieces = pa.concat_arrays([self.pieces, pieces])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of each text's ids."""
        # A space after other white space isn't a border; such texts are encoded whole.
        odd = np.fromiter((re.search(r"\s ", t) is not None for t in texts), bool, len(texts))
        column = pa.array([("" if o else t) for t, o in zip(texts, odd, strict=True)], pa.large_string())
        lists = pc.split_pattern(column, " ")
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        coded = lists.flatten().dictionary_encode()
        first = np.zeros(int(sizes.sum()), np.int64)
        first[np.cumsum(sizes) - sizes] = 1  # every other piece has its space before it
        keys, which = np.unique(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * 2 + first, return_inverse=True)
        words = coded.dictionary.take(pa.array(keys // 2))
        spaced = pc.binary_join_element_wise(pc.if_else(pa.array(keys % 2 == 0), " ", "").cast(pa.large_string()), words, pa.scalar("", pa.large_string()))
        if len(self.pieces) > self.most_pieces:
            self.forget()
        places = pc.index_in(spaced, value_set=self.pieces)
        place = places.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.flatnonzero(place < 0)
        if len(new):  # pieces are distinct, so the new ones get the next places in their order
            place[new] = len(self.pieces) + np.arange(len(new))
            self.learn(spaced.take(pa.array(new)))
        place = place[which]
        lengths = self.lengths[place]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[place] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        counts = np.add.reduceat(lengths, np.cumsum(sizes) - sizes) if len(sizes) else np.empty(0, np.int64)
        if odd.any():
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in np.flatnonzero(odd):
                parts[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.int32)
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, counts


ENCODERS: dict[int, PieceEncoder] = {}


def worker_encoder(tokenizer_json: str) -> PieceEncoder:
    """This worker process's encoder, kept from task to task."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in ENCODERS:
        ENCODERS[key] = PieceEncoder(tokenizer_json)
    return ENCODERS[key]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID, batch_chars: int = 8_000_000) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order to a new table of packed records at ``path``.

    Each document's ids are followed by ``end_id``; null and empty texts have
    only that.  Null ids come first, and rows with equal ids follow each other
    in the order of their texts.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, file, record = worker_encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch["text"].fillna("")
            for _, part in texts.groupby((texts.str.len().cumsum() // batch_chars).to_numpy()):
                ids, counts = encoder.encode(part.tolist())
                ids = np.insert(ids, np.cumsum(counts), end_id)
                packed, doc_ids = pack(ids), batch["doc_id"].loc[part.index]
                yield pd.DataFrame({
                    "file": [file], "record": [record], "doc_ids": [doc_ids.fillna(0).astype("int64").to_numpy().tobytes()], "no_id": [doc_ids.isna().to_numpy().tobytes()],
                    "lengths": [(counts + 1).astype(np.int32).tobytes()], "words": [packed.words.tobytes()], "offsets": [packed.offsets.astype(np.int32).tobytes()],
                    "escapes": [packed.escapes.tobytes()], "n_tokens": [packed.size],
                })
                record += 1

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(encode, RECORD_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, per_document: Callable[[np.ndarray], dict], schema: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and what ``per_document`` makes of its ids.

    ``schema`` names the columns of ``per_document``.  Only the records' sizes are
    added up in one place, file by file.
    """
    records = spark.read.parquet(path)
    sizes = records.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    file_starts = sizes.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("file_start"))
    in_file = Window.partitionBy("file").orderBy("record")
    record_starts = records.select("file", "record", "n_tokens").withColumn("in_file", F.sum("n_tokens").over(in_file) - F.col("n_tokens")).join(file_starts, "file")
    placed = records.join(record_starts.select("file", "record", (F.col("in_file") + F.col("file_start")).alias("start")), ["file", "record"])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = unpack(Packed(np.frombuffer(row.words, np.uint64), np.frombuffer(row.offsets, np.int32), np.frombuffer(row.escapes, np.uint64), row.n_tokens))
                lengths = np.frombuffer(row.lengths, np.int32).astype(np.int64)
                ends = np.cumsum(lengths)
                made = pd.DataFrame([per_document(ids[a:b]) for a, b in zip(ends - lengths, ends, strict=True)])
                doc_ids = pd.Series(np.frombuffer(row.doc_ids, np.int64)).astype("Int64").mask(np.frombuffer(row.no_id, bool))
                yield pd.concat([pd.DataFrame({"doc_id": doc_ids, "start": row.start + ends - lengths, "n_tokens": lengths}), made], axis=1)

    return placed.mapInPandas(decode, f"doc_id long, start long, n_tokens long, {schema}")


def ids_digest(ids: np.ndarray) -> dict:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return {"ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())}
