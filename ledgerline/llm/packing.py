"""Packing of documents into training sequences by conflict-constrained best fit.

A sequence (bin) holds a fixed number of tokens.  Each document goes, longest
first, to the fullest bin that has room and no conflict: no document of the
same source and no copy of the same text.  Bins are kept in order of
the room left; each carries a bitmap of its sources and copy clusters, and
the search goes on to roomier bins until one is compatible.

Documents are dealt to tasks by id, so a source or cluster that makes up a
third of the corpus is spread evenly, and bins never span tasks; each task
wastes at most a few bins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import words

ROWS_PER_TASK = 20_000
SEARCH_STEP = 512


def conflict_bits(keys: pd.Series, first: int) -> tuple[np.ndarray, int]:
    """A bit number for each key that occurs twice or more, else -1; and the next free bit."""
    codes, _ = pd.factorize(keys)
    repeated = np.flatnonzero(np.bincount(codes[codes >= 0], minlength=1) > 1)
    bits = np.full(max(len(keys), 1), -1)
    bits[repeated] = first + np.arange(len(repeated))
    return np.where(codes >= 0, bits[codes], -1), first + len(repeated)


def best_fit(lengths: np.ndarray, conflicts: np.ndarray, n_bits: int, capacity: int) -> np.ndarray:
    """The bin of each item.  ``conflicts`` has a row of bit numbers per item, -1 for none; equal bits exclude each other."""
    bins = np.empty(len(lengths), np.int64)
    room = np.zeros(len(lengths), np.int64)
    bitmap = np.zeros((n_bits // 64 + 1, len(lengths)), np.uint64)
    order = np.empty(len(lengths), np.int64)  # bins by room left, tightest first
    sorted_room = np.empty(len(lengths), np.int64)
    n_open = n_bins = 0
    for item in np.argsort(-lengths, kind="stable"):
        need, own = lengths[item], [b for b in conflicts[item] if b >= 0]
        at = int(np.searchsorted(sorted_room[:n_open], need))
        chosen = -1
        while at < n_open and chosen < 0:
            tried = order[at : min(at + SEARCH_STEP, n_open)]
            taken = np.zeros(len(tried), bool)
            for b in own:
                taken |= (bitmap[b // 64, tried] >> np.uint64(b % 64)) & np.uint64(1) == 1
            free = int(taken.argmin())
            if taken[free]:
                at += len(tried)
            else:
                at += free
                chosen = int(order[at])
        if chosen < 0:
            chosen, room[n_bins], n_bins = n_bins, capacity, n_bins + 1
        else:
            order[at : n_open - 1] = order[at + 1 : n_open]
            sorted_room[at : n_open - 1] = sorted_room[at + 1 : n_open]
            n_open -= 1
        bins[item] = chosen
        room[chosen] -= need
        for b in own:
            bitmap[b // 64, chosen] |= np.uint64(1) << np.uint64(b % 64)
        if room[chosen]:
            to = int(np.searchsorted(sorted_room[:n_open], room[chosen], side="right"))
            order[to + 1 : n_open + 1] = order[to:n_open]
            sorted_room[to + 1 : n_open + 1] = sorted_room[to:n_open]
            order[to], sorted_room[to], n_open = chosen, room[chosen], n_open + 1
    return bins


def pack_documents(docs: DataFrame, capacity: int = 2048, length: Column | None = None) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``text``, ``source``) to bins of ``capacity`` tokens.

    ``length`` counts a row's tokens; by default its words.  One end token is added to each,
    so null and empty texts take up one.  A document longer than a bin is cut into pieces; its full
    pieces have bins of their own.  Null sources and null texts conflict with nothing.  Every row
    is packed, also when ids repeat or are null; other columns are ignored.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` and ``length``
    (tokens of the document), ``bin`` and ``bin_start`` (the place in the bin).
    """
    tokens = (length if length is not None else F.size(words(F.col("text")))).cast("long") + 1
    items = docs.select("doc_id", tokens.alias("tokens"), "source", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("cluster"))
    tasks = max(1, -(-docs.count() // ROWS_PER_TASK))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)  # four short columns of some ROWS_PER_TASK rows
        if not held:
            return
        rows = pd.concat(held, ignore_index=True).sort_values(["tokens", "doc_id"], ascending=[False, True], ignore_index=True)
        total = rows["tokens"].to_numpy()
        whole, rest = total // capacity, total % capacity
        by_source, n_bits = conflict_bits(rows["source"], 0)
        by_cluster, n_bits = conflict_bits(rows["cluster"], n_bits)
        open_rows = np.flatnonzero(rest)
        bins = best_fit(rest[open_rows], np.stack([by_source, by_cluster], axis=1)[open_rows], n_bits, capacity)

        full = np.repeat(np.arange(len(rows)), whole)
        piece = np.arange(len(full)) - np.repeat(np.cumsum(whole) - whole, whole)
        of_row, number = np.concatenate([open_rows, full]), np.concatenate([whole[open_rows], piece])
        bin_number = np.concatenate([bins, (bins.max() + 1 if len(bins) else 0) + np.arange(len(full))])
        packed = pd.DataFrame({
            "doc_id": rows["doc_id"].astype("Int64").iloc[of_row].array, "piece": number, "start": number * capacity,
            "length": np.concatenate([rest[open_rows], np.full(len(full), capacity)]), "bin": (TaskContext.get().partitionId() << 32) + bin_number,
        })
        packed["bin_start"] = packed.groupby("bin")["length"].cumsum() - packed["length"]
        yield packed

    dealt = items.repartition(tasks, F.xxhash64("doc_id", "cluster"))
    return dealt.mapInPandas(fill, "doc_id long, piece long, start long, length long, bin long, bin_start long")
