"""Even shards of a corpus that never part equal texts.

Documents are ordered by a hash of their text, so equal texts are neighbours
and form one group.  Shards are contiguous ranges of that order.  The largest
shard is as small as any such cut allows: a binary search finds the smallest
capacity for which filling shards greedily needs no more than the wanted
number, and the cuts are made under that capacity, each as near to an even
share as it permits.

The search needs the sizes of hash ranges, not of single groups.  Spark adds
up sizes in some thousand ranges of hashes; wherever a cut would fall inside a
range that holds more than one group, that range is split into 64 and added up
again.  After a few passes every cut lies between two groups, and the result
equals that of a search over all groups.

A group larger than an even share (one text may make up a third of a corpus)
gets a shard of its own, and the others are balanced among themselves.  A
document's shard follows from the hash of its text alone, so nothing is joined.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.jaccard_join import materialized

SPLIT_BITS = 6
LOWEST_HASH = -(2**63)
ROWS_PER_SLOT_RANGE = 500_000


def text_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 and one for its end; null counts as empty."""
    return (F.octet_length(F.encode(F.coalesce(text, F.lit("")), "UTF-8")) + 1).cast("long")


def text_group(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


@dataclass
class HashRange:
    """The groups whose hashes start with the ``bits`` bits of ``prefix``."""

    bits: int
    prefix: int
    size: int
    single: bool

    @property
    def start(self) -> int:
        return self.prefix << (64 - self.bits)


def range_sizes(groups: DataFrame, split: list[tuple[int, int]]) -> list[HashRange]:
    """The sizes of the 64 parts of each range in ``split`` (``bits``, ``prefix``); empty parts are left out."""
    bits = F.lit(None).cast("int")
    for b in sorted({b for b, _ in split}):
        bits = F.when(F.shiftright("group", 64 - b).isin([p for own, p in split if own == b]), F.lit(b + SPLIT_BITS)).otherwise(bits)
    part = groups.withColumn("bits", bits).where("bits IS NOT NULL").withColumn("prefix", F.expr("shiftright(`group`, 64 - bits)"))
    sums = part.groupBy("bits", "prefix").agg(F.sum("size").alias("size"), (F.min("group") == F.max("group")).alias("single"))
    return [HashRange(r["bits"], r["prefix"], r["size"], r["single"]) for r in sums.collect()]


@dataclass
class CutSearch:
    """Cuts of a row of ranges into ``shards``; ``unsure`` collects ranges that a cut may have to enter."""

    ranges: list[HashRange]
    shards: int
    unsure: set[int] = field(default_factory=set)

    def __post_init__(self) -> None:
        self.ends = np.concatenate([[0], np.cumsum([r.size for r in self.ranges], dtype=np.int64)])
        self.total = int(self.ends[-1])

    def border(self, position: int, after: bool = False) -> int:
        """The last border up to ``position``, or the first from there on."""
        i = int(np.searchsorted(self.ends, position, "right")) - 1
        if self.ends[i] == position or i == len(self.ranges):
            return int(self.ends[i])
        if not self.ranges[i].single:
            self.unsure.add(i)
        return int(self.ends[i + after])

    def fits(self, capacity: int) -> bool:
        at = 0
        for _ in range(self.shards):
            at = self.border(at + capacity)
        return at >= self.total

    def smallest_capacity(self) -> int:
        low = -(-self.total // self.shards)
        high = low + max((r.size for r in self.ranges), default=0)
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.fits(middle) else (middle + 1, high)
        return low

    def cuts(self) -> list[int]:
        """Where each shard but the first starts, in sizes from the beginning."""
        capacity = self.smallest_capacity()
        earliest = [self.total]
        for _ in range(self.shards - 1):
            earliest.append(self.border(max(earliest[-1] - capacity, 0), after=True))
        found, at = [], 0
        for k in range(1, self.shards):
            even = self.border(k * self.total // self.shards)
            at = min(max(even, earliest[self.shards - k]), self.border(at + capacity))
            found.append(at)
        return found


def shard_starts(groups: DataFrame, shards: int) -> list[tuple[int, int]]:
    """Which shard (second) holds the groups from which hash on (first), up to the next entry.

    ``groups`` has the columns ``group`` (a hash) and ``size``; rows of a group may be many.
    """
    first = 2 ** (SPLIT_BITS - 1)
    ranges = range_sizes(groups, [(SPLIT_BITS, p) for p in range(-first, first)])
    while True:
        # Groups above an even share of what is left, largest first, have shards of their own.
        own, rest, unsure = [], sum(r.size for r in ranges), set()
        for r in sorted(ranges, key=lambda r: -r.size):
            if len(own) + 1 >= shards or r.size * (shards - len(own)) <= rest:
                break
            if not r.single:
                unsure.add((r.bits, r.prefix))
                continue
            own.append(r)
            rest -= r.size
        alone = {r.start for r in own}
        ranges.sort(key=lambda r: r.start)
        shared = [r for r in ranges if r.start not in alone]
        search = CutSearch(shared, shards - len(own))
        cuts = search.cuts()
        unsure |= {(shared[i].bits, shared[i].prefix) for i in search.unsure}
        if not unsure:
            break
        ranges = [r for r in ranges if (r.bits, r.prefix) not in unsure] + range_sizes(groups, sorted(unsure))

    shard_of = {r.start: k for k, r in enumerate(own)}
    shard_of |= {r.start: len(own) + int(np.searchsorted(cuts, end, "right")) for r, end in zip(shared, search.ends[:-1].tolist(), strict=True)}
    starts: list[tuple[int, int]] = []
    for r in ranges:
        if not starts or starts[-1][1] != shard_of[r.start]:
            starts.append((r.start if starts else LOWEST_HASH, shard_of[r.start]))
    return starts or [(LOWEST_HASH, 0)]


def shard_column(group: Column, starts: list[tuple[int, int]]) -> Column:
    """The shard of each group."""
    passed = sum((F.when(group >= start, 1).otherwise(0) for start, _ in starts[1:]), F.lit(1))
    return F.element_at(F.array(*[F.lit(shard) for _, shard in starts]), passed.cast("int"))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The shard and slot of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``size`` (see ``text_size``), ``text_crc32``, ``shard``
    (from 0) and ``slot``, the place in the shard without gaps.  Slots follow a
    hash of the id, so a shard's documents are mixed, whatever their order in
    the table.  Null and empty texts are one group.  Repeated and null ids are
    rows like others; further columns are ignored.  With fewer groups than
    shards, some shards stay empty.
    """
    text = F.col("text")
    rows = materialized(
        docs.select("doc_id", text_size(text).alias("size"), F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"), text_group(text).alias("group"), F.xxhash64("doc_id").alias("mixed")),
        "shard-sizes",
    )
    placed = rows.withColumn("shard", shard_column(F.col("group"), shard_starts(rows, shards)))

    # Slots are numbered within ranges of the mixed order, each small enough for a task, and shifted by the ranges before.
    bits = 1 + (rows.count() // ROWS_PER_SLOT_RANGE).bit_length()
    placed = placed.withColumn("range", F.shiftright("mixed", 64 - bits))
    before = Window.partitionBy("shard").orderBy("range")
    offsets = placed.groupBy("shard", "range").count().select("shard", "range", (F.sum("count").over(before) - F.col("count")).alias("offset"))
    in_range = F.row_number().over(Window.partitionBy("shard", "range").orderBy("mixed", "doc_id", "group")) - 1
    numbered = placed.withColumn("place", in_range).join(offsets, ["shard", "range"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).cast("long").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write ``docs`` with all columns to new Parquet folders ``shard=<n>`` at ``path``."""
    group = text_group(F.col("text"))
    starts = shard_starts(docs.select(group.alias("group"), text_size(F.col("text")).alias("size")), shards)
    docs.drop("shard").withColumn("shard", shard_column(group, starts)).write.partitionBy("shard").parquet(path)
