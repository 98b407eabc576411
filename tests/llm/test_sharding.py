"""Shards against the smallest largest shard that any contiguous cut of the same groups allows.  All texts are made up."""

from __future__ import annotations

import collections
import random
import zlib
from functools import lru_cache

import pytest

from ledgerline.llm.sharding import assign_shards, text_group, write_shards


def documents(spark, texts):
    rows = [(k, t, 1, 7, 7, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, size int, shard int, slot int, group string").repartition(3)


def smallest_largest(sizes: list[int], parts: int) -> int:
    """By dynamic programming over all contiguous cuts."""

    @lru_cache(maxsize=None)
    def best(start: int, left: int) -> int:
        if left == 1:
            return sum(sizes[start:])
        return min(max(sum(sizes[start:k]), best(k, left - 1)) for k in range(start, len(sizes) + 1))

    return best(0, parts)


def by_shard(rows):
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    return shards


@pytest.mark.parametrize("parts", [1, 3, 5])
def test_no_cut_has_a_smaller_largest_shard(spark, parts):
    pick = random.Random(parts)
    texts = ["é" * pick.randint(0, 400) + str(k % 50) for k in range(80)] + [None, ""]
    docs = documents(spark, texts)
    groups = collections.Counter()
    for r in docs.select("doc_id", text_group(docs.text).alias("g")).collect():
        groups[r.g] += len((texts[r.doc_id] or "").encode()) + 1
    rows = assign_shards(docs, parts).collect()
    shards = by_shard(rows)
    assert len(rows) == len(texts)
    assert all((r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 1, zlib.crc32((texts[r.doc_id] or "").encode())) for r in rows)
    assert len({(r.shard, texts[r.doc_id] or "") for r in rows}) == len({t or "" for t in texts})
    assert max(sum(r.size for r in own) for own in shards.values()) == smallest_largest([groups[g] for g in sorted(groups)], parts)


def test_a_group_above_an_even_share_is_alone(spark):
    rows = assign_shards(documents(spark, ["the same text"] * 400 + [f"text {k}" for k in range(700)]), 4).collect()
    sizes = sorted(sum(r.size for r in own) for own in by_shard(rows).values())
    assert sizes[3] == 400 * 14
    assert sizes[2] - sizes[0] < 20
    assert len({r.shard for r in rows if r.doc_id < 400}) == 1


def test_few_and_odd_rows(spark):
    assert assign_shards(documents(spark, []).where("doc_id >= 0")).count() == 0
    odd = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None), (2, "")], "doc_id long, text string")
    rows = assign_shards(odd, 16).collect()
    assert len(rows) == 6
    assert len(by_shard(rows)) == 3


def test_written_shards_hold_all_rows(spark, scratch):
    docs = documents(spark, [f"text {k % 90}" for k in range(300)])
    write_shards(docs, f"{scratch}/shards", 4)
    written = spark.read.parquet(f"{scratch}/shards")
    expected = {(r.doc_id, r.shard) for r in assign_shards(docs, 4).collect()}
    assert {(r.doc_id, r.shard) for r in written.collect()} == expected
    assert set(written.columns) == set(docs.columns)
