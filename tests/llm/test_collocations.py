"""Phrases against a count of all phrases in plain Python, and tries against dictionaries.  All texts are made up."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pandas as pd
import pytest

from ledgerline.llm import collocations as C
from ledgerline.llm.double_array import build

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "text string, lang string, doc_id long, n long, word string"


def all_phrases(rows, least, top):
    frequencies, found = collections.defaultdict(collections.Counter), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                frequencies[lang or "und"].update(zip(*[words[i:] for i in range(k)], strict=False))
    for lang, f in frequencies.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = collections.Counter()
        for p, a in phrases.items():
            if len(p) == 3:
                inside[p[:2]], inside[p[1:]] = max(inside[p[:2]], a), max(inside[p[1:]], a)
        ranked = []
        for p, a in phrases.items():
            if len(p) == 3 or 2 * inside[p] < a:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        found += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


def corpus():
    pick = random.Random(8)
    words = ["New", "York", "Élan", "vital", "\x1f", "ÉCOLE", "a", "b"] + [f"w{k}" for k in range(40)]
    fixed = ["New York City", "élan vital", "a b a b a", "x y z"]
    text = lambda: "".join((pick.choice(fixed) if pick.random() < 0.2 else pick.choice(words)) + pick.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\x0b"]) for _ in range(pick.randint(0, 60)))
    rows = [(text(), pick.choice(["en", "en", "fr", None, "und"])) for _ in range(300)]
    return [*rows, (None, "en"), ("", "xx"), (" .. ", None), ("a b " * 40_000, "fr"), *[("same text twice", "en")] * 12]


@pytest.mark.parametrize("top", [7, 2000])
def test_phrases_equal_a_count_of_all(spark, monkeypatch, top):
    monkeypatch.setattr(C, "PHRASES_PER_TRIE", 100)  # several tries
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, 1, "x") for r in rows], SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in C.collocations(docs, least=5, top=top).collect())
    assert found == all_phrases(rows, 5, top)
    assert len(found) > 20


def test_number_of_jobs_does_not_grow_with_the_phrases(spark, monkeypatch):
    docs = spark.createDataFrame([(*r, 1, 1, "x") for r in corpus()], SCHEMA).repartition(3)
    written = []
    monkeypatch.setattr(C, "materialized", lambda df, purpose, write=C.materialized: written.append(purpose) or write(df, purpose))
    for phrases in (10_000, 20):
        monkeypatch.setattr(C, "PHRASES_PER_TRIE", phrases)
        C.collocations(docs, least=5)
    assert written[: len(written) // 2] == written[len(written) // 2 :]


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([("one two", "en", 1, 1, "x"), (None, None, None, 1, "x")], SCHEMA)
    assert C.collocations(docs).count() == 0
    assert C.collocations(docs.where("doc_id > 5")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    pick = random.Random(2)
    rows = []
    for _ in range(300):
        a = pick.randint(10, 10**13)
        rows.append((a, a + pick.randint(0, 10 ** pick.randint(1, 13)), a + pick.randint(0, 10 ** pick.randint(1, 13))))
    rows += [(3 * 10**12, 3 * 10**12, 3 * 10**12), (10**13 - 1, 10**13, 10**13)]
    for r in spark.createDataFrame(rows, "a long, l long, r long").withColumn("score", C.cut_score("a", "l", "r")).collect():
        assert r.score == 10**6 * r.a * r.a // (r.l * r.r)


@pytest.mark.parametrize(("rows", "items"), [(0, 1), (1, 1), (300, 20), (20_000, 5000)])
def test_tries_know_their_sequences_only(rows, items):
    numbers = np.random.default_rng(rows)
    draw = lambda n: (numbers.zipf(1.3, (n, 3)) - 1) % items
    sequences = draw(rows)
    sequences[numbers.random(rows) < 0.5, 2] = -1
    sequences = np.unique(sequences, axis=0)
    trie, last = build(sequences, items)
    known = dict(zip(map(tuple, sequences.tolist()), last.tolist(), strict=True))
    assert len(set(last.tolist())) == len(known)
    asked = np.concatenate([sequences, draw(500)])
    states = np.zeros(len(asked), np.int64)
    for column in asked.T:
        states = np.where(column < 0, states, trie.step(states, np.maximum(column, 0)))
    for sequence, state in zip(asked.tolist(), states.tolist(), strict=True):
        assert known.get(tuple(sequence)) == (state if state in last else None)


def test_a_task_holds_one_chunk_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(C, "CHUNK_BYTES", 20_000)
    chunks = C.chunked_words(spark.createDataFrame([("a b c " * 1000, "en")] * 40, "text string, lang string").coalesce(1)).coalesce(1)

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"chunks": [len(batch)]})

    with C.one_chunk_at_a_time(spark):
        held = [r.chunks for r in chunks.select("codes", "hashes").mapInPandas(sizes, "chunks long").collect()]
    assert len(held) > 5
    assert set(held) == {1}
