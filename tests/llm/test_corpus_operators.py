"""Corpus operators against brute force, round trips and held-out accuracy.  All texts are made up for these tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from ledgerline.llm.class_lm import score_documents
from ledgerline.llm.components import connected_components
from ledgerline.llm.jaccard_join import near_duplicate_components
from ledgerline.llm.license_scan import scan_licenses
from ledgerline.llm.line_dedup import drop_shared_lines
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality_classifier import score_quality
from ledgerline.llm.quality_rules import QualityLimits, apply_quality_rules
from ledgerline.llm.segmentation import all_columns, digest, sample_segmentations
from ledgerline.llm.token_files import ids_digest, read_token_files, write_token_files
from ledgerline.llm.vector_dedup import near_duplicate_vectors
from ledgerline.llm.word_packing import pack, unpack

DOCUMENTS = "doc_id long, text string, source string, key string, n long, rep long, part int, label int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def documents(spark, texts, sources=None):
    """Documents numbered from 0, with extra columns whose names the operators also use."""
    rows = [(k, t, sources[k] if sources else "host", "x", 1, 1, 1, 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def sample_texts(n: int = 120) -> list:
    """Sentences of a small vocabulary, with near copies, shared lines, blanks of all kinds and one very long text."""
    pick = random.Random(5)
    vocabulary = [f"w{k}é" if k % 9 == 0 else f"Word{k}" for k in range(300)]
    texts = []
    for k in range(n):
        if k % 4 == 3:
            words = texts[-1].split(" ")
            words[pick.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(pick.choice(vocabulary) + pick.choice(["", "", "\n", "\t"]) for _ in range(pick.randint(3, 90))))
    shared = "This line stands in many documents"
    texts[5] += f"\n{shared}\n  {shared.upper()} \nend"
    texts[9] = f"{shared}\n" + texts[9]
    texts[14] += f"\n{shared}"
    return [*texts, None, "", " \n\t", texts[0], texts[0], "one", "two words", "x y " * 30_000, "a\x0bb\x0cc\rd  e"]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = sample_texts()
    return texts, documents(spark, texts).persist()


def words(text):
    return WORD.findall(text or "")


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


OPERATORS = {
    "near duplicates": near_duplicate_components,
    "quality rules": apply_quality_rules,
    "licences": scan_licenses,
    "lines": drop_shared_lines,
    "packing": pack_documents,
    "language model": score_documents,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables(spark, name):
    """No rows; and null ids, texts and sources, repeated rows, and one id with two texts."""
    assert OPERATORS[name](documents(spark, []).where("doc_id >= 0")).count() == 0
    odd = [(1, "a b c d", "s"), (1, "a b c d", "s"), (1, "e f", None), (None, "a b c d", "s"), (2, None, None), (None, None, None)]
    df = spark.createDataFrame([(*row, "x", 1, 1, 1, 1) for row in odd], DOCUMENTS)
    assert OPERATORS[name](df).count() == len(odd)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(corpus, width, percent):
    texts, docs = corpus
    sets = []
    for t in texts:
        w = words(ascii_lower(t))
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(docs, width, percent).collect()}
    assert found == {k: (len(s), component[k]) for k, s in enumerate(sets)}
    assert len(set(component)) < len(texts) - 10


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(101, 100), (7, 7)], "a long, b long")
    found = {r.id: r.component_id for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_quality_statistics(corpus):
    texts, docs = corpus
    found = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    for k, text in enumerate(texts):
        w = words(text)
        windows = collections.Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {i + j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in range(3)}
        full = [x for x in (text or "").split("\n") if words(x)]
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(full) - len(set(full)), len(covered))
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))


def test_boilerplate_is_told_from_copies(spark):
    """A menu between ever different lines is boilerplate; equal documents aren't."""
    menu = "home about contact " * 20
    texts = [f"start{k} a\n{menu}\nend{k} b" for k in range(30)] + ["first line of a copied text\n" + "some words " * 30 + "\nlast"] * 30
    kept = {r.doc_id: r.kept for r in apply_quality_rules(documents(spark, texts), QualityLimits(max_repeat_percent=100)).collect()}
    assert [kept[k] for k in range(60)] == [False] * 30 + [True] * 30


def test_boilerplate_of_several_lines(spark):
    """Menus and footers count with all their lines; near copies and articles copied below a menu don't."""
    block = lambda name: "\n".join(f"{name}{i} " + f"item{name}{i} " * 7 for i in range(6))
    article = [" ".join(f"a{i}w{j}" for j in range(9)) for i in range(12)]
    near = lambda k: "\n".join(line.replace("w4", f"x{k}") if i == k % 12 else line for i, line in enumerate(article))
    copied = "\n".join(f"c{i} " + f"copy{i} " * 8 for i in range(12))
    own = lambda k: (f"start{k} start{k}", f"end{k} end{k}")
    pages = ["\n".join([block("menu"), *own(k), block("foot")]) for k in range(60)]
    inside = ["\n".join([own(k)[0], block("inner"), own(k)[1]]) for k in range(20)]
    texts = pages + inside + [near(k) for k in range(24)] + [f"{block('menu')}\n{copied}\n{block('foot')}"] * 20
    rows = {r.doc_id: r for r in apply_quality_rules(documents(spark, texts), QualityLimits(max_repeat_percent=100)).collect()}
    assert [rows[k].kept for k in range(len(texts))] == [False] * 80 + [True] * 44
    assert [rows[k].boilerplate_words for k in (0, 60, 80, 104)] == [96, 48, 0, 96]


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    menu = "home about contact " * 20
    texts = [f"start{k} a\n{menu}\nend{k} b" for k in range(12)] + [f"page {k}" for k in range(12_000)]
    rows = apply_quality_rules(documents(spark, texts), QualityLimits(max_repeat_percent=100)).where("doc_id < 12").collect()
    assert [(r.base_failed, r.kept) for r in rows] == [(False, False)] * 12


def test_quality_classifier_on_held_out_documents(spark):
    pick = random.Random(1)
    texts = [" ".join(("noise!!" if k % 3 == 0 and pick.random() < 0.7 else f"word{pick.randrange(99)}") for _ in range(40)) for k in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    rows = score_quality(docs, labels).collect()
    held_out = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held_out} == {k for k in range(400) if zlib.crc32(str(k).encode()) % 4 == 2}
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held_out]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in score_quality(docs, labels.where("quality = 1")).collect()} == {1.0}
    assert {r.score for r in score_quality(docs, labels.where("quality > 1")).collect()} == {0.5}


def test_shared_lines(corpus):
    texts, docs = corpus
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\f\r"))
    holders = collections.defaultdict(set)
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(k)
    found = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    for k, text in enumerate(texts):
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == k]
        assert (found[k].text, found[k].n_lines, found[k].n_dropped) == ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))


def test_shared_lines_outlive_near_copies(spark):
    """The last copy of a shared line stays, whether its document is the newest of its near copies or not."""
    own = [" ".join(f"d{k}w{i}" for i in range(200)) for k in range(6)]
    passages = ["a first passage that many documents share", "a second passage that many documents share"]
    texts = [own[0], own[1], f"{own[2]}\n{passages[0]}", f"{own[3]}\n{passages[0]}\n{passages[1]}", f"{own[4]}\n{passages[1]}",
             f"{own[0]} end\n{passages[0]}", f"{own[1]} end\n{passages[1]}", f"{own[1]} stop", own[5], f"{own[5]} end"]
    left = documents(spark, texts)
    for stage in (corpus_pipeline.line_dedup, corpus_pipeline.near_duplicates):
        left = stage(spark, left, "")
    found = {r.doc_id: r.text for r in left.collect()}
    assert set(found) == {2, 3, 4, 5, 6, 9}
    assert [sum(p in t for t in found.values()) for p in passages] == [1, 1]


def test_licences(spark):
    texts = ["Released under the MIT License.", "x, MIT-license; general PUBLIC license", "Licensed under the Apache License, Version 2.0. Fine", "an apache", None,
             "This work is licensed under the GNU General Public License, version 3.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit licénse"]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts + ["plain words here"] * 30)).collect()}
    assert [rows[k].labels for k in range(8)] == ["mit", "gpl,mit", "apache,apache-2.0", "", "", "gpl,gpl-3.0", "mit-notice", ""]
    assert [(rows[k].n_words, rows[k].n_base, rows[k].first_word, rows[k].last_word) for k in (0, 1, 4)] == [(5, 1, 3, 3), (6, 2, 1, 3), (0, 0, None, None)]


def test_standard_licence_notices_and_titles(spark):
    gpl = "it under the terms of the GNU General Public License as published by the Free Software Foundation"
    expected = {
        f"{gpl}, either version 3 of the License, or (at your option) any later version.": "gpl,gpl-3.0",
        f"{gpl}; either version 2 of the License, or (at your option) any later version.": "gpl,gpl-2.0",
        f"{gpl}; version 2.": "gpl,gpl-2.0",
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "gpl,gpl-3.0",
        "GNU General Public License v2.0 only": "gpl,gpl-2.0",
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License": "gpl",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc-4.0",
        "Creative Commons Attribution Non Commercial 4.0 International": "cc-by-nc-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa-4.0",
        "Creative Commons Attribution Share Alike 4.0 International": "cc-by-sa-4.0",
        "see https://creativecommons.org/licenses/by/4.0/": "cc-by-4.0",
        "see https://creativecommons.org/licenses/by-nc/4.0/": "cc-by-nc-4.0",
        "see https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa-4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": "",
        "Apache License\nVersion 2.0, January 2004": "apache,apache-2.0",
        "Mozilla Public License Version 2.0": "mpl-2.0",
    }
    found = {r.doc_id: r.labels for r in scan_licenses(documents(spark, [*expected, *["plain words here"] * 30])).collect()}
    assert {text: found[k] for k, text in enumerate(expected)} == expected


def test_language_scores(corpus):
    texts, docs = corpus
    tokens = {k: [*words(ascii_lower(t)), "\n"] for k, t in enumerate(texts)}
    held_out = {k for k in tokens if zlib.crc32(str(k).encode()) % 7 == 2}
    counts = collections.Counter(w for k, t in tokens.items() if k not in held_out for w in t)
    total, types = sum(counts.values()), len(counts)
    for r in score_documents(docs).collect():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held_out, len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0


def test_vectors_equal_all_pairs(spark):
    random_numbers = np.random.default_rng(3)
    centres = random_numbers.standard_normal((40, 64))
    vectors = [c + 0.33 * random_numbers.standard_normal(64) for c in centres for _ in range(8)]
    vectors += [vectors[0], 2 * vectors[0]]
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [float("inf")] + [1.0] * 63, [1.0, 2.0]]
    rows = [(k, v if v is None else [None if x is None else float(x) for x in v], 1) for k, v in enumerate([*vectors, *odd])]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")).collect()}
    assert len(found) == len(rows)
    assert [found[k].n_links for k in range(len(rows))] == [*links.sum(axis=1).tolist(), *[0] * len(odd)]
    assert links.sum() > 500
    assert all(found[k].kept == (found[k].component_id == k) for k in found)


@pytest.mark.parametrize("top", [1, 2, 50_000, 2**40, 2**63])
def test_packed_words_round_trip(top):
    random_numbers = np.random.default_rng(top % 97)
    for size in (0, 1, 59, 60, 61, 4096, 4097, 9000):
        values = random_numbers.integers(0, top, size, dtype=np.uint64)
        values[random_numbers.random(size) < 0.4] = 0
        assert (unpack(pack(values)) == values).all()


def test_token_files_round_trip(spark, corpus, scratch):
    from tokenizers import Tokenizer

    texts, docs = corpus
    vocabulary = tokenizer("byte_bpe_50k.json")
    write_token_files(docs, vocabulary, f"{scratch}/tokens")
    found = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/tokens", ids_digest, "ids_crc32 long").collect()}
    encoder, start = Tokenizer.from_file(vocabulary), 0
    for k, text in enumerate(texts):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_segmentations_are_distinct_and_decode(spark, corpus):
    texts, docs = corpus
    model = tokenizer("piece_bpe_32k.model")
    rows = sample_segmentations(docs, model, k=3, describe=lambda ids, text, own: all_columns(ids, text, own) | digest(ids, text, own), schema="ids array<int>, ids_crc32 long, decodes boolean").collect()
    by_doc = collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        assert r.decodes and r.log_prob <= 1e-9 and r.log_inclusion <= 1e-9
    assert set(by_doc) == set(range(len(texts)))
    for k, own in by_doc.items():
        assert len({tuple(r.ids) for r in own}) == len(own)
        assert len(own) == 3 or not texts[k] or len(texts[k]) < 5
    again = sample_segmentations(docs.repartition(7), model, k=3, describe=digest, schema="ids_crc32 long, decodes boolean")
    assert sorted((r.doc_id, r.sample, r.ids_crc32) for r in rows) == sorted((r.doc_id, r.sample, r.ids_crc32) for r in again.collect())


def test_runs_of_spaces_are_also_cut_into_their_own_pieces(spark):
    texts = ["if x:" + " " * 8 + "return", "  indented", "ends with two  ", "   ", "one two"]
    model = tokenizer("piece_bpe_32k.model")
    describe = lambda ids, text, own: all_columns(ids, text, own) | digest(ids, text, own)
    rows = sample_segmentations(documents(spark, texts * 30), model, k=3, describe=describe, schema="ids array<int>, ids_crc32 long, decodes boolean").collect()
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    runs = {r.doc_id % len(texts) for r in rows if any(pieces.id_to_piece(i).startswith("▁▁") for i in r.ids)}
    assert runs == {0, 1, 2, 3}
    assert all(r.decodes for r in rows)


def test_packing_keeps_every_token_and_conflicts_apart(corpus, spark):
    texts, _ = corpus
    docs = documents(spark, texts, [f"s{k % 5}" for k in range(len(texts))])
    rows = pack_documents(docs, capacity=256).collect()
    bins = collections.defaultdict(list)
    held = collections.Counter()
    for r in rows:
        bins[r.bin].append(r)
        held[r.doc_id] += r.length
    assert held == {k: len(words(t)) + 1 for k, t in enumerate(texts)}
    for own in bins.values():
        own.sort(key=lambda r: r.bin_start)
        assert [r.bin_start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 256
        assert len({r.doc_id % 5 for r in own}) == len(own)
        digests = [hashlib.sha256(texts[r.doc_id].encode()).digest() for r in own if texts[r.doc_id] is not None]
        assert len(set(digests)) == len(digests)
