"""Licence notices in texts, found through a positional index of rare words.

Each known wording of a notice is a template: its words, their positions and a key phrase.
The words of all templates are few, so their document frequency over the whole
corpus comes from one grouped count, and the rarest words of each template
become its postings.  A text is then searched in three steps, all within its own row:

1. look up its rare licence words in the postings;
2. each hit proposes a place where the template would start; proposals from
   several words meet there;
3. compare the template word by word at that place, weighted by rarity, and
   require the key phrase in full.

Plain licence names ("MIT license") are found as consecutive words besides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import let

# Licence names that label a text wherever their words stand in a row.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def in_full(*phrases: str) -> list[tuple[str, str]]:
    """Wordings that must match word for word."""
    return [(x, x) for x in phrases]


# Wordings of public licence notices and titles, each with the phrase that tells it from its relatives.
NOTICES = {
    "apache-2.0": [("licensed under the apache license version 2 0", "apache license version 2 0"), *in_full("apache license version 2 0 january 2004")],
    "bsd": [("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms")],
    "cc-by-4.0": [
        ("licensed under cc by 4 0", "cc by 4 0"),
        *in_full("creative commons attribution 4 0 international", "creativecommons org licenses by 4 0"),
    ],
    "cc-by-nc-4.0": [
        ("licensed under cc by nc 4 0", "cc by nc 4 0"),
        *in_full("creative commons attribution noncommercial 4 0 international", "creative commons attribution non commercial 4 0 international", "creativecommons org licenses by nc 4 0"),
    ],
    "cc-by-sa-4.0": [
        ("licensed under cc by sa 4 0", "cc by sa 4 0"),
        *in_full("creative commons attribution sharealike 4 0 international", "creative commons attribution share alike 4 0 international", "creativecommons org licenses by sa 4 0"),
    ],
    **{
        f"gpl-{n}.0": [
            (f"licensed under the gnu general public license version {n}", f"general public license version {n}"),
            *in_full(
                f"gnu general public license as published by the free software foundation either version {n} of the license",
                f"gnu general public license as published by the free software foundation version {n}",
                f"gnu general public license version {n}",
                f"gnu general public license v{n} 0",
            ),
        ]
        for n in (2, 3)
    },
    "isc": [("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee")],
    "mit-notice": [("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge")],
    "mpl-2.0": [("this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"), *in_full("mozilla public license version 2 0")],
    "public-domain": [("this is free and unencumbered software released into the public domain", "unencumbered software released into the public domain")],
}

BETWEEN_WORDS = r"[\x00-/:-@\[-`{-\x7F]+"
POSTINGS = 3
MIN_SCORE = 0.8


def licence_words(text: Column) -> Column:
    """Words of ASCII letters, digits and any other non-ASCII characters, in their own case."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), lambda x: x != "")


def plain(word: Column) -> Column:
    """The word in lower case; null if it holds a non-ASCII character, as no licence word does."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word))


def phrase(words: list[str], first: int = 0, weights: list[float] | None = None) -> Column:
    """Words as a literal array of (place, word, weight), places counted from ``first``."""
    weights = weights or [0.0] * len(words)
    return F.array(*[F.struct(F.lit(first + k).alias("place"), F.lit(w).alias("word"), F.lit(x).alias("weight")) for k, (w, x) in enumerate(zip(words, weights, strict=True))])


def document_frequencies(docs: DataFrame, vocabulary: list[str]) -> tuple[dict[str, int], int]:
    """How many rows of ``docs`` hold each word of the (small) vocabulary, and the number of rows."""
    held = F.array_distinct(F.filter(F.transform(licence_words(F.col("text")), plain), lambda x: x.isin(vocabulary)))
    counts = docs.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("word")).groupBy("word").count().collect()
    found = {r["word"]: r["count"] for r in counts}
    return found, found.pop("", 0)


def scan_licenses(docs: DataFrame, notices: dict[str, list[tuple[str, str]]] = NOTICES, names: dict[str, str] = NAMES, min_score: float = MIN_SCORE) -> DataFrame:
    """Licence labels of each row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts have no words and no labels.  Every row gives one row,
    also when ids repeat or are null; other columns are ignored.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places with a licence name),
    ``first_word`` and ``last_word`` (their first and last position),
    ``base_labels``, ``labels`` (names and notices) and ``score``: the largest
    weighted share of a notice's words that matched, 1 for a plain name.
    """
    wordings = [(label, notice.split(), key.split()) for label, own in notices.items() for notice, key in own]
    vocabulary = sorted({w for _, template, _ in wordings for w in template})
    frequency, n_docs = document_frequencies(docs, vocabulary)
    rarity = {w: math.log((n_docs + 1) / (frequency.get(w, 0) + 1)) + 1e-6 for w in vocabulary}
    anchors = [sorted(range(len(t)), key=lambda j: (-rarity[t[j]], j))[:POSTINGS] for _, t, _ in wordings]
    looked_up = sorted({t[j] for (_, t, _), places in zip(wordings, anchors, strict=True) for j in places} | {name.split()[-1] for name in names})

    def named(w: Column, hits: Column, name: str) -> Column:
        """First positions of a licence name."""
        parts = name.split()
        last = len(parts) - 1
        ends = F.filter(hits, lambda h: F.forall(phrase(parts), lambda t: F.coalesce(plain(F.get(w, h["at"] - last + t["place"])) == t["word"], F.lit(False))))
        return F.transform(ends, lambda h: h["at"] - last)

    def noticed(w: Column, hits: Column, template: list[str], key: list[str], places: list[int]) -> Column:
        """The best score of a wording whose key phrase stands in the text, else null."""
        key_at = next(k for k in range(len(template)) if template[k : k + len(key)] == key)
        whole = sum(rarity[t] for t in template)

        def starts_from(j: int) -> Column:
            return F.transform(F.filter(hits, lambda h: h["word"] == template[j]), lambda h: h["at"] - j)

        proposed = F.array_distinct(F.concat(*[starts_from(j) for j in places]))
        at = lambda start, t: F.coalesce(plain(F.get(w, start + t["place"])) == t["word"], F.lit(False))
        confirmed = F.filter(proposed, lambda start: F.forall(phrase(key, key_at), lambda t: at(start, t)))
        weighted = phrase(template, 0, [rarity[t] / whole for t in template])
        share = lambda start: F.aggregate(weighted, F.lit(0.0), lambda a, t: a + F.when(at(start, t), t["weight"]).otherwise(0.0))
        return F.array_max(F.transform(confirmed, share))

    def search(w: Column) -> Column:
        places = F.filter(F.transform(w, lambda x, i: F.when(plain(x).isin(looked_up), i)), lambda i: i.isNotNull())
        hits = F.transform(places, lambda i: F.struct(i.alias("at"), plain(F.get(w, i)).alias("word")))
        found = lambda h: F.struct(
            *[named(w, h, name).alias(f"name{k}") for k, name in enumerate(names)],
            *[noticed(w, h, template, key, places).alias(f"notice{k}") for k, ((_, template, key), places) in enumerate(zip(wordings, anchors, strict=True))],
        )
        return F.struct(F.size(w).cast("long").alias("n_words"), let(hits, found).alias("found"))

    rows = docs.select("doc_id", let(licence_words(F.col("text")), search).alias("s")).select("doc_id", "s.n_words", "s.found.*")
    starts = F.flatten(F.array(*[f"name{k}" for k in range(len(names))]))
    by_name = [F.when(F.size(f"name{k}") > 0, F.lit(label)) for k, label in enumerate(names.values())]
    by_notice = [F.when(F.col(f"notice{k}") >= min_score, F.lit(label)) for k, (label, _, _) in enumerate(wordings)]
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")
    best = F.coalesce(F.greatest(F.lit(0.0), *[f"notice{k}" for k in range(len(wordings))]), F.lit(0.0))
    return rows.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(by_name).alias("base_labels"),
        joined(by_name + by_notice).alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.least(best, F.lit(1.0))).alias("score"),
    )
