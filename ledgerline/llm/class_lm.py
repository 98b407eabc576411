"""Document scores from a class-based bigram language model trained on the corpus.

Words are grouped into classes that occur in similar company; the model is

    P(word | previous) = P(class | class of the previous word) * P(word | class)

so a table of class pairs and one count per word describe the language.

**Corpus.**  Texts become arrays of word numbers once, in chunks of a few
million words with a dictionary each.  Everything later reads these chunks.

**Word table.**  Each chunk sends, per word, its training count and how often
it stands next to each of the corpus's most frequent words.  Words are dealt
to ranges of their hash, where the chunks' figures are added up.

**Exchange clustering.**  In each pass every word moves to the class under
which its neighbours are most likely, given the classes of the pass before;
only the table of classes by neighbours, whose size is fixed, leaves the tasks.

**Scores.**  Each chunk gets the counts and classes of its own words back,
adds to the class pairs, and scores its documents.

No word's rows meet uncombined, so very frequent words cause no skew, and
memory per task depends on the chunk size alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.word_codes import encode_words
from ledgerline.session import scratch_dir

END = pd.util.hash_array(np.array(["\n"], dtype=object), categorize=False)[0]  # no word holds a newline


@dataclass(frozen=True)
class ClassModelSettings:
    """``neighbours`` frequent words describe a word's company; ``passes`` exchange passes run over all words."""

    classes: int = 48
    neighbours: int = 256
    passes: int = 6
    chunk_words: int = 1_000_000
    fold_count: int = 7
    held_out_fold: int = 2
    smoothing: float = 50.0


def is_held_out(doc_ids: pd.Series, settings: ClassModelSettings) -> np.ndarray:
    """Rows whose CRC-32 of the id as text falls into the held-out fold."""
    text = ["" if pd.isna(x) else str(int(x)) for x in doc_ids]
    return np.array([zlib.crc32(t.encode()) % settings.fold_count == settings.held_out_fold for t in text], dtype=bool)


def encode_corpus(docs: DataFrame, settings: ClassModelSettings) -> DataFrame:
    """Chunks of encoded documents, written to the shared scratch folder and read back."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = TaskContext.get().partitionId() << 32

        def row(rows: pd.DataFrame) -> pd.DataFrame:
            words = encode_words(rows["text"])
            hashes, first = np.unique(np.append(words.hashes, END), return_inverse=True)
            ends = words.starts[1:] + np.arange(len(rows))  # one end token after each document
            codes = np.full(len(words.codes) + len(rows), first[-1], np.int32)
            codes[np.delete(np.arange(len(codes)), ends)] = first[words.codes]
            return pd.DataFrame({
                "chunk": [chunk],
                "ids": [rows["doc_id"].fillna(0).astype("int64").to_numpy().tobytes()],
                "no_id": [rows["doc_id"].isna().to_numpy().tobytes()],
                "held_out": [is_held_out(rows["doc_id"], settings).tobytes()],
                "ends": [ends.astype(np.int64).tobytes()],
                "codes": [codes.tobytes()],
                "hashes": [hashes.tobytes()],
            })

        for batch in batches:
            words = batch["text"].str.len().fillna(0).to_numpy() / 6 + 1  # about six characters each, with the blank
            for _, part in batch.groupby((np.cumsum(words) // settings.chunk_words).astype(int)):
                yield row(part)
                chunk += 1

    schema = "chunk long, ids binary, no_id binary, held_out binary, ends binary, codes binary, hashes binary"
    path = scratch_dir(docs.sparkSession, "encoded-corpus")
    docs.select("doc_id", "text").mapInPandas(encode, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


class Chunk:
    """A chunk's arrays; ``training`` marks the tokens of documents that aren't held out."""

    def __init__(self, row) -> None:
        self.number = row.chunk
        self.ids = np.frombuffer(row.ids, np.int64)
        self.no_id = np.frombuffer(row.no_id, bool)
        self.held_out = np.frombuffer(row.held_out, bool)
        self.ends = np.frombuffer(row.ends, np.int64)
        self.codes = np.frombuffer(row.codes, np.int32)
        self.hashes = np.frombuffer(row.hashes, np.uint64)
        self.lengths = np.diff(self.ends, prepend=-1)
        self.training = np.repeat(~self.held_out, self.lengths)
        self.end_code = int(np.searchsorted(self.hashes, END))

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Each token's preceding value; a document starts after an end."""
        before = np.empty_like(values)
        before[1:] = values[:-1]
        before[0] = values[self.ends[0]]
        return before

    def counts(self) -> np.ndarray:
        return np.bincount(self.codes[self.training], minlength=len(self.hashes))


def frequent_words(corpus: DataFrame, settings: ClassModelSettings) -> np.ndarray:
    """Hashes of the corpus's most frequent words, from each chunk's own most frequent ones."""

    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                chunk = Chunk(row)
                counts = chunk.counts()
                top = np.argsort(-counts, kind="stable")[: 8 * settings.neighbours]
                yield pd.DataFrame({"word": chunk.hashes[top].view(np.int64), "n": counts[top]})

    proposed = corpus.mapInPandas(propose, "word long, n long").where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))
    top = proposed.orderBy(F.desc("n"), "word").limit(settings.neighbours).collect()
    return np.sort(np.array([r["word"] for r in top], np.int64).view(np.uint64))


def word_table(corpus: DataFrame, frequent: np.ndarray, ranges: int) -> DataFrame:
    """Per hash range: its words, their training counts and neighbours, and which chunk asked for which words."""
    width = 2 * (len(frequent) + 1)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                chunk = Chunk(row)
                place = np.searchsorted(frequent, chunk.hashes)
                known = np.isin(chunk.hashes, frequent)
                group = np.where(known, place, len(frequent)).astype(np.int64)[chunk.codes]
                inner = chunk.training.copy()
                after = np.roll(group, -1)
                after[-1] = group[chunk.ends[-1]]
                codes = chunk.codes.astype(np.int64)
                pairs = np.concatenate([(codes * width + chunk.previous(group))[inner], (codes * width + width // 2 + after)[inner]])
                pairs, n = np.unique(pairs, return_counts=True)
                counts = chunk.counts()
                edges = np.searchsorted(chunk.hashes, np.array([2**64 * k // ranges for k in range(1, ranges)], np.uint64))
                edges = np.concatenate([[0], edges, [len(chunk.hashes)]])
                cuts = np.searchsorted(pairs, edges * width)
                yield pd.DataFrame([
                    {
                        "range": k, "chunk": chunk.number, "words": chunk.hashes[a:b].tobytes(), "counts": counts[a:b].tobytes(),
                        "owners": (pairs[p:q] // width - a).astype(np.int32).tobytes(), "company": (pairs[p:q] % width).astype(np.int16).tobytes(), "n": n[p:q].astype(np.int32).tobytes(),
                    }
                    for k, (a, b, p, q) in enumerate(zip(edges[:-1], edges[1:], cuts[:-1], cuts[1:], strict=True)) if b > a
                ])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        words = [np.frombuffer(x, np.uint64) for x in rows["words"]]
        table, place = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.bincount(place, np.concatenate([np.frombuffer(x, np.int64) for x in rows["counts"]]), len(table)).astype(np.int64)
        starts = np.cumsum([0, *map(len, words)])
        owners = np.concatenate([place[s + np.frombuffer(x, np.int32)] for s, x in zip(starts, rows["owners"], strict=False)])
        keys = owners * width + np.concatenate([np.frombuffer(x, np.int16) for x in rows["company"]])
        keys, same = np.unique(keys, return_inverse=True)
        n = np.bincount(same, np.concatenate([np.frombuffer(x, np.int32) for x in rows["n"]]), len(keys)).astype(np.int32)
        asked = [place[s : s + len(w)].astype(np.int32).tobytes() for s, w in zip(starts, words, strict=False)]
        return pd.DataFrame({
            "range": [rows["range"].iloc[0]], "counts": [counts.tobytes()], "owners": [(keys // width).astype(np.int32).tobytes()],
            "company": [(keys % width).astype(np.int16).tobytes()], "n": [n.tobytes()], "chunks": [rows["chunk"].tolist()], "asked": [asked],
            "tokens": [int(counts.sum())], "types": [int((counts > 0).sum())], "singles": [int((counts == 1).sum())],
        })

    asked = corpus.mapInPandas(ask, "range int, chunk long, words binary, counts binary, owners binary, company binary, n binary")
    summed = asked.groupBy("range").applyInPandas(
        add_up, "range int, counts binary, owners binary, company binary, n binary, chunks array<long>, asked array<binary>, tokens long, types long, singles long"
    )
    path = scratch_dir(corpus.sparkSession, "word-table")
    summed.write.option("compression", "zstd").parquet(path)
    return corpus.sparkSession.read.parquet(path)


def best_classes(row, company: np.ndarray | None, settings: ClassModelSettings) -> np.ndarray:
    """The class of each word of a range: the likeliest for its neighbours, or at first the group of its commonest neighbour."""
    counts = np.frombuffer(row.counts, np.int64)
    owners, kind, n = np.frombuffer(row.owners, np.int32), np.frombuffer(row.company, np.int16), np.frombuffer(row.n, np.int32)
    classes = np.zeros(len(counts), np.uint8)
    if not len(owners):
        return classes
    first = np.flatnonzero(np.diff(owners, prepend=-1))
    if company is None:
        order = np.lexsort((kind, -n, owners))
        classes[owners[first]] = (kind[order][first].astype(np.int64) * 7919 % 104729) % settings.classes
        return classes
    for start in range(0, len(first), 50_000):  # bounds the entries-by-classes table
        part = first[start : start + 50_000]
        stop = first[start + 50_000] if start + 50_000 < len(first) else len(owners)
        likelihood = np.add.reduceat(company[kind[part[0] : stop]] * n[part[0] : stop, None], part - part[0], axis=0)
        classes[owners[part]] = likelihood.argmax(axis=1)
    return classes


def exchange_classes(words: DataFrame, width: int, settings: ClassModelSettings) -> np.ndarray | None:
    """Log-likelihoods of neighbours by class after the exchange passes; all that a word's class depends on."""
    company = None
    for _ in range(settings.passes):

        def tally(batches: Iterator[pd.DataFrame], company: np.ndarray | None = company) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    owners, kind, n = np.frombuffer(row.owners, np.int32), np.frombuffer(row.company, np.int16), np.frombuffer(row.n, np.int32)
                    cells = kind.astype(np.int64) * settings.classes + best_classes(row, company, settings)[owners]
                    sums = np.bincount(cells, n, width * settings.classes)
                    yield pd.DataFrame({"cell": np.flatnonzero(sums), "n": sums[sums > 0]})

        table = np.zeros(width * settings.classes)
        for r in words.select("counts", "owners", "company", "n").mapInPandas(tally, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect():
            table[r["cell"]] = r["n"]
        table = table.reshape(width, settings.classes)
        spread = table.sum(axis=1, keepdims=True) / max(table.sum(), 1)
        company = np.log((table + 20 * spread + 1e-9) / (table.sum(axis=0) + 20 + 1e-9 * width)).astype(np.float32)
    return company


def score_documents(docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()) -> DataFrame:
    """Log10 probabilities of each row of ``docs`` (``doc_id``, ``text``) under the corpus's class model.

    Documents of the held-out fold are scored but not learned from.  Null and
    empty texts have one token, their end.  Every row is scored, also when ids
    repeat or are null; other columns are ignored.  Without training documents
    every token has probability 1.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words, one added to
    each count), ``score`` (the class model) and ``perplexity``.
    """
    corpus = encode_corpus(docs, settings)
    chunks = corpus.count()
    frequent = frequent_words(corpus, settings)
    words = word_table(corpus, frequent, max(1, min(chunks, 4096)))
    totals = words.agg(F.sum("tokens"), F.sum("types"), F.sum("singles")).first()
    tokens, types, singles = (int(x or 0) for x in totals)
    company = exchange_classes(words, 2 * (len(frequent) + 1), settings)
    k = settings.classes + 1  # the end has a class of its own

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                counts, classes = np.frombuffer(row.counts, np.int64), best_classes(row, company, settings)
                places = [np.frombuffer(x, np.int32) for x in row.asked]
                yield pd.DataFrame({"chunk": row.chunks, "range": row.range, "counts": [counts[p].tobytes() for p in places], "classes": [classes[p].tobytes() for p in places]})

    answers = words.select("range", "counts", "owners", "company", "n", "chunks", "asked").mapInPandas(answer, "chunk long, range int, counts binary, classes binary")
    gathered = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("range", "counts", "classes"))).alias("answers"))
    path = scratch_dir(docs.sparkSession, "classified-corpus")
    corpus.join(gathered, "chunk").write.option("compression", "zstd").parquet(path)
    classified = docs.sparkSession.read.parquet(path)

    def resolved(row) -> tuple[Chunk, np.ndarray, np.ndarray]:
        chunk = Chunk(row)
        counts = np.concatenate([np.frombuffer(a["counts"], np.int64) for a in row.answers])
        classes = np.concatenate([np.frombuffer(a["classes"], np.uint8) for a in row.answers]).astype(np.int64)
        classes[chunk.end_code] = k - 1
        return chunk, counts, classes

    def pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                chunk, _, classes = resolved(row)
                own = classes[chunk.codes]
                n = np.bincount((chunk.previous(own) * k + own)[chunk.training], minlength=k * k)
                yield pd.DataFrame({"cell": np.flatnonzero(n), "n": n[n > 0]})

    pairs = np.zeros(k * k)
    for r in classified.mapInPandas(pair_counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        pairs[r["cell"]] = r["n"]
    pairs = pairs.reshape(k, k)
    in_class = pairs.sum(axis=0)
    # Good-Turing: words seen once tell how often unseen words come up; that mass is shared among as many words as were seen.
    unseen = min(0.5, (singles + 1) / (tokens + 2))
    follow = (pairs + settings.smoothing * in_class / max(in_class.sum(), 1)) / (pairs.sum(axis=1, keepdims=True) + settings.smoothing)
    with np.errstate(divide="ignore"):
        log_follow, log_class = np.log10(follow), np.log10(in_class)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                chunk, counts, classes = resolved(row)
                own, seen = classes[chunk.codes], counts[chunk.codes]
                known = seen > 0
                base = np.log10((seen + 1) / (tokens + types + 1))
                # After an unseen word, whose class nothing supports, any class is as likely as overall.
                with np.errstate(divide="ignore", invalid="ignore"):
                    before = chunk.previous(own)
                    step = np.where(chunk.previous(known), log_follow[before, own], log_class[own] - np.log10(max(tokens, 1)))
                    word = np.where(known, np.log10(1 - unseen) + step + np.log10(np.maximum(seen, 1)) - log_class[own], np.log10(unseen / (types + 1)))
                firsts = chunk.ends - chunk.lengths + 1
                total = np.add.reduceat(word, firsts) if tokens else np.zeros(len(firsts))
                yield pd.DataFrame({
                    "doc_id": pd.array(chunk.ids, dtype="Int64").copy() if not chunk.no_id.any() else pd.array(np.where(chunk.no_id, None, chunk.ids), dtype="Int64"),
                    "held_out": chunk.held_out, "n_tokens": chunk.lengths, "n_known": np.add.reduceat(known.astype(np.int64), firsts), "train_tokens": tokens,
                    "base_score": np.add.reduceat(base, firsts), "score": total, "perplexity": 10 ** np.minimum(-total / chunk.lengths, 300),
                })

    return classified.mapInPandas(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")
