"""Several distinct SentencePiece segmentations per text, sampled without replacement.

A text can be cut into pieces of a vocabulary in astronomically many ways.
Training on varied cuts (subword regularisation) needs samples of them.  All
cuts form a lattice: characters are nodes, pieces are arcs.

The sampler is Gumbel top-k: give every segmentation its log-probability plus
Gumbel noise and take the ``k`` largest.  The noisy maximum of any set of
segmentations is itself Gumbel-distributed around the set's log-mass, so the
search is an A* search whose bounds are exact: it follows the best
segmentation, notes at every node the noisy maximum of the arcs not taken,
and resumes at the largest of those.  No two results are equal, and the value
at which the search stops gives each result's inclusion probability.

Noise is a hash of the row's id and the place in the text, so a row's samples
don't depend on batches, partitions or retries.  Masses come from a backward
pass over the lattices of a batch's distinct words.  A word includes all spaces
before it, since a run of spaces can be one piece; no piece goes on after a word.
Pieces have no stated probabilities in a BPE vocabulary, so they follow Zipf's law by rank.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import exp, expm1, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.word_codes import MIX, mixed

SPACE = "▁"
LITERAL_SPACE_MARK = 0x110000  # the mark's own character in a text, outside of Unicode so that no piece matches
HASH_BASE = np.uint64(0x100000001B3)
FILTER_BITS = 22
BATCH_CHARS = 1_500_000
WORD_BORDER = re.compile("(?<=[^ ]) ")


def split_words(text: str) -> list[str]:
    """The words of a text with all spaces before them but one; the first word counts as having one more than is written."""
    if not text:
        return []
    return WORD_BORDER.split(text) if "  " in text or text[0] == " " else text.split(" ")


class Vocabulary:
    """Pieces, their log-probabilities, and the ids that stand for single bytes."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        rank = np.argsort(np.argsort([-model.get_score(i) for i in plain], kind="stable"), kind="stable")
        pieces = [model.id_to_piece(i) for i in plain]
        spanning = [p for p in pieces if SPACE in p.lstrip(SPACE)]
        if spanning:
            raise ValueError(f"pieces that hold more than one word: {spanning[:3]}")
        hashes = np.array([self.hash_of(np.array([ord(c) for c in p], np.uint64)) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(plain, np.int32)[order]
        weight = -np.log(rank + 2.7)
        self.log_p = (weight - np.log(np.exp(weight).sum()))[order]
        self.byte_log_p = float(self.log_p.min()) - 2.0
        self.longest = max(map(len, pieces))
        self.spelled = [b""] * len(ids)
        for i, p in zip(plain, pieces, strict=True):
            self.spelled[i] = p.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.spelled[i] = bytes([b])
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.slot(self.hashes)] = True

    @staticmethod
    def hash_of(chars: np.ndarray) -> np.uint64:
        value = np.zeros(1, np.uint64)
        for c in chars:
            value = value * HASH_BASE + (c + np.uint64(1))
        return value[0]

    @staticmethod
    def slot(hashes: np.ndarray) -> np.ndarray:
        return ((hashes * MIX) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


class Lattice:
    """Arcs between the characters of many words (with the spaces before them), each with its probability given that its start is reached."""

    def __init__(self, words: list[str], vocabulary: Vocabulary) -> None:
        text = "".join(words)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(lengths) - lengths
        chars[chars == ord(SPACE)] = LITERAL_SPACE_MARK
        chars[chars == ord(" ")] = ord(SPACE)
        self.left = np.repeat(self.starts + lengths, lengths) - np.arange(len(chars))

        found = []
        value = np.zeros(len(chars), np.uint64)
        for size in range(1, min(vocabulary.longest, int(lengths.max(initial=0))) + 1):
            value = value[: len(chars) - size + 1] * HASH_BASE + (chars[size - 1 :] + np.uint64(1))
            at = np.flatnonzero(vocabulary.filter[vocabulary.slot(value)] & (self.left[: len(value)] >= size))
            place = np.minimum(np.searchsorted(vocabulary.hashes, value[at]), len(vocabulary.hashes) - 1)
            hit = vocabulary.hashes[place] == value[at]
            found.append((at[hit], np.full(hit.sum(), size), vocabulary.ids[place[hit]].astype(np.int64), vocabulary.log_p[place[hit]]))
        spelled = np.zeros(len(chars), bool)
        if found:
            spelled[found[0][0]] = True
        alone = np.flatnonzero(~spelled)  # characters that only their bytes can spell
        points = np.where(chars[alone] == LITERAL_SPACE_MARK, np.uint64(ord(SPACE)), chars[alone]).astype(np.int64)
        n_bytes = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        found.append((alone, np.ones(len(alone), np.int64), -points - 1, n_bytes * vocabulary.byte_log_p))
        start, size, piece, log_p = (np.concatenate([f[k] for f in found]) for k in range(4))

        # Backward pass, from the last characters of all words to the first.
        left = self.left[start]
        order = np.argsort((left * len(chars) + start) * (vocabulary.longest + 1) + size)
        start, size, piece, log_p, left = start[order], size[order], piece[order], log_p[order], left[order]
        mass = np.zeros(len(chars) + 1)
        through = np.empty(len(start))
        node = np.flatnonzero(np.diff(start, prepend=-1))
        node_left = left[node]
        edges = np.append(node, len(start))
        rounds = np.append(np.flatnonzero(np.diff(node_left, prepend=-1)), len(node))
        for a, b in zip(rounds[:-1], rounds[1:], strict=True):
            arcs = slice(edges[a], edges[b])
            through[arcs] = log_p[arcs] + np.where(left[arcs] == size[arcs], 0.0, mass[start[arcs] + size[arcs]])
            within = node[a:b] - edges[a]
            top = np.maximum.reduceat(through[arcs], within)
            counts = np.diff(edges[a : b + 1])
            mass[start[node[a:b]]] = top + np.log(np.add.reduceat(np.exp(through[arcs] - np.repeat(top, counts)), within))
        log_q = np.minimum(through - mass[start], 0.0)
        # Each node's likeliest arc comes first, where a walk looks before it searches.
        best = np.flatnonzero(log_q == np.repeat(np.maximum.reduceat(log_q, node), np.diff(edges))) if len(node) else node
        best = best[np.searchsorted(best, node)]
        likeliest = np.arange(len(start))
        likeliest[node], likeliest[best] = best, node
        self.size, self.piece, self.log_q = size[likeliest], piece[likeliest], log_q[likeliest]
        share = np.exp(self.log_q)
        counts = np.diff(edges)
        cumulated = np.cumsum(share)
        self.key = cumulated - np.repeat(cumulated[node] - share[node], counts) + np.repeat(np.arange(len(node)), counts)
        self.key[edges[1:] - 1] = np.arange(1, len(node) + 1)  # rounding must not lead past a node's last arc
        self.first_arc = edges
        self.node_of = np.empty(len(chars), np.int64)
        self.node_of[start[node]] = np.arange(len(node))
        self.start = start

    def walk(self, at: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random way from each node ``at`` to its word's end: all arcs in order, and each way's number of arcs."""
        steps, count = [], np.zeros(len(at), np.int64)
        going = np.arange(len(at))
        at = at.copy()
        while len(going):
            seeds = mixed(seeds + MIX)
            draw = (seeds >> np.uint64(11)).astype(np.float64) * 2.0**-53
            node = self.node_of[at]
            arc = self.first_arc[node]
            other = np.flatnonzero(node + draw >= self.key[arc])
            arc[other] = np.searchsorted(self.key, (node + draw)[other], side="right")
            steps.append((going, arc))
            count[going] += 1
            on = self.left[at] > self.size[arc]
            at, seeds, going = (at + self.size[arc])[on], seeds[on], going[on]
        ends = np.cumsum(count)
        arcs = np.empty(ends[-1] if len(ends) else 0, np.int64)
        for k, (way, arc) in enumerate(steps):
            arcs[ends[way] - count[way] + k] = arc
        return arcs, count


def truncated_gumbel(location: np.ndarray, most: float, noise: np.ndarray) -> np.ndarray:
    """Gumbel values around ``location``, given that none exceeds ``most``."""
    with np.errstate(divide="ignore", over="ignore"):
        return -np.logaddexp(-most, np.log(-np.log(noise)) - location)


@dataclass
class Found:
    """A segmentation: its arcs, noisy value, and per arc the noisy maximum of the other arcs at its start."""

    arcs: np.ndarray
    value: float
    others: np.ndarray


def top_segmentations(lattice: Lattice, fresh: list[tuple[np.ndarray, np.ndarray]], random: np.random.Generator) -> tuple[list[Found], float]:
    """The ``len(fresh)`` best noisy segmentations of one text, and the value of the next one.

    ``fresh`` holds random walks through all of the text's words (arcs, and the first arc of each word).
    """

    def bounds(arcs: np.ndarray, value: float, after: int) -> np.ndarray:
        log_q = lattice.log_q[arcs]
        with np.errstate(divide="ignore"):
            location = np.cumsum(log_q) - log_q + np.log(-np.expm1(log_q))
        others = truncated_gumbel(location, value, random.random(len(arcs)))
        others[:after] = -np.inf
        return others

    arcs = fresh[0][0]
    best = float(-np.log(-np.log(random.random())))
    results, used = [Found(arcs, best, bounds(arcs, best, 0))], {}
    for walk, firsts in fresh[1:]:
        tops = [float(r.others.max(initial=-np.inf)) for r in results]
        source = int(np.argmax(tops))
        if tops[source] == -np.inf:
            break
        parent, value = results[source], tops[source]
        at = int(parent.others.argmax())
        node = lattice.node_of[lattice.start[parent.arcs[at]]]
        taken = used.setdefault((source, at), {int(parent.arcs[at])})
        open_arcs = [a for a in range(lattice.first_arc[node], lattice.first_arc[node + 1]) if a not in taken]
        share = np.exp(lattice.log_q[open_arcs])
        arc = open_arcs[int(np.searchsorted(np.cumsum(share) / share.sum(), random.random(), side="right").clip(0, len(open_arcs) - 1))]
        taken.add(arc)

        rest = [lattice.log_q[a] for a in open_arcs if a != arc]
        before = lattice.log_q[parent.arcs[:at]].sum()
        parent.others[at] = truncated_gumbel(before + np.log(np.exp(rest).sum()), value, random.random()) if rest else -np.inf
        tail = [arc]
        place = lattice.start[arc]
        while lattice.left[place] > lattice.size[tail[-1]]:  # on to the end of the word
            place += lattice.size[tail[-1]]
            tail.append(int(np.searchsorted(lattice.key, lattice.node_of[place] + random.random(), side="right")))
        word = int(np.searchsorted(parent_words(lattice, parent.arcs), at, side="right"))
        later = walk[firsts[word] :] if word < len(firsts) else walk[:0]
        arcs = np.concatenate([parent.arcs[:at], tail, later])
        results.append(Found(arcs, value, bounds(arcs, value, at + 1)))
    return results, max(float(r.others.max(initial=-np.inf)) for r in results)


def parent_words(lattice: Lattice, arcs: np.ndarray) -> np.ndarray:
    """The places in ``arcs`` at which a word starts."""
    ends = lattice.left[lattice.start[arcs]] == lattice.size[arcs]
    return np.concatenate([[0], np.flatnonzero(ends)[:-1] + 1]) if len(arcs) else np.empty(0, np.int64)


def piece_ids(pieces: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of arcs' pieces, characters outside the vocabulary spelled in bytes; and the number of each arc's ids."""
    rare, which = np.unique(pieces[pieces < 0], return_inverse=True)
    spelled = [vocabulary.bytes[list(chr(-p - 1).encode("utf-8", "surrogatepass"))] for p in rare]
    counts = np.ones(len(pieces), np.int64)
    counts[pieces < 0] = np.fromiter(map(len, spelled), np.int64, len(spelled))[which] if len(rare) else 0
    ids = np.repeat(pieces, counts).astype(np.int32)
    starts = (np.cumsum(counts) - counts)[pieces < 0]
    for k, codes in enumerate(spelled):
        ids[np.add.outer(starts[which == k], np.arange(len(codes)))] = codes
    return ids, counts


def decode(ids: np.ndarray, spelled: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The UTF-8 bytes that piece ids spell, all in a row, and where each piece's begin."""
    pieces = spelled.take(pa.array(ids))
    offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(ids) + 1]
    return memoryview(pieces.buffers()[2] or b""), offsets


def all_columns(ids: np.ndarray, decoded: bytes, text: str) -> dict:
    return {"ids": ids.tolist()}


def sample_segmentations(
    docs: DataFrame, model_file: str, k: int = 2, seed: int = 0, describe: Callable[[np.ndarray, bytes, str], dict] = all_columns, schema: str = "ids array<int>"
) -> DataFrame:
    """Up to ``k`` distinct segmentations of each row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts have one, without pieces; a text with fewer than
    ``k`` segmentations gives all it has.  Rows with equal ids and texts get
    equal samples.  Other columns are ignored.

    Returns ``doc_id``, ``sample`` (from 0), ``n_pieces``, ``log_prob``,
    ``log_inclusion`` (log-probability of being among the sampled) and the
    columns that ``describe`` makes of the ids, the text decoded from them and the text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def segment(rows: pd.DataFrame, spelled: pa.Array) -> pd.DataFrame:
        texts = rows["text"].fillna("").tolist()
        pieces = [split_words(t) for t in texts]
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        which, distinct = pd.factorize(np.array([w for p in pieces for w in p], dtype=object))
        lattice = Lattice([" " + w for w in distinct], vocabulary.value)
        ids = pd.util.hash_array(rows["doc_id"].fillna(-1).astype("int64").to_numpy())
        place = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        walks = []
        for n in range(k):
            seeds = mixed(np.repeat(mixed(ids + np.uint64(seed * 1009 + n)), counts) + place.astype(np.uint64) * MIX)
            arcs, steps = lattice.walk(lattice.starts[which], seeds)
            ends = np.concatenate([[0], np.cumsum(steps)])
            walks.append((arcs, ends))
        word_ends = np.concatenate([[0], np.cumsum(counts)])
        found, measures = [], []
        for row, (a, b) in enumerate(zip(word_ends[:-1], word_ends[1:], strict=True)):
            if a == b:
                found.append(np.empty(0, np.int64))
                measures.append((row, 0, 0.0, 0.0))
                continue
            fresh = [(arcs[ends[a] : ends[b]], ends[a:b] - ends[a]) for arcs, ends in walks]
            results, following = top_segmentations(lattice, fresh, np.random.Generator(np.random.PCG64(int(ids[row]) + seed)))
            for n, result in enumerate(results):
                log_prob = float(lattice.log_q[result.arcs].sum())
                above = log_prob - following
                found.append(result.arcs)
                measures.append((row, n, log_prob, above if above < -30 else log(-expm1(-exp(min(above, 50.0))))))

        piece_counts = np.fromiter(map(len, found), np.int64, len(found))
        codes, spelled_in = piece_ids(lattice.piece[np.concatenate(found)], vocabulary.value)
        ends = np.concatenate([[0], np.cumsum(spelled_in)])[np.concatenate([[0], np.cumsum(piece_counts)])]
        text, offsets = decode(codes, spelled)
        out = []
        for (row, n, log_prob, inclusion), a, b in zip(measures, ends[:-1], ends[1:], strict=True):
            own = bytes(text[offsets[a] + 1 : offsets[b]])  # without the space before the first word
            out.append({"doc_id": rows["doc_id"].iat[row], "sample": n, "n_pieces": b - a, "log_prob": log_prob, "log_inclusion": inclusion} | describe(codes[a:b], own, texts[row]))
        return pd.DataFrame(out).astype({"doc_id": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spelled = pa.array(vocabulary.value.spelled, pa.large_binary())
        for batch in batches:
            chars = batch["text"].str.len().fillna(0).cumsum().to_numpy()
            for _, part in batch.groupby((chars // BATCH_CHARS).astype(int)):
                yield segment(part, spelled)

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id long, sample int, n_pieces long, log_prob double, log_inclusion double, {schema}")


def digest(ids: np.ndarray, decoded: bytes, text: str) -> dict:
    """CRC-32 of the ids as little-endian 32-bit integers, and whether they decode to the text."""
    return {"ids_crc32": zlib.crc32(ids.astype("<u4").tobytes()), "decodes": decoded == text.encode("utf-8", "surrogatepass")}
