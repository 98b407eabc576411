"""Tries of short sequences as double arrays, walked for many positions at once.

A state's child for a symbol is at ``base[state] + symbol``, if ``check`` there
names the state.  Symbols are sparse among a node's children, so children of
many nodes interleave in one array.  Here a sequence's items are numbers up to
millions; each is written as three digits, so that no node has many children.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIGITS = 3
FEW = 8  # nodes with more children have a stretch of the array to themselves at first


def digits(items: np.ndarray, radix: int) -> list[np.ndarray]:
    return [items // radix**2, items // radix % radix, items % radix]


@dataclass
class DoubleArray:
    """``base`` and ``check`` of each state; state 0 is the root."""

    base: np.ndarray
    check: np.ndarray
    radix: int

    def step(self, states: np.ndarray, items: np.ndarray) -> np.ndarray:
        """The states that ``states`` reach by ``items``; -1 where there is none."""
        for symbols in digits(items, self.radix):
            places = self.base[states] + symbols
            states = np.where((states >= 0) & (self.check[places] == states), places, -1)
        return states


class Places:
    """The array under construction: finds bases at which nodes' children don't collide."""

    def __init__(self) -> None:
        self.used, self.end, self.random = np.ones(1, bool), 1, np.random.default_rng(0)

    def extend(self, end: int) -> None:
        if end > len(self.used):
            self.used = np.append(self.used, np.zeros(max(end, len(self.used) * 3 // 2) - len(self.used), bool))
        self.end = max(self.end, end)

    def bases(self, symbols: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A base for each node; node ``i`` has ``counts[i]`` ascending symbols from ``first[i]`` on."""
        found = np.zeros(len(first), np.int64)
        lowest, highest = symbols[first], symbols[first + counts - 1]
        large = counts > FEW
        spans = np.where(large, highest - lowest + 1, 0)
        start = self.end + int(lowest.max(initial=0))
        found[large] = (start + np.cumsum(spans) - spans - lowest)[large]
        self.extend(start + int(spans.sum()))
        self.used[np.repeat(found, counts)[np.repeat(large, counts)] + symbols[np.repeat(large, counts)]] = True

        # All other nodes try a base each until they find free places that no node before them claims.
        self.extend(2 * (int(self.used.sum()) + int(counts[~large].sum())) + int(highest.max(initial=0)) + 2)
        waiting = np.flatnonzero(~large)
        while len(waiting):
            tried = self.random.integers(1, self.end - highest[waiting])
            size = counts[waiting]
            node = np.repeat(np.arange(len(waiting)), size)
            places = tried[node] + symbols[np.repeat(first[waiting], size) + np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size)]
            claimed = np.zeros(len(places), bool)
            claimed[np.unique(places, return_index=True)[1]] = True
            failed = np.bincount(node, ~claimed | self.used[places], len(waiting)) > 0
            found[waiting[~failed]] = tried[~failed]
            self.used[places[~failed[node]]] = True
            waiting = waiting[failed]
        return found


def build(sequences: np.ndarray, items: int) -> tuple[DoubleArray, np.ndarray]:
    """A trie of the rows of ``sequences`` (numbers below ``items``, -1 after a row's end), and each row's last state."""
    radix = int(np.ceil(max(items, 1) ** (1 / DIGITS))) + 1
    levels = (np.where(column < 0, -1, part) for column in sequences.T for part in digits(column, radix))
    places, parents_of, bases_of = Places(), [], []
    last = np.zeros(len(sequences), np.int64)
    for symbols in levels:
        rows = np.flatnonzero(symbols >= 0)
        edges, edge_of = np.unique(last[rows] * radix + symbols[rows], return_inverse=True)
        parents, labels = edges // radix, edges % radix
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(np.append(first, len(parents)))
        bases = places.bases(labels, first, counts)
        states = np.repeat(bases, counts) + labels
        parents_of.append((states, parents))
        bases_of.append((parents[first], bases))
        last[rows] = states[edge_of]
    size = places.end + radix + 1  # any symbol may be looked up at any state
    base, check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
    for nodes, bases in bases_of:
        base[nodes] = bases
    for states, parents in parents_of:
        check[states] = parents
    return DoubleArray(base, check, radix), last
