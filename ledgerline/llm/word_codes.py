"""Whole texts as arrays of word numbers, for operators that count in NumPy inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class WordCodes:
    """``codes[starts[i]:starts[i + 1]]`` are text ``i``'s words, as places in ``vocabulary`` and ``hashes``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: np.ndarray
    hashes: np.ndarray


def encode_words(texts: pd.Series) -> WordCodes:
    """Words (runs of non-blank characters, A-Z lower-cased) of each text; none for null."""
    column = pc.fill_null(pa.array(texts, type=pa.large_string(), from_pandas=True), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(column))
    words = lists.flatten()
    full = pc.not_equal(words, "")
    texts_of = pc.list_parent_indices(lists).filter(full).to_numpy(zero_copy_only=False)
    encoded = words.filter(full).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(vocabulary, categorize=False) if len(vocabulary) else np.empty(0, np.uint64)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.bincount(texts_of, minlength=len(texts)), out=starts[1:])
    return WordCodes(encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), starts, vocabulary, hashes)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(27))


def shingle_sets(texts: pd.Series, width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's ``width``-word shingles.

    A shorter text has one shingle, its whole word sequence; a text without words has none.
    """
    encoded = encode_words(texts)
    words = encoded.hashes[encoded.codes]

    def rolled(w: np.ndarray, size: int) -> np.ndarray:
        value = np.full(len(w) - size + 1, size, np.uint64)
        for k in range(size):
            value = mixed(value * MIX + w[k : len(w) - size + 1 + k])
        return value

    all_shingles = rolled(words, width) if len(words) >= width else np.empty(0, np.uint64)
    sets = []
    for start, end in zip(encoded.starts[:-1], encoded.starts[1:], strict=True):
        if end - start >= width:
            sets.append(np.unique(all_shingles[start : end - width + 1]))
        else:
            sets.append(rolled(words[start:end], end - start) if end > start else np.empty(0, np.uint64))
    return sets
