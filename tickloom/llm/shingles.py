"""Sets of hashed word shingles, and b-bit MinHash signatures of them.

Words are runs of bytes other than ASCII white space, with A-Z read as a-z.  A
text with fewer words than a shingle takes has its whole word sequence as one
shingle; a text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tickloom.llm.text import (
    BLOCK_BYTES, SPACE_BYTES, byte_table, find_words, lower_ascii_table, mix, span_hashes, word_blocks,
)

_IS_WORD = byte_table(SPACE_BYTES, inverted=True)
_LOWER = lower_ascii_table()
_STEP = np.uint64(0xD1342543DE82EF95)


def _word_hashes(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hash of each word, first word of each row) for runs of whole texts.

    A text longer than a block is read piece by piece, and only its words' hashes are held whole.
    """
    for first, pieces in groupby(word_blocks(texts, _IS_WORD, block_bytes), itemgetter(0)):
        hashes = []
        for _, data, offsets in pieces:
            data = _LOWER[data]
            words = find_words(data, offsets, _IS_WORD)
            hashes.append(span_hashes(data, words.start, words.end))
        if len(hashes) == 1:
            yield first, hashes[0], words.first_of_row
        else:
            whole = np.concatenate(hashes)
            yield first, whole, np.array([0, len(whole)])


def shingle_sets(texts: pa.Array, words_each: int, block_bytes: int = BLOCK_BYTES
                 ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, hashes, row offsets): each row's distinct hashes in ascending order."""
    for first, words, first_of_row in _word_hashes(texts, block_bytes):
        counts = np.diff(first_of_row)
        hashes = np.append(words, np.zeros(words_each, np.uint64))
        # Hashes of the next 1, 2, ... words; a short text takes the one that covers all of it.
        rolled = words
        short = counts < words_each
        own = {1: rolled[first_of_row[:-1][counts == 1]]}
        for size in range(2, words_each + 1):
            rolled = mix(rolled * _STEP + hashes[size - 1:size - 1 + len(rolled)])
            own[size] = rolled[first_of_row[:-1][counts == size]]
        sizes = np.where(short, np.minimum(counts, 1), counts - words_each + 1)
        stops = np.append(0, np.cumsum(sizes))
        starts_in_row = np.arange(stops[-1]) - np.repeat(stops[:-1], sizes)
        sets = rolled[np.repeat(first_of_row[:-1], sizes) + starts_in_row]
        for size in range(1, words_each):
            sets[stops[:-1][counts == size]] = own[size]
        for a, b in zip(stops[:-1].tolist(), stops[1:].tolist()):
            sets[a:b].sort()
        new = np.ones(len(sets), dtype=bool)
        new[1:] = sets[1:] != sets[:-1]
        new[stops[:-1][sizes > 0]] = True
        yield first, first + len(counts), sets[new], np.append(0, np.cumsum(new))[stops]


def set_ids(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit id for each non-empty set, equal for equal sets."""
    filled = offsets[:-1][np.diff(offsets) > 0]
    return mix(np.add.reduceat(mix(sets * _STEP), filled)) if len(filled) else np.empty(0, np.uint64)


def min_hashes(sets: np.ndarray, offsets: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The low ``bits`` of ``size`` minimum hashes for each non-empty set, shape (sets, size)."""
    filled = offsets[:-1][np.diff(offsets) > 0]
    found = np.empty((len(filled), size), dtype=np.uint64)
    if len(filled):
        factors = np.random.default_rng(31).integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for i, factor in enumerate(factors):
            found[:, i] = np.minimum.reduceat(sets * factor, filled)
    return found & np.uint64((1 << bits) - 1)


def chunk_keys(signatures: np.ndarray, chunk: int, errors: int) -> np.ndarray:
    """Keys under which signatures meet if some chunk of values differs in at most ``errors`` places.

    Every choice of places that may differ gives one key of the chunk's other values.
    """
    keys = []
    for start in range(0, signatures.shape[1], chunk):
        for number, places in enumerate(combinations(range(chunk), chunk - errors)):
            key = np.full(len(signatures), start << 8 | number, dtype=np.uint64)
            for place in places:
                key = mix(key * _STEP + signatures[:, start + place])
            keys.append(key)
    return np.stack(keys, axis=1)
