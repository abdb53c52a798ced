"""Whole-batch text processing on Arrow buffers.

Spark hands a task its texts as Arrow batches.  The helpers here read the UTF-8
bytes of a batch as one numpy array and split it into blocks of whole
documents, so that hashing words costs a few array passes instead of a Python
loop over words.  A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Texts can be long, so few rows already make a large Arrow batch.
BATCH_ROWS = 1000
BLOCK_BYTES = 1 << 18

_RNG = np.random.default_rng(20240229)
#: A random 64-bit value for every byte value, and an odd base for positions.
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])


def byte_table(values: bytes, inverted: bool = False) -> np.ndarray:
    """A 256-entry lookup that is True for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return ~table if inverted else table


def lower_ascii_table() -> np.ndarray:
    """A 256-entry lookup that maps A-Z to a-z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema) -> DataFrame:
    """``rows.mapInArrow`` with batches of at most ``BATCH_ROWS`` rows, set for the whole session."""
    conf, size = rows.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(size)) <= BATCH_ROWS:
        conf.set(size, BATCH_ROWS)
    return rows.mapInArrow(function, schema)


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column of a batch with NULL read as the empty text."""
    return batch.column(batch.schema.get_field_index(name)).cast(pa.large_string()).fill_null("")


def utf8_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets) for runs of whole rows.

    A run holds up to ``block_bytes`` bytes; a longer text is a run of its own.
    """
    if not len(texts):
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_blocks(texts: pa.Array, is_word: np.ndarray, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for blocks that never cut a word.

    A text longer than a block comes in several, so memory doesn't grow with it;
    the caller adds up what it finds per row.
    """
    for first, _, data, offsets in utf8_blocks(texts, block_bytes):
        if len(data) <= block_bytes:
            yield first, data, offsets
            continue
        start = 0
        while start < len(data):
            size = block_bytes
            borders = np.flatnonzero(~is_word[data[start:start + size]])
            while not len(borders) and start + size < len(data):
                size *= 2
                borders = np.flatnonzero(~is_word[data[start:start + size]])
            stop = len(data) if start + size >= len(data) else start + int(borders[-1]) + 1
            yield first, data[start:stop], np.array([0, stop - start])
            start = stop


def _powers(size: int, base: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the next block."""
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        _POWERS[base] = known
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a finalizer of xor-shifts and odd products)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """Words of a block: byte span, owning row, and the first word of each row."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first_of_row: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of word bytes; a run never crosses from one row into the next."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = offsets[:-1]
    begins[row_starts] = inside[row_starts]
    begins[-1] = False
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    inner = row_starts[row_starts > 0]
    ends[inner] |= inside[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    first_of_row = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first_of_row))
    return Words(start, end, row, first_of_row)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, from one running sum over the block."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(len(data), _BASE), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(len(data) + 1, _BASE_INVERSE)[start])
