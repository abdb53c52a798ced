"""Packing documents into fixed-length training sequences of balanced cost.

Attention makes a long document dearer than several short ones with as many
tokens.  The cost of a piece is estimated as a linear plus a quadratic term of
its length.  Pieces are placed in descending order, each into the cheapest
sequence that still has room for it, so the sequences of a batch take similar
time.  A piece that fits nowhere whole is cut.

Every task packs its own input in blocks of bounded size, without a shuffle.
The sequences of a block hold exactly its tokens: the last, shorter ones have
lengths that are powers of two, so nothing needs padding.

Defined results: a NULL or empty text has only the end id; rows with equal
document ids are packed one by one; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.text import column, map_texts
from tickloom.llm.tokens import encoded_blocks

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, "
          "sequence_id long, offset long, token_ids binary")


def sequence_room(tokens: int, capacity: int) -> np.ndarray:
    """Lengths of the sequences that hold ``tokens`` exactly: full ones, then powers of two."""
    full, rest = divmod(tokens, capacity)
    tail = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    return np.array([capacity] * full + tail, dtype=np.int64)


def pack_lengths(lengths: np.ndarray, capacity: int, quadratic: float
                 ) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths; (document, start, length, sequence, offset) per piece.

    ``quadratic`` is the weight of the squared length beside the length.
    """
    room = sequence_room(int(lengths.sum()), capacity)
    used, cost = np.zeros_like(room), np.zeros(len(room))
    placed, rest = [], []

    def place(document: int, start: int, length: int, sequence: int) -> None:
        placed.append((document, start, length, sequence, int(used[sequence])))
        used[sequence] += length
        room[sequence] -= length
        cost[sequence] += length + quadratic * length * length

    sequence = 0
    for document, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= capacity:
            place(document, start, capacity, sequence)
            start, sequence = start + capacity, sequence + 1
        if start < length:
            rest.append((length - start, document, start))
    for length, document, start in sorted(rest, key=lambda piece: (-piece[0], piece[1])):
        while length:
            fits = np.where(room >= length, cost, np.inf)
            best = int(fits.argmin())
            if fits[best] == np.inf:
                best = int(room.argmax())
            taken = min(length, int(room[best]))
            place(document, start, taken, best)
            start, length = start + taken, length - taken
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                   hidden_size: int = 1024, block_tokens: int = 2_000_000,
                   special_as_text: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens, a power of two.

    Returns one row per piece with its ids as little-endian 32-bit words.  In a
    transformer layer of width h, a token costs as much as 6 h steps of
    attention; ``hidden_size`` sets that ratio.  ``block_tokens`` bounds what a
    task holds at once.  With ``special_as_text``, a special token's string inside
    a text is ordinary text.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    end = np.uint32(end_id).tobytes()

    def pack_block(doc_ids: list, ids: list[bytes], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
        pieces = sorted(pack_lengths(lengths, capacity, 1 / (6 * hidden_size)), key=lambda p: p[3:])
        document, start, length, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*pieces))
        return pa.RecordBatch.from_arrays([
            pa.array([doc_ids[d] for d in document], pa.int64()), pa.array(start), pa.array(length),
            pa.array(lengths[document]), pa.array(first_sequence + sequence), pa.array(offset),
            pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n, _, _ in pieces], pa.binary()),
        ], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
        ), first_sequence + int(sequence.max()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks number their sequences apart from one another.
        sequence = TaskContext.get().partitionId() << 33
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            batch_ids = batch.column(0).to_pylist()
            for first, stop, texts in encoded_blocks(column(batch, "text"), tokenizer, special_as_text):
                doc_ids += batch_ids[first:stop]
                ids += [text + end for text in texts]
                held += sum(map(len, ids[len(ids) - len(texts):])) // 4
                if held >= block_tokens:
                    block, sequence = pack_block(doc_ids, ids, sequence)
                    yield block
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield pack_block(doc_ids, ids, sequence)[0]

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), pack, SCHEMA)
