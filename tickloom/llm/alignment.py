"""How two tokenizers cut the same texts, and which of their tokens go together.

Both tokenizers encode a space and the text.  Their tokens cover the same bytes,
so wherever both end a token, the tokens since the last such place form a group,
and two tokens are linked if their bytes overlap.  How often two ids are linked
in the whole corpus tells which token of one vocabulary stands for a token of
the other, as needed to move embeddings or logits between models.

Equal texts are brought together by their full text, and each distinct text is
encoded and aligned once; its links count as often as the text occurs.  Of the
counts of linked ids, the most frequent go to every task and settle most links
there.  Only the rest is joined.

Defined results: a text that is NULL, empty, or not given back byte for byte by
both tokenizers has no tokens; repeated rows count again; an empty table gives no
rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tickloom.llm.storage import store
from tickloom.llm.text import map_texts
from tickloom.llm.tokens import WHITE_SPACE

#: How the byte-level vocabulary's tokenizer splits a text before it merges.
SPLIT_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")
#: Both tokenizers may be cut where a space follows a visible character.
_BORDER = re.compile(f"(?<=[^{WHITE_SPACE}]) ")
#: Characters of a text that are aligned at once.
CHUNK_CHARACTERS = 1 << 17
#: Counts of linked ids that every task gets, 16 bytes each.
FREQUENT_PAIRS = 500_000
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


class TokenBytes:
    """The bytes behind each id of a vocabulary, in one array."""

    def __init__(self, tokens: dict[int, bytes]):
        every = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(token) for token in every], dtype=np.int64)
        self._starts = np.append(0, np.cumsum(self.sizes)[:-1])
        self._bytes = np.frombuffer(b"".join(every), dtype=np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the ids, one after another."""
        sizes = self.sizes[ids]
        return self._bytes[np.repeat(self._starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def byte_level_tokens(path: str) -> dict[bytes, int]:
    """The id of each token of a byte-level vocabulary, special tokens left out.

    It writes printable Latin-1 characters as themselves and the other bytes, in
    order, as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}
    tokenizer = Tokenizer.from_file(path)
    special = tokenizer.get_added_tokens_decoder()
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in tokenizer.get_vocab().items() if i not in special}


def piece_tokens(model: SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes of each piece, with the mark for a space read as one."""
    return {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("\u2581", " ").encode() for i in range(model.vocab_size())}


class Aligner:
    """Aligns texts for one pair of tokenizer files: a byte-level one (A) and a piece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        # Ids rise in the order of merges, so they serve as the ranks that the encoder asks for.
        ids = byte_level_tokens(path_a)
        self._a = Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={})
        self._b = SentencePieceProcessor(model_file=path_b)
        self._bytes = TokenBytes({i: token for token, i in ids.items()}), TokenBytes(piece_tokens(self._b))
        # Each id in decimal, as the first bytes of a 64-bit word; the last byte takes the sign after it.
        text = b"".join(str(i).encode().ljust(8, b"\0") for i in range(max(len(t.sizes) for t in self._bytes)))
        self._digits = np.frombuffer(text, dtype="<u8")

    def align(self, text: str) -> tuple[np.ndarray, bytes, np.ndarray] | None:
        """Measures of a text that begins with a space, its groups as text, and its links as ``a << 16 | b``.

        None if the pieces of B don't give back the text; the tokens of A always do.
        """
        a = self._a.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        b = np.array(self._b.encode(text[1:]), dtype=np.int64)
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        return self._align(a, b, len(data)) if np.array_equal(self._bytes[1].join(b), data) else None

    def _align(self, a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, bytes, np.ndarray]:
        ends_a, ends_b = (np.cumsum(tokens.sizes[ids]) for tokens, ids in zip(self._bytes, (a, b)))
        ends = np.zeros(size + 1, dtype=np.uint8)
        ends[ends_a] = 1
        ends[ends_b] += 2
        # Every stretch between two ends lies in one token of each side: these two are linked.
        kinds = ends[np.flatnonzero(ends)]
        both = kinds == 3
        before_a, before_b = np.cumsum(kinds != 2) - (kinds != 2), np.cumsum(kinds != 1) - (kinds != 1)
        links = a[before_a] << 16 | b[before_b]
        measures = np.array([len(a), len(b), both.sum(), len(kinds)])
        return measures, self._groups(a, b, before_a[both] + 1, before_b[both] + 1), links

    def _groups(self, a: np.ndarray, b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray) -> bytes:
        """``a1,a2|b1;a3|b2,b3`` for the groups that end before the given places of ``a`` and ``b``."""
        after_a, after_b = (np.full(len(x), ord(","), dtype=np.uint64) for x in (a, b))
        after_a[stops_a - 1], after_b[stops_b - 1] = ord("|"), ord(";")
        # The tokens of A in a group come before those of B.
        places_a = np.arange(len(a)) + np.repeat(np.append(0, stops_b[:-1]), np.diff(stops_a, prepend=0))
        places_b = np.arange(len(b)) + np.repeat(stops_a, np.diff(stops_b, prepend=0))
        words = np.empty(len(a) + len(b), dtype="<u8")
        words[places_a] = self._digits[a] | after_a << np.uint64(56)
        words[places_b] = self._digits[b] | after_b << np.uint64(56)
        return words.tobytes().translate(None, b"\0")[:-1]


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def _aligner(*paths: str) -> Aligner:
    """The worker process's aligner for two tokenizer files, loaded once."""
    if paths not in _ALIGNERS:
        _ALIGNERS[paths] = Aligner(*paths)
    return _ALIGNERS[paths]


def chunks(text: str, characters: int = CHUNK_CHARACTERS) -> Iterator[str]:
    """A long text in parts that both tokenizers encode as they would within the whole."""
    start = 0
    while start < len(text):
        border = _BORDER.search(text, start + characters) if len(text) - start > characters else None
        stop = border.start() if border else len(text)
        yield text[start:stop]
        start = stop


def _aligned_text(aligner: Aligner, text: str) -> tuple[np.ndarray, str, np.ndarray, np.ndarray]:
    """Measures, checksum of the groups, distinct links and their counts."""
    measures, digest, links, times = np.zeros(4, dtype=np.int64), None, np.empty(0, np.int64), np.empty(0, np.int64)
    for chunk in chunks(" " + text):
        found = aligner.align(chunk)
        if found is None:
            return np.zeros(4, dtype=np.int64), "", links[:0], times[:0]
        own, groups, new = found
        measures += own
        if digest is None:
            digest = hashlib.sha256(groups)
        else:
            digest.update(b";" + groups)
        distinct, counts = np.unique(new, return_counts=True)
        if len(links):
            distinct, places = np.unique(np.append(links, distinct), return_inverse=True)
            counts = np.bincount(places, np.append(times, counts)).astype(np.int64)
        links, times = distinct, counts
    return measures, digest.hexdigest(), links, times


def align_distinct(texts: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``text_key, copies``, measures, ``groups_sha256, links, times`` for distinct texts (text, copies)."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for batch in batches:
            found = [_aligned_text(aligner, text) for text in batch.column(2).to_pylist()]
            if not found:
                continue
            measures, digests, links, times = zip(*found)
            stops = np.append(0, np.cumsum([len(x) for x in links])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:2], *(pa.array(x) for x in np.stack(measures, axis=1)), pa.array(digests),
                *(pa.ListArray.from_arrays(stops, pa.array(np.concatenate(x).astype(t)))
                  for x, t in ((links, np.int64), (times, np.int32)))],
                names=["text_key", "copies", *MEASURES, "groups_sha256", "links", "times"])

    return map_texts(texts.select(_text_key(), "copies", "text"), align,
                     "text_key struct<a: long, b: long>, copies long, " + ", ".join(f"{name} long" for name in MEASURES)
                     + ", groups_sha256 string, links array<long>, times array<int>")


def _text_key():
    return F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")).alias("text_key")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, count, best`` for every two ids linked in the corpus.

    ``best`` is 1 if no other id of A is linked with the id of B more often, else 0.
    """
    counts = (aligned.select("copies", F.explode(F.arrays_zip("links", "times")).alias("pair"))
              .groupBy(F.col("pair.links").alias("link"))
              .agg(F.sum(F.col("copies") * F.col("pair.times")).alias("count")))
    id_b = F.col("link").bitwiseAND(0xFFFF).alias("id_b")
    highest = counts.groupBy(id_b).agg(F.max("count").alias("highest"))
    return counts.select("link", "count", id_b).join(highest, "id_b").select(
        "link", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))


def _scored(aligned: DataFrame, counted: DataFrame) -> DataFrame:
    """``text_key, n_best, count_sum`` of each distinct text."""
    frequent = counted.orderBy(F.desc("count")).limit(FREQUENT_PAIRS).toPandas().sort_values("link")
    known, count, best = (frequent[name].to_numpy() for name in ("link", "count", "best"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            links, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (1, 2))
            rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            sums = np.zeros((2, batch.num_rows), dtype=np.int64)
            settled = np.zeros(len(links), dtype=bool)
            if len(known):
                places = np.minimum(np.searchsorted(known, links), len(known) - 1)
                settled = known[places] == links
                for total, values in zip(sums, (best, count)):
                    np.add.at(total, rows[settled], values[places[settled]] * times[settled])
            stops = np.searchsorted(rows[~settled], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), *map(pa.array, sums),
                *(pa.ListArray.from_arrays(stops, pa.array(x[~settled])) for x in (links, times))],
                names=["text_key", "n_best", "count_sum", "links", "times"])

    first = store(map_texts(aligned.select("text_key", "links", "times"), score,
                            "text_key struct<a: long, b: long>, n_best long, count_sum long, "
                            "links array<long>, times array<long>"), "alignment")
    rest = (first.select("text_key", F.explode(F.arrays_zip("links", "times")).alias("pair"))
            .select("text_key", F.col("pair.links").alias("link"), F.col("pair.times").alias("times"))
            .join(counted, "link")
            .select("text_key", (F.col("best") * F.col("times")).alias("n_best"),
                    (F.col("count") * F.col("times")).alias("count_sum")))
    return first.select("text_key", "n_best", "count_sum").unionByName(rest).groupBy("text_key").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the two tokenizers' tokens match in each of ``docs`` (doc_id, text).

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``: numbers of tokens, groups and links; links to the id of A
    that the id of B is most often linked with; the sum of the links' counts in
    the corpus; and the SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``.
    """
    distinct = docs.filter("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = store(align_distinct(distinct, path_a, path_b), "alignment")
    scored = _scored(aligned, store(link_counts(aligned), "alignment"))
    measured = aligned.drop("copies", "links", "times").join(scored, "text_key")
    numbers = [*MEASURES, "n_best", "count_sum"]
    return docs.select(F.col("doc_id").cast("long"), _text_key()).join(measured, "text_key", "left").select(
        "doc_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in numbers),
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
