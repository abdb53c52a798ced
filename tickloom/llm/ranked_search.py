"""Ranked keyword search for a table of queries over a corpus.

Documents are scored by BM25 in whole numbers, so that scores don't depend on
the order of additions: a term's weight falls with the number of documents that
hold it, and its repeats in a document count less and less, the more so the
longer the document.

One pass over the texts keeps, for each document, its length and its counts of
the queries' terms.  Tasks then search their own documents term at a time with
few accumulators.  Terms are taken rarest first.  Once the terms left can't lift
a new document over the k-th partial score, no new document is taken up, and the
rest of the terms only complete the scores of those that still can win.

Defined results: a NULL text or one without terms matches nothing and doesn't
count as a document; rows without a document id take no part; rows that share an
item id are one query; equal scores rank by document id; empty tables give no
rows.  Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.storage import store
from tickloom.llm.text import (
    byte_table, column, find_words, lower_ascii_table, map_texts, span_hashes, word_blocks,
)
from tickloom.llm.vectors import top_rows

#: Terms are runs of ASCII letters, digits and bytes of other characters, with A-Z read as a-z.
_IS_TERM = byte_table(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
_LOWER = lower_ascii_table()
#: Postings that a task indexes at once.
BLOCK_POSTINGS = 2_000_000


def term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (rows, hashes) of the terms in ``texts``, block by block."""
    for first, data, offsets in word_blocks(texts, _IS_TERM):
        data = _LOWER[data]
        words = find_words(data, offsets, _IS_TERM)
        yield first + words.row, span_hashes(data, words.start, words.end).view(np.int64)


def query_terms(items: DataFrame) -> DataFrame:
    """``item_id, term, times`` for the terms of ``items`` (item_id, text)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, terms in term_hashes(column(batch, "text")):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(terms)],
                                                 names=["item_id", "term"])

    found = map_texts(items.select(F.col("item_id").cast("long"), "text"), find, "item_id long, term long")
    return found.groupBy("item_id", "term").agg(F.count("*").alias("times"))


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, length, terms, counts`` for the documents with terms.

    ``vocabulary`` holds the hashes to count, in ascending order; ``terms`` are
    places in it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.zeros(batch.num_rows, dtype=np.int64)
            seen = [np.empty(0, dtype=np.int64)]
            for rows, terms in term_hashes(column(batch, "text")):
                lengths += np.bincount(rows, minlength=batch.num_rows)
                places = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                known = vocabulary[places] == terms
                seen.append(rows[known] * len(vocabulary) + places[known])
            pairs, counts = np.unique(np.concatenate(seen), return_counts=True)
            rows, places = np.divmod(pairs, len(vocabulary))
            stops = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(lengths),
                pa.ListArray.from_arrays(stops, pa.array(places.astype(np.int32))),
                pa.ListArray.from_arrays(stops, pa.array(counts.astype(np.int32))),
            ], names=["doc_id", "length", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    return map_texts(rows, count, "doc_id long, length long, terms array<int>, counts array<int>").filter("length > 0")


@dataclass
class Query:
    """A query's terms, rarest first: places in the vocabulary, and weights times repeats."""

    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray


class Index:
    """An inverted index over a block of documents: what each term adds to each document's score."""

    def __init__(self, block: pa.Table, terms: int, documents: int, total_length: int):
        self.doc_ids = block["doc_id"].to_numpy()
        length = block["length"].to_numpy()
        spread = 25 + 75 * length * documents // total_length
        lists = block["terms"].combine_chunks()
        place, times = (block[name].combine_chunks().flatten().to_numpy().astype(np.int64)
                        for name in ("terms", "counts"))
        row = np.repeat(np.arange(len(length)), lists.value_lengths().to_numpy())
        order = np.argsort(place, kind="stable")
        self.rows, times = row[order], times[order]
        self.gains = 1_000_000_000 * times // (1000 * times + 8 * spread[self.rows])
        self.stops = np.searchsorted(place[order], np.arange(terms + 1))
        self.most = np.zeros(terms, dtype=np.int64)
        held = np.flatnonzero(np.diff(self.stops))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gains, self.stops[held])

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows that hold a term, in ascending order, and what it adds to each."""
        part = slice(self.stops[term], self.stops[term + 1])
        return self.rows[part], self.gains[part]


def search(index: Index, query: Query, k: int, to_beat: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores) of the documents that may be among the ``k`` best; their scores are exact.

    Documents that score less than ``to_beat`` may be left out.
    """
    scores = np.zeros(len(index.doc_ids), dtype=np.int64)
    bounds = query.weights * index.most[query.terms]
    left = np.append(np.cumsum(bounds[::-1])[::-1], 0)
    rows = None
    for number, (term, weight) in enumerate(zip(query.terms.tolist(), query.weights.tolist())):
        if rows is None:
            least = max(to_beat, 1, int(np.partition(scores, -k)[-k]) if len(scores) > k else 0)
            if left[number] < least:
                rows = np.flatnonzero(scores + left[number] >= least)
        holding, gains = index.of(term)
        if rows is None:
            scores[holding] += weight * gains
        elif len(rows) and len(holding):
            places = np.minimum(np.searchsorted(holding, rows), len(holding) - 1)
            scores[rows] += np.where(holding[places] == rows, weight * gains[places], 0)
    rows = np.flatnonzero(scores) if rows is None else rows[scores[rows] > 0]
    return rows, scores[rows]


def _best_documents(stored: DataFrame, queries: list[Query], terms: int, documents: int,
                    total_length: int, k: int) -> DataFrame:
    """``item_id, doc_id, score``: the best ``k`` documents of each task for each query."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

        def search_block(block: list[pa.RecordBatch]) -> None:
            index = Index(pa.Table.from_batches(block), terms, documents, total_length)
            for number, query in enumerate(queries):
                ids, scores = best[number]
                rows, new = search(index, query, k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.append(ids, index.doc_ids[rows]), np.append(scores, new)
                order = top_rows(ids, scores, k)
                best[number] = ids[order], scores[order]

        block, held = [], 0
        for batch in batches:
            block.append(batch)
            held += len(batch.column(2).flatten()) + batch.num_rows
            if held >= BLOCK_POSTINGS:
                search_block(block)
                block, held = [], 0
        if held:
            search_block(block)
        for query, (ids, scores) in zip(queries, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([query.item_id] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                names=["item_id", "doc_id", "score"])

    return stored.mapInArrow(find, "item_id long, doc_id long, score long")


def _search_part(docs: DataFrame, part: DataFrame, k: int) -> DataFrame | None:
    """The search for the queries of ``part`` (item_id, term, times), few enough for every task."""
    wanted = part.toPandas()
    if wanted.empty:
        return None
    vocabulary = np.unique(wanted["term"].to_numpy())
    stored = store(postings(docs, vocabulary), "ranked-search")
    documents, total_length = stored.agg(F.count("*"), F.sum("length")).first()
    if not documents:
        return None
    counts = stored.select(F.explode("terms").alias("place")).groupBy("place").agg(F.count("*").alias("holding")).toPandas()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    holding[counts["place"].to_numpy()] = counts["holding"].to_numpy()
    weight = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()])
    queries = []
    for item_id, rows in wanted.groupby("item_id", dropna=False):
        terms = np.searchsorted(vocabulary, rows["term"].to_numpy())
        order = np.lexsort((terms, holding[terms]))
        queries.append(Query(None if item_id != item_id else int(item_id), terms[order],
                             (weight[terms] * rows["times"].to_numpy())[order]))
    return _best_documents(stored, queries, len(vocabulary), documents, total_length, k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, part_terms: int = 1_000_000) -> DataFrame:
    """The ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns ``item_id, rank, doc_id, score``.  Queries go to every task, so a table
    with more than about ``part_terms`` query terms is searched for in several parts.
    """
    terms = store(query_terms(items), "ranked-search")
    parts = ceil(terms.count() / part_terms)
    found = terms.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    for number in range(parts):
        part = _search_part(docs, terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == number), k)
        found = found if part is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
