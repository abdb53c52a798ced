"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Few texts are confirmed as clean, so the classifier learns from positive and
unlabelled examples.  The risk on clean text is the risk on unlabelled text
less the toxic share in it, and it is kept from falling below zero, where it
would reward overfitting.  Texts are described by the starts of their words,
which toxic words share whatever their endings, and by the starts that come
up densely.

Defined results: NULL and empty texts get the score of a text without known
words; without toxic examples every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.text import BLOCK_BYTES, byte_table, column, find_words, map_texts, span_hashes, word_blocks

BUCKET_BITS = 18
WORD_STARTS = (4, 6, 8)
#: A start is dense if it begins two words or more, and one in so many of the text's words.
DENSE_WORDS = 300
_LETTERS = byte_table(bytes([*b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]))


@dataclass
class ToxicityModel:
    """A weight for each hashed word start, and the score's intercept."""

    weights: np.ndarray
    intercept: float


def _count_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, hashed word start) keys of a block, how often each comes, and the words of each row."""
    words = find_words(data, offsets, _LETTERS)
    keys = []
    for size in WORD_STARTS:
        hashes = span_hashes(data, words.start, np.minimum(words.start + size, words.end))
        keys.append(words.row << BUCKET_BITS | (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return *np.unique(np.concatenate(keys), return_counts=True), np.diff(words.first_of_row)


def word_starts(texts: pa.Array, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, row of each feature, feature) with a text's features once each.

    A text longer than a block is counted piece by piece.
    """
    mask = (1 << BUCKET_BITS) - 1
    for first, pieces in groupby(word_blocks(pc.utf8_lower(texts), _LETTERS, block_bytes), itemgetter(0)):
        keys, counts, sizes = _count_starts(*next(pieces)[1:])
        for _, data, offsets in pieces:
            more_keys, more_counts, more_words = _count_starts(data, offsets)
            keys, place = np.unique(np.append(keys, more_keys), return_inverse=True)
            counts = np.bincount(place, np.append(counts, more_counts)).astype(np.int64)
            sizes = sizes + more_words
        rows, starts = keys >> BUCKET_BITS, keys & mask
        dense = (counts > 1) & (counts * DENSE_WORDS >= sizes[rows])
        keys = np.unique(np.append(keys, rows[dense] << BUCKET_BITS | (starts[dense] * 0x9E3779B1 + 1) & mask))
        yield first, first + len(sizes), keys >> BUCKET_BITS, keys & mask


def _features(sample: DataFrame) -> pa.Table:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, rows, features in word_starts(column(batch, "text")):
                stops = np.append(0, np.cumsum(np.bincount(rows, minlength=end - first)))
                lists = pa.ListArray.from_arrays(stops.astype(np.int32), features.astype(np.int32))
                yield pa.RecordBatch.from_arrays([lists], names=["features"])

    return map_texts(sample.select("text"), extract, "features array<int>").toArrow()


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 200,
        rate: float = 0.1, sparsity: float = 1e-4, least_share: float = 0.01) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk by Adam steps.

    ``prior`` is the share of toxic texts in unlabelled text.  Weights are never
    negative, as clean words don't make up for toxic ones, and ``sparsity``
    holds those of uninformative word starts at zero: a long text is judged by
    its toxic words, not by its length.  Word starts in less than
    ``least_share`` of the toxic texts, or in fewer than three, are left out.
    """
    seen, counts = np.unique(np.concatenate(toxic), return_counts=True)
    known = seen[counts >= max(3, least_share * len(toxic))]
    examples = [*toxic, *unlabelled]
    row = np.repeat(np.arange(len(examples)), [len(x) for x in examples])
    features = np.concatenate(examples)
    columns = np.searchsorted(known, features)
    found = columns < len(known)
    found[found] = known[columns[found]] == features[found]
    row, columns = row[found], columns[found]
    positive = np.arange(len(examples)) < len(toxic)
    weights, moment, spread = (np.zeros(len(known) + 1) for _ in range(3))
    weights[-1] = -2.0
    penalty = np.append(np.full(len(known), sparsity), 0)
    for step in range(1, rounds + 1):
        score = np.bincount(row, weights[columns], len(examples)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_clean = np.logaddexp(0, score)
        clean_risk = as_clean[~positive].mean() - prior * as_clean[positive].mean()
        slope = np.where(positive, -prior * chance / len(toxic), chance / len(unlabelled))
        if clean_risk < 0:
            slope = -slope
        else:
            slope -= np.where(positive, prior * (1 - chance) / len(toxic), 0)
        gradient = np.append(np.bincount(columns, slope[row], len(known)), slope.sum()) + penalty
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        weights -= rate * moment / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
        weights[:-1] = np.maximum(weights[:-1], 0)
    full = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    full[known] = weights[:-1]
    return ToxicityModel(full, float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = 3000, max_unlabelled: int = 9000
          ) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Uses even samples of at most about ``max_toxic`` confirmed toxic texts and
    ``max_unlabelled`` texts of any kind.  The toxic share of unlabelled text is
    taken from the labels.
    """
    toxic_ids = labels.filter("toxic = 1").select("doc_id").distinct()
    counts = labels.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count("toxic").alias("known")).first()
    size = docs.count()
    if not counts["toxic"] or not size:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, dtype=np.float32), -np.inf)
    some_ids = toxic_ids.sample(min(1.0, max_toxic / counts["toxic"]), seed=5)
    # The ids are a bounded sample, whatever the size of the labels.
    toxic = _features(docs.join(F.broadcast(some_ids), "doc_id", "left_semi"))
    unlabelled = _features(docs.sample(min(1.0, max_unlabelled / size), seed=6))
    lists = [[x for x in table["features"].combine_chunks().to_numpy(zero_copy_only=False)]
             for table in (toxic, unlabelled)]
    return fit(*lists, prior=min(0.5, counts["toxic"] / counts["known"]))


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """The chance from 0 to 1 that each text is toxic."""
    totals = np.zeros(len(texts))
    for first, end, rows, features in word_starts(texts):
        totals[first:end] = np.bincount(rows, model.weights[features], end - first)
    if model.intercept == -np.inf:
        return totals
    return 1 / (1 + np.exp(-np.clip(totals + model.intercept, -700, 700)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (doc_id, text)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score_texts(model, column(batch, "text")))],
                names=["doc_id", "score"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(model, column(batch, "text")) < threshold))

    return map_texts(docs, keep, docs.schema)
