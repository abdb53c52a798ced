"""Approximate nearest neighbours by stable projections and a kd-tree.

Projecting onto a few random Gaussian directions keeps distances in the mean:
the squared ratio of projected to true distance follows a chi-square law.  The
projections are indexed by a kd-tree.  A query takes its projected neighbours
nearest first and verifies them on the original vectors.  It stops when the
chi-square test says that a row nearer than the k-th found would have come up
by now with the wanted probability.

The largest inner product is the smallest distance once every vector gets one
more component that brings it to the block's greatest length.

Defined results: vectors that are NULL, zero, or hold a NULL or non-finite
component take no part, nor do those of another length than the commonest;
repeated rows rank by id; an empty table gives no rows.
"""

from __future__ import annotations

from math import exp, factorial

import numpy as np
from pyspark.sql import Column, DataFrame

from tickloom.llm.vectors import common_length, search_blocks, top_rows, usable

PROJECTIONS = 8


def chi_square_share(value: float, freedom: int = PROJECTIONS) -> float:
    """The chi-square distribution function for an even number of degrees of freedom."""
    half = min(value / 2, 700.0)
    return 1 - exp(-half) * sum(half ** i / factorial(i) for i in range(freedom // 2))


def kd_leaves(points: np.ndarray, leaf_rows: int) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest side at its median."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            continue
        own = points[rows]
        side = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        halves = np.argpartition(own[:, side], len(rows) // 2)
        open_nodes += [rows[halves[:len(rows) // 2]], rows[halves[len(rows) // 2:]]]
    return leaves


def projected_search(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray,
                     k: int, certainty: float, leaf_rows: int = 64, leaves_at_once: int = 4
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """About the ``k`` largest inner products for each query: (query row, vector row, score)."""
    queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    lengths = (vectors ** 2).sum(axis=1)
    greatest = lengths.max()
    directions = np.random.default_rng(11).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
    points = vectors @ directions[:-1] + np.sqrt(greatest - lengths)[:, None] * directions[-1]
    leaves = kd_leaves(points, leaf_rows)
    order = np.concatenate(leaves)
    stops = np.append(0, np.cumsum([len(leaf) for leaf in leaves]))
    vectors, row_ids = vectors[order], ids[order]
    low, high = (np.array([side(points[leaf], axis=0) for leaf in leaves]) for side in (np.min, np.max))
    found = []
    for row, (query, point) in enumerate(zip(queries, queries @ directions[:-1])):
        gaps = (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)
        nearest = np.argsort(gaps, kind="stable")
        own_length = float(query @ query)
        rows, scores = np.empty(0, np.int64), np.empty(0)
        for first in range(0, len(nearest), leaves_at_once):
            if len(scores) >= k:
                distance = max(own_length + greatest - 2 * scores.min(), 1e-12 * greatest)
                if chi_square_share(gaps[nearest[first]] / distance) >= certainty:
                    break
            new = np.concatenate([np.arange(stops[leaf], stops[leaf + 1])
                                  for leaf in nearest[first:first + leaves_at_once]])
            new = new[row_ids[new] != query_ids[row]]
            # Row by row, so that equal vectors have equal scores.
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, (vectors[new] * query).sum(axis=1)])
            best = top_rows(row_ids[rows], scores, k)
            rows, scores = rows[best], scores[best]
        found.append((np.full(len(rows), row), order[rows], scores))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, certainty: float = 0.95) -> DataFrame:
    """Each query's ``k`` nearest of ``vectors`` (vec_id, vector) by inner product, as far as found.

    A true neighbour is found with probability ``certainty`` or more.  Returns
    ``query_id, rank, vec_id, score``.
    """

    def search(query_ids, queries, ids, rows):
        return projected_search(queries, rows, query_ids, ids, k, certainty)

    rows = common_length(vectors.filter(usable("vector", allow_zero=False)))
    return search_blocks(rows, is_query, search, k, "double")
