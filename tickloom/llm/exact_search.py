"""Exact inner-product search by branch and bound over columns.

A block stores its vectors dimension by dimension.  A query adds up scores over
a few dimensions at a time, its heaviest first.  What the remaining dimensions
can still add is at most the product of the remaining lengths of both vectors,
so candidates that can no longer reach the k-th best are dropped between steps,
and the survivors are compacted.

Components are scaled and rounded down to integers, so scores are exact.
Defined results: vectors that are NULL or hold a NULL or non-finite component
take no part, nor do those of another length than the commonest; repeated rows
rank by id; an empty table gives no rows.  Scores must fit 64-bit integers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.vectors import common_length, search_blocks, top_rows, usable


def bounded_search(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray,
                   k: int, step: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows for each query: (query row, vector row, score)."""
    # Doubles add integers exactly up to 2**53, and faster.
    peak = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * vectors.shape[1]
    kind = np.float64 if peak < 2**53 else np.int64
    columns = np.ascontiguousarray(vectors.T, dtype=kind)
    masses = (vectors.astype(np.float64) ** 2).T
    total = masses.sum(axis=0)
    found = []
    for row, query in enumerate(queries):
        order = np.argsort(-np.abs(query), kind="stable")
        alive = np.flatnonzero(ids != query_ids[row])
        scores, left = np.zeros(len(alive), dtype=kind), total[alive]
        query_left = float((query.astype(np.float64) ** 2).sum())
        for first in range(0, len(order), step):
            dims = order[first:first + step]
            scores = scores + query[dims].astype(kind) @ columns[dims[:, None], alive]
            left = left - masses[dims[:, None], alive].sum(axis=0)
            query_left -= float((query[dims].astype(np.float64) ** 2).sum())
            if len(alive) > k:
                # One unit and a billionth more than the bound covers rounding of the lengths.
                slack = np.sqrt(np.maximum(left, 0) * max(query_left, 0)) * (1 + 1e-9) + 1
                floor = np.partition(scores - slack, len(scores) - k)[len(scores) - k]
                kept = np.flatnonzero(scores + slack >= floor)
                alive, scores, left = alive[kept], scores[kept], left[kept]
        best = top_rows(ids[alive], scores, k)
        found.append((np.full(len(best), row), alive[best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 1024) -> DataFrame:
    """Each query's ``k`` highest integer inner products over ``vectors`` (vec_id, vector).

    Returns ``query_id, rank, vec_id, score``.
    """
    whole = vectors.filter(usable("vector", allow_zero=True)).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))

    def search(query_ids, queries, ids, rows):
        return bounded_search(queries, rows, query_ids, ids, k)

    return search_blocks(common_length(whole), is_query, search, k, "long")
