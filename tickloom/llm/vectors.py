"""Searching a set of query vectors against all vectors, block by block.

Both sides are dealt into blocks of bounded size by a hash of the id, and every
pair of blocks is one group, searched in memory by one task.  Each group keeps
its own best rows, so only those meet in the final ranking.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Finds the best rows of a block: (query ids, queries, ids, vectors) to (query row, id row, score).
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: str, allow_zero: bool) -> Column:
    """Whether a vector is there, finite in every component and, unless allowed, not zero."""
    ok = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return ok if allow_zero else ok & F.exists(vector, lambda x: x != 0)


def common_length(vectors: DataFrame) -> DataFrame:
    """The vectors of the commonest length (the longer in a tie); others can't be compared."""
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return vectors.filter(F.size("vector") == (lengths["n"] if lengths else 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def search_blocks(vectors: DataFrame, is_query: Column, search: Search, k: int, score_type: str,
                  block_rows: int = 4096, query_rows: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest scores, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector``; rows with ``is_query`` are the
    queries.  A row never finds its own id.
    """
    sizes = vectors.agg(F.count("*").alias("all"), F.count_if(is_query).alias("queries")).first()
    blocks, query_blocks = (max(1, ceil(n / most)) for n, most in
                            ((sizes["all"], block_rows), (sizes["queries"], query_rows)))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other))

    def best(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = (np.empty(0, np.int64),) * 2 + (np.empty(0),)
        query_ids, ids = (t["vec_id"].to_numpy() for t in (queries, rows))
        if len(query_ids) and len(ids):
            found = search(query_ids, _matrix(queries["vector"]), ids, _matrix(rows["vector"]))
        return pa.table({"query_id": query_ids[found[0]] if len(found[0]) else pa.array([], pa.int64()),
                         "vec_id": ids[found[1]] if len(found[1]) else pa.array([], pa.int64()),
                         "score": pa.array(found[2]).cast(pa.int64() if score_type == "long" else pa.float64())})

    pair = ["query_block", "block"]
    found = (dealt(vectors.filter(is_query), "query_block", query_blocks, "block", blocks).groupBy(*pair)
             .cogroup(dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*pair))
             .applyInArrow(best, f"query_id long, vec_id long, score {score_type}"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_rows(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, best first, ties to the smaller id."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
