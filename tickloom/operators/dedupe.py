"""Keeping one row per key.

Both helpers are a single hash-partitioned aggregation: ``max_by`` keeps the
winning row per key and is pre-aggregated on the map side, so a key that
repeats many times never ships all its copies through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order``, NULLs lowest.

    Remaining columns break ties, so the choice is deterministic even when two
    different rows agree on every ``order`` column; exact copies collapse.
    Column order of ``df`` is kept.
    """
    keys = list(keys)
    order_cols = _as_cols(order)
    order_names = {c for c in order if isinstance(c, str)}
    rest = [c for c in df.columns if c not in keys]
    tiebreak = [F.col(c) for c in rest if c not in order_names]
    ranking = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols + tiebreak)])
    payload = F.struct(*[F.col(c) for c in rest])
    picked = (df.groupBy(*keys)
              .agg(F.max_by(payload, ranking).alias("_row")))
    return picked.select(*[F.col(c) for c in keys], *[F.col(f"_row.{c}").alias(c) for c in rest]) \
        .select(*df.columns)


def distinct_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Collapse re-delivered copies that share an id (copies are identical)."""
    return df.dropDuplicates([id_col])
