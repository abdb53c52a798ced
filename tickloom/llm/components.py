"""Connected components of a graph too large for one machine.

Links are rewired by alternating steps until they form stars: first every node
links its larger neighbours to its smallest one, then its smaller neighbours.
Each step is a grouped minimum and a join, so a node with many links is
pre-aggregated and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.storage import store


def _rewired(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the other) neighbours of each node to its smallest neighbour or itself."""
    near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        near = near.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = near.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    joined = near.join(least, "node")
    if larger:
        moved = joined.filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node that isn't the smallest of its component.

    ``links`` has two long columns, ``a`` and ``b``; order, repeats and NULLs
    don't matter.  ``component`` is the smallest node reachable.
    """
    stars = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a > b").distinct(), "components")
    state = None
    while True:
        stars = store(_rewired(_rewired(stars, larger=True), larger=False), "components")
        new = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
