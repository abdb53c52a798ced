"""Near-duplicate embeddings by cross-polytope hashing.

A pseudo-random rotation (sign flips and fast Hadamard transforms) turns each
vector; its hash is the axis it then lies closest to, with the sign.  Several
such hashes make a key, and every vector also goes under the keys in which one
hash takes the second closest axis.  Vectors that share a key are compared in
double precision.  How many tables of keys it takes is worked out beforehand on
pairs that lie exactly at the threshold.

Pairs never leave the task that compares them: each vector gets its number of
links and one edge to its component there, and a pair that meets under several
keys counts under the smallest one only.  Equal vectors are one node with a
number of copies.  A bucket too full for one task is compared part by part, in
as many tasks as it has pairs of parts.

Defined results: vectors that are NULL, zero, of another length than the
commonest, or hold a NULL or non-finite component are linked with nothing;
repeated rows are linked with each other; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.components import connected_components
from tickloom.llm.storage import store
from tickloom.llm.vectors import common_length, usable

ROTATIONS = 3
#: Rows compared with all others of a task in one step.
STRIP_ROWS = 256


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, whose length is a power of two; keeps lengths."""
    count, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        half *= 2
    return rows.reshape(count, width) / np.sqrt(width)


def closest_axes(vectors: np.ndarray, seed: int) -> np.ndarray:
    """The two signed axes closest to each rotated vector, shape (vectors, 2)."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turned = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(ROTATIONS, width))
    for flips in signs:
        turned = hadamard(turned * flips)
    axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
    return 2 * axes + (np.take_along_axis(turned, axes, axis=1) < 0)


def bucket_keys(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """All keys of each vector, shape (vectors, tables * (hashes + 1)); keys of different tables differ."""
    keys = []
    for table in range(tables):
        axes = np.stack([closest_axes(vectors, table * hashes + i) for i in range(hashes)], axis=1)
        for second in range(-1, hashes):
            key = np.full(len(vectors), table, dtype=np.int64)
            for i in range(hashes):
                key = key * (2 << (vectors.shape[1]).bit_length()) + axes[:, i, int(i == second)]
            keys.append(key)
    return np.stack(keys, axis=1)


def tables_needed(width: int, hashes: int, min_cosine: float, missed: float, trials: int = 4000) -> int:
    """Tables after which a pair exactly at the threshold is missed with probability ``missed`` or less."""
    rng = np.random.default_rng(7)
    one, other = rng.standard_normal((2, trials, width))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (other * one).sum(axis=1)[:, None] * one
    other *= np.sqrt(1 - min_cosine ** 2) / np.maximum(np.linalg.norm(other, axis=1), 1e-300)[:, None]
    keys, near = bucket_keys(one, 1, hashes), bucket_keys(min_cosine * one + other, 1, hashes)
    met = (keys[:, :, None] == near[:, None, :]).any(axis=(1, 2)).mean()
    return max(1, ceil(log(missed) / log(max(1 - met, 1e-9))))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1 in double precision; their largest components must not be 0."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1)[:, None]
    return rows / np.sqrt((rows ** 2).sum(axis=1))[:, None]


def _with_keys(nodes: DataFrame, tables: int, hashes: int) -> DataFrame:
    """``nodes`` (node, copies, vector) with the sorted ``keys`` of each."""
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = np.sort(bucket_keys(_unit(_matrix(batch.column(2))), tables, hashes), axis=1)
                stops = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(stops, keys.ravel())],
                    names=["node", "copies", "vector", "keys"])

    vector = nodes.schema["vector"].dataType.simpleString()
    return nodes.select("node", "copies", "vector").mapInArrow(
        add_keys, f"node long, copies long, vector {vector}, keys array<long>")


def _merge(label: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Give both ends of every pair, and all that share their labels, the smallest label."""
    while True:
        a, b = label[one], label[other]
        open_pairs = a != b
        if not open_pairs.any():
            return label
        one, other, a, b = one[open_pairs], other[open_pairs], a[open_pairs], b[open_pairs]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def _compare(group: pa.Table, min_cosine: float) -> pa.Table:
    """``node, links, least`` for the nodes of a bucket that have links which count here.

    ``links`` is the number of linked vectors; ``least`` is the smallest node
    that these links lead to.
    """
    group = group.sort_by("node").combine_chunks()
    nodes, copies, second = (group[name].to_numpy() for name in ("node", "copies", "second"))
    vectors, keys = (_matrix(group[name].combine_chunks()) for name in ("vector", "keys"))
    vectors, key = _unit(vectors), group["key"][0].as_py()
    two_parts = group["part"][0].as_py() != group["other_part"][0].as_py()
    left = np.flatnonzero(~second)
    right = np.flatnonzero(second) if two_parts else left
    links, label = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
    for first in range(0, len(left), STRIP_ROWS):
        strip = left[first:first + STRIP_ROWS]
        one, other = np.nonzero(vectors[strip] @ vectors[right].T >= min_cosine)
        one, other = strip[one], right[other]
        if not two_parts:
            one, other = one[one < other], other[one < other]
        # A pair counts only under the smallest key that both have.
        shared = np.full(len(one), np.iinfo(np.int64).max)
        for column in range(keys.shape[1]):
            own = keys[one, column]
            np.minimum(shared, own, out=shared, where=(keys[other] == own[:, None]).any(axis=1))
        one, other = one[shared == key], other[shared == key]
        links += np.bincount(one, copies[other], len(nodes)).astype(np.int64)
        links += np.bincount(other, copies[one], len(nodes)).astype(np.int64)
        label = _merge(label, one, other)
    linked = links > 0
    return pa.table({"node": nodes[linked], "links": links[linked], "least": nodes[label[linked]]})


def _linked_nodes(keyed: DataFrame, min_cosine: float, part_rows: int) -> DataFrame:
    """``node, links, least`` for every task in which a node found links."""
    spread = keyed.withColumn("key", F.explode("keys"))
    crowded = (keyed.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("rows"))
               .filter(F.col("rows") > part_rows)
               .select("key", F.ceil(F.col("rows") / part_rows).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (spread.join(crowded, "key", "left")
             .select("key", "node", "copies", "vector", "keys", F.pmod(F.xxhash64("node"), parts).alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("met"))
             .select("key", "node", "copies", "vector", "keys", F.least("own", "met").alias("part"),
                     F.greatest("own", "met").alias("other_part"), (F.col("own") > F.col("met")).alias("second")))
    return dealt.groupBy("key", "part", "other_part").applyInArrow(
        lambda group: _compare(group, min_cosine), "node long, links long, least long")


def near_vectors(vectors: DataFrame, min_cosine: float = 0.95, missed: float = 1e-4,
                 bucket_rows: int = 4096, part_rows: int = 8192) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (vec_id, vector).

    Vectors are linked if their cosine is ``min_cosine`` or more; a pair right at
    the threshold is missed with probability ``missed``, a closer one more seldom.
    ``n_links`` counts the other rows a row is linked with, ``component_id`` is
    the smallest ``vec_id`` reachable, and the row that has it is ``kept``.
    ``bucket_rows`` sets how finely vectors are hashed, ``part_rows`` what a task
    compares at once.
    """
    digest = F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")).alias("digest")
    rows = vectors.select("vec_id", "vector")
    nodes = store(common_length(rows.filter(usable("vector", allow_zero=False))).groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "near-vectors")
    count, width = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    found = nodes.select("node", F.lit(0).cast("long").alias("links"), F.col("node").alias("least")).limit(0)
    if count > 1:
        hashes = max(1, ceil(log(count / bucket_rows) / log(2 * width)))
        tables = tables_needed(width, hashes, min_cosine, missed)
        keyed = store(_with_keys(nodes, tables, hashes), "near-vectors")
        found = store(_linked_nodes(keyed, min_cosine, part_rows), "near-vectors")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    classes = (nodes.select("node", "copies", digest)
               .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(components, "node", "left")
               .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    component_id = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", digest).join(classes, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"))
