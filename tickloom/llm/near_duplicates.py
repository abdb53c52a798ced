"""Near-duplicate documents by a Hamming join of b-bit MinHash signatures.

A signature keeps the low 16 bits of 40 minimum hashes, split into 8 chunks of
5 values.  By the pigeonhole principle, two signatures that differ in at most
15 values have a chunk that differs in at most one.  Each chunk therefore gives
5 keys, one for each value that may differ, and all such pairs share a key.  At a
similarity of 0.8, one pair in 40,000 shares none.

Pairs that share a key are candidates; links are confirmed on the full shingle
sets.  A key shared by thousands of documents doesn't give all their pairs:

* equal sets are one node of the graph from the start;
* shingles that no other candidate has bound the similarity a document can
  reach, which rules out most heavily edited copies without a comparison;
* each key first links its documents to the least edited one; only documents
  that are still in different components are compared with one another, found
  through shingles that few of them hold.

Defined results: texts that are NULL or have no word have an empty set and are
linked with nothing; repeated rows are documents with equal sets; an empty table
gives no rows.  Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.components import connected_components
from tickloom.llm.shingles import chunk_keys, min_hashes, set_ids, shingle_sets
from tickloom.llm.storage import store
from tickloom.llm.text import column, map_texts

VALUE_BITS = 16
CHUNK = 5
CHUNKS = 8
CHUNK_ERRORS = 1


def _lists(values: np.ndarray, stops: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(stops.astype(np.int32), pa.array(values.view(np.int64)))


def sign(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id, row_key, n_shingles, set_id, keys`` for each row of ``docs`` (doc_id, text).

    ``set_id`` is NULL and ``keys`` is empty for an empty set.
    """

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, sets, offsets in shingle_sets(column(batch, "text"), words_each):
                sizes = np.diff(offsets)
                filled = sizes > 0
                keys = chunk_keys(min_hashes(sets, offsets, CHUNK * CHUNKS, VALUE_BITS), CHUNK, CHUNK_ERRORS)
                ids = np.zeros(len(sizes), dtype=np.int64)
                ids[filled] = set_ids(sets, offsets).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:end], batch.column(1)[first:end], pa.array(sizes),
                    pa.array(ids, mask=~filled),
                    _lists(keys.ravel(), np.append(0, np.cumsum(filled * keys.shape[1]))),
                ], names=["doc_id", "row_key", "n_shingles", "set_id", "keys"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), _row_key(), "text"),
                     signatures, "doc_id long, row_key long, n_shingles long, set_id long, keys array<long>")


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key")


def _full_sets(docs: DataFrame, wanted: DataFrame, words_each: int) -> DataFrame:
    """``set_id, n, shingles`` for the sets of ``wanted`` (set_id, row_key)."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, sets, offsets in shingle_sets(column(batch, "text"), words_each):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(np.diff(offsets)), _lists(sets, offsets)],
                    names=["set_id", "n", "shingles"])

    rows = docs.select(_row_key(), "text").join(wanted, "row_key").dropDuplicates(["row_key"])
    return map_texts(rows.select("set_id", "text"), sets_of, "set_id long, n long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    one, other = (sets.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"),
                              F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    # Sets are large in memory whatever their files take, so they are never broadcast.
    return (pairs.join(one.hint("merge"), "a").join(other.hint("merge"), "b")
            .filter(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"))


def _still_possible(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different ``groups`` (set_id, group) whose sets may be similar.

    All shingles are put in one order, those held by a single group first and then
    from rare to common.  A similar partner shares at least ``percent`` % of a set's
    shingles, so the first shared one stands among the set's first 100 - ``percent``
    %.  Only these are compared, and of a set with that many shingles of its own
    group, none.
    """
    held = sets.hint("merge").join(groups, "set_id").select("set_id", "n", "group", F.explode("shingles").alias("shingle"))
    across = (held.groupBy("shingle").agg(F.count("*").alias("sets"), (F.min("group") != F.max("group")).alias("across"))
              .filter("across").select("shingle", "sets"))
    by_set = Window.partitionBy("set_id")
    place = (F.col("n") - F.count("*").over(by_set)
             + F.row_number().over(by_set.orderBy("sets", "shingle"))).alias("place")
    needed = F.ceil(F.col("n") * percent / 100)
    first = store(held.join(across, "shingle").select("shingle", "set_id", "n", "group", place)
                  .filter(F.col("place") <= F.col("n") - needed + 1), "near-duplicates")
    one, other = (first.select("shingle", *(F.col(name).alias(f"{name}_{x}") for name in ("set_id", "n", "group", "place")))
                  for x in "ab")
    # If this is the first shingle they share, they share no more than what follows it in both.
    most = 1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    return (one.join(other, "shingle").filter("set_id_a < set_id_b and group_a != group_b")
            .filter(most * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b")))
            .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct())


def links(docs: DataFrame, signed: DataFrame, percent: int, words_each: int) -> DataFrame:
    """Links (a, b) between different sets that connect all documents that similar links connect."""
    by_set = signed.filter("set_id is not null").groupBy("set_id")
    keyed = by_set.agg(F.first("keys").alias("keys")).select("set_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1").select("key")
    meeting = store(keyed.join(shared, "key"), "near-duplicates")
    # Stored first, so that its size is known: where it is small, the texts needn't be shuffled.
    wanted = store(by_set.agg(F.min("row_key").alias("row_key")).join(
        meeting.select("set_id").distinct(), "set_id"), "near-duplicates")
    sets = store(_full_sets(docs, wanted, words_each), "near-duplicates")

    # A set of n shingles, u of them its own, shares n - u at most.  With a ratio r = i / (n + m)
    # of what is shared to both sizes, a partner has at most (n - u) / r - n shingles.
    ratio = percent / (100 + percent)
    own = (sets.select("set_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count("*").alias("sets"), F.min("set_id").alias("set_id")).filter("sets = 1")
           .groupBy("set_id").agg(F.count("*").alias("own")))
    keys = meeting.groupBy("set_id").agg(F.collect_list("key").alias("keys"))
    nodes = store(sets.select("set_id", "n").join(own, "set_id", "left").join(keys, "set_id").select(
        "set_id", "n", "keys", (F.coalesce("own", F.lit(0)) / F.col("n")).alias("edited"),
        ((F.col("n") - F.coalesce("own", F.lit(0))) / ratio - F.col("n") + 1e-6).alias("most")), "near-duplicates")
    can_match = F.col("most") >= F.col("n") * percent / 100
    members = nodes.filter(can_match).select(F.explode("keys").alias("key"), "set_id", "n", "edited", "most")
    hubs = members.groupBy("key").agg(F.min(F.struct("edited", "set_id", "n", "most")).alias("hub"),
                                      F.min("n").alias("least"))
    stars = (members.join(hubs, "key").filter("set_id != hub.set_id and n <= hub.most and hub.n <= most")
             .select(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b")).distinct())
    found = store(_confirmed(stars, sets, percent), "near-duplicates")

    # Documents that share a key but no component may still be linked.
    group = F.coalesce("component", "set_id").alias("group")
    components = connected_components(found).withColumnRenamed("node", "set_id")
    placed = store(nodes.join(components, "set_id", "left").select("set_id", "n", "keys", "most", group),
                   "near-duplicates").filter(can_match).withColumn("key", F.explode("keys")).drop("keys")
    open_keys = (placed.groupBy("key").agg(F.min("n").alias("least"), (F.min("group") != F.max("group")).alias("several"))
                 .filter("several").drop("several"))
    still_open = placed.join(open_keys, "key").filter("most >= least").select("set_id", "group").distinct()
    rest = _still_possible(store(still_open, "near-duplicates"), sets, percent)
    return found.unionByName(_confirmed(rest, sets, percent))


def keep_one_per_group(docs: DataFrame, percent: int = 80, words_each: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest ``doc_id``.

    Of repeated rows one stays; documents without words all stay.
    """
    found = near_duplicates(docs, percent, words_each)
    chosen = found.filter("kept and group_id is not null").groupBy("group_id").agg(
        F.min("row_key").alias("_row_key")).select("_row_key")
    keyed = docs.withColumn("_row_key", _row_key())
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    one_each = (keyed.filter(has_words).join(chosen, "_row_key", "left_semi")
                .dropDuplicates(["_row_key"]))
    return one_each.select(docs.columns).unionByName(keyed.filter(~has_words).select(docs.columns))


def near_duplicates(docs: DataFrame, percent: int = 80, words_each: int = 5) -> DataFrame:
    """``doc_id, row_key, n_shingles, group_id, component_id, kept`` for every row of ``docs`` (doc_id, text).

    Documents are linked if the intersection of their sets of distinct shingles
    (``words_each`` words) has at least ``percent`` % of the union's size.
    ``component_id`` is the smallest ``doc_id`` reachable over links; the
    document that has it is ``kept``.  ``group_id`` is NULL for empty sets.
    """
    signed = store(sign(docs, words_each), "near-duplicates")
    components = connected_components(links(docs, signed, percent, words_each))
    grouped = signed.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("component", "set_id").alias("group_id"))
    first = grouped.filter("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    component_id = F.coalesce("component_id", "doc_id")
    return grouped.join(first, "group_id", "left").select(
        "doc_id", "row_key", "n_shingles", "group_id", component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"))
