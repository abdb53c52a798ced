"""A uniform shuffle of a corpus into training shards, in two passes.

The first pass scatters the records by a seeded hash into buckets that fit in
memory.  The second shuffles each bucket with a seeded Fisher-Yates shuffle and
writes it.  The buckets in turn make one random order of the corpus, which is
cut into shards whose row counts differ by one at most.

Defined results: NULL keys and texts scatter like any value; rows equal in both
key and text share a bucket; an empty table gives empty shards.  Columns named
``shard`` or ``slot`` in the input are replaced.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0, key: str = "doc_id",
                 text: str = "text", bucket_bytes: int = 32 << 20) -> None:
    """Shuffle ``docs`` and write them under ``path``, one folder per shard, rows in ``slot`` order."""
    records = docs.drop("shard", "slot")
    total = records.agg(F.count("*").alias("rows"), F.sum(F.octet_length(text)).alias("bytes")).first()
    buckets = max(1, ceil((total["bytes"] or 0) / bucket_bytes))
    bounds = np.array([i * total["rows"] // n_shards for i in range(n_shards + 1)])
    bucket = F.pmod(F.xxhash64(F.lit(seed), key, text), F.lit(buckets)).cast("int")
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket, a few bytes for each ``bucket_bytes`` of text.
    first = records.groupBy(bucket.alias("_bucket")).count().select(
        "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))

    def shuffle(bucket_rows: pa.Table) -> pa.Table:
        number, start = bucket_rows["_bucket"][0].as_py(), bucket_rows["_first"][0].as_py()
        # Rows arrive in any order; the same seed must give the same shuffle.
        ordered = bucket_rows.sort_by([(key, "ascending"), (text, "ascending")])
        picked = ordered.take(np.random.default_rng([seed, number]).permutation(len(ordered)))
        place = start + np.arange(len(picked))
        shard = np.searchsorted(bounds, place, side="right") - 1
        return (picked.drop_columns(["_bucket", "_first"])
                .append_column("shard", pa.array(shard, pa.int32()))
                .append_column("slot", pa.array(place - bounds[shard])))

    schema = records.schema.add("shard", "integer").add("slot", "long")
    (records.withColumn("_bucket", bucket).join(F.broadcast(first), "_bucket")
     .groupBy("_bucket").applyInArrow(shuffle, schema)
     .sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))
