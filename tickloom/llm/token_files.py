"""Token ids of a corpus in ORC files, in document order.

ORC stores the ids with integer run-length encoding in stripes that readers
take in parallel.  Row indexes and Bloom filters on the document id let a
reader that looks up a few documents skip most stripes and row groups.

Defined results: a NULL or empty text has only the end id; rows with equal
document ids keep a place each; an empty table gives an empty file set.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.text import column, map_texts
from tickloom.llm.tokens import encoded_blocks

SCHEMA = "doc_id long, n_tokens long, part int, start_in_part long, token_ids array<int>"


def encode_in_order(docs: DataFrame, tokenizer: str, end_id: int, special_as_text: bool = False) -> DataFrame:
    """One row per document with its ids and its place within the task's range of ids.

    The texts are shuffled, not the ids: they take less room, and a lost task
    encodes only its own range again.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids = batch.column(0)
            for first, end, texts in encoded_blocks(column(batch, "text"), tokenizer, special_as_text):
                counts = np.array([len(ids) // 4 + 1 for ids in texts], dtype=np.int64)
                stops = np.cumsum(counts)
                values = np.frombuffer(np.uint32(end_id).tobytes().join([*texts, b""]), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    doc_ids[first:end], pa.array(counts),
                    pa.array(np.full(len(counts), part, dtype=np.int32)),
                    pa.array(place + stops - counts),
                    pa.ListArray.from_arrays(np.append(0, stops).astype(np.int32), values),
                ], names=["doc_id", "n_tokens", "part", "start_in_part", "token_ids"])
                place += int(stops[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return map_texts(ordered, encode, SCHEMA)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      stripe_bytes: int = 64 << 20, rows_per_index: int = 1000,
                      special_as_text: bool = False) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids to new ORC files under ``path``.

    With ``special_as_text``, a special token's string inside a text is ordinary text.
    """
    (encode_in_order(docs, tokenizer, end_id, special_as_text).write.mode("errorifexists")
     .option("compression", "zstd")
     .option("orc.stripe.size", stripe_bytes)
     .option("orc.row.index.stride", rows_per_index)
     .option("orc.bloom.filter.columns", "doc_id")
     .option("orc.bloom.filter.fpp", 0.01)
     .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids before each in the whole corpus.

    Filters on ``doc_id`` reach the files' indexes and Bloom filters.
    """
    stored = spark.read.schema(SCHEMA).orc(path)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("before"))
    # One row per file, so a small side whatever the corpus.
    return stored.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "token_ids")


def ids_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit words."""
    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            stops = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            sums = [zlib.crc32(values[a:b]) for a, b in zip(np.append(0, stops[:-1]), stops)] \
                if len(lists) else []
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "token_ids").mapInArrow(
        checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
