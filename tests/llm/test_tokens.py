"""Token files, packing and shards: every id and row comes back, exactly once and in place."""

import os
from collections import defaultdict

import numpy as np
import pytest
from helpers import documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm import packing, sharding, token_files
from tickloom.llm.tokens import TextEncoder, tokenizer_path
from tickloom.session import fresh_dir


def plain_ids(name, texts, end_id, special_as_text=False):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = special_as_text
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id] for text in texts]


def some_documents(spark, data_dir):
    sample = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    return documents(spark).select("doc_id", "text").unionByName(
        sample.select((F.col("doc_id") + 100).alias("doc_id"), "text"))


def test_token_files_give_back_all_ids_in_document_order(spark, data_dir):
    docs = some_documents(spark, data_dir)
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    stored = token_files.read_token_files(spark, path).orderBy("start").collect()
    rows = docs.collect()
    expected = sorted(zip([r["doc_id"] for r in rows], plain_ids("byte_bpe_50k.json", [r["text"] for r in rows], 2)),
                      key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    got = sorted(((r["doc_id"], r["token_ids"]) for r in stored), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    assert got == expected
    ids = [r["doc_id"] for r in stored if r["doc_id"] is not None]
    assert ids == sorted(ids)
    assert [r["start"] for r in stored] == np.cumsum([0, *(r["n_tokens"] for r in stored[:-1])]).tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_strings_of_special_tokens(name, special_as_text):
    texts = ["a<|endoftext|>b, c", "<|endoftext|>", "end. <|endoftext|>\n\n<|endoftext|> Next", "<|endof text|>"]
    found = TextEncoder(tokenizer_path(name), special_as_text).encode(texts)
    assert [[*np.frombuffer(ids, "<u4"), 0] for ids in found] == plain_ids(name, texts, 0, special_as_text)


def test_stored_ids_are_indexed_by_document(spark):
    docs = spark.createDataFrame([(2 * i, f"text {i}") for i in range(20_000)], "doc_id long, text string").coalesce(1)
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    stored = token_files.read_token_files(spark, path)
    assert stored.filter("doc_id = 30000").count() == 1 and stored.filter("doc_id = 30001").count() == 0
    plan = stored.filter("doc_id = 30001")._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,30001)" in plan


def test_token_files_of_an_empty_table(spark):
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(documents(spark, []), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_packed_pieces_hold_every_id_once(spark, data_dir):
    docs = some_documents(spark, data_dir).filter("doc_id > 9")
    pieces = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=256).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert len(piece["token_ids"]) == 4 * piece["length"]
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
        texts[piece["doc_id"]].append((piece["start"], np.frombuffer(piece["token_ids"], "<u4").tolist()))
    for spans in sequences.values():
        spans.sort()
        assert [offset for offset, _ in spans] == np.cumsum([0, *(n for _, n in spans[:-1])]).tolist()
        size = sum(n for _, n in spans)
        assert size <= 256 and size & (size - 1) == 0
    rows = docs.collect()
    for row, ids in zip(rows, plain_ids("word_bpe_49k.json", [r["text"] for r in rows], 1)):
        assert [x for _, part in sorted(texts[row["doc_id"]]) for x in part] == ids


def test_packing_odd_rows(spark):
    docs = documents(spark)
    pieces = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)
    assert pieces.filter("start = 0").count() == docs.count()
    assert packing.pack_documents(docs.limit(0), tokenizer_path("word_bpe_49k.json"), end_id=1).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(docs, "unused", end_id=1, capacity=1000)


def test_pieces_go_to_the_cheapest_sequence_with_room():
    placed = packing.pack_lengths(np.array([6, 5, 3, 2]), capacity=8, quadratic=0.1)
    assert {(document, sequence) for document, _, _, sequence, _ in placed} == {(0, 0), (1, 1), (2, 1), (3, 0)}


def test_shards_hold_every_row_in_shuffled_order(spark):
    docs = documents(spark, [(i, f"text {i % 50}", None, None, None, None, None, None) for i in range(1000)])
    found = []
    for _ in range(2):
        path = fresh_dir(spark, "shards")
        sharding.write_shards(docs, path, n_shards=7, seed=3, bucket_bytes=1000)
        found.append(spark.read.parquet(path).select("shard", "slot", "doc_id").orderBy("shard", "slot").collect())
    rows = found[0]
    assert found[0] == found[1]
    assert sorted(r["doc_id"] for r in rows) == list(range(1000))
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert {len(slots) for slots in by_shard.values()} == {142, 143}
    order = [r["doc_id"] for r in rows]
    assert abs(np.corrcoef(order, range(1000))[0, 1]) < 0.15


def test_shards_of_odd_rows(spark):
    docs = documents(spark)
    path = fresh_dir(spark, "shards")
    sharding.write_shards(docs, path, n_shards=3)
    assert spark.read.parquet(path).count() == docs.count()
