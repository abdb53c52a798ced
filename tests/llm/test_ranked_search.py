"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from helpers import documents, made_up_text, odd_documents

from tickloom.llm import ranked_search
from tickloom.llm.text import byte_table, word_blocks

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, doc_id long, score string"


def terms_of(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def scored_all(docs, items, k):
    docs = [(i, terms_of(text)) for i, text in docs if i is not None]
    docs = [(i, terms) for i, terms in docs if terms]
    total = sum(sum(terms.values()) for _, terms in docs)
    holding = Counter(term for _, terms in docs for term in terms)
    found = []
    for item, text in items.items():
        scores = []
        for doc_id, terms in docs:
            spread = 25 + 75 * sum(terms.values()) * len(docs) // total
            score = sum(times * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[term] + 1)))
                        * (10 ** 9 * terms[term] // (1000 * terms[term] + 8 * spread))
                        for term, times in terms_of(text).items() if term in terms)
            if score:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("postings_at_once, part_terms", [(2_000_000, 1_000_000), (2000, 40)])
def test_ranks_equal_those_from_scoring_all(spark, monkeypatch, postings_at_once, part_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings_at_once)
    common = "the of and to in"
    docs = odd_documents() + [(100 + n, f"{common} {made_up_text(20 + n % 60, n, 200)} The",
                               *[None] * 6) for n in range(400)]
    docs += [(600 + n, f"w1 w2 {common}", *[None] * 6) for n in range(30)]
    items = {n: f"{common} the {made_up_text(8, 1000 + n, 200)}" for n in range(12)}
    items |= {20: "W1, w2!", 21: "é 漢字", 22: "unheard", 23: "", 24: "the"}
    rows = [(i, text, None, "clash") for i, text in items.items()] + [(25, None, None, None)]
    found = ranked_search.rank_documents(documents(spark, docs), spark.createDataFrame(rows, ITEMS), 10, part_terms)
    assert sorted(map(tuple, found.collect())) == scored_all([d[:2] for d in docs], items, 10)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "one two", None, None)], ITEMS)
    docs = documents(spark)
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def test_long_texts_come_in_blocks_of_whole_words():
    texts = ["a b", "x" * 50 + " " + "word " * 30, "", "y" * 40]
    is_word = byte_table(b" ", inverted=True)
    rows = [""] * len(texts)
    for first, data, offsets in word_blocks(pa.array(texts, pa.large_string()), is_word, block_bytes=16):
        pieces = [data[a:b].tobytes().decode() for a, b in zip(offsets, offsets[1:])]
        assert len(pieces) == 1 or len(data) <= 16
        for row, piece in enumerate(pieces, first):
            assert not rows[row] or rows[row].endswith(" ") or piece.startswith(" ")
            rows[row] += piece
    assert rows == texts
    assert np.diff(offsets).sum() == 40
