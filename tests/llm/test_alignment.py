"""Aligned tokens against walking through both token lists by hand."""

import hashlib
import os
from collections import Counter

import pytest
from helpers import documents, made_up_text, odd_documents
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tickloom.llm import alignment
from tickloom.llm.tokens import tokenizer_path

NO_TOKENS = (0, 0, 0, 0, 0, 0, "")


@pytest.fixture(scope="module")
def paths():
    return tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def walked(texts, path_a, path_b):
    """The result for each text, from one token at a time."""
    tokenizer, model, decoder = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b), ByteLevel()
    tokenizer.encode_special_tokens = True
    aligned, counts = [], Counter()
    for text in texts:
        whole, b = (" " + (text or "")).encode(), model.encode(text or "")
        sizes = [1 if model.is_byte(i) else len(model.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        if not text or "▁" in text:
            aligned.append(None)
            continue
        encoded = tokenizer.encode(" " + text, add_special_tokens=False)
        a, sizes_a = encoded.ids, [len(token) for token in encoded.tokens]
        assert decoder.decode(encoded.tokens) == " " + text and sum(sizes) == len(whole)
        links, groups, group = [], [], ([], [])
        i = j = end_a = end_b = 0
        while i < len(a):
            next_a, next_b = end_a + sizes_a[i], end_b + sizes[j]
            links.append((a[i], b[j]))
            if next_a <= next_b:
                group[0].append(str(a[i]))
                i, end_a = i + 1, next_a
            if next_b <= next_a:
                group[1].append(str(b[j]))
                j, end_b = j + 1, next_b
            if end_a == end_b:
                groups.append("|".join(map(",".join, group)))
                group = ([], [])
        counts.update(links)
        aligned.append((len(a), len(b), links, groups))
    highest = {}
    for (_, b), count in counts.items():
        highest[b] = max(highest.get(b, 0), count)
    return [NO_TOKENS if found is None else
            (found[0], found[1], len(found[3]), len(found[2]), sum(counts[x] == highest[x[1]] for x in found[2]),
             sum(counts[x] for x in found[2]), hashlib.sha256(";".join(found[3]).encode()).hexdigest())
            for found in aligned]


@pytest.mark.parametrize("frequent", [500_000, 20])
def test_alignment_equals_walking_the_tokens(spark, monkeypatch, paths, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    texts = [text for _, text, *_ in odd_documents()]
    texts += ["tokenizers cut <|endoftext|> text differently", "<s> </s>", " two  spaces\t\n and lines \n", "▁ mark",
              "x", " ", "don't", " no break", "café naïve 12345", "ﬁne   x"] + ["copied text"] * 40
    rows = [(i, text, *[None] * 6) for i, text in enumerate(texts)]
    found = alignment.align_tokenizers(documents(spark, rows), *paths).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == walked(texts, *paths)
    assert alignment.align_tokenizers(documents(spark, rows[:0]), *paths).count() == 0


def test_long_texts_are_aligned_in_parts(monkeypatch, paths):
    text = made_up_text(400, 5).replace("7 ", "7\n  ").replace("8 ", "8 \t ") + "  "
    aligner = alignment.Aligner(*paths)
    whole = alignment._aligned_text(aligner, text)
    monkeypatch.setattr(alignment.chunks, "__defaults__", (50,))
    assert len(list(alignment.chunks(text))) > 20
    parts = alignment._aligned_text(aligner, text)
    assert all((x == y).all() if hasattr(x, "all") else x == y for x, y in zip(whole, parts))
