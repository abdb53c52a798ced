"""Small tables that the tests build, with the odd rows that real tables hold."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard int, rate string, tokens string"


def made_up_text(words, seed, vocabulary=3000):
    """Random words, made up for the test."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


def odd_documents():
    """NULLs in every column, empty, blank and very long texts, repeated rows and repeated ids."""
    long_text = made_up_text(30_000, 1)
    rows = [(1, made_up_text(200, 2)), (2, None), (3, ""), (4, " \t\n "), (5, "one"), (6, "one two, three."),
            (7, long_text), (8, long_text), (9, "<|endoftext|> é 漢字 🙂 x\x00y"), (9, "another text"),
            (1, made_up_text(200, 2)), (None, "no id here at all, though"), (None, None), (12, "12345 !?")]
    return [(i, text, None, "a", None, 7, "clash", None) for i, text in rows]


def documents(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, DOCS)
