"""Texts longer than a block: the same results as when read whole, in bounded memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from helpers import made_up_text

from tickloom.llm import language, shingles, toxicity

#: Long and short texts in turn, made up for the test, with letters of several bytes.
TEXTS = ["", made_up_text(400, 1), "one", "Déjà vu, " * 90, " \t ", made_up_text(300, 2).replace(" ", "\n"), "a b c",
         "漢字" * 200, None]


@pytest.fixture(scope="module")
def model(spark):
    rows = [("der die das und nicht ist " * 5, "de"), ("the that with and this from " * 5, "en"),
            ("déjà vu le la les est " * 5, "fr"), ("w12 w7 w1 w3 " * 9, "xx")]
    return language.train(spark.createDataFrame(rows, "text string, lang string"))


def texts(values=TEXTS):
    return pa.array(values, pa.large_string()).fill_null("")


def by_row(blocks):
    """The features of each row, whatever the blocks that they came in."""
    return [features[rows == row].tolist() for first, end, rows, features in blocks for row in range(end - first)]


@pytest.mark.parametrize("block_bytes", [16, 100, 1000])
def test_pieces_give_the_results_of_whole_texts(model, block_bytes):
    for words_each in (1, 4, 5):
        whole, cut = ([sets[a:b].tolist() for _, _, sets, offsets in shingles.shingle_sets(texts(), words_each, size)
                       for a, b in zip(offsets, offsets[1:])] for size in (1 << 20, block_bytes))
        assert len(whole) == len(TEXTS) and cut == whole
    whole, cut = (by_row(toxicity.word_starts(texts(), size)) for size in (1 << 20, block_bytes))
    assert len(whole) == len(TEXTS) and cut == whole
    whole, cut = (language.identify(model, texts(), size) for size in (1 << 20, block_bytes))
    assert (cut[0] == whole[0]).all() and (cut[2] == whole[2]).all()
    assert np.allclose(cut[1], whole[1], atol=1e-4)


def peak_mb(work):
    tracemalloc.start()
    work()
    peak = tracemalloc.get_traced_memory()[1] / 2**20
    tracemalloc.stop()
    return peak


def test_memory_of_a_long_text(model):
    short, long = (texts([(made_up_text(20_000, 3) + " der die das ") * times]) for times in (2, 64))
    assert len(long[0].as_py()) > 7_000_000
    for work in (lambda t: language.identify(model, t), lambda t: list(toxicity.word_starts(t))):
        work(short)
        assert peak_mb(lambda: work(long)) < 1.5 * peak_mb(lambda: work(short)) + 8
    # A shingle set grows with its text, but stays far below 40 bytes for each byte of text.
    assert peak_mb(lambda: list(shingles.shingle_sets(long, 5))) < 100
