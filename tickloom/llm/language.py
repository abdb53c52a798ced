"""Language identification of texts that may mix several languages.

A text is seen as draws of byte 4-grams from a mixture of language models.
Expectation-maximisation estimates the mixture's proportions, and a language
enters the set only if the log-likelihood it adds beats a penalty.  Most texts
need no iteration: the likelihood is concave in the proportions, so the slope
at "one language only" bounds what any mixture could add.

A text is in an unknown language if its likelihood lies far below that of
labelled texts, on the way to that of random letters.  It still gets the name of
the likeliest language, but ``keep_identified`` drops it.

Every labelled language is learned, however few its texts.  A model takes 128 KB
for each language.

Defined results: NULL texts and texts without a letter are ``und`` with score
0.  So is every text when no labelled row exists, as there is no name to give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.text import BLOCK_BYTES, column, map_texts, utf8_blocks

BUCKET_BITS = 15
UNDETERMINED = "und"
#: Weight of all languages' counts together in each language's model.  It is the same for
#: every language, so a 4-gram that none of them knows speaks for none.
SHARED_WEIGHT = 0.1
#: Languages looked up together, which bounds the memory that a block of texts takes.
LANGUAGES_AT_ONCE = 32
#: How far from typical (0) to random letters (1) a text of a known language may lie.
#: Held-out clean texts stay within 0.15, and texts of a language left out start near 0.3.
KNOWN_UP_TO = 0.25
#: A language learned from few 4-grams gets room for what it has not seen: this many divided
#: by their number, up to half of the way.
FEW_GRAMS, MOST_ROOM = 1000, 0.5
#: So many 4-grams of a text may be anything, such as a name or a code, and prove nothing.
FREE_GRAMS = 24
#: Neighbouring 4-grams overlap, so four of them count as one observation.
OVERLAP = 4.0

#: Bytes as the models see them: ASCII other than letters becomes a space.
_SEEN = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], dtype=np.uint32)


@dataclass
class LanguageModel:
    """Log-probability of each hashed 4-gram in each language, shape (buckets, languages).

    The languages come in descending order of their labelled texts.  ``typical``
    and ``random`` are the mean log-probabilities of a 4-gram in unseen texts of
    the language and in random letters; ``reach`` is how far from one to the
    other its texts may lie.
    """

    languages: list[str]
    log_probabilities: np.ndarray
    typical: np.ndarray
    random: np.ndarray
    reach: np.ndarray


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 4-grams of a block of lower-case texts, and the first gram of each text.

    The grams that start in the last three bytes of a text are left out, and so
    are those without two letters in a row, which tell nothing about a language.
    """
    seen = np.append(_SEEN[data], np.zeros(3, dtype=np.uint32))
    grams = (seen[:-3] | seen[1:-2] << np.uint32(8) | seen[2:-1] << np.uint32(16) | seen[3:] << np.uint32(24))
    buckets = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    inside = np.ones(len(data), dtype=bool)
    for back in (1, 2, 3):
        ends = offsets[1:] - back
        inside[ends[ends >= offsets[:-1]]] = False
    letters = seen != 0x20
    pairs = letters[:-1] & letters[1:]
    inside &= pairs[:-2] | pairs[1:-1] | pairs[2:]
    first = np.append(0, np.cumsum(inside))[offsets]
    return buckets[inside], first


def gram_pieces(data: np.ndarray, offsets: np.ndarray, block_bytes: int
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``gram_buckets`` of a block; a text longer than a block comes in pieces."""
    if len(data) <= block_bytes:
        yield gram_buckets(data, offsets)
        return
    for start in range(0, len(data), block_bytes):
        piece = data[start:start + block_bytes + 3]  # the 4-grams that start in the block end 3 bytes later
        yield gram_buckets(piece, np.array([0, len(piece)]))


def weighted_grams(data: np.ndarray, offsets: np.ndarray, block_bytes: int
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed 4-grams of a block, how often each counts, and the first gram of each text.

    A text longer than a block has each hash once, so memory doesn't grow with its length.
    """
    if len(data) <= block_bytes:
        buckets, starts = gram_buckets(data, offsets)
        return buckets, np.ones(len(buckets), dtype=np.float32), starts
    counts = np.zeros(1 << BUCKET_BITS)
    for buckets, _ in gram_pieces(data, offsets, block_bytes):
        counts += np.bincount(buckets, minlength=len(counts))
    found = np.flatnonzero(counts)
    return found, counts[found].astype(np.float32), np.array([0, len(found)])


def train(labelled: DataFrame, max_documents: int = 12_000, least_each: int = 20) -> LanguageModel:
    """Learn one model per language from ``labelled`` (text, lang).

    Counts come from an even sample of about ``max_documents`` texts, shared
    equally by the languages, but of ``least_each`` texts for each of them.
    """
    rows = labelled.filter("text is not null and lang is not null").filter(
        F.col("lang") != UNDETERMINED).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    if not languages:
        return _model([], np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
    each = max(least_each, max_documents / len(languages))
    shares = {lang: min(1.0, each / size) for lang, size in sizes.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pc.index_in(batch.column(1), pa.array(languages)).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in utf8_blocks(pc.utf8_lower(column(batch, "text"))):
                for buckets, starts in gram_pieces(data, offsets, BLOCK_BYTES):
                    key = np.repeat(codes[first:end].astype(np.int64), np.diff(starts)) << BUCKET_BITS
                    key, n = np.unique(key + buckets, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], names=["key", "n"])

    sample = rows.sampleBy("lang", shares, seed=7).repartition(8)
    totals = map_texts(sample, count, "key long, n long").groupBy("key").agg(
        F.sum("n").alias("n")).toArrow().sort_by("key")
    return _model(languages, totals["key"].to_numpy(), totals["n"].to_numpy())


def _model(languages: list[str], key: np.ndarray, n: np.ndarray) -> LanguageModel:
    """The model from the count ``n`` of each (language, bucket) in ``key``, in ascending order."""
    buckets = key & ((1 << BUCKET_BITS) - 1)
    shared = np.bincount(buckets, n, minlength=1 << BUCKET_BITS) + 0.1
    scale = SHARED_WEIGHT / shared.sum()
    shared *= scale
    logs = np.empty((1 << BUCKET_BITS, len(languages)), dtype=np.float32)
    bounds = np.searchsorted(key, np.arange(len(languages) + 1) << BUCKET_BITS)
    typical, sizes = np.zeros(len(languages)), np.zeros(len(languages))
    for i, (first, end) in enumerate(zip(bounds, bounds[1:])):
        held, times = buckets[first:end], n[first:end]
        sizes[i] = max(times.sum(), 1)
        own = shared.copy()
        own[held] += (1 - SHARED_WEIGHT) * times / sizes[i]
        logs[:, i] = np.log(own)
        # Each 4-gram is judged as if it had not been counted itself, as in an unseen text.
        unseen = (1 - SHARED_WEIGHT) * (times - 1) / sizes[i] + shared[held] - scale
        typical[i] = times @ np.log(unseen) / sizes[i]
    reach = KNOWN_UP_TO + np.minimum(FEW_GRAMS / np.maximum(sizes, 1), MOST_ROOM)
    return LanguageModel(languages, logs, typical, logs.mean(axis=0, dtype=np.float64), reach)


def _look_up(model: LanguageModel, buckets: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Log-probabilities of the 4-grams, a few languages at a time."""
    for first in range(0, len(model.languages), LANGUAGES_AT_ONCE):
        part = slice(first, first + LANGUAGES_AT_ONCE)
        yield part, model.log_probabilities[:, part].take(buckets, axis=0)


def fit_proportions(likelihoods: np.ndarray, weights: np.ndarray, rounds: int = 60
                    ) -> tuple[np.ndarray, float]:
    """Mixture proportions by expectation-maximisation, and the weighted log-likelihood.

    ``likelihoods`` has one row per distinct gram and one column per language;
    ``weights`` counts the gram.
    """
    share = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(rounds):
        joint = likelihoods * share
        new = weights @ (joint / joint.sum(axis=1, keepdims=True)) / weights.sum()
        done = np.abs(new - share).max() < 1e-4
        share = new
        if done:
            break
    return share, float(weights @ np.log(likelihoods @ share))


def select_languages(model: LanguageModel, buckets: np.ndarray, times: np.ndarray, best: int, penalty: float
                     ) -> tuple[np.ndarray, float]:
    """Proportions over the language set that wins by penalised likelihood, grown from ``best``.

    ``times`` is how often each of ``buckets`` counts.  Also returns the
    log-likelihood that the set adds to that of ``best`` alone.
    """
    grams, place = np.unique(buckets, return_inverse=True)
    weights = np.bincount(place, times)
    own = model.log_probabilities[grams, best].astype(np.float64)
    likelihoods = np.ones((len(grams), 1))  # relative to the language ``best``
    chosen, shares, reached = [best], np.ones(1), 0.0
    while len(chosen) < len(model.languages):
        # No language can add more than the slope towards it, so most need no fit.
        pull = weights / (likelihoods @ shares)
        slopes = np.concatenate([pull @ np.exp(logs - own[:, None]) for _, logs in _look_up(model, grams)])
        slopes -= weights.sum()
        slopes[chosen] = -np.inf
        gain, found = penalty, None
        for new in np.argsort(-slopes):
            if slopes[new] <= gain:
                break
            joined = np.column_stack([likelihoods, np.exp(model.log_probabilities[grams, new] - own)])
            new_shares, likelihood = fit_proportions(joined, weights)
            if likelihood - reached > gain:
                gain, found = likelihood - reached, (int(new), joined, new_shares)
        if found is None:
            break
        new, likelihoods, shares = found
        chosen, reached = [*chosen, new], reached + gain
    proportions = np.zeros(len(model.languages))
    proportions[chosen] = shares
    return proportions, reached


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def is_known(model: LanguageModel, proportions: np.ndarray, likelihood: np.ndarray, grams: np.ndarray
             ) -> np.ndarray:
    """Whether texts with so many 4-grams and such log-likelihoods are in learned languages.

    ``proportions`` has one row per text and one column per language.
    """
    typical, random = proportions @ model.typical, proportions @ model.random
    allowed = proportions @ model.reach + FREE_GRAMS / grams
    return typical - likelihood / grams <= allowed * np.maximum(typical - random, 1)


def identify(model: LanguageModel, texts: pa.Array, block_bytes: int = BLOCK_BYTES
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code of each text's main language (-1: undetermined), its score from 0 to 1, and if it is known.

    The score is the language's share of the text times the chance that it
    beats every other language as the only one.
    """
    codes, scores, known = np.full(len(texts), -1), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
    if not model.languages:
        return codes, scores, known
    for first, _, data, offsets in utf8_blocks(pc.utf8_lower(texts), block_bytes):
        buckets, times, starts = weighted_grams(data, offsets, block_bytes)
        rows = np.flatnonzero(np.diff(starts))
        if not len(rows):
            continue
        counts = np.add.reduceat(times, starts[rows], dtype=np.float64)
        totals = np.concatenate([np.add.reduceat(logs * times[:, None], starts[rows], axis=0, dtype=np.float64)
                                 for _, logs in _look_up(model, buckets)], axis=1)
        best = totals.argmax(axis=1)
        own = model.log_probabilities[buckets, np.repeat(best, np.diff(starts)[rows])][:, None]
        gains = np.max([np.add.reduceat(np.exp(logs - own) * times[:, None], starts[rows], axis=0,
                                        dtype=np.float64).max(axis=1)
                        for _, logs in _look_up(model, buckets)], axis=0) - counts
        penalties = OVERLAP * (2 + np.log(counts))
        rival = np.exp((totals - totals.max(axis=1, keepdims=True)) / OVERLAP)
        score = 1 / rival.sum(axis=1)
        likelihood, proportions = totals.max(axis=1), np.zeros(totals.shape)
        proportions[np.arange(len(rows)), best] = 1
        for i in np.flatnonzero(gains > penalties):
            grams = slice(starts[rows[i]], starts[rows[i] + 1])
            proportions[i], added = select_languages(
                model, buckets[grams], times[grams], int(best[i]), float(penalties[i]))
            likelihood[i] += added
            best[i] = proportions[i].argmax()
            score[i] = proportions[i, best[i]] * max(score[i], 1 / len(model.languages))
        codes[first + rows], scores[first + rows] = best, score
        known[first + rows] = is_known(model, proportions, likelihood, counts)
    # Texts too short for a 4-gram get the commonest language.
    has_letter = _has_letter(texts)
    short = has_letter & (codes < 0)
    codes[short], scores[short] = 0, 1 / len(model.languages)
    codes[~has_letter], scores[~has_letter] = -1, 0
    return codes, scores, known


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (doc_id, text)."""
    names = pa.array([*model.languages, UNDETERMINED])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, scores, _ = identify(model, column(batch, "text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), names.take(pa.array(codes % len(names))), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"])

    return map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"), predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language, with all their columns.

    Without a learned language, every text with a letter stays.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column(batch, "text")
            known = identify(model, texts)[2]
            yield batch.filter(pa.array(known & _has_letter(texts)))

    return map_texts(docs, keep, docs.schema)
