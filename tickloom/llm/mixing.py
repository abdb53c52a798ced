"""Mixing documents so that the domains' token totals match target weights.

A document may belong to several domains at once.  A classifier learned from
labelled rows gives each document a posterior over the domains, from how often
it holds some telling letter groups.  Nonnegative rates then say how often each
document is taken.  They minimise the squared relative differences between
expected and wanted domain totals, by projected gradient steps.  A step needs
one sum per domain, so nothing but these sums (and, once, one per pair of
domains) reaches the driver.

Beyond a number of domains, the rarer ones are told apart from the common ones but
not from each other: they share one posterior, whose target is the sum of theirs.

Domains differ in size and share documents, so differences are weighted by the
inverse of the domains' overlaps (the tokens that each pair of them shares).  With
that scale a step of length 1 never overshoots, and one step is enough unless a
rate would fall below 0.  Targets that no nonnegative rates reach are approached as
closely as possible, with a warning that says how much is missing.

Defined results: NULL and empty texts have no tokens and the same posterior for
every domain; without labelled rows there is no domain, and every rate is 1.
Columns named ``tokens``, ``posterior`` or ``rate`` in the input are replaced.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from math import log
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.storage import store

#: Counts of overlapping letter groups are not independent; so many weigh as one.
OVERLAP = 4.0
BYTES_PER_TOKEN = 4
#: Name of the domain that stands for all the rarer ones.
RARER = "(rarer domains)"
#: After so many steps the rates are stored, and the fit ends if it no longer gains.
STEPS_BETWEEN_STORES = 15


@dataclass
class DomainModel:
    """Occurrences per byte of each letter group in each domain.

    If the last domain is ``RARER``, ``rarer`` has the share of each domain in it.
    """

    domains: list[str]
    groups: list[str]
    frequencies: list[list[float]]
    rarer: list[float] = field(default_factory=list)


def _occurrences(group: str) -> Column:
    return (F.octet_length("text") - F.octet_length(F.replace("text", F.lit(group), F.lit("")))) \
        / len(group.encode())


def train(labelled: DataFrame, domain: str, max_documents: int = 2000, groups_each: int = 8,
          max_domains: int = 32) -> DomainModel:
    """Learn from ``labelled`` (text and the column ``domain``).

    Uses an even sample of at most about ``max_documents`` labelled texts, shared
    equally by the ``max_domains`` commonest domains and the rarer ones together,
    and ``groups_each`` telling groups of three letters for each of these.
    """
    rows = labelled.select("text", F.col(domain).cast("string").alias("domain")).filter(
        "text is not null and text != '' and domain is not null")
    found = rows.groupBy("domain").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")) \
        .orderBy(F.desc("n"), "domain").collect()
    if not found:
        return DomainModel([], [], [])
    sizes, rare = {r["domain"]: r["n"] for r in found[:max_domains]}, found[max_domains:]
    if rare:
        rows = rows.withColumn("domain", F.when(F.col("domain").isin(*sizes), F.col("domain")).otherwise(RARER))
        sizes[RARER] = sum(r["n"] for r in rare)
    shares = {name: min(1.0, max_documents / len(sizes) / size) for name, size in sizes.items()}
    sample = store(rows.sampleBy("domain", shares, seed=3), "mixing-sample")
    words = sample.select("domain", F.explode(F.split("text", r"\s+")).alias("word")).filter(
        "char_length(word) > 2").groupBy("domain", "word").count()
    counts = words.select("domain", "count", F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length("word") - 2), lambda i: F.substring("word", i, F.lit(3)))).alias("group")
    ).groupBy("domain", "group").agg(F.sum("count").alias("n"))
    shared = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("domain")))
    everywhere = F.sum("share").over(Window.partitionBy("group")) / len(sizes)
    told = shared.withColumn("telling", F.col("share") * F.log(F.col("share") / everywhere))
    place = F.row_number().over(Window.partitionBy("domain").orderBy(F.desc("telling"), "group"))
    groups = sorted({r["group"] for r in told.withColumn("place", place)
                     .filter(F.col("place") <= groups_each).select("group").collect()})
    totals = sample.groupBy("domain").agg(F.sum(F.octet_length("text")).alias("bytes"), *(
        F.sum(_occurrences(group)).alias(f"n{i}") for i, group in enumerate(groups))).collect()
    totals.sort(key=lambda r: (r["domain"] == RARER, r["domain"]))
    return DomainModel([r["domain"] for r in totals], groups,
                       [[(r[f"n{i}"] + 0.5) / (r["bytes"] + 1) for i in range(len(groups))] for r in totals],
                       [r["bytes"] / sum(r["bytes"] for r in rare) for r in rare])


def describe(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``docs`` with ``tokens`` (estimated from the bytes) and ``posterior``, one share per domain."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    tokens = F.ceil(size / BYTES_PER_TOKEN).cast("long")
    if not model.domains:
        return docs.withColumns({"tokens": tokens, "posterior": F.array().cast("array<double>")})
    counted = docs.withColumn("_counts", F.array(*(F.coalesce(_occurrences(g), F.lit(0.0)) for g in model.groups)))
    # Log-likelihood of the counts if each group comes up at the domain's own frequency.
    fits = [reduce(add, (F.col("_counts")[i] * log(f) for i, f in enumerate(own)), -size * sum(own)) / OVERLAP
            for own in model.frequencies]
    fitted = counted.withColumn("_fits", F.array(*fits))
    shares = fitted.withColumn("_shares", F.transform("_fits", lambda x: F.exp(x - F.array_max("_fits"))))
    total = reduce(add, (F.col("_shares")[i] for i in range(len(model.domains))))
    return shares.withColumns({"tokens": tokens, "posterior": F.transform("_shares", lambda x: x / total)}) \
        .drop("_counts", "_fits", "_shares")


def flattened_weights(totals: list[float], power: float = 0.7) -> list[float]:
    """Weights that give smaller domains more than their share, in proportion to total ** power."""
    return [total ** power for total in totals]


def _targets(model: DomainModel, weights: Callable[[list[float]], list[float]], totals: list[float]) -> list[float]:
    """The weights of the model's domains, each rarer domain weighted by its own total."""
    if not model.rarer:
        return weights(totals)
    each = weights([*totals[:-1], *(totals[-1] * share for share in model.rarer)])
    return [*each[:len(totals) - 1], sum(each[len(totals) - 1:])]


def _overlaps(rows: DataFrame, count: int) -> np.ndarray:
    """The tokens that each pair of domains shares; a domain's row adds up to its total."""
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    sums = rows.agg(*(F.sum(F.col("tokens") * F.col("posterior")[i] * F.col("posterior")[j]) for i, j in pairs)).first()
    shared = np.zeros((count, count))
    for (i, j), tokens in zip(pairs, sums):
        shared[i, j] = shared[j, i] = tokens or 0.0
    return shared


def fit_rates(described: DataFrame, model: DomainModel, weights: Callable[[list[float]], list[float]],
              tolerance: float = 1e-3, max_steps: int = 300) -> DataFrame:
    """Add ``rate``, how often to take each document, to the rows of ``describe``.

    ``weights`` gives the domains' target weights from their present token totals,
    with the rarer domains last and one by one.  The mix is as small as it can be
    without taking less of any domain than there is.  Each domain's total ends within
    ``tolerance`` of its target, relative to what there is of the domain; if it
    doesn't, a warning gives the largest difference.
    """
    rows = store(described.drop("rate"), "mixing")
    count = len(model.domains)
    shared = _overlaps(rows, count) if count else np.zeros((0, 0))
    present = shared.sum(axis=1)
    if not present.any():
        return rows.withColumn("rate", F.lit(1.0))
    known = present > 0
    wanted = np.where(known, _targets(model, weights, present.tolist()), 0.0)
    wanted *= max(present[wanted > 0] / wanted[wanted > 0])
    scale = np.linalg.pinv(shared, rcond=1e-9, hermitian=True)

    rate, reached, before = F.lit(1.0), present, np.inf
    for step in range(1, max_steps + 1):
        missing = wanted - reached
        if max(abs(missing[known]) / present[known]) <= tolerance:
            break
        change = reduce(add, (F.col("posterior")[i] * float(x) for i, x in enumerate(scale @ missing)))
        rate = F.greatest(F.lit(0.0), rate + change)
        if step % STEPS_BETWEEN_STORES == 0:
            left = missing @ scale @ missing
            if left > 0.99 * before:
                break
            rows, rate, before = store(rows.withColumn("rate", rate), "mixing"), F.col("rate"), left
        sums = rows.agg(*(F.sum(rate * F.col("tokens") * F.col("posterior")[i]) for i in range(count))).first()
        reached = np.array(sums, dtype=float)
    left = max(abs(wanted - reached)[known] / present[known])
    if left > tolerance:
        warnings.warn(f"the mix misses a domain's target by {left:.2%} of the domain's tokens", stacklevel=2)
    return rows.withColumn("rate", rate)


def take_by_rate(rated: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Repeat each row as its ``rate`` says; a seeded hash of the key decides about fractions."""
    chance = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("rate") + chance).cast("int")
    return rated.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).drop(
        "_copy", "tokens", "posterior", "rate")
