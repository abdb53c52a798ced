"""Mixing rates: the expected token totals of the domains match the target weights."""

import warnings

import numpy as np
import pytest
from helpers import documents
from pyspark.sql import functions as F

from tickloom.llm import mixing


def test_totals_match_the_targets(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = mixing.train(docs, domain="lang")
    assert model.domains == ["de", "en", "es", "fr"]
    wanted = [0.3, 0.3, 0.2, 0.2]
    rated = mixing.fit_rates(mixing.describe(docs, model), model, lambda totals: wanted)
    totals = rated.agg(*(F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[i]) for i in range(4))).first()
    assert [x / sum(totals) for x in totals] == pytest.approx(wanted, abs=0.002)
    right = rated.filter("text is not null").agg(F.avg(
        (F.array(*map(F.lit, model.domains))[F.array_position("posterior", F.array_max("posterior")).cast("int") - 1]
         == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95
    assert rated.filter("rate < 0").count() == 0
    taken = mixing.take_by_rate(rated)
    assert taken.columns == docs.columns
    assert taken.count() == pytest.approx(rated.agg(F.sum("rate")).first()[0], rel=0.03)


def test_no_domain_shrinks_by_default(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    model = mixing.train(docs, domain="lang")
    rated = mixing.fit_rates(mixing.describe(docs, model), model, mixing.flattened_weights)
    assert rated.agg(F.min("rate")).first()[0] > 0.99


def test_domains_beyond_the_limit_are_raised_too(spark):
    # Made-up languages with words of their own: two common ones and three rare ones.
    words = {"a": "bada gabada", "b": "kelo mekelo", "c": "tipu ritipu", "d": "sovy nesovy", "e": "hujix fuhujix"}
    counts = {"a": 60, "b": 50, "c": 4, "d": 3, "e": 2}
    rows = [(f"{words[name]} " * 30, name) for name, n in counts.items() for _ in range(n)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = mixing.train(docs, domain="lang", max_domains=2)
    assert model.domains == ["a", "b", mixing.RARER]
    rated = mixing.fit_rates(mixing.describe(docs, model), model, mixing.flattened_weights)
    found = {r["lang"]: r for r in rated.groupBy("lang").agg(
        F.min("rate").alias("rate"), F.min(F.col("posterior")[2]).alias("rarer")).collect()}
    assert all(found[name]["rarer"] > 0.9 for name in "cde")
    assert min(found[name]["rate"] for name in "cde") > 2 * max(found[name]["rate"] for name in "ab")


def _made_up_posteriors(spark, shares, repeats):
    """Documents of two domains: ``repeats[i]`` with the posterior ``shares[i]`` for the first one."""
    rows = [(100 + 7 * (n % 11), [share, 1 - share]) for share, count in zip(shares, repeats) for n in range(count)]
    return spark.createDataFrame(rows, "tokens long, posterior array<double>"), mixing.DomainModel(["a", "b"], [], [])


@pytest.mark.parametrize("share", [0.8, 0.6, 0.52])
def test_domains_that_are_hard_to_tell_apart_reach_their_targets(spark, share):
    described, model = _made_up_posteriors(spark, [share, 1 - share], [1000, 100])
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        rows = mixing.fit_rates(described, model, mixing.flattened_weights).collect()
    tokens, posterior = np.array([r.tokens for r in rows]), np.array([r.posterior for r in rows])
    present = tokens @ posterior
    wanted = present ** 0.7 * max(present ** 0.3)
    # The rates nearest to 1 that meet the targets, from a dense solver.
    spread = np.sqrt(tokens)[:, None] * posterior
    dense = 1 + np.linalg.lstsq(spread.T, wanted - present, rcond=None)[0] / np.sqrt(tokens)
    assert dense.min() > 0
    assert [r.rate for r in rows] == pytest.approx(dense, abs=1e-6)


def test_rates_stop_at_zero_and_unreachable_targets_are_reported(spark):
    # Without negative rates, nine tenths of "b" need texts of "a" to go altogether.
    described, model = _made_up_posteriors(spark, [0.95, 0.6, 0.05], [300, 50, 30])
    rated = mixing.fit_rates(described, model, lambda totals: [0.1, 0.9])
    total = [F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[i]) for i in range(2)]
    a, b = rated.agg(*total).first()
    assert b / (a + b) == pytest.approx(0.9, abs=0.002)
    assert rated.agg(F.min("rate")).first()[0] == 0
    with pytest.warns(UserWarning, match="misses a domain's target"):
        rated = mixing.fit_rates(described, model, lambda totals: [0.01, 0.99])
    assert rated.filter("rate < 0 or rate is null").count() == 0


def test_odd_rows(spark, data_dir):
    docs = documents(spark)
    untaught = mixing.train(docs, domain="lang")
    rated = mixing.fit_rates(mixing.describe(docs, untaught), untaught, mixing.flattened_weights)
    assert rated.count() == docs.count() and rated.filter("rate != 1").count() == 0
    model = mixing.train(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), domain="lang")
    described = mixing.describe(docs, model)
    assert {r["tokens"] for r in described.filter("text is null").collect()} == {0}
    assert mixing.fit_rates(described, model, mixing.flattened_weights).filter("rate is null").count() == 0
    assert mixing.fit_rates(described.limit(0), model, mixing.flattened_weights).count() == 0
