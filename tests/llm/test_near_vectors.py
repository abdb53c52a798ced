"""Linked vectors against brute force over every pair."""

import numpy as np
import pytest

from tickloom.llm.near_vectors import hadamard, near_vectors

ROWS = "vec_id long, vector array<float>, label int, n_links string"
#: Vectors that are linked with nothing.
ODD = [(-1, None), (-2, []), (-3, [float("nan")] * 24), (-4, [None] * 24), (-5, [float("inf")] + [0.0] * 23),
       (-6, [1.0]), (-7, [0.0] * 24)]


def clustered(seed=3):
    """Single vectors, a tight cloud, a chain whose ends are far apart, copies and scaled copies."""
    rng = np.random.default_rng(seed)
    single = rng.standard_normal((300, 24))
    cloud = rng.standard_normal(24) + 0.05 * rng.standard_normal((120, 24))
    one, other = np.linalg.qr(rng.standard_normal((24, 2)))[0].T
    chain = [np.cos(a) * one + np.sin(a) * other for a in np.arange(12) * 0.25]
    return np.concatenate([single, cloud, chain, [single[5]] * 40, 3 * single[6:9]]).astype(np.float32)


def of_all_pairs(vectors, min_cosine):
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= min_cosine
    component = np.arange(len(unit))
    for _ in unit:
        component = np.where(linked, component, len(unit)).min(axis=1)
    return linked.sum(axis=1) - 1, component


@pytest.mark.parametrize("rows_at_once", [8192, 30])
def test_links_equal_those_of_all_pairs(spark, rows_at_once):
    vectors = clustered()
    order = np.random.default_rng(1).permutation(len(vectors))
    vectors = vectors[order]
    table = spark.createDataFrame([(i, v.tolist(), None, "clash") for i, v in enumerate(vectors)]
                                  + [(i, v, None, "clash") for i, v in ODD], ROWS)
    found = {r["vec_id"]: r for r in near_vectors(table, 0.95, missed=1e-7, part_rows=rows_at_once).collect()}
    links, components = of_all_pairs(vectors, 0.95)
    assert [found[i]["n_links"] for i in range(len(vectors))] == links.tolist()
    assert [found[i]["component_id"] for i in range(len(vectors))] == components.tolist()
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in ODD)


def test_finer_hashing_misses_few_links(spark):
    vectors = clustered(4)
    table = spark.createDataFrame([(i, v.tolist(), None, None) for i, v in enumerate(vectors)], ROWS)
    found = near_vectors(table, 0.95, missed=1e-3, bucket_rows=1).collect()
    links, _ = of_all_pairs(vectors, 0.95)
    assert 0.999 <= sum(r["n_links"] for r in found) / links.sum() <= 1


def test_repeated_rows_and_an_empty_table(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0, None)] * 3 + [(2, [-1.0, 2.0], 0, None)], ROWS)
    found = sorted(map(tuple, near_vectors(table).collect()))
    assert found == [(1, 2, 1, True)] * 3 + [(2, 0, 2, True)]
    assert near_vectors(table.limit(0)).count() == 0


def test_hadamard_keeps_lengths_and_is_its_own_inverse():
    rows = np.random.default_rng(2).standard_normal((5, 16))
    assert np.allclose(hadamard(hadamard(rows)), rows)
    assert np.allclose(np.linalg.norm(hadamard(rows), axis=1), np.linalg.norm(rows, axis=1))
