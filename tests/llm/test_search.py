"""Vector search against brute force over every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickloom.llm.exact_search import exact_top_k
from tickloom.llm.neighbours import nearest_neighbours

ROWS = "vec_id long, vector array<float>, label int, score string"
#: Vectors that can't take part, and repeated ones.
ODD = [(-1, None), (-2, []), (-3, [float("nan")] * 16), (-4, [None] * 16), (-5, [float("inf")] + [0.0] * 15), (-6, [1.0])]


def vectors(spark, count=600, odd=ODD):
    values = np.random.default_rng(3).standard_normal((count, 16)).astype(np.float32)
    values[count // 2:] += 3 * values[:count - count // 2]
    if count > 9:
        values[7] = values[8] = values[9]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + odd
    return values, spark.createDataFrame([(i, v, None, "clash") for i, v in rows], ROWS)


def best_of_all(values, query, k):
    scores = values @ values[query]
    order = np.lexsort((np.arange(len(values)), -scores))
    return [(int(i), scores[i].item()) for i in order if i != query][:k]


def test_exact_search_equals_brute_force(spark):
    values, table = vectors(spark)
    found = exact_top_k(table, F.col("vec_id") % 50 == 0, k=10).orderBy("query_id", "rank").collect()
    whole = np.floor(values.astype(np.float64) * 1024).astype(np.int64)
    expected = [(q, rank, i, score) for q in range(0, 600, 50)
                for rank, (i, score) in enumerate(best_of_all(whole, q, 10), 1)]
    assert [tuple(r) for r in found] == expected


def test_neighbours_are_found_with_exact_scores(spark):
    values, table = vectors(spark, 3000)
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=20).collect()
    precise = values.astype(np.float64)
    true = {q: {i for i, _ in best_of_all(precise, q, 20)} for q in range(0, 3000, 50)}
    assert len(found) == 20 * len(true)
    assert np.mean([r["vec_id"] in true[r["query_id"]] for r in found]) > 0.9
    assert all(r["score"] == pytest.approx(float(precise[r["query_id"]] @ precise[r["vec_id"]])) for r in found)


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_few_or_no_candidates(spark, search):
    _, table = vectors(spark, 4, odd=[])
    found = search(table, F.col("vec_id") == 0, k=10).collect()
    assert sorted(r["vec_id"] for r in found) == [1, 2, 3]
    assert search(table.limit(0), F.col("vec_id") == 0, k=10).count() == 0
