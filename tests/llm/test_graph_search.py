"""Graph search against all inner products, on made-up vectors that include odd ones."""

from __future__ import annotations

import numpy as np
import pytest

from sellerbooks.llm import graph_search

SCHEMA = "id long, vector array<float>, shard int"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(900, 12)) * rng.uniform(0.5, 2, size=(900, 1))
    rows = [(i, v.astype("float32").tolist()) for i, v in enumerate(spread)]
    rows += [(1000 + i, [2.0] * 12) for i in range(300)]  # many copies of one vector
    return rows


def plain(rows: list[tuple], k: int) -> dict[int, list[tuple]]:
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    best = {}
    for i, v in rows:
        if i % 20 == 0:
            scores = matrix @ np.array(v)
            best[i] = sorted((-round(s, 6), j) for s, j in zip(scores.tolist(), ids.tolist(), strict=True) if j != i)[:k]
    return best


def test_recall_and_exact_scores(spark, vectors, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD", 400)
    monkeypatch.setattr(graph_search, "QUERIES", 20)
    odd = [(None, [1.0] * 12), (2000, None), (2020, [0.0] * 12), (2040, [float("nan")] * 12), (2060, [None] * 12), (2080, [float("inf")] * 12), (0, vectors[0][1])]
    table = spark.createDataFrame([(i, v, 7) for i, v in vectors + odd], SCHEMA)
    found = graph_search.search(graph_search.graph_index(table), table.where("id % 20 = 0"), 10).collect()
    want = plain(vectors, 10)
    got = {q: [(-round(r.score, 6), r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in want}
    assert {r.query_id for r in found} == set(want) and len(found) == 10 * len(want)
    assert all(rows == sorted(rows) and len({i for _, i in rows}) == 10 for rows in got.values())
    hits = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert hits >= 0.95 * 10 * len(want)
    assert got[1000] == want[1000]  # of many equal vectors, the smallest ids


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.5, 0.5], 0)], SCHEMA)
    found = graph_search.search(graph_search.graph_index(few), few, 5).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == {(0, 1, 1, 0.5), (1, 1, 0, 0.5)}
    assert graph_search.search(graph_search.graph_index(few.limit(0)), few, 5).count() == 0
    assert graph_search.search(graph_search.graph_index(few), few.limit(0), 5).count() == 0
