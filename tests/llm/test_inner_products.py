"""Exact inner-product search against every product computed in plain Python."""

import math
import random

import numpy as np

from lendlake.llm import inner_products


def brute_force(vectors, queries, k):
    def whole(rows):
        return [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]

    found, others = set(), whole(vectors)
    for q, a in whole(queries):
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in others if i != q)[:k]
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return found


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "LANE_BYTES", 60 * 8 * 12)  # so that there are many lanes,
    monkeypatch.setattr(inner_products, "QUERY_ROWS", 7)  # query blocks
    monkeypatch.setattr(inner_products, "STEP", 25)  # and steps
    rnd = random.Random(8)
    centres = [[rnd.gauss(0, 1) for _ in range(12)] for _ in range(9)]
    rows = [(i, [x * rnd.choice([0.1, 1, 3]) + rnd.gauss(0, 0.2) for x in rnd.choice(centres)]) for i in range(400)]
    rows += [(i, rows[5][1]) for i in range(400, 560)]  # one vector many times
    rows += [(600, None), (610, [1.0, None]), (620, [math.nan] * 12), (630, [-math.inf] * 12), (640, []), (650, [0.0] * 12), (660, [2.0, 1.0]), (5, rows[5][1])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, part int")
    got = inner_products.top_inner_products(table, table.where("vec_id % 10 = 0"), k=6)
    assert got.count() == len(set(got.collect()))
    assert {tuple(r) for r in got.collect()} == brute_force(rows, [r for r in rows if r[0] % 10 == 0], 6)


def test_vectors_are_not_broadcast(spark, capsys):
    table = spark.range(200).selectExpr("id as vec_id", "array(cos(id), sin(id), id / 50) as embedding")
    inner_products.top_inner_products(table, table.where("vec_id % 10 = 0")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_few_vectors_and_none(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert inner_products.top_inner_products(none, none).count() == 0
    rows = [(0, [1.0, 2.0]), (1, [-1.0, 0.5]), (2, [1e30, 0.0])]
    few = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert inner_products.top_inner_products(few, none).count() == 0
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in inner_products.top_inner_products(few, few.where("vec_id < 2")).collect()}
    assert found == {(0, 1): (2, 2**63 - 1), (0, 2): (1, 0), (1, 1): (0, 0), (1, 2): (2, -(2**63) + 1)}


def test_search_gives_up_pairs_without_losing_any():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(9000, 32)) * np.geomspace(60, 1, 32))
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    ids = np.arange(9000)
    best = inner_products.search(vectors[::500], ids[::500], vectors, ids, np.eye(32), np.full(18, inner_products.NOTHING), 5)
    for row, q in enumerate(range(0, 9000, 500)):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert list(zip((-best.scores[row]).tolist(), best.ids[row].tolist(), strict=True)) == scores
