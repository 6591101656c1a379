"""Recall of the nearest vectors against brute force, and exact scores."""

import numpy as np
from pyspark.sql import functions as F

from lakeworks.llm import neighbours


def brute_force(rows, k):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    return {q: sorted(((-float(x @ usable[q]), i) for i, x in usable.items() if i != q))[:k] for q in usable if q % 20 == 0}


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 700)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 40)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((9, 24))
    data = (centres[rng.integers(0, 9, 2500)] + rng.standard_normal((2500, 24))) * rng.uniform(0.2, 3, (2500, 1))
    rows = list(enumerate(np.float32(data).tolist()))
    rows[40] = (40, rows[41][1])
    rows += [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24), (9060, [None] * 24), (9080, []), (None, rows[1][1]), rows[60]]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).collect()
    want, hits = brute_force(rows, 20), 0
    for query in want:
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert all(abs(r.score - np.array(rows[r.vec_id][1]) @ np.array(rows[query][1])) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & {i for _, i in want[query]})
    assert len(got) == 20 * len(want)
    assert hits >= 0.95 * 20 * len(want)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0])], schema)
    got = [tuple(r) for r in neighbours.nearest_neighbours(few, F.col("vec_id") % 20 == 0).collect()]
    assert sorted(got) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert neighbours.nearest_neighbours(few.limit(0), F.col("vec_id") % 20 == 0).count() == 0
