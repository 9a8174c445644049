"""Graph search for nearest vectors, against comparing all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from uptake.llm import neighbour_graph as graph

SCHEMA = "vec_id long, embedding array<float>, no string, d int"


def plain_version(rows, k):
    """(query, rank, id) and the scores of the ``k`` nearest rows of the same length."""
    found = {}
    for query, q in rows.items():
        if query % 10 == 0:
            near = sorted((float(np.sqrt(((v - q) ** 2).sum())), i) for i, v in rows.items() if i != query and len(v) == len(q))
            found[query] = near[:k]
    return found


def answers(df, **options):
    got = {}
    for r in sorted(graph.nearest(df, F.col("vec_id") % 10 == 0, **options).collect()):
        assert r["rank"] == len(got.setdefault(r["query_id"], [])) + 1
        got[r["query_id"]].append((r["score"], r["vec_id"]))
    return got


def test_most_true_neighbours_are_found(spark):
    """Made-up vectors without structure, the hardest case, over more than one starting block."""
    rng = np.random.default_rng(1)
    rows = {i: v.astype(np.float32).astype(float) for i, v in enumerate(rng.standard_normal((2500, 24)))}
    df = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in rows.items()], SCHEMA)
    got, want = answers(df, width=100), plain_version(rows, 10)
    assert got.keys() == want.keys() and all(len(f) == 10 for f in got.values())
    hits = sum(len({i for _, i in want[q]} & {i for _, i in got[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)
    for query, found in got.items():
        assert found == sorted(found)
        assert np.allclose([s for s, _ in found], [np.linalg.norm(rows[i] - rows[query]) for _, i in found], rtol=1e-12)


def test_copies_odd_vectors_and_small_tables(spark):
    """Many equal vectors, two lengths, and rows that take no part."""
    rng = np.random.default_rng(2)
    rows = {i: np.ones(4) for i in range(400)}
    rows |= {i: rng.integers(-9, 9, 4) + 0.5 for i in range(400, 430)}
    rows |= {i: rng.integers(-9, 9, 3) + 0.5 for i in range(430, 436)}
    odd = [None, [], [0.0] * 4, [1.0, None, 2.0, 3.0], [float("nan")] * 4, [float("inf"), 1.0, 1.0, 1.0]]
    table = [(i, v.tolist(), None, None) for i, v in rows.items()] + [(1000 + 10 * i, v, "x", 2) for i, v in enumerate(odd)]
    df = spark.createDataFrame([*table, (None, [1.0] * 4, "x", 3), table[0], table[0]], SCHEMA)
    got, want = answers(df), plain_version(rows, 10)
    assert {q: [i for _, i in f] for q, f in got.items()} == {q: [i for _, i in f] for q, f in want.items()}
    assert len(got[430]) == 5
    assert answers(df.where("false")) == {} and answers(df.where("vec_id = 420")) == {}
