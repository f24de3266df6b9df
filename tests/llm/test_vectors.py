import numpy as np
import pyarrow as pa

from starmart.llm import lattice
from starmart.llm.lattice import lattice_points, link_vectors
from starmart.llm.neighbours import nearest_embeddings, nearest_vectors

NAN = float("nan")
ODD = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [NAN] + [1.0] * 15, 1), (9004, [None] + [1.0] * 15, 1), (9005, [], 1)]


def usable(v):
    return v and all(x is not None and np.isfinite(x) for x in v) and any(v)


def exact(rows, k=20):
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], np.float64)
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        s = x @ x[i]
        order = [j for j in np.lexsort((ids, -s)) if j != i][:k]
        out[int(ids[i])] = [int(ids[j]) for j in order]
    return out


def recall(found, want):
    got = {}
    for r in found:
        got.setdefault(r.query_id, set()).add(r.vec_id)
    return np.mean([len(got[q] & set(w)) / len(w) for q, w in want.items()])


def test_nearest_of_embeddings(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect() if usable(r.embedding)]
    found = nearest_embeddings(spark, sf001).collect()
    assert recall(found, exact(rows)) > 0.97
    vectors = {r[0]: np.array(r[1], np.float64) for r in rows}
    for r in found[:200]:
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-12 * max(1, abs(r.score)) * 64


def test_few_and_unusable_vectors(spark):
    rows = [(20, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [-1.0, 0.0]), (40, None), (5, [1.0] * 3), (None, [1.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(frame.where("vec_id % 20 = 0"), frame)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(20, 1, 1, 1.0), (20, 2, 2, 1.0), (20, 3, 3, -1.0)]
    assert nearest_vectors(frame.limit(0), frame).count() == 0


def test_lattice_points_are_nearest():
    x = np.random.default_rng(0).normal(size=(200, 8)) * 2
    near, other = lattice_points(x)
    assert ((near.sum(axis=1) % 4) == 0).all() and ((near % 2 == near[:, :1] % 2).all())
    assert (np.linalg.norm(x - near / 2, axis=1) <= 1 + 1e-9).all()
    assert (np.linalg.norm(x - near / 2, axis=1) <= np.linalg.norm(x - other / 2, axis=1)).all()


def brute_links(rows, threshold=0.98):
    out = {}
    good = [r for r in rows if usable(r[1]) and r[2] is not None]
    x = np.array([r[1] for r in good], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= threshold) & (np.array([r[2] for r in good])[:, None] == np.array([r[2] for r in good]))
    np.fill_diagonal(near, False)
    root = np.array([r[0] for r in good])
    while True:
        new = np.array([min(root[i], root[near[i]].min(initial=root[i])) for i in range(len(root))])
        if (new == root).all():
            break
        root = new
    for r, n, c in zip(good, near.sum(axis=1), root):
        out[r[0]] = (int(n), int(c))
    return {r[0]: out.get(r[0], (0, r[0])) for r in rows}


def made_up(seed):
    rng = np.random.default_rng(seed)
    rows, number = list(ODD), 0
    for family in range(40):
        base = rng.normal(size=16)
        for _ in range(rng.integers(1, 12)):
            v = (base + rng.normal(size=16) * rng.choice([0, 0.05, 0.12])).astype(np.float32)
            rows.append((number, [float(t) for t in v], None if number % 17 == 0 else family % 3))
            number += 1
    return rows


def check(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(frame).collect()}
    want = brute_links(rows)
    assert got.keys() == want.keys()
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert all(got[v][0] <= want[v][0] for v in want)
    assert np.mean([got[v] == want[v] for v in want]) > 0.98


def test_links_equal_comparing_every_pair(spark):
    check(spark, made_up(1))


def test_links_that_meet_in_a_later_vector():
    angles, cells = np.radians([0, 20, 10]), [[7, 5], [5, 7], [7, 5]]
    for cell, links in ((5, [1, 1, 2]), (7, [0, 0, 0])):
        rows = pa.table({
            "embedding": [[np.cos(a), np.sin(a)] for a in angles], "cells": cells, "member": [10, 11, 12], "block": [0] * 3, "copies": [1] * 3,
        })
        found = lattice._compared(0.98)(tuple(map(pa.scalar, (0, cell, 0, 0))), rows)
        assert found["links"].to_pylist() == links
        assert found["b"].to_pylist() == ([10] * 3 if cell == 5 else [10, 11, 12])


def test_chains_are_one_component(spark):
    rng, rows = np.random.default_rng(5), []
    for chain in range(150):
        a, b = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
        steps = [np.cos(t) * a + np.sin(t) * b for t in np.radians(9) * np.arange(5)]
        rows += [(chain * 5 + int(k), [float(x) for x in steps[i]], chain) for i, k in enumerate(rng.permutation(5))]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: r.component_id for r in found} == {v: v // 5 * 5 for v, _, _ in rows}
    assert sorted(r.vec_id for r in found if r.kept) == list(range(0, 750, 5))


def test_hot_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lattice, "CELL_BLOCK", 16)
    check(spark, made_up(2))


def test_links_of_embeddings(spark, sf001):
    check(spark, [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()])
