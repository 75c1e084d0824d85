"""Linked vectors against comparing every pair."""

import numpy as np
import pytest

from rxflow.llm.vector_links import link_vectors

SCHEMA = "vec_id bigint, embedding array<double>, node string"


def brute_force(rows, cosine):
    good = {k: np.array(v) / max(map(abs, v)) for k, v in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(good)
    unit = np.array([good[k] / np.linalg.norm(good[k]) for k in ids])
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    labels = np.arange(len(ids))
    while True:
        least = np.array([min([labels[k], *labels[near[k]]]) for k in range(len(ids))])
        if (least == labels).all():
            break
        labels = least
    found = {k: (int(near[n].sum()), ids[labels[n]]) for n, k in enumerate(ids)}
    return {k: found.get(k, (0, k)) for k, _ in rows}


def made_up_vectors():
    """Groups of near copies of several sizes, one of them large, and odd rows."""
    draw = np.random.default_rng(5)
    rows = []
    for size, noise in [(400, 0.03), (150, 0.09), *[(3, 0.02), (2, 0.05)] * 40, *[(1, 0)] * 150]:
        base = draw.normal(size=16)
        base /= np.linalg.norm(base)
        rows += (base + noise * draw.normal(size=(size, 16))).tolist()
    rows += [rows[0], rows[0], [2 * x for x in rows[1]]]
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15], [1.0, 2.0], [1e200] * 16, [1e-200] * 16]
    return [(int(k), v) for k, v in zip(draw.permutation(len(rows)) + 10, rows, strict=True)]


@pytest.mark.parametrize(("place", "block"), [(8, 4096), (16, 20)])
def test_links_and_components(spark, place, block):
    rows = made_up_vectors()
    frame = spark.createDataFrame([(k, v, "clash") for k, v in rows], SCHEMA)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_vectors(frame, 0.9, place, block).collect()}
    wanted = brute_force(rows, 0.9)
    assert found.keys() == wanted.keys()
    assert all(found[k][0] <= wanted[k][0] for k in wanted)
    assert sum(n for n, _ in found.values()) >= 0.95 * sum(n for n, _ in wanted.values())
    assert np.mean([found[k][1] == wanted[k][1] for k in wanted]) > 0.98


def test_no_vectors_to_compare(spark):
    nothing = spark.createDataFrame([(1, None, ""), (None, [1.0], ""), (2, [0.0], "")], SCHEMA)
    assert sorted(map(tuple, link_vectors(nothing).collect()), key=str) == [(1, 0, 1), (2, 0, 2), (None, 0, None)]
    assert link_vectors(nothing.limit(0)).count() == 0
