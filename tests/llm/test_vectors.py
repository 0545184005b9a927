"""Links and groups of vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from emberline.llm import vectors

SCHEMA = "vec_id bigint, embedding array<float>, key string, label int"


def plain_links(rows: list[tuple], least: float = 0.9) -> list[tuple]:
    width = max(len(vector or []) for _, vector in rows)
    units = np.zeros((len(rows), width))
    for unit, (_, vector) in zip(units, rows, strict=True):
        numbers = np.array(vector or [], np.float32).astype(float)
        if np.isfinite(numbers).all() and numbers.any():
            unit[:len(numbers)] = numbers / np.linalg.norm(numbers)
    linked = units @ units.T >= least
    group = np.arange(len(rows))
    for a, b in np.argwhere(linked):
        group[group == group[b]] = group[a]
    out = []
    for k, (vec_id, _) in enumerate(rows):
        least_id = min((rows[m][0] for m in np.flatnonzero(group == group[k]) if rows[m][0] is not None), default=None)
        out.append((vec_id, int(linked[k].sum() - linked[k, k]), least_id, vec_id == least_id))
    return out


@pytest.fixture
def rows() -> list[tuple]:
    """Made-up vectors: spread ones, chains whose neighbours are just close enough, crowds and odd ones."""
    rng = np.random.default_rng(4)
    found = [*rng.normal(size=(150, 6))]
    for size, noise in ((120, 0.03), (60, 0.12), (40, 0.4)):
        found += [*(rng.normal(size=6) + noise * rng.normal(size=(size, 6)))]
    turns = np.arange(0, 5, 0.44)
    found += [np.array([np.cos(turn), np.sin(turn), 0, 0, 0, 0]) for turn in turns]
    odd = [None, [], [0.0] * 6, [float("nan"), 1.0], [float("inf")], [None, 1.0], [1e30] * 6, [1.0, 2.0], [2.0, 4.0, 0.0]]
    vectors_ = [vector.astype(np.float32).tolist() for vector in found]
    vectors_ += [*odd, *vectors_[:5], *[vectors_[160]] * 30]
    order = rng.permutation(len(vectors_))
    return [(int(k) if k != 17 else None, vectors_[k]) for k in order]


@pytest.mark.parametrize(("cell", "chunk"), [(vectors.CELL_VECTORS, 512), (20, 7)])
def test_links(spark, monkeypatch, rows, cell, chunk):
    """Also where cells are crowded and split, and with many cells that exchange vectors."""
    monkeypatch.setattr(vectors, "CELL_VECTORS", cell)
    monkeypatch.setattr(vectors, "CHUNK", chunk)
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    found = sorted(map(tuple, vectors.near_vectors(frame).collect()), key=str)
    assert found == sorted(plain_links(rows), key=str)


def test_nothing_to_link(spark):
    frame = spark.createDataFrame([(1, None, "x", 1), (2, [0.0], "x", 1)], SCHEMA)
    assert sorted(map(tuple, vectors.near_vectors(frame).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert vectors.near_vectors(frame.where("false")).count() == 0


def test_double_precision(spark):
    frame = spark.createDataFrame([(1, [1e200, 0.0]), (2, [0.9, 0.19 ** 0.5 - 1e-12]), (3, [0.9 - 1e-9, 0.19 ** 0.5])],
                                  "vec_id bigint, embedding array<double>")
    rows = {row.vec_id: row.n_links for row in vectors.near_vectors(frame).collect()}
    assert rows == {1: 1, 2: 2, 3: 1}
