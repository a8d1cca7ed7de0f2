"""Whitened vectors against NumPy on the whole matrix."""

import numpy as np
import pytest

from cadenza.llm import whitening


def frame(spark, rows, parts=3):
    return spark.createDataFrame(rows, "id long, vector array<double>, part string, whitened int").repartition(parts)


def expected(fit, rows, components):
    values, directions = np.linalg.eigh(np.cov(np.array(fit).T, bias=True))
    keep = np.argsort(-values)[:components]
    return (np.array(rows) - np.mean(fit, 0)) @ directions[:, keep] / np.sqrt(values[keep])


@pytest.mark.parametrize("cells", [1 << 18, 40])
def test_equals_numpy(spark, monkeypatch, cells):
    monkeypatch.setattr(whitening, "CELLS", cells)  # with few cells, blocks hold five rows
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(90, 8)) * [9, 7, 5, 4, 3, 2, 1, 1] + 3, 2)
    docs = frame(spark, [(i, v.tolist(), "x", 0) for i, v in enumerate(vectors)])
    model = whitening.fit(docs.filter("id < 70"), components=3)
    assert model.rows == 70 and model.error < 1e-9 and 0.5 < model.shares.sum() < 1
    got = whitening.apply(docs, model)
    assert got.columns == ["id", "part", "whitened"]
    found = {row.id: row.whitened for row in got.collect()}
    result, want = np.array([found[i] for i in range(90)]), expected(vectors[:70], vectors, 3)
    assert np.allclose(result * np.sign((result * want).sum(0)), want, atol=1e-9)


def test_integer_sums_are_exact(spark):
    big = 2**53 + 1
    docs = spark.createDataFrame([([big, 5],), ([big, -7],), ([0, 1],)], "vector array<long>")
    assert whitening.fit(docs).sums.tolist() == [2 * big, -1]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, "a", 0), (2, [], None, 0), (3, [1.0, None], "a", 0), (4, [1.0, nan], "a", 0), (5, [inf, 1.0], "a", 0), (6, [1.0], "a", 0),
            (None, [1.0, 2.0], None, None), (8, [1.0, 2.0], "a", 0), (8, [1.0, 2.0], "a", 0), (9, [3.0, 2.0], "a", 0)]
    kept = whitening.usable(frame(spark, rows), "vector")
    assert sorted(str(row.id) for row in kept.collect()) == ["8", "8", "9", "None"]
    model = whitening.fit(kept)  # the second entry never varies
    assert np.allclose(model.shares, [1, 0]) and model.error < 1e-9
    assert all(row.whitened[1] == 0 for row in whitening.apply(kept, model).collect())
    same = whitening.fit(kept.filter("id = 8"))
    assert same.shares.tolist() == [0, 0] and [row.whitened for row in whitening.apply(kept.filter("id = 8"), same).collect()] == [[0, 0], [0, 0]]
    none = whitening.usable(frame(spark, rows[:3]).filter("id < 3"), "vector")
    assert whitening.apply(none, whitening.fit(none)).count() == 0
