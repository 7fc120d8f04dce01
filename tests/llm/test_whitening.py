"""Whitened vectors against a full eigenvalue decomposition."""

import numpy as np
import pytest

from feewatch.llm.whitening import main_axes, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def test_axes_equal_a_full_decomposition():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((300, 300)))[0]
    matrix = (turn * np.concatenate([[90.0, 50, 50], np.linspace(10, 0, 297)])) @ turn.T
    products = []
    values, axes = main_axes(lambda b: products.append(1) or matrix @ b, 300, 12)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:12], rtol=1e-12)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-11
    assert np.abs(axes.T @ axes - np.eye(12)).max() < 1e-12
    assert len(products) < 150


def test_whitened_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((300, 12)) * np.arange(1, 13)).astype("f4").tolist()
    good += good[:30]
    odd = [None, [], [1.0], [None] + [0.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows = [(i if i != 7 else None, v, "a", "b") for i, v in enumerate(good + odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=5).toPandas()
    x = np.floor(np.array(good) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - sums / n) @ axes / np.sqrt(values)
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert len(got) == n * 5 and (got["n"] == n).all() and got["identity_error"].max() < 1e-10
    known = got[got["vec_id"].notna()].pivot(index="vec_id", columns="component", values="whitened")
    ids = known.index.astype(int)
    for k in range(5):
        column = known[k + 1].to_numpy()
        sign = np.sign(column[0] * want[ids[0], k])
        assert np.allclose(column * sign, want[ids, k], atol=1e-8)
    first = got[(got["component"] == 1) & got["vec_id"].notna()].set_index("vec_id")
    assert (first["deviation"][ids].to_numpy() == deviation[ids]).all()
    assert np.allclose(sorted(got["explained"].unique())[::-1], (values / values.sum())[:5])


@pytest.mark.parametrize("vectors, components", [
    ([], 0), ([None, [float("nan")]], 0), ([[1.0, 2.0]] * 4, 0), ([[0.0, 1.0], [1.0, 1.0]], 1)])
def test_few_or_equal_vectors(spark, vectors, components):
    rows = [(i, v, None, None) for i, v in enumerate(vectors)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component for r in got} == set(range(1, components + 1))


def test_large_deviations_stay_exact(spark):
    rows = [(2 ** 60 + i, [float(i % 7) * 2 ** 30, 1.0], None, None) for i in range(50)] + [(None, [0.0, 2.0], "", "")]
    got = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    x = [[int(v[0] * 64) + 10 ** 6, int(v[1] * 64) + 10 ** 6] for _, v, _, _ in rows]
    sums = [sum(column) for column in zip(*x)]
    assert got == {r[0]: sum((len(x) * a - s) ** 2 for a, s in zip(v, sums)) for r, v in zip(rows, x)}
