from __future__ import annotations

import math

import numpy as np
import pytest
from marketlake.llm.whitening import fit, leading_components, polar_factor, usable, whiten, whitened_landed

VECTORS = "vec_id long, embedding array<float>, label int, component int"


def symmetric(values, seed: int = 1) -> np.ndarray:
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("values", [[3.0], [1, 2], [1, 2, 3], [5, 5, 5], [0, 0, 1, 7], [1e-9, 1, 1 + 1e-6, 1e5], list(range(1, 41)), [2.0] * 20 + [9.0] * 3])
def test_components_are_the_eigenvectors(values):
    a = symmetric(values)
    a = (a + a.T) / 2
    for most in (1, len(a)):
        e, v = leading_components(a, most)
        assert np.allclose(np.sort(e), np.sort(np.linalg.eigvalsh(a))[-most:], rtol=1e-11, atol=1e-11 * max(values))
        assert np.allclose(v.T @ v, np.eye(most), atol=1e-12) and np.allclose(a @ v, v * e, atol=1e-11 * max(values))


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    a = symmetric([-4, -1e-7, 2, 1e-3, 50])
    assert np.allclose(np.sort(np.linalg.eigvalsh(polar_factor(a))), [-1, -1, 1, 1, 1])


def test_landed_vectors_match_a_plain_computation(spark, scratch):
    rng = np.random.default_rng(3)
    made = (rng.standard_normal((60, 20)) @ rng.standard_normal((20, 20))).astype("f4").tolist()
    odd = [None, [], [None] * 20, [math.nan] * 20, [math.inf] * 20, [1.0]]
    rows = [(i, v, 0, 7) for i, v in enumerate(made + made[:9] + [made[0]] * 40 + odd)]
    spark.createDataFrame(rows, VECTORS).repartition(4).write.parquet(f"{scratch}/embeddings.parquet")
    got = sorted(whitened_landed(spark, scratch).collect())
    x = np.floor(np.array(made, dtype=float) * 64).astype(int) + 1_000_000
    n, s = len(x), x.sum(0)
    e, u = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert len(got) == (len(rows) - len(odd)) * 16
    for r in got:
        at = np.floor(np.array(rows[r.vec_id][1], dtype=float) * 64).astype(int) + 1_000_000
        assert r.n == n and r.deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(at, s))
        assert math.isclose(r.explained, e[-r.component] / e.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
        assert math.isclose(abs(r.whitened), abs((at - s / n) @ u[:, -r.component]) / math.sqrt(e[-r.component]), abs_tol=1e-8)


def test_tables_without_variance_give_no_rows(spark, scratch):
    for name, vectors in (("none", []), ("one", [[1.0, 2.0]] * 3), ("null", [None])):
        spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(vectors)], VECTORS).write.parquet(f"{scratch}/{name}/embeddings.parquet")
        assert whitened_landed(spark, f"{scratch}/{name}").collect() == []


def test_few_directions_and_large_numbers(spark):
    rows = spark.createDataFrame([(i, [i * 10**9, -i * 10**9, 5]) for i in range(4)], "id string, v array<long>")
    model = fit(usable(rows, "v"), "v")
    got = sorted(whiten(rows, "id", "v", model).collect())
    assert [abs(r.whitened) for r in got] == pytest.approx([3 / math.sqrt(5), 1 / math.sqrt(5)] * 1 + [1 / math.sqrt(5), 3 / math.sqrt(5)])
    assert got[1].deviation is None or got[1].deviation == 2 * (4 * 10**9 - 6 * 10**9) ** 2
