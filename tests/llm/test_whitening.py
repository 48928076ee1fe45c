"""Whitened vectors against NumPy, on vectors built here."""

from __future__ import annotations

import numpy as np
import pytest

from trialhouse.llm.whitening import whitened

VECTORS = "vec_id long, x array<bigint>, weight string, n int, whitened int"


@pytest.mark.parametrize("repeats", [True, False])
def test_vectors_are_whitened_as_by_numpy(spark, repeats):
    rng = np.random.default_rng(2)
    base = 1_000_000 + (rng.standard_normal((50, 6)) * [90, 70, 50, 30, 20, 10]).astype(int)
    x = np.concatenate([base, base[:10], np.repeat(base[:1], 40, axis=0)])  # one vector has 42 rows
    odd = [(900, None), (901, [1, None, 3, 4, 5, 6]), (None, base[3].tolist())]
    rows = [(*r, "w", 0, 0) for r in [*((k, v.tolist()) for k, v in enumerate(x)), *odd]]
    got = whitened(spark.createDataFrame(rows, VECTORS).repartition(4), 4, repeats).collect()
    fit = np.concatenate([x, base[3:4]]) if repeats else np.unique(x, axis=0)
    centred, n = fit - fit.mean(axis=0), len(fit)
    value, direction = np.linalg.eigh(centred.T @ centred / n)
    want = np.abs((x - fit.mean(axis=0)) @ direction[:, ::-1][:, :4] / np.sqrt(value[::-1][:4]))
    own = {r.vec_id: r for r in got}
    assert len(got) == len(x) + 1 and own.keys() == {None, *range(len(x))}
    assert np.allclose([np.abs(own[k].whitened) for k in range(len(x))], want, atol=1e-9)
    assert [int(own[k].deviation) for k in range(len(x))] == [sum(int(d) ** 2 for d in n * v - fit.sum(axis=0)) for v in x]
    assert {r.n for r in got} == {n} and np.allclose(got[0].explained, value[::-1][:4] / value.sum()) and got[0].identity_error < 1e-9


def test_short_large_and_equal_vectors(spark):
    large = 1 << 40
    got = sorted(whitened(spark.createDataFrame([(1, [large, 5]), (2, [-large]), (3, [])], "vec_id long, x array<bigint>")).collect())
    assert [int(r.deviation) for r in got] == [(3 * a) ** 2 + (3 * b - 5) ** 2 for a, b in ((large, 5), (-large, 0), (0, 0))]
    same = whitened(spark.createDataFrame([(1, [4, 5]), (2, [4, 5])], "vec_id long, x array<bigint>")).collect()
    assert [(r.whitened, r.identity_error, int(r.deviation)) for r in same] == [([], 0.0, 0)] * 2
    assert whitened(spark.createDataFrame([], "vec_id long, x array<bigint>")).count() == 0
    assert whitened(spark.createDataFrame([(1, [])], "vec_id long, x array<bigint>")).first().whitened == []
