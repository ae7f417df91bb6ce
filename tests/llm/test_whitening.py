"""Eigenvectors and whitened embeddings against numpy."""

import numpy as np
import pytest

from tastekit.llm import eigen, whitening

SCHEMA = "vec_id long, embedding array<double>, component string"


@pytest.mark.parametrize("spectrum", [[3.0], [2.0, 2.0], [5, 5, 5, 1, 1, 0], [1e6, 1, 1 - 1e-13, 1e-6, 0, 0], list(range(40))])
def test_leading_eigenpairs(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[0]
    matrix = turn @ np.diag(np.array(spectrum, dtype=float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = eigen.leading_eigenpairs(matrix, 4)
    size = max(spectrum)
    assert np.allclose(values, sorted(spectrum, reverse=True)[:4], atol=1e-13 * size)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 3
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    copies = [(1000 + i, vectors[0].tolist(), "x") for i in range(300)]
    odd = [(2000, None, "x"), (2001, [], "x"), (2002, [None] * 6, "x"), (2003, [float("inf")] * 6, "x"), (None, [1.0] * 6, "x"), (2004, [1.0], "x")]
    found = whitening.whiten(spark.createDataFrame(rows + copies + odd, SCHEMA).repartition(7)).toPandas()
    assert len(found) == 500 * 4 and set(found["n"]) == {200}
    x = np.floor(256 * vectors)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert found["identity_error"].max() < 1e-9
    for component in range(4):
        part = found[found["component"] == component + 1].set_index("vec_id")
        want = (x - x.mean(axis=0)) @ directions[:, -1 - component] / np.sqrt(values[-1 - component])
        got = part["whitened"].loc[range(200)].to_numpy()
        assert np.allclose(got * np.sign(got @ want), want)
        assert np.allclose(part["explained"], values[-1 - component] / values.sum())
        assert (part["whitened"].loc[range(1000, 1300)] == got[0]).all()
    whole = x.astype(int)
    deviation = ((200 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert found[found["component"] == 1].set_index("vec_id")["deviation"].loc[range(200)].astype(int).tolist() == deviation.tolist()


def test_directions_without_variance_are_no_components(spark):
    line = [(i, [float(i), 0.0, 2.0 * i], "x") for i in range(9)]
    assert {r["component"] for r in whitening.whiten(spark.createDataFrame(line, SCHEMA)).collect()} == {1}
    for rows in ([], line[:1], line[1:2] * 3):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
