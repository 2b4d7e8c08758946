"""Whitening against a plain eigenvalue solver, on made-up vectors."""

import numpy as np
import pytest

from visitstar.llm.spectral import eigenvectors
from visitstar.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n string, component int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "n", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("values", [[3.0], [5, 5, 5, 1, 1, 0], np.logspace(4, -4, 40), np.ones(7), np.zeros(4),
                                    [1, 1 + 1e-9, 2], np.r_[np.ones(30), 2.0], [2, -2, 1, -1]])
def test_eigenvectors(values):
    values = np.sort(np.asarray(values, float))[::-1]
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    found, axes = eigenvectors((matrix + matrix.T) / 2)
    size = max(np.linalg.norm(matrix), 1)
    assert np.abs(found - values).max() < 1e-13 * size
    assert np.linalg.norm(matrix @ axes - axes * found) < 1e-12 * size
    assert np.linalg.norm(axes.T @ axes - np.eye(len(values))) < 1e-12


def test_whitened_components_match_a_plain_solver(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((200, 5)) * [1, 2, 3, 4, 5]).astype(np.float32).tolist()
    vectors = good + good[:40] * 3 + [None, [], [1.0], [None] * 5, [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0]]
    x = np.floor(64 * np.array(good, np.float32).astype(float)).astype(int) + 1_000_000
    fit, total = np.unique(x, axis=0), None
    total = fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    rows = whiten(table(spark, vectors), components=3).toPandas().sort_values(["vec_id", "component"])
    assert len(rows) == 3 * 320 and set(rows["n"]) == {len(fit)} and rows["identity_error"].max() < 1e-9
    everything = np.concatenate([x] + [x[:40]] * 3)
    assert rows["deviation"].tolist() == np.repeat(((len(fit) * everything - total) ** 2).sum(axis=1), 3).tolist()
    assert np.allclose(rows["explained"][:3], values[:3] / values.sum())
    wanted = (everything - total / len(fit)) @ axes[:, :3] / np.sqrt(values[:3])
    assert np.allclose(np.abs(rows["whitened"].to_numpy().reshape(-1, 3)), np.abs(wanted), atol=1e-7)
    signs = np.sign(rows["whitened"].to_numpy().reshape(-1, 3) * wanted)
    assert (np.abs(signs.sum(axis=0)) == len(signs)).all()


def test_tables_without_variance(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [None])).count() == 0
    assert whiten(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whiten(table(spark, [[1.0, 2.0], [3.0, 2.0]])).count() == 2
