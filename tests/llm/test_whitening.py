"""Whitened embeddings against a plain numpy version."""

import math
from fractions import Fraction

import numpy as np
import pytest

from hiermatch.llm.whitening import whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, n int, x string"


def _expected(vectors, components=4):
    fit = np.array(sorted({tuple(math.floor(float(np.float32(c)) * 256) for c in v) for v in vectors}))
    mean = fit.mean(axis=0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    return fit, mean, values[::-1][:components], axes[:, ::-1][:, :components], values.sum()


@pytest.mark.parametrize("offset", [0.0, 30_000.0])
def test_whitening_matches_numpy(spark, offset):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12)) + offset).astype(np.float32).tolist()
    vectors += [vectors[0]] * 150  # a vector that a third of all rows hold
    odd = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [math.nan], [math.inf] * 12, [1.0]]
    rows = [(i, v, 1, "x") for i, v in enumerate(vectors + odd)] + [(3, vectors[3], 1, "x"), (None, vectors[5], None, None)]
    found = whitened_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    fit, mean, values, axes, total = _expected(vectors)
    assert len(found) == len(vectors) + 2
    signs = None
    for row in sorted(found, key=lambda r: (r.vec_id is None, r.vec_id)):
        x = np.floor(np.array(vectors[5 if row.vec_id is None else row.vec_id], np.float32).astype(float) * 256).astype(int)
        expected = (x - mean) @ axes / np.sqrt(values)
        signs = np.sign(expected * row.whitened) if signs is None else signs
        assert np.allclose(row.whitened, signs * expected, atol=1e-6)
        sums = fit.sum(axis=0)
        assert row.n == len(fit) and int(row.deviation) == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        assert np.allclose(row.explained, values / total) and row.identity_error < 1e-6


def test_entries_beyond_64_bits(spark):
    rows = [(i, [float(10 ** e), float(i)], 1, "x") for i, e in enumerate((14, 15, 16, 16, 2))]
    found = {r.vec_id: r for r in whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}
    fit = [[math.floor(float(np.float32(c)) * 256) for c in r[1]] for r in rows]
    mean = [Fraction(sum(c), 5) for c in zip(*fit)]
    spread = [math.sqrt(sum((x[k] - mean[k]) ** 2 for x in fit) / 5) for k in (0, 1)]
    for i, x in enumerate(fit):
        assert abs(abs(found[i].whitened[0]) - abs(float(x[0] - mean[0]) / spread[0])) < 1e-9
        exact = sum((5 * (a - m)) ** 2 for a, m in zip(x, mean))
        assert found[i].deviation is None if exact >= 10 ** 38 else int(found[i].deviation) == exact


def test_without_usable_or_varied_vectors(spark):
    assert whitened_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_embeddings(spark.createDataFrame([(1, None, 1, "x"), (2, [], 1, "x")], SCHEMA)).count() == 0
    same = whitened_embeddings(spark.createDataFrame([(k, [1.0, 2.0], 1, "x") for k in range(3)], SCHEMA)).collect()
    assert [(r.n, int(r.deviation), r.whitened, r.explained) for r in same] == [(1, 0, [None, None], [0.0, 0.0])] * 3
