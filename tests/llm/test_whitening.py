from fractions import Fraction

import numpy as np
import pytest

from voltext.llm.whitening import scatter, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, whitened string"


def made_up_vectors(n, d):
    rng = np.random.default_rng(5)
    return (rng.normal(size=(n, d)) @ rng.normal(size=(d, d)) / 10).astype(np.float32)


def test_whitened_values_match_a_plain_computation(spark):
    vectors = made_up_vectors(500, 12)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12, [0.5] * 11]
    rows += [(1000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), 1, "x")]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4)).toPandas()

    used = np.vstack([vectors, vectors[:1]])
    x = np.floor(used.astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert len(found) == 8 * n and set(found.n) == {n}
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for component, rows_of_one in found.groupby("component"):
        ordered = rows_of_one.sort_values("vec_id")
        assert ordered.vec_id.isna().sum() == 1
        expected = (x - sums / n) @ directions[:, -component] / np.sqrt(variances[-component])
        sign = np.sign(expected[0] * ordered.whitened.iloc[0])
        assert np.allclose(ordered.whitened, sign * expected, atol=1e-8)
        assert np.allclose(ordered.explained, variances[-component] / variances.sum(), rtol=1e-9)
        assert list(ordered.deviation) == [int(((n * row - sums) ** 2).sum()) for row in x]
    wide = found[found.vec_id.notna()].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    wide = np.vstack([wide, wide[:1]])
    assert np.abs(wide.T @ wide / n - np.eye(8)).max() < 1e-9 and found.identity_error.max() < 1e-9


@pytest.mark.parametrize("largest", [2, 5000, 2**61])
def test_bit_planes_give_exact_product_sums(largest):
    values = np.random.default_rng(3).integers(-largest, largest, (130, 5))
    exact = values.astype(object)
    whole = scatter(values)
    assert (whole[:-1, :-1] == np.triu(exact.T @ exact)).all()
    assert list(whole[:-1, -1]) == list(exact.sum(axis=0)) and whole[-1, -1] == 130


def test_vectors_without_variance_and_huge_entries(spark):
    same = spark.createDataFrame([(i, [0.25, 3.0], 1, "x") for i in range(3)], SCHEMA)
    found = whiten(same).collect()
    assert len(found) == 6 and all(r.whitened is None and r.explained is None and r.deviation == 0 for r in found)
    huge = [(1, [3e38, 0.0], 1, "x"), (2, [0.0, 1.0], 1, "x"), (3, [1.0, 0.0], 1, "x")]
    found = whiten(spark.createDataFrame(huge, SCHEMA)).collect()
    assert len(found) == 6 and all(r.deviation is None for r in found)
    assert Fraction(found[0].explained) > Fraction(99, 100)


def test_empty_table(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
