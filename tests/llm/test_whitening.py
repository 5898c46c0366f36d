import numpy as np
import pytest

from reviewlens.llm.whitening import fit_whitening, identity_error, usable_vectors, whiten

COLUMNS = "vec_id long, embedding array<float>, whitened string"


def whitened(spark, rows, components=3):
    usable = usable_vectors(spark.createDataFrame(rows, COLUMNS).repartition(3))
    fit = fit_whitening(usable, components)
    return fit, whiten(usable, fit)


def test_agrees_with_numpy_and_leaves_out_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 5, "x"),
           (903, [float("-inf")] * 5, "x"), (904, [], "x"), (905, [3e38] * 5, "x")]
    fit, found = whitened(spark, rows + odd + rows[:2] + [(None, rows[0][1], None)])
    x = np.floor(np.concatenate([vectors, vectors[:2], vectors[:1]]).astype(float) * 1024)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = {r.id: r for r in found.collect()}
    assert fit.n == 303 and got.keys() == {*range(300), None}
    assert np.allclose(fit.explained, values[::-1][:3] / values.sum())
    white = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(np.abs(white), np.abs(expected[:300]), atol=1e-8)
    sums = [int(s) for s in x.sum(0)]
    for i in (0, 1, 299):
        assert int(got[i].deviation) == sum((303 * int(a) - s) ** 2 for a, s in zip(x[i], sums, strict=True))
    assert identity_error(found, 3) < 1e-9


def test_large_entries_stay_exact(spark):
    rows = [(0, [2.0**39, 0.0], "x"), (1, [-(2.0**39), 1.0], "x"), (2, [0.0, 0.0], "x")]
    fit, found = whitened(spark, rows, 1)
    got = {r.id: int(r.deviation) for r in found.collect()}
    assert got[0] == (3 * 2**49) ** 2 + 1024**2 and got[2] == 1024**2


def test_tables_without_variation_or_rows(spark):
    fit, found = whitened(spark, [(7, [1.0, 2.0], "x")], 2)
    assert [tuple(r) for r in found.collect()] == [(7, [0.0, 0.0], 0)]
    assert fit_whitening(usable_vectors(spark.createDataFrame([], COLUMNS))) is None
    with pytest.raises(ValueError, match="length"):
        whitened(spark, [(1, [1.0], "x"), (2, [1.0, 2.0], "x")])
