"""Whitened vectors against numpy's eigendecomposition."""

import numpy as np
import pytest

from urbanheat.llm import jobs, whitening
from urbanheat.llm.whitening import Spectrum, add_term


def vectors(count=300, size=6, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) + rng.normal(size=size)


def one(x):
    return Spectrum(1, x, x.astype(float), np.zeros(0), np.zeros((len(x), 0)))


@pytest.mark.parametrize("points", [np.floor(256 * vectors()).astype(int), np.eye(5, dtype=int)[[0, 1, 1, 2, 0]], np.full((4, 3), 7), np.array([[3, 3], [5, 5], [3, 3]])])
def test_spectra_follow_the_scatter_and_merge(points):
    halves = []
    for half in (points[: len(points) // 2], points[len(points) // 2 :]):
        halves.append(Spectrum.empty(points.shape[1]))
        for x in half:
            halves[-1].merge(one(x))
    first, second = halves
    first.merge(second)
    scatter = np.cov(points.T, bias=True) * len(points)
    assert np.allclose(first.vectors * first.values @ first.vectors.T, scatter, atol=1e-5 * max(1, scatter.max()))
    assert np.allclose(first.vectors.T @ first.vectors, np.eye(points.shape[1]))
    assert first.count == len(points) and (first.sums == points.sum(axis=0)).all() and np.allclose(first.mean, points.mean(axis=0))


def test_a_term_along_an_axis_or_of_zeros():
    values, axes = add_term(np.array([1.0, 2.0, 2.0]), np.eye(3), np.array([0.0, 3.0, 0.0]))
    assert np.allclose(axes * values @ axes.T, np.diag([1, 11, 2]))
    values, axes = add_term(np.zeros(2), np.eye(2), np.zeros(2))
    assert (values == 0).all() and (axes == np.eye(2)).all()


def table(spark, folder, rows):
    """The made-up ``rows`` as the table of vectors that the job reads."""
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string, x int").write.parquet(f"{folder}/embeddings.parquet")
    return jobs.whitened_vectors(spark, folder).toPandas()


def test_job_equals_numpy_and_leaves_out_unusable_rows(spark, scratch):
    found = vectors().astype(np.float32).astype(float)
    rows = [(i, v.tolist(), "a", 1) for i, v in enumerate(found)]
    unusable = [None, [], [float("nan")] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("inf")] * 6, [1.0, 2.0]]
    extra = [(900 + i, v, None, None) for i, v in enumerate(unusable)] + [(800, rows[0][1], "b", 2), (0, rows[0][1], "a", 1)]
    got = table(spark, scratch, rows + extra)

    x = np.floor(256 * found).astype(int)
    n, total = len(x), x.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - total / n) @ axes / np.sqrt(variance))[:, ::-1][:, :4]
    assert len(got) == 4 * (n + 2) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    by_row = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    ours = by_row.loc[range(n)].to_numpy()
    assert np.allclose(ours * np.sign((ours * want).sum(axis=0)), want)
    assert np.allclose(by_row.loc[800], by_row.loc[0])
    assert np.allclose(got.groupby("component")["explained"].first(), variance[::-1][:4] / variance.sum())
    deviation = got.drop_duplicates("vec_id").set_index("vec_id")["deviation"]
    assert (deviation.loc[range(n)] == ((n * x - total) ** 2).sum(axis=1)).all()


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 1.0], "", 0)], [(1, None, "", 0)], [(1, [0.5, 1.0], "", 0), (2, [0.5, 1.0], "", 0)]])
def test_nothing_to_whiten_gives_no_rows(spark, scratch, rows):
    assert len(table(spark, scratch, rows)) == 0


def test_axes_without_variance_are_left_out(spark, scratch):
    got = table(spark, scratch, [(i, [float(i), 2.0 * i, 1.0], "", 0) for i in range(5)])
    assert set(got["component"]) == {1} and np.allclose(got["explained"], 1)


def test_many_tasks_combine_in_a_tree(spark):
    x = np.floor(256 * vectors(500, 4, 3)).astype(int)
    points = spark.createDataFrame([(row.tolist(),) for row in x], "x array<long>").repartition(70)
    model = whitening.fit(points, 2)
    variance = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert model.count == 500 and np.allclose(model.variances, variance[:2]) and np.isclose(model.total, variance.sum())
