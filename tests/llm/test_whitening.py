"""Compare whitening with NumPy's double-precision eigensolver."""

import numpy as np
import pytest

from postpulse.llm import eigenvectors
from postpulse.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<double>"

SPECTRA = {
    "apart": np.linspace(1, 40, 40),
    "closer than float32 can tell": np.r_[np.arange(1.0, 6), 7 + 1e-9 * np.arange(6)],
    "clusters in a cluster": np.r_[
        1, 2, 3, 3 + 1e-11, 3 + 2e-11, 3 + 1e-6, 3 + 1e-6 + 1e-12
    ],
    "equal": np.r_[0, 0, 0, 2, 2, 2, 5],
    "all equal": np.full(6, 3.0),
    "graded": np.logspace(-12, 0, 30),
    "beyond float32's range": np.array([1e60, 2e60, 4e60]),
    "many": np.sort(np.random.default_rng(1).uniform(1, 1.01, 300)),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    noise = np.random.default_rng(0).normal(size=(len(eigenvalues),) * 2)
    basis = np.linalg.eigh(noise + noise.T).eigenvectors
    matrix = (basis * eigenvalues) @ basis.T
    return (matrix + matrix.T) / 2, basis


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    matrix, _ = make_matrix_with_spectrum(SPECTRA[name])
    values, vectors = eigenvectors.refined_eigenpairs(matrix)
    norm = SPECTRA[name].max()
    assert np.abs(values - SPECTRA[name][::-1]).max() < 1e-13 * norm
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-14 * norm
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14


def test_refinement_step_reduces_error_quadratically():
    matrix, basis = make_matrix_with_spectrum(SPECTRA["apart"])
    initial = eigenvectors.single_precision_eigenvectors(matrix)
    refined, clusters = eigenvectors.refinement_step(matrix, initial.astype(float))
    initial_error, refined_error = (
        np.abs(np.abs(basis.T @ v) - np.eye(40)).max() for v in (initial, refined)
    )
    assert (
        initial.dtype == np.float32 and initial_error > 1e-8 and refined_error < 1e-12
    )
    assert len(set(clusters)) == 40


def test_subspace_solve_resolves_eigenvectors_that_float32_cannot():
    matrix, basis = make_matrix_with_spectrum(SPECTRA["closer than float32 can tell"])
    initial = eigenvectors.single_precision_eigenvectors(matrix)
    _, refined = eigenvectors.refined_eigenpairs(matrix)
    assert np.abs((basis * initial).sum(axis=0)).min() < 0.9
    assert np.abs((basis * refined[:, ::-1]).sum(axis=0)).min() > 1 - 1e-9


def test_whitening_with_large_offset_matches_dense_reference(spark):
    rng = np.random.default_rng(0)
    samples = np.round(rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 9)
    samples[:230] = samples[0]
    df = spark.createDataFrame(list(enumerate((samples + 1e12).tolist())), SCHEMA)
    model = fit_whitening(df.repartition(5), components=8)
    whitened_df = whiten(df, model)
    actual = np.array([row.whitened for row in sorted(whitened_df.collect())])

    values, vectors = np.linalg.eigh(np.cov(samples.T, bias=True))
    expected = ((samples - samples.mean(axis=0)) @ vectors / np.sqrt(values))[:, :3:-1]
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-10
    )
    assert model.explained == pytest.approx(values[:3:-1] / values.sum(), rel=1e-12)
    assert identity_error(whitened_df, model) < 1e-12
    assert identity_error(whitened_df.filter("vec_id < 300"), model) > 0.1


def test_invalid_vectors_are_retained_but_not_fitted_or_whitened(spark):
    valid_rows = [(1, [0.0, 5.0]), (1, [0.0, 5.0]), (None, [4.0, 5.0]), (2, [4.0, 5.0])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [np.nan, 1.0],
        [1.0, -np.inf],
    ]
    df = spark.createDataFrame(
        [*valid_rows, *((3, vector) for vector in invalid_vectors)], SCHEMA
    )
    df = df.selectExpr(
        "*", "'theirs' AS whitened", "'theirs' AS line", "1 AS `a.count`"
    )
    model = fit_whitening(df)
    assert (model.moments.count, model.variances.tolist()) == (4, [4.0])
    actual = whiten(df, model).collect()
    assert [row.whitened for row in actual] == [
        [-1.0],
        [-1.0],
        [1.0],
        [1.0],
        *[None] * len(invalid_vectors),
    ]
    assert {row.line for row in actual} == {"theirs"}


def test_whitens_components_with_equal_variance(spark):
    corners = [(n, [float(n & 1), float(n >> 1 & 1), float(n >> 2)]) for n in range(8)]
    df = spark.createDataFrame(corners, SCHEMA)
    model = fit_whitening(df)
    assert model.explained == pytest.approx([1 / 3] * 3)
    assert identity_error(whiten(df, model), model) < 1e-14


@pytest.mark.parametrize(
    "vectors, expected",
    [([], []), ([None, []], [None, None]), ([[0.1, 0.7]] * 3, [[]] * 3)],
)
def test_zero_variance_yields_no_components(spark, vectors, expected):
    df = spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
    model = fit_whitening(df)
    whitened_df = whiten(df, model)
    assert [row.whitened for row in whitened_df.collect()] == expected
    assert identity_error(whitened_df, model) == 0
