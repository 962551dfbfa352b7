import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from meterwell.llm import spectrum
from meterwell.llm.reports import whitened_embeddings
from meterwell.llm.whitening import fit_whitening, identity_error, whiten
from meterwell.sources.tables import create_literal_table
from tests.llm.corpus import read_rows, write_corpus
from tests.support import to_sorted_pandas, collect_sorted_rows


def make_vectors_df(spark, rows):
    return create_literal_table(
        spark, enumerate(rows), "vec_id long, embedding array<double>"
    )


def reference_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm."""
    coefficients, product = [1], np.zeros_like(matrix)
    for power in range(1, len(matrix) + 1):
        product = matrix @ (
            product + coefficients[-1] * np.eye(len(matrix), dtype=object)
        )
        coefficients.append(-product.trace() // power)
    return coefficients


def test_whitened_embeddings_match_numpy_reference(spark, sample_tables):
    ids, vectors = zip(
        *sorted(read_rows(sample_tables, "embeddings", "vec_id", "embedding")),
        strict=True
    )
    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    unique_x = np.unique(x, axis=0)
    covariance = np.cov(unique_x.T, bias=True)
    eigenvalues, eigenvectors = (
        part[..., :-5:-1] for part in np.linalg.eigh(covariance)
    )
    expected = (x - unique_x.mean(0)) @ eigenvectors / np.sqrt(eigenvalues)

    actual = to_sorted_pandas(
        whitened_embeddings(spark, sample_tables), "vec_id", "component"
    )
    assert list(zip(actual["vec_id"], actual["component"])) == [
        (vec_id, k) for vec_id in ids for k in (1, 2, 3, 4)
    ]
    assert set(actual["n"]) == {len(unique_x)}
    assert (
        actual["deviation"].tolist()
        == ((len(unique_x) * x - unique_x.sum(0)) ** 2).sum(1).repeat(4).tolist()
    )
    whitened = actual["whitened"].to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(
        whitened * np.sign((whitened * expected).sum(0)), expected, atol=1e-10
    )
    np.testing.assert_allclose(
        actual["explained"],
        np.tile(eigenvalues / covariance.trace(), len(ids)),
        rtol=1e-12,
    )
    assert actual["identity_error"].max() < 1e-12


@settings(deadline=None, max_examples=60)
@given(
    arrays(np.int64, (7, 7), elements=st.sampled_from([0, 1, -3, 2**40])),
    st.integers(1, 7),
)
def test_chinese_remainder_recovers_exact_polynomial(entries, size):
    matrix = entries[:size, :size].astype(object)
    primes = [2, 3, *spectrum.select_primes(2**330, size)]
    residues = [
        spectrum.characteristic_polynomial_mod(matrix, prime) for prime in primes
    ]
    assert spectrum.chinese_remainder(
        residues, primes
    ) == reference_characteristic_polynomial(matrix)


def test_modular_polynomial_is_exact_for_large_matrix_and_residues():
    """The matrix is similar to a triangular matrix, whose diagonal gives the roots of the expected polynomial."""
    size, rng = 300, np.random.default_rng(1)
    (prime,) = spectrum.select_primes(1, size)
    matrix = np.triu(prime - rng.integers(1, 50, (size, size)))
    expected = np.ones(1, object)
    for root in matrix.diagonal().tolist():
        expected = (np.append(expected, 0) - root * np.insert(expected, 0, 0)) % prime
    for i, j in (rng.choice(size, 2, replace=False) for _ in range(3000)):
        matrix[i] = (matrix[i] + matrix[j]) % prime
        matrix[:, j] = (matrix[:, j] - matrix[:, i]) % prime
    assert (
        spectrum.characteristic_polynomial_mod(matrix.astype(object), prime)
        == expected.tolist()
    )
    with pytest.raises(ValueError, match="rounded"):
        spectrum.characteristic_polynomial_mod(matrix.astype(object), 2**31 - 1)


def test_fit_matches_reference_with_fewer_vectors_than_dimensions(spark):
    x = np.random.default_rng(2).integers(-300, 300, (40, 128))
    model = fit_whitening(make_vectors_df(spark, (x / 256).tolist()), components=3)
    eigenvalues, eigenvectors = (
        part[..., :-4:-1] for part in np.linalg.eigh(np.cov(x.T, bias=True))
    )
    np.testing.assert_allclose(model.variances, eigenvalues, rtol=1e-12)
    np.testing.assert_allclose(
        np.abs(model.components @ eigenvectors), np.eye(3), atol=1e-10
    )


@pytest.mark.parametrize(
    "roots", [[5], [8, 8, 8, 4, 1, 1], [10**30 + 1, 10**30, 3], [2**64, 2**63, 2, 1]]
)
def test_repeated_close_and_tiny_roots_are_isolated(roots):
    polynomial = reference_characteristic_polynomial(np.diag(np.array(roots, object)))
    for rank, root in enumerate(roots, start=1):
        assert abs(spectrum.isolate_root(polynomial, rank) / root - 1) < Fraction(
            1, 2**spectrum.ROOT_BITS
        )


def test_tied_components_are_orthonormal_and_zero_variance_components_are_dropped(
    spark,
):
    corners = [
        [a, b, c, 1.0, a] for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (0.0, 1.0)
    ]
    model = fit_whitening(
        make_vectors_df(spark, corners + corners[:1] * 50), components=5
    )
    assert (model.n, model.variances.tolist()) == (8, [2 * 128**2, 128**2, 128**2])
    assert model.explained.tolist() == [0.5, 0.25, 0.25]
    np.testing.assert_allclose(
        model.components[0], np.array([1, 0, 0, 0, 1]) / math.sqrt(2), atol=1e-15
    )
    np.testing.assert_allclose(
        model.components @ model.components.T, np.eye(3), atol=1e-15
    )
    assert identity_error(model) < 1e-14


def test_small_components_stay_accurate_with_large_offset_or_outlier(
    spark, like_a_cluster
):
    points = np.random.default_rng(0).integers(-500, 500, (60, 5)) / 256
    base, shifted = (
        fit_whitening(
            make_vectors_df(spark, (points + offset).tolist()).repartition(3), 5
        )
        for offset in (0, 2**40)
    )
    assert np.array_equal(base.components, shifted.components) and np.array_equal(
        base.variances, shifted.variances
    )
    assert identity_error(shifted) < 1e-12

    with_outlier = fit_whitening(
        make_vectors_df(spark, [*points.tolist(), [1e10] * 5]), 5
    )
    assert with_outlier.variances[0] / with_outlier.variances[-1] > 1e18
    assert identity_error(with_outlier) < 1e-6


def test_whiten_returns_null_for_invalid_vectors_and_preserves_other_columns(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = make_vectors_df(
        spark, [[-0.0, 0.0], [0.0, 0.001], [2 / 256, 0.0], *invalid_vectors]
    )
    vectors_df = vectors_df.selectExpr(
        "*", "'mine' x", "'mine' placed", "'mine' doc", "'mine' whitened"
    )
    whitened_df = whiten(vectors_df, fit_whitening(vectors_df, 4))
    expected = [
        ([-1.0], 4),
        ([-1.0], 4),
        ([1.0], 4),
        *[(None, None)] * len(invalid_vectors),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(whitened_df, "vec_id", "whitened", "deviation")
    ] == expected
    assert collect_sorted_rows(whitened_df.select("x", "placed", "doc").distinct()) == [
        ("mine",) * 3
    ]


def test_whiten_handles_values_outside_long_range(spark):
    vectors_df = make_vectors_df(spark, [[1e300, 0.0], [-1e300, 0.0]])
    actual = collect_sorted_rows(
        whiten(vectors_df, fit_whitening(vectors_df, 2)),
        "vec_id",
        "whitened",
        "deviation",
    )
    assert actual == [(0, [pytest.approx(1)], None), (1, [pytest.approx(-1)], None)]


def test_report_drops_only_invalid_vectors(spark, tmp_path):
    rows = [
        (1, [0.5, 0.5], 0),
        (1, [0.5, 0.5], 0),
        (None, [0.5, 0.5], None),
        (2, None, 0),
        (3, [math.nan, 1.0], 0),
    ]
    actual = collect_sorted_rows(
        whitened_embeddings(spark, write_corpus(tmp_path, embeddings=rows))
    )
    assert actual == [(vec_id, None, 1, 0, None, None, 0.0) for vec_id in (None, 1, 1)]
