"""Eigendecomposition of an integer scatter matrix using its exact characteristic polynomial.

The polynomial is computed modulo many primes and reconstructed with the Chinese remainder theorem. Its roots are
isolated in integer arithmetic, so the rank is exact and small eigenvalues are as precise as large ones. Inverse
iteration then finds the null space of ``matrix - root * I`` for each root. The work for primes, roots and null
spaces is distributed across Spark tasks.
"""

import decimal
import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from meterwell.session import shuffle_partitions

# Relative precision of the roots, in bits. Roots equal at this precision are treated as one repeated root.
ROOT_BITS = 128
ITERATIONS = 4

# Residues are multiplied and summed as doubles, which represent all integers up to this limit exactly.
_EXACT_LIMIT = 1 << 53


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, k: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return the top ``k`` eigenvalues in descending order and their unit eigenvectors as rows.

    ``matrix`` must be a symmetric positive semidefinite matrix of Python integers. Zero eigenvalues are omitted,
    so fewer than ``k`` may be returned. Each eigenvector's largest-magnitude entry is positive, and a repeated
    eigenvalue gets an orthonormal basis of its eigenspace.
    """
    matrix_bc = spark.sparkContext.broadcast(matrix)
    # No coefficient exceeds det(matrix + I), which is bounded by Hadamard's inequality.
    primes = select_primes(
        2 * math.prod(1 + entry for entry in matrix.diagonal()), len(matrix)
    )
    polynomial = chinese_remainder(
        _parallel_map(
            spark, lambda p: characteristic_polynomial_mod(matrix_bc.value, p), primes
        ),
        primes,
    )
    while polynomial[-1] == 0:
        polynomial.pop()
    ranks = range(1, min(k, len(polynomial) - 1) + 1)
    roots = _parallel_map(spark, lambda rank: isolate_root(polynomial, rank), ranks)
    eigenspaces = _parallel_map(
        spark,
        lambda item: null_space(matrix_bc.value, *item),
        list(Counter(roots).items()),
    )
    matrix_bc.unpersist()
    return roots, np.concatenate([np.empty((0, len(matrix))), *eigenspaces])


def select_primes(bound: int, size: int) -> list[int]:
    """Select the largest primes that keep arithmetic exact at this matrix size, until their product exceeds ``bound``."""
    limit = _largest_modulus(size)
    divisors = np.arange(2, math.isqrt(limit) + 1)
    primes, product = [], 1
    for candidate in range(limit, 1, -1):
        if (candidate % divisors).all():
            primes.append(candidate)
            product *= candidate
            if product > bound:
                return primes
    raise ValueError(
        f"There are too few primes below {limit} for coefficients of {bound.bit_length()} bits"
    )


def _largest_modulus(size: int) -> int:
    """Return the largest modulus for which a dot product of residues is exact in any summation order."""
    return math.isqrt(_EXACT_LIMIT // (size + 1))


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> list[int]:
    """Return the characteristic polynomial's coefficients modulo ``prime``, highest degree first.

    In Hessenberg form, the polynomial of each leading principal submatrix follows by recurrence from the smaller ones.
    """
    size = len(matrix)
    if prime > _largest_modulus(size):
        raise ValueError(f"Sums of {size} products modulo {prime} would be rounded")
    hessenberg = _hessenberg(matrix, prime)
    polynomials = np.zeros((size + 1, size + 1))
    polynomials[0, 0] = 1
    subdiagonal_products = np.ones(size, np.int64)
    for col in range(size):
        subdiagonal_products[:col] = (
            subdiagonal_products[:col] * hessenberg[col, col - 1] % prime
        )
        weights = _residues(
            subdiagonal_products[: col + 1] * hessenberg[: col + 1, col], prime
        )
        polynomials[col + 1] = _residues(
            np.roll(polynomials[col], 1) - weights @ polynomials[: col + 1], prime
        )
    return polynomials[size, ::-1].astype(np.int64).tolist()


def _hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce ``matrix`` to a similar upper Hessenberg matrix modulo ``prime``, one column at a time.

    Each column holds the coordinates of one basis vector's image. The residual of that image against the current
    basis is scaled to 1 at a new pivot and added to the basis; if the residual is zero, a unit vector is added
    instead. The basis is triangular at its pivots, and ``basis_inv`` is the inverse of that triangular matrix. Every
    step is therefore a matrix-vector product, and only vectors need to be reduced modulo ``prime``.
    """
    size = len(matrix)
    matrix_mod = (matrix % prime).astype(float)
    hessenberg = np.zeros((size, size), np.int64)
    basis = np.zeros((size, size))
    basis_inv = np.eye(size)
    pivots, residual = np.arange(size), np.zeros(size)
    for col in range(size):
        pivot_index = col + residual[pivots[col:]].argmax()
        pivots[[col, pivot_index]] = pivots[[pivot_index, col]]
        pivot, leading = pivots[col], slice(col + 1)
        if residual[pivot]:
            hessenberg[col, col - 1] = residual[pivot]
            basis[col] = _residues(
                residual * pow(int(residual[pivot]), -1, prime), prime
            )
        else:
            basis[col, pivot] = 1
        basis_inv[col, :col] = _residues(
            -basis[:col, pivot] @ basis_inv[:col, :col], prime
        )
        image = _residues(matrix_mod @ basis[col], prime)
        hessenberg[leading, col] = coordinates = _residues(
            basis_inv[leading, leading] @ image[pivots[leading]], prime
        )
        residual = _residues(image - coordinates @ basis[leading], prime)
    return hessenberg


def _residues(integers: np.ndarray, prime: int) -> np.ndarray:
    """Return the residues modulo ``prime`` as doubles. The modulo is computed on int64, which is much faster."""
    return (integers.astype(np.int64) % prime).astype(float)


def chinese_remainder(
    residues: Sequence[Sequence[int]], primes: Sequence[int]
) -> list[int]:
    """Reconstruct the smallest-magnitude integers with these residues, given as one list per prime."""
    values, modulus = np.zeros(len(residues[0]), object), 1
    for prime_residues, prime in zip(residues, primes, strict=True):
        values += (
            (np.array(prime_residues, object) - values % prime)
            * pow(modulus, -1, prime)
            % prime
            * modulus
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in values]


def isolate_root(polynomial: Sequence[int], rank: int) -> Fraction:
    """Find the ``rank``-th largest root, counting multiplicity, of a monic polynomial whose roots are all positive.

    Bisects by root count until the interval contains only this root, then by the polynomial's sign alone.
    """
    low = Fraction(0)
    high = Fraction(1 << (-polynomial[1]).bit_length())
    roots_above_low = len(polynomial) - 1
    roots_above_high = 0
    while (high - low) * 2**ROOT_BITS > low:
        mid = (low + high) / 2
        coefficients = _taylor_coefficients(polynomial, mid)
        if roots_above_low - roots_above_high == 1:
            roots_above_mid = roots_above_high + (
                next(coefficients) * (-1) ** roots_above_high < 0
            )
        else:
            # All roots are real, so Descartes' rule of signs gives the exact number above the midpoint.
            roots_above_mid = sum(
                (a > 0) != (b > 0) for a, b in pairwise(filter(None, coefficients))
            )
        if roots_above_mid >= rank:
            low, roots_above_low = mid, roots_above_mid
        else:
            high, roots_above_high = mid, roots_above_mid
    return (low + high) / 2


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the polynomial's value and each derivative at ``point``, using Horner's method."""
    quotient = [
        coefficient * point.denominator**power
        for power, coefficient in enumerate(polynomial)
    ]
    while quotient:
        *quotient, remainder = accumulate(
            quotient, lambda acc, coefficient: acc * point.numerator + coefficient
        )
        yield remainder


def null_space(
    matrix: np.ndarray, eigenvalue: Fraction, multiplicity: int
) -> np.ndarray:
    """Return orthonormal rows that span the null space of ``matrix - eigenvalue * I``.

    Uses inverse iteration: solving the nearly singular system amplifies a vector's component in that space.
    """
    with decimal.localcontext(
        prec=(ROOT_BITS + math.ceil(matrix.trace() / eigenvalue).bit_length()) // 3 + 20
    ):
        to_decimal = np.frompyfunc(decimal.Decimal, 1, 1)
        shifted = to_decimal(matrix)
        shifted[np.diag_indices(len(matrix))] -= (
            decimal.Decimal(eigenvalue.numerator) / eigenvalue.denominator
        )
        solve, basis = _make_solver(shifted), []
        for vector in to_decimal(
            np.random.default_rng(0).standard_normal((multiplicity, len(matrix)))
        ):
            for _ in range(ITERATIONS):
                vector = solve(vector)
                for basis_vector in basis:
                    vector -= (vector @ basis_vector) * basis_vector
                vector /= (vector @ vector).sqrt()
            basis.append(vector)
    eigenvectors = np.array(basis, float)
    return eigenvectors * np.sign(
        np.take_along_axis(
            eigenvectors, np.abs(eigenvectors).argmax(1, keepdims=True), 1
        )
    )


def _make_solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a solver by in-place LU decomposition with partial pivoting. NumPy's solvers do not support ``Decimal``."""
    size = len(matrix)
    permutation = np.arange(len(matrix))
    for row in range(size):
        pivot = row + np.abs(matrix[row:, row]).argmax()
        matrix[[row, pivot]], permutation[[row, pivot]] = (
            matrix[[pivot, row]],
            permutation[[pivot, row]],
        )
        matrix[row + 1 :, row] /= matrix[row, row]
        matrix[row + 1 :, row + 1 :] -= np.outer(
            matrix[row + 1 :, row], matrix[row, row + 1 :]
        )

    def solve(rhs: np.ndarray) -> np.ndarray:
        vector = rhs[permutation]
        for row in range(size):
            vector[row + 1 :] -= matrix[row + 1 :, row] * vector[row]
        for row in reversed(range(size)):
            vector[row] /= matrix[row, row]
            vector[:row] -= matrix[:row, row] * vector[row]
        return vector

    return solve


def _parallel_map(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Apply ``func`` to each item across the cluster and return the results in input order."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                pickle.dumps(func(items[index])) for index in batch["id"].to_pylist()
            ]
            yield batch.append_column("value", pa.array(values, pa.binary()))

    ids_df = spark.range(
        len(items), numPartitions=max(min(len(items), shuffle_partitions(spark)), 1)
    )
    return [
        pickle.loads(value)
        for _, value in sorted(
            ids_df.mapInArrow(map_batches, "id long, value binary").collect()
        )
    ]
