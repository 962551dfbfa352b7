"""PCA whitening of embeddings, with components that are independent of row order and partitioning.

Elements are quantised by rounding down to a grid, so all sums are exact integers. Each task computes partial sums
and Spark aggregates them; only the scatter matrix, whose size depends on the embedding dimension, is collected. Its
eigenvalues and eigenvectors are derived from its exact characteristic polynomial (:mod:`meterwell.llm.spectrum`).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.llm.documents import list_array, pack, unpack
from meterwell.llm.spectrum import leading_eigenpairs
from meterwell.scratch import scratch_path, shuffle_cleanup_enabled
from meterwell.sources.tables import write_table

# Partial sums are split into digits of this many bits, so two billion of them can be added without overflow.
_DIGIT_BITS = 32
_DEVIATION = pa.decimal128(38, 0)


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted to the ``n`` distinct quantised vectors in ``fit_list``, with element-wise totals ``sums``.

    The rows of ``components`` are the unit eigenvectors of the population covariance (divisor ``n``). ``variances``
    holds the eigenvalues in descending order, and ``explained`` the explained variance ratios.
    """

    fit_list: DataFrame
    grid: int
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def is_finite_vector(vector: Column | str = "embedding") -> Column:
    """Return whether the vector is non-null and all of its elements are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < math.inf), F.lit(False))


def fit_whitening(
    vectors: DataFrame, components: int, grid: int = 256
) -> WhiteningModel:
    """Fit the top principal components of ``embedding``, quantising each element ``x`` as ``floor(grid * x)``.

    Vectors are deduplicated after quantisation so that duplicates do not bias the fit. A vector is excluded if it is
    null or empty, has a null or non-finite element, or differs from the most common dimension (the smaller on a tie).
    Quantised values are clamped to the range of a long. Zero-variance directions cannot be whitened, so the model
    may have fewer components than requested, and has none for an empty table. Directions with equal variance get
    a deterministic orthonormal basis.
    """
    spark = vectors.sparkSession
    valid_vectors = vectors.filter(is_finite_vector() & (F.size("embedding") > 0))
    quantised_vectors = valid_vectors.select(
        _quantise(F.col("embedding"), grid).alias("x")
    )
    with shuffle_cleanup_enabled(spark):
        distinct_vectors = write_table(
            quantised_vectors.distinct(), scratch_path(spark, "grid_vectors")
        )
    dim = distinct_vectors.agg(F.mode(F.size("x"), deterministic=True)).first()[0] or 0
    training_vectors = distinct_vectors.filter(F.size("x") == dim)

    moments = exact_moments(training_vectors, dim)
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues, eigenvectors = leading_eigenpairs(spark, scatter, components)
    variances, explained = (
        np.array([value / divisor for value in eigenvalues], float)
        for divisor in (n * n, scatter.trace())
    )
    return WhiteningModel(
        training_vectors, grid, n, sums, eigenvectors, variances, explained
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``, the centred quantised vector projected onto the components and scaled to unit variance.

    Also adds ``deviation``, the exact sum of ``(n * x - sums) ** 2`` over the elements ``x``. This is the squared
    distance from the mean times ``n`` squared, or null if it exceeds 38 digits. Both columns are null for vectors
    that the fit would exclude. No rows are dropped or shuffled, and ids are not used.
    """
    is_valid = (
        is_finite_vector()
        & (F.size("embedding") == len(model.sums))
        & F.lit(model.n > 0)
    )
    projected = pack(
        vectors,
        placed=_whiten_vector(
            F.when(is_valid, _quantise(F.col("embedding"), model.grid)), model
        ),
    )
    return unpack(
        projected,
        whitened=F.col("placed.whitened"),
        deviation=F.col("placed.deviation"),
    )


def identity_error(model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened training covariance and the identity matrix."""
    n_components = len(model.components)
    if not n_components:
        return 0.0

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _prepend_ones(_to_matrix(batch["whitened"], n_components))
            yield pa.record_batch(
                {
                    "cell": np.arange((n_components + 1) ** 2),
                    "total": (rows.T @ rows).ravel(),
                }
            )

    whitened = model.fit_list.select(
        _whiten_vector(F.col("x"), model)["whitened"].alias("whitened")
    )
    cell_totals = (
        whitened.mapInArrow(compute_partial_moments, "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
    )
    means = (
        cell_totals.toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
        .reshape(n_components + 1, -1)
        / model.n
    )
    return float(
        np.abs(
            means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(n_components)
        ).max()
    )


def exact_moments(training_vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the sum of the outer products of ``(1, *x)`` with itself over all rows, as Python integers."""
    upper_indices = np.triu_indices(dim + 1)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(upper_indices[0]), object)
        position = 0
        for batch in batches:
            rows = _prepend_ones(_to_matrix(batch["x"], dim))
            totals += _exact_matmul(rows.T, rows)[upper_indices]
        signs, remaining = np.sign(totals), np.abs(totals)
        while (cells := np.flatnonzero(remaining)).size:
            digits = (signs * (remaining % (1 << _DIGIT_BITS)))[cells].astype(np.int64)
            yield pa.record_batch(
                {"cell": cells, "place": np.full(cells.size, position), "digit": digits}
            )
            remaining = remaining >> _DIGIT_BITS
            position = position + 1

    digit_sums = (
        training_vectors.mapInArrow(
            compute_partial_moments, "cell long, place long, digit long"
        )
        .groupBy("cell", "place")
        .sum("digit")
    )
    cells, positions, sums = (column.to_numpy() for column in digit_sums.toArrow())
    moments = np.zeros((dim + 1, dim + 1), object)
    np.add.at(
        moments,
        (upper_indices[0][cells], upper_indices[1][cells]),
        sums.astype(object) << (_DIGIT_BITS * positions).astype(object),
    )
    return moments + np.triu(moments, 1).T


def _whiten_vector(x: Column, model: WhiteningModel) -> Column:
    """Return a struct of a quantised vector's ``whitened`` coordinates and ``deviation``, or null for null input."""
    # Subtract the integer part of the mean in integer arithmetic, so a large offset does not lose precision.
    n = max(model.n, 1)
    mean_floor = model.sums // n
    remainders = (model.sums % n).astype(np.int64)
    whitening_matrix = model.components.T / np.sqrt(model.variances)

    @F.arrow_udf("whitened array<double>, deviation decimal(38, 0)")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        rows = _to_matrix(vectors.drop_null(), len(mean_floor))
        dtype = np.int64 if _max_abs(rows) + _max_abs(mean_floor) < 1 << 63 else object
        offsets = rows.astype(dtype) - mean_floor.astype(dtype)
        coordinates = (offsets.astype(float) - remainders / n) @ whitening_matrix
        squared_norms = _exact_matmul(offsets[:, None, :], offsets[:, :, None]).ravel()
        deviations = (
            n * n * squared_norms
            - 2 * n * _exact_matmul(offsets, remainders)
            + sum(remainders.astype(object) ** 2)
        )
        columns = [
            list_array(coordinates.ravel(), [whitening_matrix.shape[1]] * len(rows)),
            pa.array(
                [
                    value if value < 10**_DEVIATION.precision else None
                    for value in deviations
                ],
                _DEVIATION,
            ),
        ]
        is_null = vectors.is_null().to_numpy(zero_copy_only=False)
        row_indices = pa.array(np.cumsum(~is_null) - 1, mask=is_null)
        return pa.StructArray.from_arrays(columns, ["whitened", "deviation"]).take(
            row_indices
        )

    return whiten_udf(x)


def _exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix product as Python integers, computed in the fastest dtype that keeps every sum exact."""
    bound = max(_max_abs(left), 1) * max(_max_abs(right), 1) * left.shape[-1]
    if bound >= 1 << 63:
        return left.astype(object) @ right.astype(object)
    dtype = np.float64 if bound < 1 << 53 else np.int64
    return (left.astype(dtype) @ right.astype(dtype)).astype(np.int64).astype(object)


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _quantise(vector: Column, grid: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * grid))


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)


def _prepend_ones(rows: np.ndarray) -> np.ndarray:
    return np.insert(rows, 0, 1, axis=1)
