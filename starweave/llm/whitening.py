"""PCA whitening: project embeddings onto their principal axes and scale each to unit variance.

Vectors are quantized to an integer grid. Tasks compute exact cross-products using bit planes, Spark
sums them, and the covariance is centred in integer arithmetic. It is rounded only once, just before
the eigendecomposition, so neither a large mean nor the partitioning affects precision. Only that
one square matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.bit_planes import LIMB_BITS, cross_products
from starweave.llm.kernels import add_kernel_columns, limit_arrow_batch_size

N_COMPONENTS = 32
# Quantized values stay within this distance of the offset so that their differences fit in 64 bits.
MAX_QUANTIZED_VALUE = 2**61


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes a value ``x`` to the integer ``floor(scale * x) + offset``."""

    scale: float = 4096
    offset: int = 0

    def __post_init__(self) -> None:
        if not self.scale > 0 or abs(self.offset) > MAX_QUANTIZED_VALUE:
            raise ValueError(
                "the scale must be positive, and the offset within 61 bits"
            )

    def holds(self, vector_col: str) -> Column:
        """Return whether a vector is non-empty and all its elements are finite and in range."""
        in_range = F.forall(
            vector_col,
            lambda x: F.abs(x.cast("double") * self.scale) < float(MAX_QUANTIZED_VALUE),
        )
        return in_range & (F.array_size(vector_col) > 0)

    def points(self, values: np.ndarray) -> np.ndarray:
        return (
            np.floor(values.astype(float) * self.scale).astype(np.int64) + self.offset
        )


@dataclass(frozen=True)
class WhiteningModel:
    """The principal axes of ``n`` quantized vectors, with their exact per-dimension ``sums``."""

    grid: QuantizationGrid
    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    """One unit column vector per component, whose largest-magnitude element is positive."""
    variances: np.ndarray
    """The variance along each axis, in descending order."""
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    embeddings_df: DataFrame,
    grid: QuantizationGrid = QuantizationGrid(),
    n_components: int = N_COMPONENTS,
) -> WhiteningModel:
    """Fit up to ``n_components`` axes to all valid ``embedding`` values, including duplicate rows.

    A vector is invalid if it is null or empty, has a null, non-finite or out-of-range element, or
    does not have the most common length (ties go to the longer). Zero-variance axes cannot be
    scaled and are dropped, so an empty table or a single vector gives no axes. Axes with equal
    variance are determined only up to rotation.
    """
    vectors_df = embeddings_df.select("embedding").filter(grid.holds("embedding"))
    length_counts_df = vectors_df.groupBy(
        F.array_size("embedding").alias("length")
    ).count()
    most_common = length_counts_df.orderBy(F.desc("count"), F.desc("length")).first()
    if most_common is None:
        return WhiteningModel(grid, 0, (), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums, scatter = exact_scatter(
        vectors_df.filter(F.array_size("embedding") == most_common.length), grid
    )

    variances, axes = np.linalg.eigh((scatter / n**2).astype(float))
    has_variance = variances > variances[-1] * len(variances) * np.finfo(float).eps
    top_indices = np.flatnonzero(has_variance)[::-1][:n_components]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0)[top_indices], top_indices])
    total_variance = scatter.trace() / n**2
    return WhiteningModel(
        grid,
        n,
        sums,
        axes[:, top_indices] * signs,
        variances[top_indices],
        total_variance,
    )


def exact_scatter(
    vectors_df: DataFrame, grid: QuantizationGrid
) -> tuple[int, tuple[int, ...], np.ndarray]:
    """Quantize valid vectors and return their count ``n``, sums, and covariance times ``n**2``."""
    elements_df = vectors_df.select(
        F.posexplode(F.col("embedding").cast("array<double>"))
    )
    ranges = sorted(
        elements_df.groupBy("pos").agg(F.min("col"), F.max("col")).collect()
    )
    mins, maxs = grid.points(np.array(ranges)[:, 1:]).T
    n_bits = max(int((maxs - mins).max()).bit_length(), 1)

    def compute_limb_products(values: np.ndarray) -> np.ndarray:
        return cross_products(_prepend_ones_column(grid.points(values) - mins), n_bits)

    totals = _sum_over_batches(
        vectors_df.select("embedding"), compute_limb_products, "bigint", "decimal(28)"
    )
    limb_matrices = np.array(list(map(int, totals)), object).reshape(
        -1, len(mins) + 1, len(mins) + 1
    )
    moments = sum(
        matrix << LIMB_BITS * limb for limb, matrix in enumerate(limb_matrices)
    )
    n, shifted_sums = moments[0, 0], moments[0, 1:]
    sums = tuple(shifted_sums + n * mins.astype(object))
    return n, sums, n * moments[1:, 1:] - np.outer(shifted_sums, shifted_sums)


def whiten(embeddings_df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Filter to rows with a valid ``embedding`` and add ``whitened``, with one value per component.

    Also add the exact ``deviation``: ``n**2`` times the quantized vector's squared distance from
    the mean, or null if that overflows 64 bits. Other columns and duplicate rows are preserved.
    """
    n = max(model.n, 1)
    mean_floors, remainders = (
        np.array([divmod(total, n) for total in model.sums], int).reshape(-1, 2).T
    )
    projection = model.axes / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> list:
        shifted = model.grid.points(_to_matrix(vectors)) - mean_floors
        centred = shifted - remainders / n
        whitened = centred @ projection
        offsets = np.arange(len(vectors) + 1) * whitened.shape[1]
        # Integer sums wrap on overflow, so they are exact whenever the float estimate is in range.
        deviations = np.square(n * shifted - remainders).sum(axis=1)
        overflow_mask = (np.square(n * centred).sum(axis=1) > 1.5 * 2**63) | (
            deviations < 0
        )
        return [
            pa.ListArray.from_arrays(offsets, whitened.ravel()),
            pa.array(deviations, mask=overflow_mask),
        ]

    is_valid = model.grid.holds("embedding") & (
        F.array_size("embedding") == len(model.sums)
    )
    output_schema = "whitened array<double>, deviation bigint"
    return add_kernel_columns(
        embeddings_df.filter(is_valid), project, output_schema, F.col("embedding")
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    Takes the output of :func:`whiten`. The error is near 0 on the training rows and measures drift
    on other data. It is 0 for empty input.
    """

    def compute_gram_matrix(values: np.ndarray) -> np.ndarray:
        augmented = _prepend_ones_column(values)
        return augmented.T @ augmented

    totals = _sum_over_batches(
        whitened_df.select("whitened"), compute_gram_matrix, "double", "double"
    )
    if not totals:
        return 0.0
    moments = np.reshape(totals, (round(len(totals) ** 0.5), -1)) / totals[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def _prepend_ones_column(matrix: np.ndarray) -> np.ndarray:
    """Prepend a column of ones so that the cross-products include the count and the sums."""
    return np.insert(matrix, 0, 1, axis=1)


def _sum_over_batches(
    vectors_df: DataFrame,
    batch_func: Callable[[np.ndarray], np.ndarray],
    value_type: str,
    sum_type: str,
) -> list:
    """Return the flattened sum of ``batch_func`` over all batches of equal-length vectors."""
    limit_arrow_batch_size(vectors_df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_func(_to_matrix(batch[0])) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    partial_sums_df = vectors_df.mapInArrow(
        sum_partition, f"cell bigint, value {value_type}"
    )
    totals_df = partial_sums_df.groupBy("cell").agg(
        F.sum(F.col("value").cast(sum_type)).alias("value")
    )
    return totals_df.toArrow().sort_by("cell")["value"].to_pylist()
