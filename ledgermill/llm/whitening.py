"""Embedding whitening from an exact, bit-sliced scatter matrix.

Vectors are quantized to an integer grid. For each block of rows, a task shifts every dimension to
start at 0 and packs each of its bit planes, across the rows, into 64-bit words. The cross-product of
two dimensions is then a sum of popcounts of ANDed words, weighted by the two bit positions. Spark
sums the per-task results, and centering also uses integer arithmetic. The covariance is therefore
rounded only once, just before ``eigh``, and is independent of both the partitioning and the
magnitude of the mean.

No vectors are shuffled. The driver collects one matrix, whose size depends only on the dimensionality.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm import arrays

BLOCK_ROWS = 8192

# Partial sums are split into limbs of this many bits, so a sum over two billion tasks fits a bigint.
_LIMB_BITS = 32
_DECIMAL_DIGITS = 38


@dataclass(frozen=True)
class QuantizationGrid:
    """Maps an entry c to the integer ``floor(scale * c) + offset``. Missing entries count as 0.0."""

    scale: float = 64
    offset: int = 0

    def points(self, vectors: pa.ListArray, min_dimensions: int = 0) -> np.ndarray:
        """Quantize the vectors into an integer matrix with at least ``min_dimensions`` columns."""
        lengths = np.diff(arrays.list_bounds(vectors))
        quantized = np.floor(
            vectors.flatten().to_numpy().astype(np.float64) * self.scale
        )
        if np.abs(quantized).max(initial=0) + abs(self.offset) >= 2.0**63:
            raise OverflowError(
                "An embedding does not fit a 64-bit grid; choose a smaller scale"
            )
        points = np.zeros((len(lengths), lengths.max(initial=min_dimensions)), np.int64)
        points[np.arange(points.shape[1]) < lengths[:, None]] = quantized
        return points + self.offset


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` grid points with exact per-dimension ``sums``.

    The columns of ``axes`` are the unit eigenvectors of the covariance, by descending ``variances``.
    """

    grid: QuantizationGrid
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    embeddings: DataFrame,
    grid: QuantizationGrid = QuantizationGrid(),
    components: int = 32,
) -> WhiteningModel:
    """Fit the top principal ``components`` of ``embedding``, using the population covariance.

    Null vectors and vectors with a null or non-finite entry are skipped. Duplicate rows are all
    counted, and shorter or empty vectors are zero-padded. Zero-variance directions cannot be
    whitened and are dropped, so an empty table or one of identical vectors has no components.
    Tied eigenvalues are ordered by ``eigh``; each axis is signed so that its largest-magnitude entry
    is positive. An entry that overflows the 64-bit grid raises an error. No other column is read.
    """
    moments = compute_exact_moments(embeddings, grid)
    count, sums = moments[0, 0], moments[0, 1:]
    scatter = count * moments[1:, 1:] - np.outer(sums, sums)
    covariance = (scatter / max(count, 1) ** 2).astype(np.float64)

    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances.max(initial=0) * len(variances) * np.finfo(np.float64).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
    signed_axes = axes[:, top_indices] * [
        np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]
    ]
    grid_sums = sums + count * grid.offset
    return WhiteningModel(
        grid, count, grid_sums, signed_axes, variances[top_indices], covariance.trace()
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id, whitened, deviation`` for each row with a valid embedding, regardless of id.

    ``whitened`` holds the centered point's projections onto the components, each divided by its
    standard deviation. ``deviation`` is the exact sum of (n * x - S) ** 2 over the dimensions, i.e.
    the squared distance from the mean times n ** 2, or null if that exceeds 38 digits. Dimensions
    not seen during fitting are ignored.
    """
    input_df = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    schema = (
        f"vec_id bigint, whitened array<double>, deviation decimal({_DECIMAL_DIGITS},0)"
    )
    return input_df.mapInArrow(partial(_whiten_batches, model), schema)


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the empirical covariance and the identity matrix.

    The error is 0 if there are no rows or no components.
    """
    partial_moments = whitened.select("whitened").mapInArrow(
        _compute_float_moments, "cell bigint, part double"
    )
    totals = (
        partial_moments.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    size = round(totals.num_rows**0.5)
    if size < 2:
        return 0.0
    moments = (
        totals["total"].to_numpy().reshape(size, size) / totals["total"][0].as_py()
    )
    # Whitened rows are already centered; this removes any residual mean left by rounding.
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(size - 1)).max())


def compute_exact_moments(embeddings: DataFrame, grid: QuantizationGrid) -> np.ndarray:
    """Return the Gram matrix of ``[1, point - offset]`` over all grid points, as Python integers.

    The first row therefore holds the count, followed by the per-dimension sums.
    """
    group_keys = ["left", "right", "limb"]
    schema = "left int, right int, limb int, part bigint"
    partial_moments = embeddings.select("embedding").mapInArrow(
        partial(_compute_partition_moments, grid), schema
    )
    totals = partial_moments.groupBy(group_keys).agg(F.sum("part")).toArrow()
    left, right, limb, total = (column.to_numpy() for column in totals.columns)
    upper = np.zeros((right.max(initial=0) + 1,) * 2, object)
    np.add.at(
        upper, (left, right), total.astype(object) << (limb * _LIMB_BITS).astype(object)
    )
    return upper + np.triu(upper, 1).T


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack an unsigned (row, dimension) matrix into (bit, dimension, word) planes, 64 rows per word."""
    num_rows, dimensions = values.shape
    columns = np.zeros((dimensions, -(-num_rows // 64) * 64), np.uint64)
    columns[:, :num_rows] = values.T
    bits = range(max(1, int(values.max()).bit_length()))
    planes = [np.packbits((columns >> bit & 1).astype(bool), axis=1) for bit in bits]
    return np.stack(planes).view(np.uint64)


def compute_cross_products(values: np.ndarray) -> np.ndarray:
    """Compute ``values.T @ values`` exactly for unsigned values, using bit-plane popcounts."""
    planes = to_bit_planes(values)
    num_bits, dimensions, _ = planes.shape
    counts_by_weight = np.zeros((2 * num_bits - 1, dimensions, dimensions), np.int64)
    for bit, dimension in np.argwhere(planes.any(axis=2)):
        popcounts = np.bitwise_count(planes[bit, dimension] & planes[:, dimension:])
        counts_by_weight[bit : bit + num_bits, dimension, dimension:] += popcounts.sum(
            axis=2, dtype=np.int64
        )
    upper = sum(
        counts.astype(object) << weight
        for weight, counts in enumerate(counts_by_weight)
    )
    return upper + np.triu(upper, 1).T


def _iter_valid_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            vectors = block["embedding"]
            non_finite = ~np.isfinite(vectors.flatten().to_numpy(zero_copy_only=False))
            all_finite = (
                arrays.segment_sums(
                    non_finite.astype(np.int64), arrays.list_bounds(vectors)
                )
                == 0
            )
            valid_block = block.filter(
                all_finite & vectors.is_valid().to_numpy(zero_copy_only=False)
            )
            if valid_block.num_rows:
                yield valid_block


def _compute_block_moments(grid: QuantizationGrid, vectors: pa.ListArray) -> np.ndarray:
    points = grid.points(vectors)
    minimums = points.min(axis=0)
    shifted = np.insert((points - minimums).view(np.uint64), 0, 1, axis=1)
    products = compute_cross_products(shifted)
    shift = np.array(
        [0, *(minimum - grid.offset for minimum in minimums.tolist())], object
    )
    cross_terms = np.outer(shift, products[0])
    return products + cross_terms + cross_terms.T + len(points) * np.outer(shift, shift)


def _compute_partition_moments(
    grid: QuantizationGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1, 1), object)
    for block in _iter_valid_blocks(batches):
        smaller, total = sorted(
            (total, _compute_block_moments(grid, block["embedding"])), key=len
        )
        total[: len(smaller), : len(smaller)] += smaller

    left, right = (index.astype(np.int32) for index in np.triu_indices(len(total)))
    signs = np.sign(total[left, right])
    magnitudes = np.abs(total[left, right])
    for limb in range(-(-magnitudes.max().bit_length() // _LIMB_BITS)):
        limb_values = signs * ((magnitudes >> limb * _LIMB_BITS) % (1 << _LIMB_BITS))
        key_columns = {"left": left, "right": right, "limb": np.full_like(left, limb)}
        yield pa.record_batch(key_columns | {"part": limb_values.astype(np.int64)})


def _whiten_batches(
    model: WhiteningModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Whiten batches, splitting the mean into integer and fractional parts to avoid cancellation."""
    count = max(model.count, 1)
    dimensions = len(model.sums)
    mean_floor = (model.sums // count).astype(np.int64)
    remainder = model.sums % count
    projection = model.axes / np.sqrt(model.variances)
    mean_fraction = (remainder / count).astype(np.float64)
    for block in _iter_valid_blocks(batches):
        points = model.grid.points(block["embedding"], dimensions)[:, :dimensions]
        max_delta = np.abs(points - mean_floor.astype(np.float64)).max(initial=1)
        dtype = (
            np.int64
            if dimensions * max_delta * max(max_delta, count) < 2.0**53
            else object
        )
        deltas = points.astype(dtype) - mean_floor.astype(dtype)
        squared_norms = (deltas * deltas).sum(axis=1)
        cross_terms = (deltas * remainder.astype(dtype)).sum(axis=1)
        deviation = count * (
            count * squared_norms.astype(object) - 2 * cross_terms.astype(object)
        )
        deviation += sum(remainder * remainder)
        deviation[deviation >= 10**_DECIMAL_DIGITS] = None
        whitened = (deltas.astype(np.float64) - mean_fraction) @ projection
        offsets = np.arange(len(whitened) + 1) * whitened.shape[1]
        yield pa.record_batch(
            {
                "vec_id": block["vec_id"],
                "whitened": arrays.to_list_array(whitened.ravel(), offsets),
                "deviation": pa.array(
                    deviation.tolist(), pa.decimal128(_DECIMAL_DIGITS)
                ),
            }
        )


def _compute_float_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        values = batch["whitened"].flatten().to_numpy()
        augmented = np.insert(
            values.reshape(len(batch), len(values) // len(batch)), 0, 1, axis=1
        )
        return augmented.T @ augmented

    moments = np.ravel(
        sum((compute_batch_moments(batch) for batch in batches if batch.num_rows), 0.0)
    )
    yield pa.record_batch({"cell": np.arange(len(moments)), "part": moments})
