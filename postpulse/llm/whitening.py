"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Spark aggregates the covariance over all vectors. The matrix collected to the driver and sent back
to the tasks is square in the number of dimensions, regardless of the number of vectors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, forall, lit, size, struct

from postpulse.llm.arrays import lengths_to_offsets
from postpulse.llm.eigenvectors import MACHINE_EPSILON, refined_eigenpairs


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite & (size(vector) > 0), lit(False))


def _extract_valid_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with ``dimensions`` finite values, and a matrix of those rows."""
    valid_mask = vectors.value_lengths().fill_null(-1).to_numpy() == max(dimensions, 1)
    values = vectors.filter(valid_mask).flatten().to_numpy(zero_copy_only=False)
    matrix = values.reshape(-1, max(dimensions, 1))
    finite_mask = np.isfinite(matrix).all(axis=1) & (dimensions > 0)
    valid_mask[valid_mask] = finite_mask
    return valid_mask, matrix[finite_mask, :dimensions]


def _sum_over_blocks(
    df: DataFrame,
    column: str,
    dimensions: int,
    block_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply ``block_fn`` to each block of vectors and sum the resulting matrices.

    Each task emits one partial sum, split by matrix row, so the final reduction is distributed too.
    """
    shape = block_fn(np.zeros((0, dimensions))).shape
    schema = "line long, entries array<double>"

    def to_record_batch(row_indices: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
        entries = pa.array(list(matrix), pa.list_(pa.float64()))
        return pa.record_batch({"line": row_indices, "entries": entries})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_results = (
            block_fn(_extract_valid_vectors(batch[0], dimensions)[1])
            for batch in batches
        )
        yield to_record_batch(np.arange(shape[0]), sum(block_results, np.zeros(shape)))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            entries = batch["entries"].flatten().to_numpy().reshape(-1, shape[1])
            np.add.at(total, batch["line"].to_numpy(), entries)
        row_indices = np.flatnonzero(total.any(axis=1))
        yield to_record_batch(row_indices, total[row_indices])

    partial_sums = df.select(col(column).cast("array<double>")).mapInArrow(
        sum_partition, schema
    )
    sums = (
        partial_sums.repartition("line")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    total = np.zeros(shape)
    entries = sums["entries"].combine_chunks().flatten().to_numpy()
    total[sums["line"].to_numpy()] = entries.reshape(-1, shape[1])
    return total


@dataclass(frozen=True)
class Moments:
    """Count, mean and covariance of a set of vectors.

    The mean is ``origin + offset``, stored in two parts for more precision than a single double.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, column: str, origin: np.ndarray) -> Moments:
    """Compute the mean and population covariance in one pass.

    Vectors are centred on ``origin`` before they are multiplied. It should be close to their mean;
    the remaining offset is measured in the same pass and corrected for.
    """

    def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
        centred = np.column_stack([block - origin, np.ones(len(block))])
        return centred.T @ centred

    sums = _sum_over_blocks(df, column, len(origin), compute_gram_matrix)
    count = int(sums[-1, -1])
    means = (sums + sums.T) / (2 * max(count, 1))
    offset = means[-1, :-1]
    return Moments(count, origin, offset, means[:-1, :-1] - np.outer(offset, offset))


@dataclass(frozen=True)
class WhiteningModel:
    """Fitted principal ``components``, as unit column vectors sorted by descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit the top principal ``components`` (all by default) of any numeric array column.

    Uses every valid vector of the most common length, including duplicates; ties go to the longer
    length. Zero-variance directions cannot be whitened and are dropped, so there are fewer
    components than distinct vectors, and none for an empty table. Components of equal variance
    form an arbitrary orthonormal basis of their eigenspace.
    """
    length_counts = (
        df.filter(is_valid_vector(col(column)))
        .groupBy(size(column).alias("length"))
        .count()
    )
    most_common = length_counts.agg(F.max(struct("count", "length"))).first()[0]
    if most_common is None:
        empty_vector = np.zeros(0)
        empty_matrix = np.zeros((0, 0))
        return WhiteningModel(
            Moments(0, empty_vector, empty_vector, empty_matrix),
            empty_vector,
            empty_matrix,
        )

    count, dimensions = most_common
    total = _sum_over_blocks(
        df, column, dimensions, lambda block: block.sum(axis=0, keepdims=True)
    )
    moments = compute_moments(df, column, total[0] / count)
    variances, eigenvectors = refined_eigenpairs(moments.covariance)
    noise_floor = (
        dimensions * MACHINE_EPSILON * (variances[0] + moments.offset @ moments.offset)
    )
    top_indices = np.flatnonzero(variances > noise_floor)[:components]
    return WhiteningModel(moments, variances[top_indices], eigenvectors[:, top_indices])


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto each component, in standard deviations.

    The result is null if the vector is null, has a null or non-finite value, or does not have the
    fitted length. No rows are dropped or shuffled, and an existing ``whitened`` column is replaced.
    """
    origin = model.moments.origin
    offset = model.moments.offset
    projection = model.components / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def whiten_batch(vectors: pa.Array) -> pa.Array:
        valid_mask, block = _extract_valid_vectors(vectors, len(origin))
        list_offsets = lengths_to_offsets(valid_mask * projection.shape[1]).astype(
            np.int32
        )
        values = ((block - origin - offset) @ projection).ravel()
        return pa.ListArray.from_arrays(
            list_offsets, values, mask=pa.array(~valid_mask)
        )

    return df.withColumn("whitened", whiten_batch(col(column).cast("array<double>")))


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    Takes the output of ``whiten``. On unseen vectors, this indicates whether the model still fits.
    """
    num_components = len(model.variances)
    moments = compute_moments(whitened, "whitened", np.zeros(num_components))
    return float(np.abs(moments.covariance - np.eye(num_components)).max(initial=0.0))
