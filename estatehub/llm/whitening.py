"""PCA whitening: project embeddings onto principal components scaled to unit variance.

Spark sums the vectors, then the outer products of the centred vectors. Only these aggregates are
collected to the driver, where `refined_eigh` decomposes a matrix sized by the dimension alone.

A vector is invalid if it is null, has a null or non-finite entry, or does not have the most common
dimension. Invalid vectors are excluded from fitting, and any value computed from them is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatehub.llm.eigen import EPSILON, refined_eigh
from estatehub.llm.texts import sizes_to_offsets

QUANTISATION_SCALE = 256
LONG_RANGE = 2**63


def _flatten_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened entries, with nulls as NaN, and the offset of each vector."""
    sizes = pc.list_value_length(vectors).fill_null(0).to_numpy()
    return vectors.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def _valid_vector_mask(
    vectors: pa.ListArray, offsets: np.ndarray, is_valid_entry: np.ndarray
) -> np.ndarray:
    """Return a mask of the non-null vectors whose entries are all valid."""
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False, writable=True)
    is_valid[offsets.searchsorted(np.flatnonzero(~is_valid_entry), "right") - 1] = False
    return is_valid


def _to_matrix(vectors: pa.ListArray, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per valid vector, and the validity mask."""
    entries, offsets = _flatten_vectors(vectors)
    is_valid = _valid_vector_mask(vectors, offsets, np.isfinite(entries)) & (
        np.diff(offsets) == dimension
    )
    entries = (
        entries if is_valid.all() else vectors.filter(is_valid).flatten().to_numpy()
    )
    return entries.reshape(is_valid.sum(), dimension), is_valid


def _map_vector_batches(
    func: Callable[[np.ndarray], pa.Array],
    vector: Column | str,
    dimension: int,
    return_type: str,
) -> Column:
    """Apply `func` to each batch's matrix of valid vectors. Invalid vectors map to null."""

    def apply_batch(vectors: pa.Array) -> pa.Array:
        matrix, is_valid = _to_matrix(vectors, dimension)
        return func(matrix).take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return F.arrow_udf(apply_batch, return_type).asNondeterministic()(vector)


def _sum_block_terms(
    vectors_df: DataFrame,
    dimension: int,
    compute_terms: Callable[[np.ndarray], np.ndarray],
    exact=False,
) -> np.ndarray:
    """Return the flattened sum of `compute_terms` over all blocks, pre-aggregated per partition."""
    sql_type, arrow_type = (
        ("decimal(38, 0)", pa.decimal128(38)) if exact else ("double", pa.float64())
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.ravel(
            sum(compute_terms(_to_matrix(batch[0], dimension)[0]) for batch in batches)
        )
        values = pa.array(total.tolist() if exact else total, arrow_type)
        yield pa.record_batch({"cell": np.arange(len(total)), "value": values})

    sums_df = (
        vectors_df.mapInArrow(sum_partition, f"cell bigint, value {sql_type}")
        .groupBy("cell")
        .sum("value")
    )
    return sums_df.toArrow().sort_by("cell")[1].to_numpy()


def quantise(vector: Column | str, scale: int = QUANTISATION_SCALE) -> Column:
    """Multiply each entry by `scale` and floor it to a long, so near-identical vectors match.

    Return null if any entry is null or cannot be represented as a long.
    """

    def quantise_batch(vectors: pa.Array) -> pa.Array:
        entries, offsets = _flatten_vectors(vectors)
        scaled = np.floor(entries.astype(np.float64) * scale)
        in_range = abs(scaled) < LONG_RANGE
        null_mask = pa.array(~_valid_vector_mask(vectors, offsets, in_range))
        quantised = np.where(in_range, scaled, 0).astype(np.int64)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), quantised, mask=null_mask
        )

    return F.arrow_udf(quantise_batch, "array<bigint>").asNondeterministic()(vector)


@dataclass(frozen=True)
class Moments:
    """The `count`, element-wise `sums` and population `covariance` of the valid vectors.

    Sums are exact for integer vectors.
    """

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, vector: Column | str, dimension: int | None = None
    ) -> Moments:
        """Compute the moments in two passes, plus one more to infer `dimension` if it is omitted."""
        vectors_df = df.select(vector).toDF("vector")
        if dimension is None:
            by_size = vectors_df.filter("size(vector) > 0").groupBy(
                F.size("vector").alias("size")
            )
            most_common = (
                by_size.count().orderBy(F.desc("count"), F.desc("size")).first()
            )
            dimension = most_common["size"] if most_common else 0
        is_integral = vectors_df.dtypes[0][1].endswith("int>")

        def compute_count_and_sums(block: np.ndarray) -> np.ndarray:
            if not is_integral:
                return np.append(len(block), block.sum(axis=0, dtype=np.float64))
            high, low = (
                half.sum(axis=0) for half in np.divmod(block.astype(np.int64), 2**32)
            )
            return np.append(
                len(block), high.astype(object) * 2**32 + low.astype(object)
            )

        totals = _sum_block_terms(
            vectors_df, dimension, compute_count_and_sums, is_integral
        )
        if not (len(totals) and totals[0] and dimension):
            return cls(0, np.zeros(0), np.zeros((0, 0)))
        count = int(totals[0])
        sums = np.array([*map(int if is_integral else float, totals[1:])], object)
        mean = (sums / count).astype(np.float64)

        def compute_scatter(block: np.ndarray) -> np.ndarray:
            centred = block - mean
            return centred.T @ centred

        scatter = _sum_block_terms(vectors_df, dimension, compute_scatter).reshape(
            dimension, dimension
        )
        return cls(count, sums, scatter / count)

    @property
    def mean(self) -> np.ndarray:
        return (self.sums / max(self.count, 1)).astype(np.float64)

    def deviation(self, vector: Column | str) -> Column:
        """Return the squared distance between `count` times an integer vector and `sums`.

        This ranks outliers without rounding error. The result is null if it overflows a long.
        """
        count, sums = self.count, self.sums
        max_abs_sum = max(map(abs, sums), default=0)

        def compute_distances(block: np.ndarray) -> pa.Array:
            max_diff = count * int(abs(block).max(initial=0)) + max_abs_sum
            dtype = np.int64 if max_diff**2 * len(sums) < LONG_RANGE else object
            squared_distances = (
                (block.astype(dtype) * count - sums.astype(dtype)) ** 2
            ).sum(axis=1)
            overflows = squared_distances > LONG_RANGE - 1
            return pa.array(
                np.where(overflows, 0, squared_distances).astype(np.int64),
                mask=overflows,
            )

        return _map_vector_batches(compute_distances, vector, len(sums), "bigint")


@dataclass(frozen=True)
class Whitening:
    """A whitening transform: principal `axes` as columns, with `variances` in descending order.

    Variances within rounding error of zero are set to 0, as are all coordinates on their axes.
    """

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, vector: Column | str, components: int | None = None
    ) -> Whitening:
        """Fit on all valid vectors, including duplicates. With none, there are no components."""
        moments = Moments.of(df, vector)
        variances, axes = refined_eigh(moments.covariance)
        variances[variances <= len(variances) * EPSILON * variances.max(initial=0)] = 0
        return cls(moments, variances[:components], axes[:, :components])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is zero."""
        return self.variances / (np.trace(self.moments.covariance) or 1)

    def apply(self, vector: Column | str) -> Column:
        """Return the whitened coordinates of a vector, one per component."""
        mean = self.moments.mean
        stddev = np.sqrt(self.variances)
        projection = np.divide(
            self.axes, stddev, out=np.zeros_like(self.axes), where=stddev > 0
        )

        def project(block: np.ndarray) -> pa.Array:
            offsets = np.arange(len(block) + 1, dtype=np.int32) * len(stddev)
            return pa.ListArray.from_arrays(
                offsets, ((block - mean) @ projection).ravel()
            )

        return _map_vector_batches(project, vector, len(mean), "array<double>")

    def identity_error(self, df: DataFrame, vector: Column | str) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        Zero-variance components are excluded.
        """
        rank = np.count_nonzero(self.variances)
        covariance = Moments.of(df, self.apply(vector), len(self.variances)).covariance
        covariance = covariance[:rank, :rank]
        return float(abs(covariance - np.eye(len(covariance))).max(initial=0))
