"""PCA whitening: centre embeddings, project onto the leading components, scale to unit variance.

Spark computes the mean and then the covariance over all rows. Only these aggregates are collected
to the driver, where `spectrum` computes the leading eigenpairs of the covariance matrix.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    floor,
    forall,
    lit,
    posexplode,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zeroifnull,
    zip_with,
)

from casetally.functions.columns import quoted
from casetally.llm.spectrum import compute_leading_eigenpairs
from casetally.llm.tasks import matrix_to_list_array, ship_package
from casetally.llm.text import enumerate_lists
from casetally.sources.folders import Folder
from casetally.sources.workspace import materialize, scratch_tables

# The covariance matrix takes 128 MB at this dimensionality.
MAX_DIMENSIONS = 4096
_MODEL_FILE = "whitening.json"


@dataclass(frozen=True)
class Whitening:
    """Model fitted on `count` vectors: `mean`, leading `components` (as rows) and `variances`."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: pa.Array) -> pa.Array:
        """Centre the vectors, project them onto the components and scale to unit variance."""
        centred = _pad_vectors(vectors, len(self.mean)) - self.mean
        return matrix_to_list_array(
            centred @ self.components.T / np.sqrt(self.variances)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model at full precision for reuse. An existing model is not overwritten."""
        fields = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        Folder(spark, folder).write_json(_MODEL_FILE, fields)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Whitening":
        """Load the model saved in `folder`."""
        fields = Folder(spark, folder).read_json(_MODEL_FILE)
        mean = np.array(fields["mean"])
        variances = np.array(fields["variances"])
        components = np.reshape(fields["components"], (len(variances), len(mean)))
        return cls(
            fields["count"], mean, components, variances, fields["total_variance"]
        )


def is_valid_vector(column: str = "embedding") -> Column:
    """Return true where the vector is non-null and contains only finite numbers."""
    all_finite = forall(
        quoted(column), lambda x: F.abs(x.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


def fit_whitening(
    rows: DataFrame, num_components: int, column: str = "embedding"
) -> Whitening:
    """Fit up to `num_components` principal components on the valid vectors; see `is_valid_vector`.

    Every row contributes, so deduplicate first if repeated vectors should count once. Short vectors
    are zero-padded. Zero-variance directions can't be whitened and are dropped, so fewer than two
    distinct vectors yield no components. Components with equal variance are orthogonal.
    """
    count, mean, covariance = compute_moments(rows, column)
    variances, components = compute_leading_eigenpairs(covariance, num_components)
    return Whitening(count, mean, components, variances, float(np.trace(covariance)))


def whiten(rows: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add a `whitened` column with one value per component, or null for an invalid vector.

    Rows are transformed independently, and elements beyond the fitted dimensions are ignored. Other
    columns are preserved, and an existing `whitened` column is replaced.
    """
    ship_package(rows.sparkSession)
    whiten_udf = arrow_udf(model.apply, "array<double>")
    whitened = whiten_udf(
        when(is_valid_vector(column), quoted(column).cast("array<double>"))
    )
    return rows.withColumn("whitened", when(is_valid_vector(column), whitened))


@scratch_tables()
def identity_error(rows: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix."""
    # Materialize first: the moments take three passes, and each would recompute the whitening.
    _, _, covariance = compute_moments(
        materialize(rows.select(quoted(column)), "whitened"), column
    )
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_moments(rows: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and population covariance of the valid vectors.

    Vectors are centred before multiplication to avoid losing precision when the mean is large.
    """
    vectors = rows.filter(is_valid_vector(column)).select(
        quoted(column).cast("array<double>").alias("vector")
    )
    count, dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    if not dim:
        return count, np.zeros(0), np.zeros((0, 0))
    if dim > MAX_DIMENSIONS:
        raise ValueError(
            f"A vector has {dim} dimensions; at most {MAX_DIMENSIONS} are supported"
        )
    mean = _sum_over_blocks(vectors, dim, lambda block: block.sum(axis=0)) / count

    def compute_scatter(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        return (centred.T @ centred).ravel()

    return (
        count,
        mean,
        _sum_over_blocks(vectors, dim, compute_scatter).reshape(dim, dim) / count,
    )


def quantize_vectors(
    rows: DataFrame, scale: int, column: str = "embedding"
) -> DataFrame:
    """Keep the rows with valid vectors and quantize each element to `floor(x * scale)`.

    Vectors that differ only by noise become equal, and their sums become exact.
    """
    quantized = transform(quoted(column), lambda x: floor(x.cast("double") * scale))
    return rows.filter(is_valid_vector(column)).withColumn(column, quantized)


def scaled_squared_distance(
    reference_df: DataFrame, column: str = "embedding"
) -> Column:
    """Return an integer vector's squared distance from the mean of `reference_df`, times n squared.

    Here n is the row count of `reference_df`. The result is an exact integer, or null if it
    overflows a long.
    """
    count = reference_df.count()
    entries = reference_df.select(posexplode(quoted(column)).alias("axis", "entry"))
    totals = (
        entries.groupBy("axis").agg(F.sum(col("entry").cast("decimal(20,0)"))).collect()
    )
    # Represent the mean as a quotient and remainder to avoid unnecessary intermediate overflow.
    mean_parts = [divmod(int(total), count) for _, total in sorted(totals)]

    def square_deviation(entry: Column, mean: Column) -> Column:
        scaled = try_multiply(try_subtract(zeroifnull(entry), mean[0]), lit(count))
        deviation = try_subtract(scaled, mean[1])
        return try_multiply(deviation, deviation)

    mean = lit([list(parts) for parts in mean_parts]).cast("array<array<long>>")
    return aggregate(
        zip_with(quoted(column), mean, square_deviation), lit(0).cast("long"), try_add
    )


def _pad_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Zero-pad or truncate the vectors into a matrix of `dim` columns. Nulls become zero rows."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    entries = vectors.flatten().to_numpy()
    if (lengths == dim).all():
        return entries.reshape(len(vectors), dim)
    row_indices, col_indices = enumerate_lists(lengths)
    matrix = np.zeros((len(vectors), dim))
    in_bounds = col_indices < dim
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = entries[in_bounds]
    return matrix


def _sum_over_blocks(
    vectors: DataFrame, dim: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `block_fn` over all blocks of vectors. Only per-partition partial sums are shuffled."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.atleast_1d(
            sum(
                (block_fn(_pad_vectors(batch["vector"], dim)) for batch in batches), 0.0
            )
        )
        yield pa.record_batch({"cell": np.arange(len(total)), "total": total})

    ship_package(vectors.sparkSession)
    sums = (
        vectors.mapInArrow(sum_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    return sums.toArrow().sort_by("cell")[1].to_numpy()
