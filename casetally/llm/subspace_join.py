"""Near-duplicate vector detection using an exact pigeonhole similarity join over subspaces.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2 - 2t. If the
coordinates are split into blocks, at least one block must be within its proportional share of that
budget. A range join per block, which is low-dimensional enough for a grid index, therefore finds
every such pair. A fixed random rotation first spreads each vector's norm evenly across the blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    first,
    forall,
    greatest,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from casetally.llm.links import (
    GUEST,
    HOST,
    Pairs,
    compare_in_tiles,
    assign_tiles,
    find_connected_components,
)
from casetally.llm.rows import text_digest
from casetally.llm.tasks import list_array_to_matrix, ship_package
from casetally.llm.text import enumerate_lists
from casetally.sources.workspace import materialize

# Approximate number of vector components per tile slice.
SLICE_COMPONENTS = 2**20
# Rounding tolerances for the distance budget and for the single-precision candidate search.
_BUDGET_TOLERANCE = 1e-9
_SEARCH_TOLERANCE = 1e-5
_MAX_BATCH_ELEMENTS = 2**19
_ASSIGNMENT_BATCH_SIZE = 2**14


def cluster_by_cosine(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    block_width: int = 8,
    cell_rows: int = 8192,
    slice_components: int = SLICE_COMPONENTS,
) -> DataFrame:
    """Cluster vectors by linking all pairs with double-precision cosine similarity >= `threshold`.

    Returns one row per input row (`vec_id`, `embedding`), with `vec_id`, `n_links` (the number of
    other rows directly linked), `component_id` (the smallest id in its connected component) and
    `kept` (whether the row has that id). Vectors that are null, empty or zero, or have a null or
    non-finite component, are never linked, nor are vectors of different dimensions. Duplicate rows
    count as separate copies. Each id should identify a single vector; rows with a null id are never
    linked. Other columns are ignored, and empty input gives empty output. Rotating a vector takes
    time quadratic in its dimension.

    The keyword-only arguments affect performance only. Grids hold about `cell_rows` vectors per
    cell and prune more effectively at higher thresholds.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    hashed_df = vectors.select(
        col("vec_id").cast("long").alias("id"),
        when(is_valid, text_digest(embedding.cast("string"))).alias("digest"),
        "embedding",
    )
    hashed_df = materialize(hashed_df, "vectors")
    nodes_df = materialize(
        hashed_df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("id").alias("node"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        ),
        "distinct-vectors",
    )
    grid_bits = max((nodes_df.count() // cell_rows).bit_length(), 2)
    is_float32 = nodes_df.schema["embedding"].dataType.elementType == FloatType()
    search = SubspaceSearch(
        threshold, block_width, grid_bits, "<f4" if is_float32 else "<f8"
    )
    tiles_df = assign_tiles(search.seats(nodes_df), slice_components)
    matches_df = compare_in_tiles(tiles_df, search.close_pairs)
    return find_connected_components(
        hashed_df.select("id", "digest"), nodes_df, matches_df
    ).select(
        col("id").alias("vec_id"),
        "n_links",
        col("class_id").alias("component_id"),
        col("id").eqNullSafe(col("class_id")).alias("kept"),
    )


@dataclass(frozen=True)
class SubspaceSearch:
    """Runs a range join for each block, on a grid of 2**`grid_bits` cells.

    Vectors are serialized as raw `dtype` bytes, which Spark copies much faster than arrays.
    """

    threshold: float
    block_width: int
    grid_bits: int
    dtype: str

    def blocks(self, dimensions: int) -> list[tuple[slice, float]]:
        """Return each block's coordinate slice and its share of the squared-distance budget."""
        budget_per_dim = (2 - 2 * self.threshold) / dimensions
        block_axes = np.array_split(
            np.arange(dimensions), max(dimensions // self.block_width, 1)
        )
        return [
            (
                slice(axes[0], axes[-1] + 1),
                budget_per_dim * len(axes) + _BUDGET_TOLERANCE,
            )
            for axes in block_axes
        ]

    def seats(self, nodes_df: DataFrame) -> DataFrame:
        """Assign each vector, per block, to its own cell (HOST) and later cells in range (GUEST)."""
        ship_package(nodes_df.sparkSession)
        assignments_df = nodes_df.select("node", "copies", "embedding").mapInArrow(
            self._seat_batches,
            "node long, copies long, vector binary, block long, cell long, role int",
        )
        dimensions = F.length("vector") / np.dtype(self.dtype).itemsize
        bucket_key = xxhash64(dimensions, "block", "cell")
        weight = greatest(dimensions, lit(64))
        return assignments_df.withColumns(
            {"meeting": bucket_key, "weight": weight}
        ).drop("cell")

    def close_pairs(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield the tile's matching pairs for which its block is the first one within budget."""
        flat_values = np.frombuffer(b"".join(tile["vector"].to_numpy()), self.dtype)
        vectors = _rescale_vectors(flat_values.reshape(len(tile), -1))
        norms = np.linalg.norm(vectors, axis=1)
        rotated = _normalize_and_rotate(vectors)
        blocks = self.blocks(vectors.shape[1])[: tile["block"][0].as_py() + 1]
        current_block, budget = blocks[-1]
        batch_size = max(_MAX_BATCH_ELEMENTS // vectors.shape[1], 1)
        for left_indices, right_indices in _range_join(
            rotated[:, current_block], left, right, budget
        ):
            for start in range(0, len(left_indices), batch_size):
                a = left_indices[start : start + batch_size]
                b = right_indices[start : start + batch_size]
                cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (
                    norms[a] * norms[b]
                )
                if (is_match := cosines >= self.threshold).any():
                    yield _filter_first_block_matches(
                        blocks, rotated, a[is_match], b[is_match]
                    )

    def _seat_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_dimension(
            batches, max(_ASSIGNMENT_BATCH_SIZE >> self.grid_bits, 1)
        ):
            vectors = list_array_to_matrix(batch["embedding"]).astype(self.dtype)
            rotated = _normalize_and_rotate(_rescale_vectors(vectors))
            std_dev = vectors.shape[1] ** -0.5
            serialized = pa.array([vector.tobytes() for vector in vectors])
            for block_index, (block, budget) in enumerate(
                self.blocks(vectors.shape[1])
            ):
                point_indices, cells, is_host = self._cells_in_reach(
                    rotated[:, block], budget, std_dev
                )
                yield pa.record_batch(
                    {
                        "node": batch["node"].take(point_indices),
                        "copies": batch["copies"].take(point_indices),
                        "vector": serialized.take(point_indices),
                        "block": np.full(len(point_indices), block_index),
                        "cell": cells,
                        "role": np.where(is_host, HOST, GUEST).astype(np.int32),
                    }
                )

    def _cells_in_reach(
        self, coordinates: np.ndarray, budget: float, std_dev: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the cells within each point's search radius, skipping those before its own cell.

        Returns parallel arrays: point index, cell id, and whether it is the point's own cell.
        """
        num_points, width = coordinates.shape
        point_indices = np.arange(num_points)
        cells, own_cells = np.zeros((2, num_points), np.int64)
        remaining_budget = np.full(num_points, budget + _BUDGET_TOLERANCE)
        for axis in range(min(width, self.grid_bits)):
            num_bins = 2 ** len(range(axis, self.grid_bits, width))
            # Coordinates of a rotated unit vector are roughly normal, so quantiles balance the cells.
            quantiles = np.array(NormalDist(0, std_dev).quantiles(num_bins))
            edges = np.concatenate([[-np.inf], quantiles, [np.inf]])
            own_cells = own_cells * num_bins + np.searchsorted(
                quantiles, coordinates[:, axis]
            )
            values = coordinates[point_indices, axis]
            radius = np.sqrt(remaining_budget.clip(0))
            min_bins, max_bins = np.searchsorted(
                quantiles, [values - radius, values + radius]
            )
            parent_indices, bin_offsets = enumerate_lists(max_bins - min_bins + 1)
            bins = min_bins[parent_indices] + bin_offsets
            values = values[parent_indices]
            gap = values - values.clip(edges[bins], edges[bins + 1])
            point_indices = point_indices[parent_indices]
            cells = cells[parent_indices] * num_bins + bins
            remaining_budget = remaining_budget[parent_indices] - gap**2
        mask = cells >= own_cells[point_indices]
        return (
            point_indices[mask],
            cells[mask],
            (cells == own_cells[point_indices])[mask],
        )


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            for start in range(0, len(rows), batch_size):
                yield rows.slice(start, batch_size)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector exactly, by a power of two, so squares can't overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@lru_cache(maxsize=4)
def _random_rotation_matrix(dimensions: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.RandomState(dimensions).randn(dimensions, dimensions)
    ).Q


def _normalize_and_rotate(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True)
        @ _random_rotation_matrix(vectors.shape[1])
    )


def _filter_first_block_matches(
    blocks: list[tuple[slice, float]], rotated: np.ndarray, a: np.ndarray, b: np.ndarray
) -> Pairs:
    """Return the pairs that are within budget in the last block and in no earlier block."""
    for block_number, (block, budget) in enumerate(blocks, 1):
        within_budget = (
            np.square(rotated[a, block] - rotated[b, block]).sum(axis=1) <= budget
        )
        mask = within_budget == (block_number == len(blocks))
        a, b = a[mask], b[mask]
    return a, b


def _range_join(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, budget: float
) -> Iterator[Pairs]:
    """Yield left/right index pairs within squared distance `budget`, plus a few just outside it.

    Both sides are sorted and swept along the last axis, which is the last one the grid splits.
    """
    is_self_join = left is right
    sort_key = points[:, -1]
    radius = (budget + _SEARCH_TOLERANCE) ** 0.5
    left, right = (
        side[np.argsort(sort_key[side], kind="stable")] for side in (left, right)
    )
    starts, ends = np.searchsorted(
        sort_key[right], [sort_key[left] - radius, sort_key[left] + radius]
    )
    if is_self_join:
        starts = np.arange(1, len(left) + 1)
    # Append a coordinate so that a single matrix product computes |b|**2 - 2 a.b.
    squared_norms = np.square(points).sum(axis=1)
    queries = np.column_stack([-2 * points[left], np.ones(len(left))]).astype(
        np.float32
    )
    targets = np.vstack([points[right].T, squared_norms[right]]).astype(
        np.float32, order="C"
    )
    limits = (budget + _SEARCH_TOLERANCE - squared_norms[left, None]).astype(np.float32)
    batch_size = max(_MAX_BATCH_ELEMENTS // max(len(right), 1), 1)
    for offset in range(0, len(left), batch_size):
        batch = slice(offset, offset + batch_size)
        is_close = (
            queries[batch] @ targets[:, starts[offset] : ends[batch][-1]]
            <= limits[batch]
        )
        if len(hits := np.flatnonzero(is_close)):
            rows = offset + hits // is_close.shape[1]
            columns = starts[offset] + hits % is_close.shape[1]
            in_window = columns >= starts[rows]
            yield left[rows[in_window]], right[columns[in_window]]
