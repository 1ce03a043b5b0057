"""Tables that are range-partitioned by a numeric id, with partitions that split as they grow."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    count_if,
    get,
    lit,
    percentile_approx,
    split,
    when,
)
from pyspark.sql.types import StructType

from casetally.sources.partitioned import PartitionedTable, in_partitions
from casetally.sources.workspace import materialize, scratch_tables

# The target rows per partition is this factor times the partition count. Both the partition count
# and the cost of updating one row then grow with the square root of the table size: a million rows
# take 250 partitions, and ten billion take 25,000.
ROWS_PER_RANGE_AND_FOLDER = 16
_LOWEST_ID = -(2**63)


class RangedTable(PartitionedTable):
    """A table with one partition per id range, named after the range's lower bound.

    Consecutive ids are co-located, so a batch of recent ids touches few partitions, whereas hash
    partitioning would touch them all.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, id_column: str
    ):
        super().__init__(spark, path, schema, "ids_from")
        self._id = col(id_column).cast("long")
        self._bounds = {_LOWEST_ID}
        self._add_bounds(int(name) for name in self.partitions() if name is not None)

    def absorb(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Upsert, rewriting only partitions with new or changed rows. Deletes are not supported."""
        if self.holds(batch_id):
            return
        with scratch_tables():
            df = materialize(df.select(*self.schema.names), "arrived-rows")
            existing_df = self.read(self.partitions_of(df))
            merged_df = materialize(
                merge_fn(existing_df.unionByName(df)), "combined-rows"
            )
            row_counts = self._sizes_where_changed(existing_df, merged_df)
            changed_df = merged_df.filter(
                in_partitions(self._partition, list(row_counts))
            )
            self._split_crowded(changed_df, row_counts)
            self.rewrite(changed_df, list(row_counts), batch_id)

    def _sizes_where_changed(
        self, before_df: DataFrame, after_df: DataFrame
    ) -> dict[str | None, int]:
        """Return the new row count of each partition that differs between the two DataFrames."""
        union_df = before_df.withColumn("_side", lit(-1)).unionByName(
            after_df.withColumn("_side", lit(1))
        )
        stats_df = (
            union_df.groupBy(*self.schema.names)
            .agg(
                (F.sum("_side") != 0).alias("_differs"),
                count_if(col("_side") > 0).alias("_rows"),
            )
            .groupBy(self._partition)
            .agg(F.sum("_rows"), bool_or("_differs"))
        )
        return {
            name: count for name, count, is_changed in stats_df.collect() if is_changed
        }

    def _split_crowded(self, df: DataFrame, row_counts: dict[str | None, int]) -> None:
        num_partitions = max(
            len(self._bounds),
            math.sqrt(sum(row_counts.values()) / ROWS_PER_RANGE_AND_FOLDER),
        )
        target_rows = ROWS_PER_RANGE_AND_FOLDER * num_partitions
        oversized = {
            name: count
            for name, count in row_counts.items()
            if name and count > 2 * target_rows
        }
        if not oversized:
            return
        df = df.filter(self._partition.isin(*oversized))
        min_id, max_id = df.agg(F.min(self._id), F.max(self._id)).first()
        num_splits = math.ceil(sum(oversized.values()) / target_rows)
        quantiles = _array_literal(
            [i / num_splits for i in range(1, num_splits)], "double"
        )
        # Percentiles are doubles, which lose precision on large ids, so use offsets from min_id.
        id_offset = (self._id.cast("decimal(20,0)") - min_id).cast("double")
        (split_offsets,) = df.agg(
            percentile_approx(id_offset, quantiles, 10 * num_splits)
        ).first()
        self._add_bounds(min(min_id + int(offset), max_id) for offset in split_offsets)

    def _add_bounds(self, bounds) -> None:
        """Add range bounds and rebuild the partition expression as a binary search over them."""
        self._bounds.update(bounds)
        sorted_bounds = _array_literal(sorted(self._bounds), "long")
        steps = [2**power for power in reversed(range(len(self._bounds).bit_length()))]

        def advance_index(index: Column, step: Column) -> Column:
            return when(
                get(sorted_bounds, index + step) <= self._id, index + step
            ).otherwise(index)

        bound_index = aggregate(lit(steps), lit(0), advance_index)
        self._partition = get(sorted_bounds, bound_index).cast("string")

    def _writer(self) -> Column:
        return lit(0)


def _array_literal(numbers: list, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{element_type}>")
