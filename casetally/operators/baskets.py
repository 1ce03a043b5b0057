"""Market basket analysis: item co-occurrence counts and frequent itemsets."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from casetally.operators.joins import join_small_lookup
from casetally.sources.workspace import materialize

# Maximum number of distinct items covered by one matrix multiplication.
MATRIX_WIDTH = 1024


def build_baskets(
    df: DataFrame, basket_col: str, item_col: str, min_baskets: int
) -> DataFrame:
    """Return one row per basket, with its distinct items sorted ascending in `items`.

    Items that cannot occur in `min_baskets` baskets, because they have too few rows or appear in
    only one basket, are pruned. Their baskets are kept, even if empty. Basket size is therefore
    bounded by the number of candidate items, regardless of how many rows the basket has.
    """
    max_support = when(F.min(basket_col) == F.max(basket_col), 1).otherwise(count("*"))
    candidates = (
        df.groupBy(item_col)
        .agg((max_support >= min_baskets).alias("regular"))
        .filter("regular")
    )
    flagged_df = join_small_lookup(
        df.select(basket_col, item_col),
        materialize(candidates, "regular-items"),
        [item_col],
    )
    items = collect_set(when(col("regular"), col(item_col).cast("long")))
    return (
        flagged_df.groupBy(basket_col)
        .agg(sort_array(items).alias("items"))
        .select("items")
    )


def count_pairs(baskets: DataFrame, width: int = MATRIX_WIDTH) -> DataFrame:
    """Count the `baskets` that contain each pair of items `a` <= `b`.

    Rows where `a` equals `b` hold the item's own count. Pairs are never enumerated per basket: each
    task multiplies a batch's basket-by-item matrix by its transpose and emits only the counts.
    """

    def count_cooccurrences(item_lists: pa.ListArray) -> Iterator[pa.RecordBatch]:
        items, col_indices = np.unique(
            item_lists.flatten().to_numpy(), return_inverse=True
        )
        # float32 counts are exact only up to 2**24.
        if len(item_lists) > 1 and (len(items) > width or len(item_lists) > 2**16):
            yield from count_cooccurrences(item_lists[: len(item_lists) // 2])
            yield from count_cooccurrences(item_lists[len(item_lists) // 2 :])
            return
        incidence = np.zeros((len(item_lists), len(items)), dtype=np.float32)
        incidence[
            np.repeat(
                np.arange(len(item_lists)), item_lists.value_lengths().to_numpy()
            ),
            col_indices,
        ] = 1
        for start in range(0, len(items), width):
            cooccurrences = np.triu(
                incidence[:, start : start + width].T @ incidence[:, start:]
            )
            a, b = cooccurrences.nonzero()
            counts = cooccurrences[a, b].astype(np.int64)
            yield pa.record_batch(
                {"a": items[start + a], "b": items[start + b], "baskets": counts}
            )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_cooccurrences(batch.column("items"))

    partial_counts = baskets.select("items").mapInArrow(
        count_batches, "a long, b long, baskets long"
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))


def find_frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return every set of two or more `items` contained in at least `min_baskets` `baskets`.

    Itemsets grow by one item per pass. A *path* is a frequent prefix (`stem`) shared by some
    baskets, plus the suffix `items` that could extend it. Each pass prunes infrequent extensions,
    merges identical paths and materializes them for the next pass, so the work shrinks as the
    itemsets grow. MLlib's FP-growth would instead hold a tree of all an item's baskets in one task.
    """
    paths = baskets.withColumns(
        {"stem": array().cast("array<long>"), "baskets": lit(1)}
    )
    support = F.sum("baskets").alias("baskets")
    levels = []
    while True:
        counts = (
            paths.withColumn("item", explode("items"))
            .groupBy("stem", "item")
            .agg(support)
        )
        levels.append(
            materialize(counts.filter(col("baskets") >= min_baskets), "item-sets")
        )
        extensions = (
            levels[-1].groupBy("stem").agg(collect_list("item").alias("additions"))
        )
        extensions = extensions.filter(size("additions") > 1)
        if extensions.isEmpty():
            break
        pruned_paths = (
            join_small_lookup(
                paths.filter(size("items") > 1), extensions, ["stem"], "inner"
            )
            .withColumn("items", array_intersect("items", "additions"))
            .filter(size("items") > 1)
            .groupBy("stem", "items")
            .agg(support)
        )
        paths = _extend_prefixes(materialize(pruned_paths, "basket-paths"))
    itemsets = reduce(DataFrame.unionByName, levels).filter(size("stem") > 0)
    return itemsets.select(concat("stem", array("item")).alias("items"), "baskets")


def _extend_prefixes(paths: DataFrame) -> DataFrame:
    """Emit one path per item, appending it to the prefix and keeping later items as the suffix."""
    exploded_df = paths.select("*", posexplode("items").alias("_place", "_item"))
    return exploded_df.select(
        concat("stem", array("_item")).alias("stem"),
        F.slice("items", col("_place") + 2, size("items")).alias("items"),
        "baskets",
    )
