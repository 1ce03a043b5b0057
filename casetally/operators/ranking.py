"""Ranks, running totals and exact percentiles for groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from casetally.functions.columns import ColumnOrName, fingerprint
from casetally.operators.joins import join_null_safe
from casetally.operators.skew import ROWS_PER_SPLIT, HotKeys
from casetally.sources.workspace import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number in `place`.

    Spark optimizes this row-number filter into a per-task group limit, so a large group is never
    shuffled to or sorted in a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def flag_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Flag the first row of each key with `is_first` and set its `key_rows` to the key's row count.

    All rows are returned. Non-skewed keys take one shuffle. Hot keys are ranked in two stages:
    first within each salt, then across the first rows of all salts.
    """

    def flag_first(
        input_df: DataFrame, group_keys: Sequence[str], *tie_breakers: Column
    ) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(*order_by, *tie_breakers)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_first = col("is_first") & (F.row_number().over(window) == 1)
        return input_df.withColumns(
            {"is_first": is_first, "key_rows": F.sum("key_rows").over(full_window)}
        )

    hot_keys = HotKeys(df, keys, rows_per_split)
    candidates_df = df.withColumns({"is_first": lit(True), "key_rows": lit(1)})
    if hot_keys.look_now():
        # Break ties by row hash so a task retried after executor loss selects the same first row.
        salted_df = hot_keys.salted(candidates_df, only_hot=True).withColumn(
            "_lot", fingerprint(*df.columns)
        )
        partial_df = flag_first(salted_df, [*keys, hot_keys.salt], col("_lot")).drop(
            "_lot"
        )
        regrouped_df = partial_df.withColumn(
            hot_keys.salt, when(~col("is_first"), col(hot_keys.salt))
        )
        hot_flagged_df = flag_first(regrouped_df, [*keys, hot_keys.salt]).drop(
            hot_keys.salt
        )
        flagged_df = flag_first(hot_keys.ordinary(candidates_df), keys).unionByName(
            hot_flagged_df
        )
    else:
        flagged_df = flag_first(candidates_df, keys)
    return flagged_df.withColumn("key_rows", when(col("is_first"), col("key_rows")))


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a running total `<name>_so_far` and a group total `<name>_in_group` for each amount.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned,
    summed within each partition, and offset by the totals of the preceding partitions.
    `order_by` must leave no ties within a group, and the amounts must not be null.
    """
    # Range boundaries are sampled, so materialize once to keep the partition ids stable.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    range_keys = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *range_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_before")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_in_group")
                for name in amounts
            ),
        )
    )
    local_totals_df = partitioned_df.withColumns(
        {
            f"{name}_so_far": F.sum(amount).over(running_window)
            for name, amount in amounts.items()
        }
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + zeroifnull(f"_{name}_before")
        for name in amounts
    }
    joined_df = join_null_safe(local_totals_df, offsets_df, range_keys).withColumns(
        running_totals
    )
    return joined_df.drop("_range", *(f"_{name}_before" for name in amounts))


def rank_distinct_values(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Return each group's distinct non-null values with the cumulative counts `value_at` needs.

    Values are counted before sorting, and only groups with too many distinct values for one task
    are range-partitioned. `rows_in_group` is the group's size.
    """
    counts_df = df.groupBy(*keys, value.alias("value")).agg(count("*").alias("rows"))
    counts_df = materialize(counts_df.dropna(subset="value"), "value-counts")
    window = Window.partitionBy(*keys).orderBy("value")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "rows_so_far": F.sum("rows").over(window),
        "rows_in_group": F.sum("rows").over(full_window),
    }
    if counts_df.groupBy(*keys).count().filter(col("count") > rows_per_split).isEmpty():
        return counts_df.withColumns(totals)
    hot_keys = HotKeys(counts_df, keys, rows_per_split)
    hot_totals_df = add_running_totals(
        hot_keys.crowded(counts_df), keys, ["value"], {"rows": col("rows")}
    )
    return hot_keys.ordinary(counts_df).withColumns(totals).unionByName(hot_totals_df)


def value_at(position: Column) -> Column:
    """Aggregate `rank_distinct_values` output to the value at a 0-based ascending position."""
    return F.min(when(col("rows_so_far") > position, col("value")))


def percentile(percent: int) -> Column:
    """Aggregate `rank_distinct_values` output to an exact, linearly interpolated percentile."""
    position = (col("rows_in_group") - 1) * percent / 100
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    fraction = (F.max("rows_in_group") - 1) * percent % 100 / 100
    return lower + (upper - lower) * fraction


def lower_median() -> Column:
    """Aggregate `rank_distinct_values` output to the median, using the lower of two middle values."""
    return value_at(floor((col("rows_in_group") - 1) / 2))
