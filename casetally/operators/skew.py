"""Hot key detection and salting to mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from casetally.functions.columns import make_unique_name
from casetally.sources.workspace import materialize

# Number of hash buckets used to count keys.
KEY_BUCKETS = 2**17
# The target split size is the larger of ROWS_PER_SPLIT and SKEW_FACTOR times the mean bucket size.
ROWS_PER_SPLIT = 50_000
SKEW_FACTOR = 4
SALT_COLUMN = "_salt"


class HotKeys:
    """Detect and salt the keys, including null, that have too many rows for one task.

    Detection takes one pass over the key columns. Counting hash buckets rather than keys caps both
    the per-task shuffle and the broadcast table at KEY_BUCKETS rows, regardless of table size. The
    few keys that share a bucket with a hot key are salted too, which is harmless.

    Temporary columns, including `salt`, are named to avoid collisions with the columns of `rows`
    and with `reserved_columns`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_split: int = ROWS_PER_SPLIT,
        reserved_columns: Sequence[str] = (),
    ):
        self.salt, self._bucket, self._pieces = (
            make_unique_name(name, [*rows.columns, *reserved_columns])
            for name in (SALT_COLUMN, "_key", "_splits")
        )
        # Equal numbers of different widths hash differently, so cast every table's keys to one type.
        typed_keys = (col(key).try_cast(rows.schema[key].dataType) for key in keys)
        self._key = pmod(xxhash64(*typed_keys), lit(KEY_BUCKETS))
        counts_df = rows.groupBy(self._key.alias(self._bucket)).count()
        mean_bucket_size = counts_df.agg(F.sum("count")).scalar() / KEY_BUCKETS
        split_size = greatest(mean_bucket_size * SKEW_FACTOR, lit(rows_per_split))
        num_splits = ceil(col("count") / split_size).cast("int").alias(self._pieces)
        self._splits = counts_df.select(self._bucket, num_splits).filter(
            col(self._pieces) > 1
        )

    def look_now(self) -> bool:
        """Run hot key detection eagerly and return True if any key is hot."""
        self._splits = materialize(self._splits, "hot-keys")
        return not self._splits.isEmpty()

    def salted(
        self, rows: DataFrame, salt_source: Column | None = None, only_hot: bool = False
    ) -> DataFrame:
        """Add a salt of `salt_source` modulo the key's split count, or 0 for non-skewed keys.

        The salt defaults to being derived from the input partition id. Unlike a row hash, that can
        separate exact duplicates, but it blocks predicate pushdown.
        """
        joined_df = self._marked(rows, "inner" if only_hot else "left")
        salt = pmod(
            spark_partition_id() if salt_source is None else salt_source, self._pieces
        ).cast("int")
        return joined_df.withColumn(self.salt, zeroifnull(salt)).drop(self._pieces)

    def repeated(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        salts = explode(sequence(lit(0), coalesce(self._pieces, lit(1)) - 1))
        return (
            self._marked(lookup_df, "left")
            .withColumn(self.salt, salts)
            .drop(self._pieces)
        )

    def ordinary(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return self._marked(rows, "anti")

    def crowded(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return self._marked(rows, "semi")

    def _marked(self, rows: DataFrame, how: str) -> DataFrame:
        bucketed_df = rows.withColumn(self._bucket, self._key)
        return bucketed_df.join(broadcast(self._splits), self._bucket, how).drop(
            self._bucket
        )
