"""Map ids of any type to consecutive integers that stay stable as new ids arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casetally.functions.columns import quoted
from casetally.operators.ranking import add_running_totals
from casetally.sources.editions import VersionedStore
from casetally.sources.workspace import materialize, scratch_tables


class DenseIdMapping:
    """A stored mapping from each `id` seen so far to a consecutive `number`, starting at 1.

    Bitmaps of these numbers are dense even when the ids are sparse. Each update commits a version
    containing only the new ids, so nothing is rewritten and a failed update assigns no numbers.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._spark = spark
        self._editions = VersionedStore(spark, store)

    @property
    def size(self) -> int:
        """The number of mapped ids."""
        return self._editions.latest["size"] if self._editions.latest else 0

    @scratch_tables()
    def covering(self, df: DataFrame, column: str) -> DataFrame:
        """Number the column's new non-null ids in ascending order and return the full mapping."""
        new_ids = df.select(quoted(column).alias("id")).dropna().distinct()
        new_ids = materialize(
            new_ids.join(self._read(), "id", "anti") if self.size else new_ids,
            "new-ids",
        )
        if (new_count := new_ids.count()) or not self._editions.latest:
            ranked = add_running_totals(new_ids, [], ["id"], {"ids": lit(1)})
            numbered = ranked.select(
                "id", (col("ids_so_far") + self.size).alias("number")
            )
            with self._editions.draft() as staging:
                numbered.write.parquet(staging.path)
                self._editions.publish(staging, size=self.size + new_count)
        return self._read()

    def _read(self) -> DataFrame:
        return self._spark.read.parquet(
            *map(self._editions.path_of, self._editions.records)
        )
