"""Store the fact table and customer master in matching buckets for repeated customer analyses."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    min_by,
    pmod,
    struct,
    when,
    zeroifnull,
)

from casetally.domain import DOCUMENT_KEY, LINE_KEY
from casetally.functions.amounts import or_zero, sum_or_zero
from casetally.functions.codes import is_official
from casetally.functions.columns import fingerprint, quoted
from casetally.operators.joins import join_null_safe
from casetally.operators.masters import get_latest_per_key
from casetally.operators.skew import ROWS_PER_SPLIT
from casetally.sources.editions import VersionedStore
from casetally.sources.folders import Folder
from casetally.sources.schemas import SchemaError
from casetally.sources.tables import (
    CUSTOMERS,
    SALES,
    Location,
    Source,
    Tables,
    resolve_locations,
)
from casetally.sources.workspace import new_scratch_path, materialize, scratch_tables

CUSTOMER = "cliente_id"
SKEWED = "crowded"

# A transformation that takes the billing lines and master rows for a set of customers.
Analysis = Callable[[DataFrame, DataFrame], DataFrame]


class CustomerMart:
    """Two catalog tables bucketed and sorted by customer: all `lines` and the latest `customers`.

    The data is shuffled once, at write time. Joins and aggregations on `cliente_id` then run bucket
    by bucket, regardless of the master's size. A customer with more lines than an average bucket
    would cause a straggler task, so both tables store skewed customers in the `crowded=true`
    partition, which `per_customer` reads file by file instead.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self._spark = spark
        self._path = Folder(spark, path).absolute
        self._buckets = buckets

    @classmethod
    def open(cls, spark: SparkSession, store: str) -> "CustomerMart":
        """Open the latest version in a store, registering its tables in the catalog if needed."""
        versions = VersionedStore(spark, store)
        if (version := versions.latest) is None:
            raise ValueError(f"No customer mart has been published in {store}")
        mart = cls(spark, versions.path_of(version), version["buckets"])
        for table, schema_ddl in version["columns"].items():
            mart._declare(table, schema_ddl)
        return mart

    @classmethod
    def publish(
        cls,
        sales: DataFrame,
        customers: DataFrame,
        store: str,
        buckets: int,
        rows_per_split: int = ROWS_PER_SPLIT,
    ) -> "CustomerMart":
        """Write both tables and their `profiles`, then publish all three as the latest version."""
        if buckets < 1:
            raise ValueError("A mart needs at least one bucket")
        if SKEWED in map(str.lower, sales.columns + customers.columns):
            raise SchemaError(
                f"The column name {SKEWED} is reserved in a customer mart"
            )
        versions = VersionedStore(sales.sparkSession, store)
        with versions.draft() as draft, scratch_tables():
            mart = cls(sales.sparkSession, draft.path, buckets)
            skewed_keys = materialize(
                _find_skewed_customers(sales, buckets, rows_per_split),
                "crowded-customers",
            )
            latest_customers = get_latest_per_key(
                customers.dropna(subset=CUSTOMER), [CUSTOMER], "mes"
            )
            schemas = {
                "lines": mart._write("lines", sales, skewed_keys, LINE_KEY),
                "customers": mart._write(
                    "customers", latest_customers, skewed_keys, [CUSTOMER]
                ),
            }
            mart.per_customer(customer_profiles).write.parquet(f"{draft.path}/profiles")
            versions.publish(draft, buckets=buckets, columns=schemas)
        return mart

    @property
    def lines(self) -> DataFrame:
        """Every billing line, with all its columns."""
        return self._table("lines").drop(SKEWED)

    @property
    def customers(self) -> DataFrame:
        """The latest master row for each customer."""
        return self._table("customers").drop(SKEWED)

    @property
    def profiles(self) -> DataFrame:
        """The stored output of `customer_profiles`."""
        return self._spark.read.parquet(f"{self._path}/profiles")

    def in_place_of(self, source: Source) -> dict[str, Location]:
        """Return a source for any job, with the mart as its fact table and customer master."""
        return {
            **resolve_locations(source),
            SALES: self.lines,
            CUSTOMERS: self.customers,
        }

    def per_customer(self, analysis: Analysis) -> DataFrame:
        """Run an analysis that treats customers independently, without shuffling lines for joins.

        It runs separately on non-skewed and skewed customers, and the results are unioned.
        There are fewer skewed customers than buckets, which bounds the broadcast size.
        """
        lines = self._table("lines")
        customers = self._table("customers")
        # Reading by path ignores bucketing, so each file can be processed by its own task.
        unbucketed = self._spark.read.schema(lines.schema).parquet(
            self._location("lines")
        )
        non_skewed = (
            table.filter(~col(SKEWED)).drop(SKEWED) for table in (lines, customers)
        )
        skewed_lines, skewed_customers = (
            table.filter(SKEWED).drop(SKEWED) for table in (unbucketed, customers)
        )
        return analysis(*non_skewed).unionByName(
            analysis(skewed_lines, broadcast(skewed_customers))
        )

    def _name(self, table: str) -> str:
        return f"customer_mart_{self._path.rpartition('-')[2]}_{table}"

    def _table(self, table: str) -> DataFrame:
        return self._spark.table(self._name(table))

    def _declare(self, table: str, schema_ddl: str) -> None:
        """Register an existing folder as a bucketed catalog table without modifying its files."""
        if not self._spark.catalog.tableExists(name := self._name(table)):
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}, {SKEWED} BOOLEAN) USING parquet "
                f"PARTITIONED BY ({SKEWED}) CLUSTERED BY ({CUSTOMER}) SORTED BY ({CUSTOMER}) "
                f"INTO {self._buckets:d} BUCKETS OPTIONS (path :path)",
                args={"path": self._location(table)},
            )
            self._spark.catalog.recoverPartitions(name)

    def _location(self, table: str) -> str:
        return f"{self._path}/{table}"

    def _write(
        self, table: str, df: DataFrame, skewed_keys: DataFrame, salt_columns
    ) -> str:
        """Write one task per bucket, salting skewed customers across tasks. Return the schema DDL."""
        salt = zeroifnull(pmod(fingerprint(*salt_columns), SKEWED))
        partition_id = pmod(F.hash(CUSTOMER) + salt, lit(self._buckets)).cast("int")
        (
            join_null_safe(df, broadcast(skewed_keys), [CUSTOMER], "left")
            .repartitionById(self._buckets, partition_id)
            .select(*map(quoted, df.columns), col(SKEWED).isNotNull().alias(SKEWED))
            .write.bucketBy(self._buckets, CUSTOMER)
            .sortBy(CUSTOMER)
            .partitionBy(SKEWED)
            .saveAsTable(self._name(table), "parquet", path=self._location(table))
        )
        return df.schema.toNullable().toDDL()


def _find_skewed_customers(
    sales: DataFrame, buckets: int, rows_per_split: int
) -> DataFrame:
    """Return the skewed customer keys, including null, with the number of splits each needs."""
    counts = sales.groupBy(CUSTOMER).count()
    skew_threshold = greatest(
        sales.agg(count("*")).scalar() / buckets, lit(rows_per_split)
    )
    splits = counts.select(CUSTOMER, ceil(col("count") / skew_threshold).alias(SKEWED))
    return splits.filter(col(SKEWED) > 1)


def customer_profiles(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one profile per customer in either input. `customers` must be unique by customer."""
    official = is_official()
    sale_date = when(is_official(), col("fecha_venta"))
    lines = lines.dropna(subset=CUSTOMER)
    is_other_area = col("gerencia") != col("_area")
    metrics = (
        lines.join(
            customers.select(CUSTOMER, col("gerencia").alias("_area")), CUSTOMER, "left"
        )
        .groupBy(CUSTOMER)
        .agg(
            count_distinct(when(official, col(DOCUMENT_KEY))).alias("documents"),
            F.min(sale_date).alias("first_sale"),
            F.max(sale_date).alias("last_sale"),
            sum_or_zero("hl", official).alias("hl"),
            sum_or_zero("nr", official).alias("nr"),
            sum_or_zero("nr", official & is_other_area).alias("elsewhere"),
        )
    )
    top_products = (
        lines.filter(official & col("material_id").isNotNull())
        .groupBy(CUSTOMER, "material_id")
        .agg(sum_or_zero("nr").alias("nr"))
        .groupBy(CUSTOMER)
        .agg(min_by("material_id", struct(-col("nr"), "material_id")).alias("main"))
    )
    attributes = ("nombre", "gerencia", "canal")
    customer_details = customers.select(CUSTOMER, lit(True).alias("known"), *attributes)
    return (
        metrics.join(top_products, CUSTOMER, "left")
        .join(customer_details, CUSTOMER, "full")
        .select(
            CUSTOMER,
            col("known").isNotNull().alias("in_master"),
            *attributes,
            or_zero("documents").alias("documents"),
            "first_sale",
            "last_sale",
            or_zero("hl").alias("hl"),
            or_zero("nr").alias("nr"),
            or_zero("elsewhere").alias("nr_elsewhere"),
            col("main").alias("main_material_id"),
        )
    )


def publish_customer_mart(
    spark: SparkSession,
    source: Source,
    *,
    store: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the fact table and customer master bucketed by customer, and return customer profiles.

    A profile combines the customer's latest master row with metrics from its official lines:
    document count, first and last sale, totals, revenue billed outside its own area, and top product
    by revenue. `buckets` defaults to the session's number of shuffle partitions. Each run publishes
    a new version; use `CustomerMart.open` to load the latest for further analyses.
    """
    tables = Tables(spark, source)
    store = store or new_scratch_path(spark, "customer-mart")
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return CustomerMart.publish(tables.sales, tables.customers, store, buckets).profiles
