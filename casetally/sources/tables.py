"""Readers for input tables supplied as Parquet files, catalog tables or DataFrames.

A *location* identifies one table: a Parquet file or directory, `table:<qualified name>` for a
catalog table of any format, or a DataFrame. A *source* identifies all of a job's tables: a
directory containing `<name>.parquet` for each, `table:<schema>` for a catalog schema, or a mapping
from table names to locations.
"""

import os
import re
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from casetally.sources.folders import Folder
from casetally.sources.partitioned import DIGEST_MARKER, RAW_PARTITION_COLUMN
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.sale_days import CatalogSaleDays, SaleDayIndex
from casetally.sources.schemas import SchemaError, require_columns

Location = str | os.PathLike | DataFrame
Source = str | os.PathLike | Mapping[str, Location]

CATALOG_PREFIX = "table:"

SALES = "dm_venta"
CHANGES = "cambio_venta"
BILLING_EXTRACT = "extracto_venta"
CUSTOMERS = "dm_cliente"
CUSTOMER_SNAPSHOTS = "dm_cliente_mensual"
MATERIALS = "dm_material"
SKU_MASTER = "revenue_maestro_sku"
SKU_UPLOADS = "carga_sku"

TABLE_NAMES = (
    SALES,
    CHANGES,
    BILLING_EXTRACT,
    CUSTOMERS,
    CUSTOMER_SNAPSHOTS,
    MATERIALS,
    SKU_MASTER,
    SKU_UPLOADS,
)


def resolve_locations(source: Source) -> dict[str, Location]:
    """Map each table name in a source to its location."""
    if isinstance(source, Mapping):
        return dict(source)
    root = os.fspath(source)
    if root.startswith(CATALOG_PREFIX):
        return {name: f"{root}.{name}" for name in TABLE_NAMES}
    return {name: f"{root.rstrip('/')}/{name}.parquet" for name in TABLE_NAMES}


def is_parquet_path(location: Location) -> bool:
    """Return whether a location is a Parquet path rather than a catalog table or a DataFrame."""
    return not (
        isinstance(location, DataFrame)
        or os.fspath(location).startswith(CATALOG_PREFIX)
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    if dict(df.dtypes).get("mes", "string") == "string":
        return df
    # Spark infers a numeric type for partition values such as mes=202607.
    month_field = StructField("mes", StringType())
    schema = StructType(
        [month_field if field.name == "mes" else field for field in df.schema]
    )
    return spark.read.schema(schema).parquet(path)


def get_sale_day_index(spark: SparkSession, location: Location) -> SaleDayIndex | None:
    """Return the index, built or not, of a month-partitioned path or catalog table, else None."""
    if isinstance(location, DataFrame):
        return None
    path = os.fspath(location)
    if not is_parquet_path(path):
        return CatalogSaleDays.of(spark, path.removeprefix(CATALOG_PREFIX))
    if not Folder(spark, path).names("mes=*"):
        return None
    return SaleDayIndex(_read_parquet(spark, path), path)


def index_sale_days(spark: SparkSession, location: Location) -> list[str | None]:
    """Update the `SaleDayIndex` of a month-partitioned fact table and return the months read."""
    index = get_sale_day_index(spark, location)
    return index.update() if index else []


def _scan_catalog(spark: SparkSession, name: str, period: Period) -> DataFrame:
    index = CatalogSaleDays.of(spark, name) if period.start or period.end else None
    is_indexed = index is not None and index.exists()
    return period.select(
        index.around(period.start, period.end) if is_indexed else spark.table(name)
    )


def scan(
    spark: SparkSession, location: Location, period: Period = ALL_TIME
) -> DataFrame:
    """Read a table with its stored schema, optionally filtering the fact table to a period.

    If the fact table has a sale date index, month partitions with no sales in the period are pruned.
    """
    if isinstance(location, DataFrame):
        return period.select(location)
    path = os.fspath(location)
    if not is_parquet_path(path):
        return _scan_catalog(spark, path.removeprefix(CATALOG_PREFIX), period)
    df = _read_parquet(spark, path)
    if (period.start or period.end) and (index := SaleDayIndex(df, path)).exists():
        df = index.around(period.start, period.end)
    if RAW_PARTITION_COLUMN not in df.columns:
        return period.select(df)
    if Folder(spark, path).names(f"mes={DIGEST_MARKER}*"):
        # Restore hashed partition values separately so a filter on `mes` can still prune the rest.
        is_digest = col("mes").startswith(DIGEST_MARKER).eqNullSafe(True)
        df = df.filter(~is_digest).union(
            df.filter(is_digest).withColumn("mes", col(RAW_PARTITION_COLUMN))
        )
    return period.select(df.drop(RAW_PARTITION_COLUMN))


def scan_sales(
    spark: SparkSession, location: Location, period: Period = ALL_TIME
) -> DataFrame:
    """Read the billing fact table, optionally filtered to a period.

    A timestamp-typed `fecha_venta` is rejected: an inclusive date range would silently drop every
    row after midnight on its last day.
    """
    sales_df = scan(spark, location, period)
    date_type = dict(sales_df.dtypes).get("fecha_venta", "date")
    if date_type != "date":
        raise SchemaError(f"fecha_venta of {SALES} is {date_type}; cast it to date")
    return sales_df


def scan_customers(spark: SparkSession, location: Location) -> DataFrame:
    """Read a customer master, which may contain multiple rows per customer."""
    return require_columns(scan(spark, location), ["cliente_id"], "the customer master")


def scan_materials(spark: SparkSession, location: Location) -> DataFrame:
    """Read the product master."""
    return require_columns(scan(spark, location), ["material_id"], "the product master")


def plain_name(header: str) -> str:
    """A spreadsheet header as a column name: 'Agrupador (Tipo 2.0)' is agrupador_tipo_2_0."""
    return re.sub(r"\W+", "_", header.lower()).strip("_")


def scan_sku_master(spark: SparkSession, location: Location) -> DataFrame:
    """Read the manually maintained SKU classification and normalize its column names."""
    master_df = scan(spark, location)
    master_df = master_df.toDF(*map(plain_name, master_df.columns))
    return require_columns(master_df, ["sku"], "the SKU classification")


class Tables:
    """The tables of one source. Each is loaded lazily, so unused ones need not exist.

    The period filter is applied when the fact table is read, before any join or aggregation.
    """

    def __init__(self, spark: SparkSession, source: Source, period: Period = ALL_TIME):
        self.spark = spark
        self._period = period
        self._locations = resolve_locations(source)

    def location(self, name: str) -> Location:
        """Return the location of the named table."""
        if name not in self._locations:
            raise ValueError(f"The source has no location for {name}")
        return self._locations[name]

    def stored(self, name: str) -> DataFrame:
        """Read the named table without validating its schema or renaming its columns."""
        return scan(
            self.spark, self.location(name), self._period if name == SALES else ALL_TIME
        )

    @cached_property
    def sales(self) -> DataFrame:
        """Billing-document lines."""
        return scan_sales(self.spark, self.location(SALES), self._period)

    @cached_property
    def changes(self) -> DataFrame:
        """Inserts, corrections and deletes of billing lines."""
        return self.stored(CHANGES)

    @cached_property
    def billing_extract(self) -> DataFrame:
        """Raw text lines of the daily billing files."""
        return self.stored(BILLING_EXTRACT)

    @cached_property
    def customers(self) -> DataFrame:
        """The customer master."""
        return scan_customers(self.spark, self.location(CUSTOMERS))

    @cached_property
    def customer_snapshots(self) -> DataFrame:
        """Month-end snapshots of the customer master."""
        return scan_customers(self.spark, self.location(CUSTOMER_SNAPSHOTS))

    @cached_property
    def materials(self) -> DataFrame:
        """The product master."""
        return scan_materials(self.spark, self.location(MATERIALS))

    @cached_property
    def sku_master(self) -> DataFrame:
        """The manually maintained SKU classification."""
        return scan_sku_master(self.spark, self.location(SKU_MASTER))

    @cached_property
    def sku_uploads(self) -> DataFrame:
        """Raw CSV lines of the SKU classification uploads."""
        return self.stored(SKU_UPLOADS)
