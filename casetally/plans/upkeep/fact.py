"""Partition, index, verify, enrich and deduplicate the billing fact table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc_nulls_last, lit, nullif, when

from casetally.domain import LINE_KEY
from casetally.functions.columns import is_distinct_from
from casetally.functions.dates import month_key, to_local_timestamp
from casetally.operators.aggregates import document_count, aggregate_lines
from casetally.operators.differences import compare_versions
from casetally.operators.filters import validate_period
from casetally.operators.joins import join_small_lookup, join_spread
from casetally.operators.masters import get_current_customers, get_sku_classes
from casetally.operators.ranking import flag_first_per_key
from casetally.sources.partitioned import (
    PartitionValues,
    in_partitions,
    open_monthly_table,
    write_sales_by_month,
)
from casetally.sources.period import Period, PerRun
from casetally.sources.tables import (
    SALES,
    Location,
    Source,
    Tables,
    index_sale_days,
    get_sale_day_index,
    scan_sales,
)
from casetally.sources.workspace import new_scratch_path

# Deduplication keeps the first row per line key, sorted by these columns in descending order.
DEDUP_ORDER_COLUMNS = (
    "fecha_carga",
    "nr",
    "caja_fisica",
    "hl",
    "fecha_venta",
    "cliente_id",
    "material_id",
)


def refresh_sales_months(
    sales: DataFrame, path: str, loaded_since: datetime
) -> PartitionValues:
    """Overwrite the month partitions with lines loaded since `loaded_since` and return them.

    Each partition is rewritten in full from `sales`, so retrying repairs an interrupted refresh.
    """
    table = open_monthly_table(sales.sparkSession, path, sales.schema)
    months = table.partitions_of(
        sales.filter(col("fecha_carga") >= to_local_timestamp(loaded_since))
    )
    write_sales_by_month(sales.filter(in_partitions(col("mes"), months)), path)
    return months


def store_sales_by_month(
    spark: SparkSession,
    source: Source,
    *,
    store: str | None = None,
    refresh_from: datetime = datetime(2026, 12, 1),
    first_load: bool = True,
) -> DataFrame:
    """Write the fact table to the folder `store`, partitioned by month, and summarize each month.

    `first_load` backfills the lines loaded before `refresh_from`; disable it for subsequent daily
    runs. The refresh then overwrites only the months with lines loaded since. Their sale dates are
    indexed so that jobs filtering on a date range can prune partitions.
    """
    store = store or new_scratch_path(spark, "sales")
    sales = Tables(spark, source).sales
    if first_load:
        write_sales_by_month(
            sales.filter(col("fecha_carga") < to_local_timestamp(refresh_from)), store
        )
    refreshed_months = refresh_sales_months(sales, store, refresh_from)
    index_sale_days(spark, store)

    stored_sales = open_monthly_table(spark, store, sales.schema).read()
    month = nullif("mes", lit("")).alias("mes")
    monthly_totals = aggregate_lines(
        stored_sales, [month], ["hl", "nr"], document_count()
    )
    return monthly_totals.withColumn(
        "replaced", in_partitions(col("mes"), refreshed_months).eqNullSafe(True)
    )


def _write_monthly_copy(sales: DataFrame, store: str | None) -> Location:
    """Write a copy partitioned by month and return its location.

    An empty input produces no files to read, so `sales` itself is returned in that case.
    """
    store = store or new_scratch_path(sales.sparkSession, "sales")
    return store if write_sales_by_month(sales, store)["line_count"] else sales


def locate_sales_by_date(
    spark: SparkSession,
    source: Source,
    *,
    start: PerRun[date] = date(2026, 7, 1),
    end: PerRun[date] = date(2026, 9, 30),
    store: str | None = None,
) -> DataFrame:
    """Index the fact table's sale dates and total a period's lines by month partition.

    A folder or catalog table partitioned by month is indexed in place; any other fact table is
    first copied to `store`. Only partitions with sales in the period are scanned, and the totals
    cover all lines. `misfiled_lines` counts lines whose partition differs from their sale month.
    An empty month value is treated as null.
    """
    validate_period(start, end)
    tables = Tables(spark, source)
    location = tables.location(SALES)
    if days := get_sale_day_index(spark, location):
        days.update()
    else:
        location = _write_monthly_copy(tables.sales, store)
        index_sale_days(spark, location)
    lines = scan_sales(spark, location, Period(start, end))
    misfiled_count = count_if(is_distinct_from("mes", month_key("fecha_venta"))).alias(
        "misfiled_lines"
    )
    days = F.min("fecha_venta").alias("first_day"), F.max("fecha_venta").alias(
        "last_day"
    )
    return aggregate_lines(lines, ["mes"], ["hl", "nr"], misfiled_count, *days)


def verify_sales_copy(
    spark: SparkSession, source: Source, *, copy: str | None = None
) -> DataFrame:
    """Return the line keys that are missing, extra or different in a copy of the fact table.

    `copy` is a path or `table:<name>`, in any layout. If omitted, a copy partitioned by month is
    written and verified as a storage round-trip test. All columns are compared, and duplicate rows
    are counted.
    """
    sales = Tables(spark, source).sales
    return compare_versions(
        scan_sales(spark, copy or _write_monthly_copy(sales, None)), sales, LINE_KEY
    )


def enrich_sales_lines(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Add customer, product and SKU attributes and write by month, keeping each line exactly once."""
    tables = Tables(spark, source)
    customers = get_current_customers(tables.customers, "gerencia", "centro", "canal")
    customers = customers.withColumnRenamed("gerencia", "gerencia_actual")
    product_names = tables.materials.select(
        "material_id", col("nombre").alias("nombre_sku")
    )
    sku_classes = get_sku_classes(
        tables.sku_master, "marca", "pack", "agrupador_tipo_2_0"
    )
    sku_classes = sku_classes.withColumnRenamed("agrupador_tipo_2_0", "tipo")

    fact_columns = [
        *LINE_KEY,
        "cliente_id",
        "material_id",
        "fecha_venta",
        "mes",
        "gerencia",
    ]
    dim_columns = [
        "gerencia_actual",
        "centro",
        "canal",
        "nombre_sku",
        "marca",
        "pack",
        "tipo",
    ]
    lines = join_spread(
        tables.sales.select(*fact_columns, "hl", "nr"), customers, ["cliente_id"]
    )
    lines = join_small_lookup(lines, product_names, ["material_id"])
    lines = join_small_lookup(lines, sku_classes, ["material_id"]).select(
        *fact_columns, *dim_columns, "hl", "nr"
    )
    table = open_monthly_table(
        spark, store or new_scratch_path(spark, "enriched-sales"), lines.schema
    )
    table.replace(lines)
    return table.read()


def dedupe_billing_lines(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Return the latest loaded row for each document line, with the number of duplicates dropped.

    All fact columns are written in one pass to the new folder `store`, in two partitions:
    `outcome=kept` and `outcome=dropped`.
    """
    store = store or new_scratch_path(spark, "deduplicated-sales")
    sort_order = [desc_nulls_last(name) for name in DEDUP_ORDER_COLUMNS]
    sales = Tables(spark, source).sales
    flagged = flag_first_per_key(sales, LINE_KEY, sort_order).select(
        *sales.columns,
        (col("key_rows") - 1).alias("dropped_rows"),
        when(col("is_first"), "kept").otherwise("dropped").alias("outcome"),
    )
    flagged.write.parquet(store, mode="errorifexists", partitionBy="outcome")
    deduplicated = (
        spark.read.schema(flagged.schema)
        .parquet(store)
        .filter(col("outcome") == "kept")
    )
    output_columns = (
        "cliente_id",
        "material_id",
        "fecha_venta",
        "hl",
        "caja_fisica",
        "nr",
        "fecha_carga",
    )
    return deduplicated.select(*LINE_KEY, *output_columns, "dropped_rows")
