"""Exact buyer overlap between brands, computed from stored monthly buyer bitmaps."""

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, left, length, lit
from pyspark.sql.types import StructType

from casetally.functions.dates import month_key, month_start
from casetally.operators.bitmaps import (
    build_id_bitmaps,
    count_pairwise_overlaps,
    union_bitmaps,
)
from casetally.operators.filters import filter_official_sales
from casetally.operators.joins import join_small_lookup
from casetally.operators.masters import get_sku_classes
from casetally.sources.numbering import DenseIdMapping
from casetally.sources.partitioned import PartitionedTable
from casetally.sources.period import Period, validate_month
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import new_scratch_path, materialize, scratch_tables

_SUMMARY_SCHEMA = "sale_month string, marca string, block long, bitmap binary"


class BrandBuyerBitmaps:
    """Bitmaps of the customers who bought each brand, partitioned by sale month.

    Distinct buyer counts aren't additive, but bitmaps can be unioned, so any longer period or
    overlap can be computed exactly without rescanning the fact table. The bitmaps hold the dense
    IDs from `<store>/_numbering`, so each customer takes one bit regardless of its original ID.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._spark = spark
        self.months = PartitionedTable(
            spark, store, StructType.fromDDL(_SUMMARY_SCHEMA), "sale_month"
        )

    @scratch_tables()
    def summarize(
        self,
        source: Source,
        first_month: str | None = None,
        last_month: str | None = None,
    ) -> None:
        """Add or overwrite only the partitions from `first_month` through `last_month`.

        A month in that range that no longer has any buyers is cleared. Rerun after an interruption.
        """
        period = Period(
            first_month and _get_month_bounds(first_month)[0],
            last_month and _get_month_bounds(last_month)[1],
        )
        tables = Tables(self._spark, source, period)
        lines = filter_official_sales(tables.sales, "cliente_id", "fecha_venta")
        brands = get_sku_classes(tables.sku_master, "marca").dropna()
        branded_lines = join_small_lookup(lines, brands, ["material_id"], "inner")
        buyers = branded_lines.select(
            month_start("fecha_venta").alias("month"), "marca", "cliente_id"
        )
        bitmaps = build_id_bitmaps(
            self._numbered(buyers.distinct()), ["month", "marca"], "number"
        )
        bitmaps = materialize(
            bitmaps.withColumn("sale_month", month_key("month")), "buyer-sets"
        )
        stored_months = self.months.partitions()
        months_to_replace = [
            month
            for month in stored_months
            if (first_month or month) <= month <= (last_month or month)
        ]
        self.months.replace_all_of(bitmaps, months_to_replace)

    def overlaps(self) -> DataFrame:
        """Count per-brand, shared and combined buyers per brand pair, by month, year and all time."""
        month = col("sale_month")
        period_labels = array(month, left(month, length(month) - 2), lit("all"))
        labelled_bitmaps = self.months.read().withColumn(
            "period_label", explode(period_labels)
        )
        period_bitmaps = materialize(
            union_bitmaps(labelled_bitmaps, ["period_label", "marca"]), "period-buyers"
        )
        union_count = col("members_a") + col("members_b") - col("both")
        return count_pairwise_overlaps(
            period_bitmaps, ["period_label"], "marca"
        ).select(
            "period_label",
            col("a").alias("marca_a"),
            col("b").alias("marca_b"),
            col("members_a").alias("buyers_a"),
            col("members_b").alias("buyers_b"),
            col("both").alias("buyers_both"),
            union_count.alias("buyers_either"),
            (col("both") / union_count).alias("overlap"),
        )

    def _numbered(self, buyers: DataFrame) -> DataFrame:
        """Add each customer's dense ID as `number`.

        Each customer has at most one row per month and brand, so the join key is not skewed.
        """
        id_mapping = DenseIdMapping(self._spark, f"{self.months.path}/_numbering")
        if not id_mapping.size and self.months.partitions():
            raise ValueError(
                f"The sets in {self.months.path} lack their numbering of customers"
            )
        buyers = materialize(buyers, "monthly-buyers")
        dense_ids = id_mapping.covering(buyers, "cliente_id")
        return buyers.join(
            dense_ids.withColumnRenamed("id", "cliente_id"), "cliente_id"
        )


def _get_month_bounds(month: str) -> tuple[date, date]:
    """Return the first and last day of a month given as yyyyMM."""
    validate_month(month)
    first_day = date(int(month[:4]), int(month[4:]), 1)
    return first_day, first_day.replace(
        day=calendar.monthrange(first_day.year, first_day.month)[1]
    )


def brand_buyer_overlap(
    spark: SparkSession,
    source: Source,
    *,
    store: str | None = None,
    first_sale_month: str | None = None,
    last_sale_month: str | None = None,
) -> DataFrame:
    """Count the shared and combined buyers of each brand pair, by month, year and all time.

    Buyer bitmaps for the given sale months (yyyyMM; all by default) are written to `store`, and the
    result covers every month in the store after that write. Only plain sales of classified products
    count. A customer who buys two brands in different months of a year is shared for that year.
    """
    buyer_bitmaps = BrandBuyerBitmaps(
        spark, store or new_scratch_path(spark, "brand-buyers")
    )
    buyer_bitmaps.summarize(source, first_sale_month, last_sale_month)
    return buyer_bitmaps.overlaps()
