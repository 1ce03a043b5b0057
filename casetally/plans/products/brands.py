"""Brand and product class performance. Duplicate SKUs never cause join fan-out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    lit,
    month,
    sequence,
    struct,
    when,
)

from casetally.functions.amounts import safe_divide, share_of_total, sum_or_zero, totals
from casetally.functions.dates import in_years
from casetally.operators.aggregates import select_distinct_keys, aggregate_lines
from casetally.operators.filters import filter_official_lines, filter_official_sales
from casetally.operators.joins import join_null_safe, join_small_lookup
from casetally.operators.masters import get_monthly_customers, get_sku_classes
from casetally.sources.period import ALL_TIME, Period
from casetally.sources.tables import Source, Tables


def brand_year_over_year(
    spark: SparkSession, source: Source, *, year: int = 2026
) -> DataFrame:
    """Compare each brand's monthly and year-to-date volume per division with the prior year.

    Every brand gets all twelve months, with 0 for months without sales.
    """
    tables = Tables(spark, source)
    lines = filter_official_lines(tables.sales).filter(
        in_years("fecha_venta", year - 1, year)
    )
    date_parts = [
        F.year("fecha_venta").alias("year"),
        month("fecha_venta").alias("month"),
    ]
    sale_month = col("month")
    report_month = col("month_number")
    volume_sums = (
        sum_or_zero("hl", month_filter & (col("year") == sale_year)).alias(
            f"{name}_{sale_year}"
        )
        for name, month_filter in {
            "hl": sale_month == report_month,
            "ytd": sale_month <= report_month,
        }.items()
        for sale_year in (year - 1, year)
    )

    def yoy_growth(metric: str) -> Column:
        prior_value = col(f"{metric}_{year - 1}")
        return share_of_total(col(f"{metric}_{year}") - prior_value, prior_value)

    return (
        aggregate_lines(lines, ["direccion", "material_id", *date_parts], ["hl"])
        .join(get_sku_classes(tables.sku_master, "marca"), "material_id", "left")
        .withColumn("month_number", explode(sequence(lit(1), lit(12))))
        .groupBy("direccion", "marca", "month_number")
        .agg(*volume_sums)
        .withColumns({"growth": yoy_growth("hl"), "ytd_growth": yoy_growth("ytd")})
    )


def premium_multipack_mix(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return the premium and multipack shares of volume, along with the unclassified volume.

    A product counts as premium or multipack if any of its SKU classification rows marks it as such.
    """
    tables = Tables(spark, source, period)
    keys = ["mes", "direccion", "estratificacion"]
    classes = tables.sku_master.groupBy(col("sku").alias("material_id")).agg(
        bool_or(col("kpi_premium") == "Premium").alias("premium"),
        bool_or(col("ms_ss") == "MS").alias("multipack"),
        lit(True).alias("classified"),
    )
    return (
        aggregate_lines(
            filter_official_lines(tables.sales), [*keys, "material_id"], ["hl"]
        )
        .join(classes, "material_id", "left")
        .groupBy(*keys)
        .agg(
            sum_or_zero("hl").alias("hl"),
            sum_or_zero("hl", col("premium")).alias("premium_hl"),
            sum_or_zero("hl", col("multipack")).alias("multipack_hl"),
            sum_or_zero("hl", col("classified").isNull()).alias("unclassified_hl"),
        )
        .withColumn("premium_share", share_of_total("premium_hl", "hl"))
        .withColumn("multipack_share", share_of_total("multipack_hl", "hl"))
    )


def brand_coverage(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return the share of each area's active customers that bought each brand, by month.

    A customer's active status and area come from that month's snapshot.
    """
    tables = Tables(spark, source, period)
    area_keys = ["mes", "gerencia"]
    snapshots = tables.customer_snapshots.filter(col("estado") == "Activo")
    active_customers = get_monthly_customers(snapshots, "gerencia")
    brands = get_sku_classes(tables.sku_master, "marca").dropna()
    branded_lines = join_small_lookup(
        filter_official_sales(tables.sales), brands, ["material_id"], "inner"
    )
    buyer_counts = (
        select_distinct_keys(branded_lines, ["cliente_id", "mes", "marca"])
        .join(active_customers, ["cliente_id", "mes"])
        .groupBy(*area_keys, "marca")
        .agg(count("*").alias("buyers"))
    )
    active_counts = active_customers.groupBy(*area_keys).agg(
        count("*").alias("active_customers")
    )
    coverage_counts = join_null_safe(buyer_counts, active_counts, area_keys)
    return coverage_counts.withColumn(
        "coverage", safe_divide("buyers", "active_customers")
    )


def brand_switching(
    spark: SparkSession, source: Source, *, year: int = 2026
) -> DataFrame:
    """Summarize year-over-year changes in customers' top brand within each category.

    The top brand is the one with the highest volume, with ties broken alphabetically. A null
    `from_marca` marks customers new to the category and a null `to_marca` those who left it. The
    volumes are the customers' total branded volume in the category.
    """
    tables = Tables(spark, source)
    buyer_keys = ["cliente_id", "estratificacion"]
    lines = filter_official_sales(tables.sales, *buyer_keys)
    lines = lines.filter(in_years("fecha_venta", year - 1, year) & (col("hl") > 0))
    brands = get_sku_classes(tables.sku_master, "marca").dropna()
    is_current_year = col("now")

    def top_brand(year_filter: Column) -> Column:
        return F.min(when(year_filter, struct(-col("hl"), "marca")))["marca"]

    return (
        join_small_lookup(lines, brands, ["material_id"], "inner")
        .groupBy(*buyer_keys, "marca", (F.year("fecha_venta") == year).alias("now"))
        .agg(*totals("hl"))
        .groupBy(*buyer_keys)
        .agg(
            top_brand(~is_current_year).alias("from_marca"),
            top_brand(is_current_year).alias("to_marca"),
            sum_or_zero("hl", ~is_current_year).alias("hl_before"),
            sum_or_zero("hl", is_current_year).alias("hl_now"),
        )
        .groupBy("estratificacion", "from_marca", "to_marca")
        .agg(count("*").alias("customers"), *totals("hl_before", "hl_now"))
    )
