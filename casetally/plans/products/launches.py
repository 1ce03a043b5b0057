"""Adoption curves for newly launched products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, floor, when

from casetally.functions.amounts import totals
from casetally.operators.filters import filter_official_sales
from casetally.operators.joins import join_small_lookup
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import materialize


def innovation_launch_curve(
    spark: SparkSession, source: Source, *, period_days: int = 28
) -> DataFrame:
    """Return each innovation's volume, buyers and new buyers by period since its first sale."""
    tables = Tables(spark, source)
    lines = filter_official_sales(tables.sales, "fecha_venta")
    innovations = tables.sku_master.filter(col("innovacion") == "Si")
    launches = (
        lines.groupBy("material_id")
        .agg(F.min("fecha_venta").alias("launch_date"))
        .join(innovations, col("material_id") == col("sku"), "semi")
    )
    innovation_lines = join_small_lookup(
        lines, materialize(launches, "launches"), ["material_id"], "inner"
    )

    period_number = floor(datediff("fecha_venta", "launch_date") / period_days).cast(
        "int"
    )
    keys = ["material_id", "period_number", "launch_date"]
    first_period = F.min("period_number").over(
        Window.partitionBy("material_id", "cliente_id")
    )
    cumulative_window = Window.partitionBy("material_id").orderBy("period_number")
    return (
        innovation_lines.withColumn("period_number", period_number)
        .groupBy(*keys, "cliente_id")
        .agg(*totals("hl"))
        .withColumn("first_time", col("period_number") == first_period)
        .groupBy(*keys)
        .agg(
            *totals("hl"),
            count("cliente_id").alias("buyers"),
            count(when(col("first_time"), col("cliente_id"))).alias("new_buyers"),
        )
        .withColumn("buyers_so_far", F.sum("new_buyers").over(cumulative_window))
    )
