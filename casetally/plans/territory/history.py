"""Customer territory history derived from monthly snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    row_number,
    struct,
)

from casetally.functions.columns import is_distinct_from
from casetally.operators.components import connected_components
from casetally.operators.joins import join_spread
from casetally.operators.masters import get_monthly_customers
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import new_scratch_path, materialize, save

TERRITORY_COLUMNS = ("direccion", "gerencia", "zona_venta")


def customer_territory_history(
    spark: SparkSession, source: Source, *, store: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each customer's territory.

    `valid_from` is inclusive; `valid_to` is exclusive and null for the latest period. A missing
    snapshot does not end a period. The result is written to `store`, which must be a new directory.
    """
    snapshots = get_monthly_customers(
        Tables(spark, source).customer_snapshots, *TERRITORY_COLUMNS
    )
    customer_window = Window.partitionBy("cliente_id").orderBy("mes")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    territory = struct(*TERRITORY_COLUMNS)
    period_starts = snapshots.withColumns(
        {
            "moved": is_distinct_from(territory, lag(territory).over(customer_window)),
            "months_left": count("*").over(unbounded_window)
            - row_number().over(customer_window)
            + 1,
        }
    ).filter("moved")
    periods = period_starts.select(
        "cliente_id",
        col("mes").alias("valid_from"),
        lead("mes").over(customer_window).alias("valid_to"),
        row_number().over(customer_window).alias("period_number"),
        *TERRITORY_COLUMNS,
        (col("months_left") - lead("months_left", 1, 0).over(customer_window)).alias(
            "snapshots"
        ),
    )
    return save(periods, store or new_scratch_path(spark, "territory-history"))


def comparable_zone_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group sales zones into connected components, linked by the customers they have shared.

    Customers never move between groups, so a group is comparable over time even when its
    individual zones are not. Each group is identified by its minimum `zona_venta`.
    """
    snapshots = Tables(spark, source).customer_snapshots
    customer_zones = snapshots.select("cliente_id", "zona_venta").dropna().distinct()
    # Linking each of a customer's zones to the minimum one connects them without pairwise edges.
    customer_zones = customer_zones.withColumn(
        "home", F.min("zona_venta").over(Window.partitionBy("cliente_id"))
    )
    min_zone_customer_count = count_if(col("zona_venta") == col("home")).alias(
        "customers"
    )
    edges = materialize(
        customer_zones.groupBy("zona_venta", "home").agg(min_zone_customer_count),
        "zone-links",
    )

    components = connected_components(edges.select("zona_venta", "home"))
    zones = materialize(
        edges.groupBy("zona_venta")
        .agg(F.sum("customers").alias("customers"))
        .join(components.withColumnRenamed("node", "zona_venta"), "zona_venta", "left")
        .withColumn("component", coalesce("component", "zona_venta")),
        "zones",
    )
    group_stats = zones.groupBy("component").agg(
        F.min("zona_venta").alias("zone_group"),
        count("*").alias("group_zones"),
        F.sum("customers").alias("group_customers"),
    )
    enriched = join_spread(zones, group_stats, ["component"], "inner")
    return enriched.select("zona_venta", "zone_group", "group_zones", "group_customers")
