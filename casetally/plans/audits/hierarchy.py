"""Discovery of parent-child relationships between levels of the customer master."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode

from casetally.operators.masters import get_current_customers
from casetally.sources.tables import Source, Tables

# Territory, channel and location hierarchy columns.
HIERARCHY_LEVELS = (
    "direccion",
    "director",
    "gerencia",
    "gerente",
    "subgerencia",
    "supervisor",
    "vendedor",
    "zona_pem",
    "zona_comisional",
    "zona_venta",
    "centro",
    "canal",
    "subcanal",
    "subcanal_local",
    "subcanal_regional",
    "departamento",
    "provincia",
    "distrito",
)


def audit_customer_hierarchy(
    spark: SparkSession, source: Source, *, levels: Sequence[str] = HIERARCHY_LEVELS
) -> DataFrame:
    """Check, for each ordered pair of customer master levels, whether the child nests in the parent.

    A level nests if each of its values maps to a single parent value (a functional dependency),
    based on the latest record of customers with both levels set. `misplaced_customers` is the
    number of customers that would have to be reassigned for it to nest.
    """
    level_values = array(*(col(name).cast("string") for name in levels)).alias("values")
    total_customers = F.sum("customers").alias("customers")
    # Customers in a zone mostly share all levels, so pre-aggregating leaves far fewer rows to explode.
    profiles_df = (
        get_current_customers(Tables(spark, source).customers, *levels)
        .groupBy(level_values)
        .agg(count("*").alias("customers"))
    )
    counts_df = (
        profiles_df.select("*", posexplode("values").alias("child", "child_value"))
        .select("*", posexplode("values").alias("parent", "parent_value"))
        .filter("child != parent")
        .dropna()
        .groupBy("child", "parent", "child_value", "parent_value")
        .agg(total_customers)
        .groupBy("child", "parent", "child_value")
        .agg(total_customers, F.max("customers").alias("placed"))
        .groupBy("child", "parent")
        .agg(
            total_customers,
            count("*").alias("child_values"),
            count_if(col("placed") < col("customers")).alias("split_values"),
            F.sum(col("customers") - col("placed")).alias("misplaced_customers"),
        )
    )
    level_names = lit(list(levels))
    return (
        spark.range(1)
        .select(posexplode(level_names).alias("child", "child_level"))
        .select("*", posexplode(level_names).alias("parent", "parent_level"))
        .filter("child != parent")
        .join(counts_df, ["child", "parent"], "left")
        .drop("child", "parent")
        .withColumn("nests", col("split_values") == 0)
        .fillna(0)
    )
