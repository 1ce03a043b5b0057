"""Period close: validate billing lines and publish the months that pass."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from casetally.functions.amounts import net_revenue
from casetally.functions.columns import all_not_null
from casetally.functions.dates import month_key
from casetally.operators.aggregates import aggregate_lines
from casetally.operators.filters import filter_official_lines, scan_period
from casetally.operators.joins import join_small_lookup, join_spread
from casetally.sources.controls import REVENUE_TOLERANCE
from casetally.sources.partitioned import open_monthly_table
from casetally.sources.period import PerRun
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import new_scratch_path, materialize, scratch_tables


def validate_lines(
    lines: DataFrame, customers: DataFrame, materials: DataFrame
) -> DataFrame:
    """Add a `status` column containing 'ok' or the first check that the line fails."""

    def build_key_lookup(master: DataFrame, key: str, flag_column: str) -> DataFrame:
        return master.select(key, lit(True).alias(flag_column)).distinct()

    joined = join_spread(
        lines, build_key_lookup(customers, "cliente_id", "_customer"), ["cliente_id"]
    )
    joined = join_small_lookup(
        joined, build_key_lookup(materials, "material_id", "_product"), ["material_id"]
    )
    revenue_diff = F.abs(net_revenue("gsi", "excise", "descuento") - col("nr"))
    status = (
        when(
            ~all_not_null("cliente_id", "material_id", "fecha_venta", "nr"),
            "incomplete",
        )
        .when(month_key("fecha_venta") != col("mes"), "wrong_month")
        .when(col("_customer").isNull(), "unknown_customer")
        .when(col("_product").isNull(), "unknown_product")
        .when(revenue_diff > lit(REVENUE_TOLERANCE), "bad_revenue")
        .otherwise("ok")
    )
    return joined.select(*lines.columns, status.alias("status"))


@scratch_tables()
def close_period(
    lines: DataFrame, start: str, end: str, pass_mark: Decimal, store: str
) -> DataFrame:
    """Write a period's validated lines and return its control totals.

    Monthly partitions are fully overwritten and control totals are written last, so rerunning
    recovers from an interrupted close.
    """
    validated = materialize(lines, "validated-lines")
    is_valid = col("status") == "ok"
    month_window = Window.partitionBy("mes")
    valid_count = F.sum(when(is_valid, col("line_count")).otherwise(0)).over(
        month_window
    )
    control_totals = aggregate_lines(
        validated, ["mes", "direccion", "status"], ["hl", "nr"]
    ).withColumn(
        "published",
        valid_count >= lit(pass_mark) * F.sum("line_count").over(month_window),
    )
    control_totals = materialize(control_totals, "control-totals")
    passing_months = control_totals.filter("published").select("mes").distinct()

    publishable_lines = join_small_lookup(
        validated.filter(is_valid).drop("status"), passing_months, ["mes"], "semi"
    )
    published_table = open_monthly_table(
        lines.sparkSession, f"{store}/published", publishable_lines.schema
    )
    published_table.replace_all_of(
        publishable_lines, published_table.partitions_of(passing_months)
    )
    months = published_table.partitions_of(control_totals)

    def overwrite_period(table_name: str, df: DataFrame) -> DataFrame:
        table = open_monthly_table(
            lines.sparkSession, f"{store}/{table_name}", df.schema
        )
        existing_months = [
            month for month in table.partitions() if month and start <= month <= end
        ]
        table.replace_all_of(df, [*existing_months, *months])
        return table.read(months)

    overwrite_period("quarantine", validated.filter(~is_valid))
    return overwrite_period("controls", control_totals)


def close_sales_period(
    spark: SparkSession,
    source: Source,
    *,
    start: PerRun[str] = "202601",
    end: PerRun[str] = "202612",
    pass_mark: Decimal = Decimal("0.94"),
    store: str | None = None,
) -> DataFrame:
    """Validate a range of stored months, publish those that pass and return control totals for all.

    A month passes if its fraction of 'ok' lines is at least `pass_mark`. Three tables are written
    under `store`, partitioned by month: `published` (valid lines of passing months), `quarantine`
    (all invalid lines) and `controls` (the returned totals). Previously published data is retained
    for months that now fail or are outside the period.
    """
    if not 0 <= pass_mark <= 1:
        raise ValueError("The pass mark is a share, from 0 to 1")
    tables = Tables(spark, source)
    lines = filter_official_lines(scan_period(tables.sales, start, end))
    validated = validate_lines(lines, tables.customers, tables.materials)
    return close_period(
        validated,
        start,
        end,
        pass_mark,
        store or new_scratch_path(spark, "closed-sales"),
    )
