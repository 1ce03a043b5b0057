"""Data quality audits of billing lines, both official and unofficial."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from casetally.domain import BEVERAGES, CREDIT_NOTE, DOCUMENT_CLASSES, LINE_KEY, SALE
from casetally.functions.amounts import TOTAL_TYPE, count_lines_where, net_revenue
from casetally.functions.codes import classify_document_type, is_credit_note
from casetally.functions.columns import is_distinct_from
from casetally.functions.dates import month_key, month_start
from casetally.operators import audits
from casetally.operators.aggregates import document_count, roll_up, aggregate_lines
from casetally.sources.period import ALL_TIME, Period, PerRun
from casetally.sources.tables import Source, Tables

# Documented codes per column. Line statuses have never been documented.
DOCUMENTED_CODES = {
    "agrupador": (SALE, CREDIT_NOTE),
    "estratificacion": BEVERAGES,
    "clase_venta": tuple(code for codes in DOCUMENT_CLASSES.values() for code in codes),
    "estado_venta": None,
}
ONE_CENT = Decimal("0.01")


def audit_value_domain(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Count the occurrences of each business code and flag whether it is documented."""
    return audits.audit_value_domain(
        Tables(spark, source, period).sales, DOCUMENTED_CODES
    )


def audit_net_revenue(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    tolerance: Decimal = ONE_CENT,
) -> DataFrame:
    """Reconcile stored net revenue against gross sales plus excise plus discount, per month."""
    return audits.audit_net_revenue(Tables(spark, source, period).sales, tolerance)


def unbalanced_lines(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    tolerance: Decimal = ONE_CENT,
) -> DataFrame:
    """Return lines whose stored net revenue fails reconciliation, with the expected value."""
    expected = net_revenue("gsi", "excise", "descuento").cast(TOTAL_TYPE)
    return (
        Tables(spark, source, period)
        .sales.filter(F.abs(col("nr") - expected) > lit(tolerance))
        .select(
            *LINE_KEY,
            "mes",
            "gsi",
            "excise",
            "descuento",
            "nr",
            expected.alias("expected_nr"),
        )
    )


def audit_freshness(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ALL_TIME,
    as_of: PerRun[date] = date(2027, 1, 16),
) -> DataFrame:
    """Check each division has billing through the day before `as_of`. Ignores the system clock."""
    return audits.audit_freshness(Tables(spark, source, period).sales, as_of)


def audit_month_key(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Check that stored month keys match sale dates, so that filtering by month is safe."""
    sale_month = month_start("fecha_venta").alias("sale_month")
    subtotals = aggregate_lines(
        Tables(spark, source, period).sales, ["mes", "anomes", sale_month], ["nr"]
    )
    month_matches = coalesce(col("mes") == col("sale_month"), lit(False))
    return roll_up(
        subtotals.withColumn("sale_month", month_key("sale_month")),
        ["mes", "sale_month", month_matches.alias("agrees")],
        ["nr"],
        count_lines_where(is_distinct_from("anomes", "sale_month")).alias(
            "anomes_mismatches"
        ),
    )


def misfiled_lines(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return dated lines whose month key differs from the sale month. Month filters miss these."""
    lines = Tables(spark, source, period).sales.withColumn(
        "sale_month", month_key("fecha_venta")
    )
    misfiled = lines.filter(
        col("fecha_venta").isNotNull() & is_distinct_from("mes", "sale_month")
    )
    return misfiled.select(
        *LINE_KEY, "fecha_venta", "mes", "sale_month", "fecha_carga", "nr"
    )


def audit_credit_note_types(
    spark: SparkSession, source: Source, *, period: Period = ALL_TIME
) -> DataFrame:
    """Summarize lines marked as credit notes by document type or movement type, but not both.

    Netting uses only the movement type, so these lines are netted incorrectly or not at all.
    """
    lines = Tables(spark, source, period).sales.withColumn(
        "document_class", classify_document_type()
    )
    is_mismatch = (
        col("document_class") == "credit_note"
    ) != is_credit_note().eqNullSafe(True)
    keys = ["clase_venta", "document_class", "agrupador"]
    return aggregate_lines(
        lines.filter(is_mismatch), keys, ["hl", "nr"], document_count()
    )
