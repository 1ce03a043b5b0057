"""Data-quality checks for any table with a compatible schema."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping,
    inline,
    lit,
    posexplode,
    when,
)

from casetally.functions.amounts import (
    TOTAL_TYPE,
    count_lines_where,
    net_revenue,
    or_zero,
    sum_or_zero,
)
from casetally.functions.columns import (
    explode_rows,
    fingerprint,
    quoted,
    build_struct_array,
)
from casetally.operators.aggregates import roll_up, aggregate_lines
from casetally.operators.joins import join_small_lookup
from casetally.sources.workspace import materialize


def profile_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's data type and row, null and exact distinct counts, scanning it once.

    Columns of the same type are unpivoted into narrow rows and partially aggregated before the
    shuffle. A `count_distinct` per column would duplicate each full-width row once per column.
    """
    column_types = [
        (name, dtype) for name, dtype in df.dtypes if columns is None or name in columns
    ]

    def count_values(dtype: str) -> DataFrame:
        names = [name for name, column_type in column_types if column_type == dtype]
        unpivoted_df = df.select(
            posexplode(array(*map(quoted, names))).alias("place", "value")
        )
        return aggregate_lines(unpivoted_df, ["place", "value"], []).select(
            lit(names)[col("place")].alias("column_name"),
            col("value").isNotNull().alias("filled"),
            "line_count",
        )

    counts = (
        reduce(
            DataFrame.unionByName,
            map(count_values, sorted({dtype for _, dtype in column_types})),
        )
        .groupBy("column_name")
        .agg(
            F.sum("line_count").alias("row_count"),
            count_lines_where(~col("filled")).alias("null_count"),
            count_if("filled").alias("distinct_count"),
        )
    )
    schema_rows = (
        {"column_name": lit(name), "data_type": lit(dtype)}
        for name, dtype in column_types
    )
    schema_df = df.sparkSession.tvf.inline(build_struct_array(*schema_rows))
    return schema_df.join(counts, "column_name", "left").fillna(0)


def audit_customer_grain(customers: DataFrame) -> DataFrame:
    """Count customers by grain: a 'single' row, a monthly 'history', or a 'duplicated' month."""
    per_customer = customers.groupBy("cliente_id").agg(
        count("*").alias("rows"), count_distinct("mes").alias("months")
    )
    row_count = col("rows")
    month_count = col("months")
    grain = (
        when(row_count > month_count, "duplicated")
        .when(row_count > 1, "history")
        .otherwise("single")
    )
    return per_customer.groupBy(grain.alias("grain")).agg(
        count("*").alias("customers"),
        F.sum(row_count).alias("row_count"),
        F.max(row_count).alias("max_rows"),
        F.max(month_count).alias("max_months"),
    )


def audit_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count` and number of distinct row `versions`.

    Candidate duplicates are found from the key columns alone. Only their rows are then compared
    exactly across all columns.
    """
    # Hashing makes the join null-safe. The final count filters out hash-collision false positives.
    key_hash = fingerprint(*keys).alias("_key_print")
    duplicate_hashes = (
        df.groupBy(key_hash).count().filter(col("count") > 1).drop("count")
    )
    candidates = join_small_lookup(
        df.select("*", key_hash),
        materialize(duplicate_hashes, "repeated-keys"),
        ["_key_print"],
        "semi",
    )
    versions = candidates.groupBy(*map(quoted, df.columns)).agg(
        count("*").alias("_copies")
    )
    per_key = versions.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("versions")
    )
    return per_key.filter(col("row_count") > 1)


def audit_join_coverage(
    sales: DataFrame, masters: Mapping[str, DataFrame]
) -> DataFrame:
    """Per `master`, count lines with a null join key and with zero, one or multiple matches.

    Each master must contain only its join key column, named as in the fact table. The fact table is
    scanned once.
    """
    join_keys = list(dict.fromkeys(master.columns[0] for master in masters.values()))
    # Union the master rows with the lines so that one aggregation matches them without a join.
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            master.dropna().withColumn("master", lit(name))
            for name, master in masters.items()
        ),
        sales.select(*join_keys),
    )
    key_counts = unioned_df.groupingSets([[key] for key in join_keys], *join_keys).agg(
        count_if(col("master").isNull()).alias("line_count"),
        array(*(count_if(col("master") == name) for name in masters)).alias("matches"),
        *((grouping(key) == 0).alias(f"by_{key}") for key in join_keys),
    )

    def build_metrics(index: int, name: str) -> dict[str, Column]:
        (key,) = masters[name].columns
        matches = when(col(key).isNotNull(), col("matches")[index])
        return {
            "master": lit(name),
            "line_count": count_lines_where(col(f"by_{key}")),
            "null_key_lines": count_lines_where(col(f"by_{key}") & matches.isNull()),
            "unmatched_lines": count_lines_where(matches == 0),
            "single_lines": count_lines_where(matches == 1),
            "multiplied_lines": count_lines_where(matches > 1),
            "extra_rows": or_zero(
                F.sum(when(matches > 1, col("line_count") * (matches - 1)))
            ),
        }

    metrics = build_struct_array(
        *(build_metrics(*indexed_name) for indexed_name in enumerate(masters))
    )
    return key_counts.agg(metrics.alias("outcomes")).select(inline("outcomes"))


def audit_value_domain(
    df: DataFrame, known_codes: Mapping[str, Sequence[str] | None]
) -> DataFrame:
    """Count occurrences of each code per column and flag whether it is in `known_codes`.

    `documented` is null for a column whose code list is None.
    """

    def build_code_fields(name: str) -> dict:
        is_documented = lit(None).cast("boolean")
        if known_codes[name] is not None:
            is_documented = coalesce(quoted(name).isin(*known_codes[name]), lit(False))
        code = quoted(name).cast("string")
        return {"column_name": lit(name), "code": code, "documented": is_documented}

    combinations = aggregate_lines(df, list(known_codes), [])
    codes = combinations.select(
        "line_count", explode_rows(*map(build_code_fields, known_codes))
    )
    counts = roll_up(codes, ["column_name", "code", "documented"], [])
    return counts.select("column_name", "code", "line_count", "documented")


def audit_net_revenue(sales: DataFrame, tolerance: Decimal) -> DataFrame:
    """Reconcile `nr` with the sum of its components, within `tolerance`, per stored month."""
    gap = col("gap")
    is_mismatch = F.abs(gap) > lit(tolerance)
    return aggregate_lines(
        sales.withColumn("gap", col("nr") - net_revenue("gsi", "excise", "descuento")),
        ["mes"],
        [],
        count_if(gap.isNull()).alias("unchecked_lines"),
        count_if(is_mismatch).alias("mismatched_lines"),
        sum_or_zero(gap, is_mismatch).alias("net_gap"),
        F.max(F.abs(gap)).cast(TOTAL_TYPE).alias("max_gap"),
    )


def audit_freshness(sales: DataFrame, as_of: date) -> DataFrame:
    """Check that each division has sales on the day before `as_of`. Later dates don't qualify."""
    if as_of is None:
        raise ValueError("An as-of date is required")
    expected_date = lit(as_of - timedelta(days=1))
    sale_date = col("fecha_venta")
    latest_date = F.max(when(sale_date <= expected_date, sale_date))
    lag_days = datediff(expected_date, latest_date)
    return sales.groupBy("direccion").agg(
        latest_date.alias("latest_sale"),
        lag_days.alias("lag_days"),
        lag_days.eqNullSafe(0).alias("fresh"),
        count_if(sale_date > expected_date).alias("future_lines"),
        count_if(sale_date.isNull()).alias("undated_lines"),
    )
