"""Tests for filter, attribution and audit operators applied directly to DataFrames."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from casetally import Tables
from casetally.operators import audits, filters
from casetally.operators.star import (
    attribute_territory,
    join_customers,
    project_quoted_columns,
)
from casetally.plans.audits import profile_tables
from tests.builders import make_dataframe, make_sale, read_rows
from tests.support import assert_rows_equal


@pytest.fixture
def sales(spark, awkward_folder):
    return Tables(spark, awkward_folder).sales


def test_official_and_excluded_rows_cover_fact_table(sales):
    union_df = filters.filter_commercial(sales).union(
        filters.filter_commercial(sales, "excluded")
    )
    assert_rows_equal(union_df, filters.filter_commercial(sales, "all"))
    assert union_df.count() == sales.count()


@pytest.mark.parametrize(
    ("step", "arguments"),
    [
        (filters.scan_period, (None, "202609")),
        (filters.scan_period, ("202607", "")),
        (filters.scan_period, ("202609", "202607")),
        (filters.scan_period, ("2026-07", "2026-09")),
        (filters.filter_date_range, (date(2026, 1, 1), None)),
        (filters.filter_line_status, ([],)),
        (filters.filter_line_status, ("Anulado",)),
        (filters.filter_categories, ([],)),
        (filters.filter_document_class, (["gifts"],)),
        (filters.filter_commercial, ("unofficial",)),
        (attribute_territory, ("actual",)),
        (audits.audit_freshness, (None,)),
    ],
)
def test_rejects_invalid_arguments(sales, step, arguments):
    with pytest.raises(ValueError):
        step(sales, *arguments)


@pytest.mark.parametrize(
    ("basis", "area"),
    [("at_sale", "G0"), ("historia", "H"), ("venta", "V"), ("current", "now")],
)
def test_attributes_territory_for_each_basis(spark, basis, area):
    sales_df = make_dataframe(
        spark, "dm_venta", [make_sale(gerencia_historia="H", gerencia_venta="V")]
    )
    customers_df = make_dataframe(
        spark, "dm_cliente", [{"cliente_id": 1, "gerencia": "now"}]
    )
    attributed_df = attribute_territory(join_customers(sales_df, customers_df), basis)
    assert_rows_equal(attributed_df.select("gerencia"), [(area,)])


def test_profile_counts(session, folder):
    expected = []
    for table in ("dm_venta", "dm_cliente", "dm_material", "revenue_maestro_sku"):
        rows = read_rows(folder, table)
        for column in rows[0]:
            values = [row[column] for row in rows if row[column] is not None]
            expected.append(
                (table, column, len(rows), len(rows) - len(values), len(set(values)))
            )
    assert_rows_equal(profile_tables(session, folder).drop("data_type"), expected)


def test_selects_and_profiles_column_names_with_special_characters(spark):
    names = ["Agrupador (Tipo 2.0)", "Premium+Inno", "a`b", "place"]
    df = (
        spark.range(3).select(lit("x"), lit(None).cast("date"), "id", "id").toDF(*names)
    )
    assert project_quoted_columns(df, names[::-1]).columns == names[::-1]
    assert_rows_equal(
        audits.profile_table(df, names[:3]),
        [
            (names[0], "string", 3, 0, 1),
            (names[1], "date", 3, 3, 0),
            (names[2], "bigint", 3, 0, 3),
        ],
    )


def test_duplicate_key_audit_counts_distinct_rows_exactly(large_spark):
    rows = [
        (1, "a", None),
        (1, None, "a"),
        (1, "a", None),
        (None, "a", "b"),
        (None, "a", "b"),
        (2, "a", "b"),
    ]
    df = large_spark.createDataFrame(rows, "key long, `one.x` string, count string")
    assert_rows_equal(
        audits.audit_duplicate_keys(df, ["key"]), [(1, 3, 2), (None, 2, 1)]
    )
