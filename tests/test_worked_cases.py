"""Edge-case tests for business rules, with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from casetally import Period
from casetally.plans import audits, customers, extracts, pricing, products, reports
from casetally.sources.sku_upload import HEADERS
from tests.builders import make_sale, source
from tests.support import assert_rows_equal

CREDIT_NOTE = "Nota De Crédito"
NEW_YEAR = date(2026, 1, 1)


def day(offset: int) -> date:
    return NEW_YEAR + timedelta(days=offset)


def make_customer(customer_id: int, month: str = "202601", **attributes) -> dict:
    return {"cliente_id": customer_id, "mes": month, **attributes}


def test_period_is_inclusive_and_distinguishes_sale_date_from_stored_month(spark):
    sales = [make_sale(fecha_venta=day(n), nr=n) for n in (0, 1, 2, 3)] + [
        make_sale(fecha_venta=None, mes="202601", nr=4)
    ]
    tables = source(
        spark, dm_venta=[*sales, make_sale(fecha_venta=day(1), mes="202603", nr=5)]
    )
    for period, expected_nr in (
        (Period(day(1), day(2)), [1, 2, 5]),
        (Period(last_month="202601"), [0, 1, 2, 3, 4]),
    ):
        assert_rows_equal(
            extracts.all_lines(spark, tables, period=period).select("nr"),
            zip(expected_nr),
        )


def test_credit_note_matches_sale_up_to_90_days_old(spark):
    sales = [
        make_sale(numero_documento_venta=document_id, fecha_venta=day(0))
        for document_id in (7, 9, 8)
    ]
    credit_notes = [
        make_sale(agrupador=CREDIT_NOTE, fecha_venta=day(offset))
        for offset in (-1, 0, 90, 91)
    ]
    matched_df = customers.credit_note_matching(
        spark, source(spark, dm_venta=sales + credit_notes)
    )
    assert_rows_equal(
        matched_df.select("fecha_venta", "sale_document", "days_after_sale"),
        [
            (day(-1), None, None),
            (day(0), 9, 0),
            (day(90), 9, 90),
            (day(91), None, None),
        ],
    )


def test_credit_usage_uses_30_day_window_and_does_not_forward_fill_null_limit(spark):
    billings = [
        (1, 0, 60),
        (1, 29, 60),
        (2, 0, 60),
        (2, 30, 60),
        (3, 0, 100),
        (4, 0, 500),
        (4, -1, 101),
    ]
    tables = source(
        spark,
        dm_venta=[
            make_sale(cliente_id=customer_id, fecha_venta=day(n), total=total)
            for customer_id, n, total in billings
        ],
        dm_cliente_mensual=[
            *(make_customer(n, "202511", linea_credito=100) for n in (1, 2, 3, 4)),
            make_customer(4),
        ],
    )
    assert_rows_equal(
        customers.credit_line_usage(spark, tables),
        [(1, day(29), "202511", 100, 120, 1.2), (4, day(-1), "202511", 100, 101, 1.01)],
    )


def test_customer_starting_at_exactly_80_or_95_percent_falls_in_next_abc_class(spark):
    revenue_by_customer = {1: 40, 2: 40, 3: 15, 4: 5, 5: 0, 6: -10}
    tables = source(
        spark,
        dm_venta=[
            make_sale(cliente_id=customer_id, nr=nr)
            for customer_id, nr in revenue_by_customer.items()
        ],
    )
    assert_rows_equal(
        customers.customer_abc_classes(spark, tables).drop("ano", "nr"),
        [(1, 1, 0.4, "A"), (2, 2, 0.8, "A"), (3, 3, 0.95, "B"), (4, 4, 1.0, "C")],
    )


def test_net_revenue_difference_of_exactly_one_cent_is_within_tolerance(spark):
    stored_revenues = ("90.01", "89.99", "90.0101", "89.98", None)
    tables = source(
        spark, dm_venta=[make_sale(excise=-10, nr=nr) for nr in stored_revenues]
    )
    expected = [("202601", 5, 1, 2, Decimal("-0.0099"), Decimal("0.02"))]
    assert_rows_equal(audits.audit_net_revenue(spark, tables), expected)
    unbalanced_df = audits.unbalanced_lines(spark, tables).select("nr", "expected_nr")
    assert_rows_equal(unbalanced_df, [(Decimal("90.0101"), 90), (Decimal("89.98"), 90)])


def test_daily_price_is_the_mode_with_ties_broken_by_highest_price(spark):
    prices_by_day = {0: (10, 10, 99), 1: (10, 8), 5: (10, 12), 6: (12, 0, 0)}
    sales = [
        make_sale(fecha_venta=day(n), ptr=price)
        for n in prices_by_day
        for price in prices_by_day[n]
    ]
    changes_df = pricing.list_price_changes(spark, source(spark, dm_venta=sales))
    assert_rows_equal(
        changes_df.drop("material_id", "direccion"), [(day(5), day(1), 10, 12, 0.2)]
    )


def test_prices_per_case_are_ratios_of_sums_excluding_credit_notes(spark):
    sales = [
        make_sale(caja_fisica=1, gsi=100),
        make_sale(caja_fisica=9, gsi=500, descuento=-50),
        make_sale(agrupador=CREDIT_NOTE),
    ]
    tables = source(spark, dm_venta=sales)
    assert pricing.gross_price_by_product(spark, tables).first().ptr_base == 60
    assert (
        pricing.discount_per_case_by_area(spark, tables).first().discount_per_case == -5
    )
    assert pricing.final_price_by_customer(spark, tables).first().ptr_final == 55


def test_rolling_buyers_window_spans_30_days_including_purchase_day(spark):
    purchases = [(1, 0), (1, 0), (2, 29), (2, 30), (3, 90)]
    tables = source(
        spark,
        dm_venta=[
            make_sale(cliente_id=customer_id, fecha_venta=day(n))
            for customer_id, n in purchases
        ],
    )
    assert_rows_equal(
        customers.rolling_buyers(spark, tables).drop("direccion"),
        [(day(0), 1, 1, 1), (day(29), 1, 2, 2), (day(30), 1, 1, 2), (day(90), 1, 1, 2)],
    )


def test_classifies_buyers_as_new_retained_lapsed_or_returning(spark):
    purchase_months = {1: (1, 2, 4), 2: (1,)}
    sales = [
        make_sale(cliente_id=customer_id, fecha_venta=date(2026, m, 9))
        for customer_id in purchase_months
        for m in purchase_months[customer_id]
    ]
    tables = source(spark, dm_venta=sales, dm_cliente=[])
    assert_rows_equal(
        customers.customer_lifecycle(spark, tables).drop("canal"),
        [
            ("202601", 2, 0, 0, 0),
            ("202602", 0, 1, 0, 1),
            ("202603", 0, 0, 0, 1),
            ("202604", 0, 0, 1, 0),
        ],
    )
    assert_rows_equal(
        customers.customer_cohort_retention(spark, tables).drop("nr", "cohort_size"),
        [("202601", 0, 2, 1.0), ("202601", 1, 1, 0.5), ("202601", 3, 1, 0.5)],
    )


def test_brand_coverage_counts_distinct_active_buyers(spark):
    status_by_customer = {1: "Activo", 2: "Activo", 3: "Bloqueado"}
    tables = source(
        spark,
        dm_venta=[
            make_sale(),
            make_sale(material_id=2),
            make_sale(cliente_id=2, agrupador=CREDIT_NOTE),
            make_sale(cliente_id=3),
        ],
        dm_cliente_mensual=[
            make_customer(n, estado=status, gerencia="G")
            for n, status in status_by_customer.items()
        ]
        * 2,
        revenue_maestro_sku=[{"sku": sku, "marca": "Lager"} for sku in (1, 1, 2)],
    )
    assert_rows_equal(
        products.brand_coverage(spark, tables), [("202601", "G", "Lager", 1, 2, 0.5)]
    )


def test_main_brand_has_highest_volume_with_ties_broken_by_name(spark):
    purchases = [
        (1, 2025, 1, 5),
        (1, 2025, 2, 5),
        (1, 2026, 1, 1),
        (1, 2026, 2, 2),
        (2, 2026, 1, 7),
    ]
    tables = source(
        spark,
        dm_venta=[
            make_sale(
                cliente_id=customer_id,
                fecha_venta=date(year, 6, 1),
                material_id=sku,
                hl=volume,
            )
            for customer_id, year, sku, volume in purchases
        ],
        revenue_maestro_sku=[{"sku": 1, "marca": "Ale"}, {"sku": 2, "marca": "Bock"}],
    )
    assert_rows_equal(
        products.brand_switching(spark, tables).drop("estratificacion"),
        [("Ale", "Bock", 1, 10, 3), (None, "Ale", 1, 0, 7)],
    )


def test_month_to_date_pace_compares_prior_year_days_and_projects_full_month(spark):
    volume_by_date = {
        "2026-01-15": 10,
        "2026-01-16": 30,
        "2027-01-15": 15,
        "2027-01-16": 99,
        "2026-02-01": 99,
    }
    tables = source(
        spark,
        dm_venta=[
            make_sale(fecha_venta=sale_date, hl=hl)
            for sale_date, hl in volume_by_date.items()
        ],
    )
    assert reports.month_to_date_pace(spark, tables).first()[3:] == (
        15,
        10,
        40,
        0.5,
        60,
    )


def test_receivables_are_idle_without_billing_in_the_last_90_days(spark):
    tables = source(
        spark,
        dm_venta=[
            make_sale(cliente_id=1, fecha_venta=day(-89), total=900),
            make_sale(cliente_id=2, fecha_venta=day(-90), total=900),
        ],
        dm_cliente=[
            make_customer(1, cxc_liq_perc=200, cxc_envase=50),
            make_customer(2, cxc_envase=50),
            make_customer(3),
        ],
    )
    result_df = customers.receivables_cover(spark, tables, through=day(0)).drop(
        "gerencia", "canal"
    )
    assert_rows_equal(result_df, [(2, 300, 50, 900, 30.0)])


def test_candidate_definitions_of_undocumented_columns_are_checked_on_comparable_rows(
    spark,
):
    # 1 January 2027 is a Friday in ISO week 53.
    sales = [
        make_sale(fecha_venta="2027-01-01", semana=53, semana_dia=5, subtotal=n)
        for n in (100, 99, None)
    ]
    tables = source(spark, dm_venta=sales)
    formulas_df = audits.audit_amount_formulas(spark, tables).filter(
        "compared_lines > 0"
    )
    assert_rows_equal(formulas_df, [("subtotal", "gsi", 2, 1, 0.5)])
    calendars_df = audits.audit_week_calendar(spark, tables).filter(
        "matching_lines > 0"
    )
    assert_rows_equal(calendars_df.select("reading"), [("iso",), ("monday_is_1",)])


def test_hectolitres_are_validated_against_case_count_and_size(spark):
    tables = source(
        spark,
        dm_venta=[
            make_sale(caja_fisica=10, hl=volume)
            for volume in ("0.6", "0.601", "0.602", "0.597", None)
        ],
        dm_material=[{"material_id": 1, "unidades_caja": 12, "volumen": 0.5}],
    )
    assert_rows_equal(
        audits.audit_unit_conversion(spark, tables), [(1, 6, 4, 2, 6.0, Decimal("2.4"))]
    )


def test_detects_month_mismatches_and_inconsistent_credit_note_types(spark):
    sales = [
        make_sale(mes="202602", clase_venta="ZPD1"),
        make_sale(mes=None, agrupador=CREDIT_NOTE, clase_venta="ZPD1"),
    ]
    tables = source(
        spark,
        dm_venta=[
            *sales,
            make_sale(fecha_venta=None, agrupador=CREDIT_NOTE, clase_venta="ZPP1"),
        ],
    )
    assert_rows_equal(
        audits.misfiled_lines(spark, tables).select("mes"), [("202602",), (None,)]
    )
    mismatches_df = audits.audit_credit_note_types(spark, tables).select(
        "clase_venta", "agrupador"
    )
    assert_rows_equal(mismatches_df, [("ZPD1", "Venta"), ("ZPP1", CREDIT_NOTE)])


def test_day_is_anomalous_only_beyond_five_median_absolute_deviations(spark):
    # These weeks have a median of 103.5 and a median absolute deviation (MAD) of 2.
    baseline_volumes = dict(zip(range(-56, 0, 7), range(100, 108), strict=True))
    current_volumes = {
        "edge": "93.5",
        "low": "93.4999",
        "high": "113.5001",
        "missing": None,
        "sparse": 1,
    }
    sales = [
        make_sale(gerencia=area, fecha_venta=day(0), hl=hl)
        for area, hl in current_volumes.items()
        if hl
    ]
    sales += [
        make_sale(gerencia=area, fecha_venta=day(n), hl=hl)
        for area in current_volumes
        for n, hl in baseline_volumes.items()
    ][:-2]
    result_df = audits.daily_billing_anomalies(
        spark, source(spark, dm_venta=sales), start=day(0), end=day(0)
    )
    assert_rows_equal(
        result_df.select("gerencia", "status"),
        [(area, area.replace("edge", "normal")) for area in current_volumes],
    )
    assert result_df.filter("status = 'missing'").first()[2:6] == (
        0,
        0,
        Decimal("103.5"),
        2,
    )
    with pytest.raises(ValueError, match="after its end"):
        audits.daily_billing_anomalies(spark, {}, start=day(1), end=day(0))


def test_hierarchy_level_nests_unless_a_value_has_multiple_parents(spark):
    zone_area_pairs = [("z1", "north"), ("z1", "north"), ("z2", "north"), ("z3", None)]
    rows = [
        make_customer(n, zona_venta=zone, gerencia=area)
        for n, (zone, area) in enumerate(zone_area_pairs)
    ]
    tables = source(
        spark,
        dm_cliente=[
            *rows,
            rows[0],
            make_customer(0, "202501", zona_venta="z1", gerencia="south"),
        ],
    )
    result_df = audits.audit_customer_hierarchy(spark, tables)
    assert_rows_equal(
        result_df.filter("customers > 0"),
        [
            ("zona_venta", "gerencia", 3, 2, 0, 0, True),
            ("gerencia", "zona_venta", 3, 1, 1, 1, False),
        ],
    )
    assert result_df.filter(col("nests").isNull()).count() == 304


@pytest.mark.parametrize("unit", [1, 10**10])
def test_segment_is_revenue_driver_unless_parent_segment_explains_as_much(spark, unit):
    # Total revenue falls from 3,000 to 1,000, so an excess of 1 just meets the reporting threshold.
    revenue_by_area = {
        "up": (300, 101),
        "nearly": (300, "100.9999"),
        None: (2400, "798.0001"),
    }
    sales = [
        make_sale(
            gerencia=area, fecha_venta=date(year, 6, 1), nr=Decimal(amount) * unit
        )
        for area, amounts in revenue_by_area.items()
        for year, amount in zip((2025, 2026), amounts, strict=True)
    ]
    tables = source(spark, dm_venta=sales, dm_cliente=[], revenue_maestro_sku=[])
    assert_rows_equal(
        reports.revenue_change_drivers(spark, tables).select(
            "gerencia", "estratificacion", "excess", "is_driver"
        ),
        [("up", None, float(unit), True), ("up", "Cervezas", float(unit), False)],
    )


def test_sku_version_is_closed_when_valid_upload_changes_or_omits_it(spark, tmp_path):
    # The uploads, including the malformed lines, are synthetic test data.
    header = ",".join(HEADERS)
    uploads = {
        1: [header, "1,Ale,,,,,,", "2,Bock,,,,,,", "x,Ale,,,,,,"],
        2: ["marca,sku", "Stout,1"],
        3: [header, ' 01,"Ale",,,,,,', "1,Zwickel,,,,,,", "2,Bock"],
        4: [header, "1,Ale,,Can,,,,", "2,Bock,,,,,,"],
    }
    raw_lines = [
        {
            "linea_id": 10 * upload_id + line_number,
            "carga_id": upload_id,
            "subido_en": day(10 * upload_id),
            "numero_linea": line_number,
            "texto": text,
        }
        for upload_id, lines in uploads.items()
        for line_number, text in enumerate(lines, 1)
    ]
    tables = source(
        spark,
        carga_sku=raw_lines,
        dm_venta=[make_sale(fecha_venta=day(n), nr=n) for n in (9, 10, 39, 40)],
    )
    history_df = products.sku_classification_history(spark, tables, store=str(tmp_path))
    assert_rows_equal(
        history_df.select(
            "sku", "from_upload", "to_upload", "valid_to", "pack", "line_count", "nr"
        ),
        [
            (1, 1, 4, day(40), None, 2, 49),
            (1, 4, None, None, "Can", 1, 40),
            (2, 1, 3, day(30), None, 0, 0),
            (2, 4, None, None, None, 0, 0),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejected")).select("linea_id", "reason"),
        [(14, "bad_sku"), (21, "bad_header"), (22, "bad_header"), (34, "malformed")],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (reports.sales_by_year, [("2025", 1), ("2026", 6), (None, 8)]),
        (reports.sales_by_month_of_year, [("03", 3), ("11", 4), (None, 8)]),
        (reports.sales_by_day_of_month, [("05", 5), ("31", 2), (None, 8)]),
    ],
)
def test_calendar_totals_group_by_sale_date_and_keep_null_dates(spark, job, expected):
    revenue_by_date = {"2025-03-05": 1, "2026-03-31": 2, "2026-11-05": 4, None: 8}
    sales = [
        make_sale(fecha_venta=sale_date, mes="202701", nr=nr)
        for sale_date, nr in revenue_by_date.items()
    ]
    totals_df = job(
        spark, source(spark, dm_venta=[*sales, make_sale(indicadores_comerciales=0)])
    )
    assert_rows_equal(totals_df.select(totals_df.columns[0], "nr"), expected)


def test_conflicting_sku_is_deduplicated_except_in_daily_report(spark):
    tables = source(
        spark,
        dm_venta=[make_sale(semana=3), make_sale(material_id=2, nr=7)],
        dm_cliente=[make_customer(1, gerencia="now")],
        dm_material=[],
        revenue_maestro_sku=[{"sku": 1, "marca": "Bock"}, {"sku": 1, "marca": "Ale"}],
    )
    for job in (reports.brand_pack_totals, reports.sku_worksheet):
        assert_rows_equal(
            job(spark, tables).select("marca", "nr"), [("Ale", 100), (None, 7)]
        )
    daily_df = reports.daily_brand_pack_report(spark, tables).filter("material_id = 1")
    assert_rows_equal(
        daily_df.select("gerencia", "dia", "semana", "marca", "NR"),
        [("now", "15", 3, "Ale", 100), ("now", "15", 3, "Bock", 100)],
    )


def test_net_totals_include_signed_credit_notes_and_exclude_gifts(spark):
    sales = [
        make_sale(hl=5),
        make_sale(agrupador=CREDIT_NOTE, hl=-2, nr=-30),
        make_sale(agrupador="Obsequio", material_id=2),
    ]
    tables = source(spark, dm_venta=sales)
    net_df = reports.net_of_credit_notes(spark, tables, keys=["mes"])
    assert_rows_equal(net_df, [("202601", 5, -2, 3, 100, -30, 70)])
    assert reports.volume_totals(spark, tables).first().HL == 4
    assert reports.revenue_totals(spark, tables).first().NR == 170
    assert_rows_equal(extracts.customer_portfolios(spark, tables), [(1, 1)])


def test_discount_without_components_is_allocated_to_remainder(spark):
    sales = [
        make_sale(descuento=-10, descuento_canal=-4, descuento_combo=-5),
        make_sale(descuento=-20),
    ]
    result_df = reports.discount_breakdown(spark, source(spark, dm_venta=sales))
    assert_rows_equal(
        result_df.select("descuento_promocion", "remainder", "discount_rate"),
        [(None, -21, -0.15)],
    )


def test_join_coverage_distinguishes_null_unmatched_unique_and_duplicate_keys(spark):
    join_keys = [(1, 1), (1, 2), (2, None), (3, 2), (None, None)]
    tables = source(
        spark,
        dm_venta=[
            make_sale(cliente_id=customer_id, material_id=product_id)
            for customer_id, product_id in join_keys
        ],
        dm_cliente=[make_customer(1)] * 3 + [make_customer(2), make_customer(9)],
        dm_material=[{"material_id": 2}],
        revenue_maestro_sku=[{"sku": None}, {"sku": 1}, {"sku": 1}],
    )
    assert_rows_equal(
        audits.audit_join_coverage(spark, tables),
        [
            ("dm_cliente", 5, 1, 1, 1, 2, 4),
            ("dm_material", 5, 2, 1, 2, 0, 0),
            ("revenue_maestro_sku", 5, 2, 2, 0, 1, 1),
        ],
    )


def test_future_dated_line_does_not_count_toward_division_freshness(spark):
    sales = [make_sale(fecha_venta=sale_date) for sale_date in (day(-2), day(0), None)]
    tables = source(
        spark, dm_venta=[*sales, make_sale(direccion=None, fecha_venta=day(-1))]
    )
    result_df = audits.audit_freshness(spark, tables, as_of=day(0)).drop("direccion")
    assert_rows_equal(result_df, [(day(-2), 1, False, 1, 1), (day(-1), 0, True, 0, 0)])


def test_month_close_includes_loads_through_first_day_of_next_month(spark):
    sales = [
        make_sale(fecha_carga="2026-02-01 23:59"),
        make_sale(fecha_carga="2026-02-02 00:00", nr=7),
    ]
    result_df = audits.late_billing_restatement(spark, source(spark, dm_venta=sales))
    assert_rows_equal(
        result_df.select("nr_at_close", "late_nr", "max_delay_days"), [(100, 7, 18)]
    )


def test_account_validity_includes_opening_date_and_excludes_closing_date(spark):
    tables = source(
        spark,
        dm_venta=[make_sale(fecha_venta=day(n)) for n in (-1, 0, 9, 10)],
        dm_cliente=[make_customer(1, fecha_alta=day(0), fecha_baja=day(10))],
    )
    result_df = audits.audit_sales_outside_validity(spark, tables).select(
        "problem", "line_count"
    )
    assert_rows_equal(result_df, [("before_opening", 1), ("after_closing", 1)])
    assert [
        extracts.open_accounts(spark, tables, on=day(n)).count() for n in (0, 10)
    ] == [1, 0]


def test_customer_is_overdue_only_beyond_twice_median_purchase_interval(spark):
    purchase_days = {1: (0, 10, 20), 2: (-1, 9, 19), 3: (40,)}
    sales = [
        make_sale(cliente_id=customer_id, fecha_venta=day(n))
        for customer_id in purchase_days
        for n in purchase_days[customer_id]
    ]
    result_df = customers.purchase_cadence(spark, source(spark, dm_venta=sales))
    assert_rows_equal(
        result_df.select("median_gap", "days_silent", "overdue"),
        [(10.0, 20, False), (10.0, 21, True), (None, 0, False)],
    )
