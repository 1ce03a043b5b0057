"""Test republishing of buyer bitmaps, exports, standardized labels and the incremental report."""

import csv
import random
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from casetally.plans import products, upkeep
from casetally.plans.products.overlap import BrandBuyerBitmaps
from casetally.plans.upkeep import export
from casetally.plans.upkeep.republish import PublishedReport
from casetally.sources import csv_files
from casetally.sources.editions import VersionedStore
from casetally.sources.partitioned import PartitionedTable
from casetally.sources.sku_upload import HEADERS
from casetally.sources.tables import scan
from tests.builders import make_change, make_dataframe, make_sale, source
from tests.stops import files_by_partition, get_rewritten_partitions, stopped_after
from tests.support import assert_rows_equal


def test_buyer_bitmaps_are_overwritten_by_month_and_queried_without_fact_table(
    spark, tmp_path
):
    brands = [
        {"sku": 1, "marca": "A"},
        {"sku": 1, "marca": "Z"},
        {"sku": 2, "marca": "B"},
    ]

    def make_sales(day: str, product: int, *customer_ids: int) -> list[dict]:
        return [
            make_sale(fecha_venta=day, material_id=product, cliente_id=cid)
            for cid in customer_ids
        ]

    # The customer IDs fall on both sides of zero and of a bitmap bucket boundary.
    january = make_sales("2026-01-31", 1, 0, 1, -1, 32768, 2**62) + make_sales(
        "2026-01-01", 2, 32769
    )
    february = make_sales("2026-02-01", 2, 1, -1, 2**62, 2**62, None)
    bitmaps = BrandBuyerBitmaps(spark, str(tmp_path))
    initial_sales = (
        january + make_sales("2026-02-09", 2, 77) + make_sales("2026-03-09", 1, 78)
    )
    bitmaps.summarize(source(spark, dm_venta=initial_sales, revenue_maestro_sku=brands))
    files_before = files_by_partition(tmp_path)
    corrected_source = source(
        spark, dm_venta=january[:1] + february, revenue_maestro_sku=brands
    )
    bitmaps.summarize(corrected_source, "202602", "202603")

    assert get_rewritten_partitions(files_before, tmp_path) == {
        "sale_month=202602",
        "sale_month=202603",
    }
    assert_rows_equal(
        BrandBuyerBitmaps(spark, str(tmp_path)).overlaps(),
        [
            ("202601", "A", "B", 5, 1, 0, 6, 0.0),
            ("2026", "A", "B", 5, 4, 3, 6, 0.5),
            ("all", "A", "B", 5, 4, 3, 6, 0.5),
        ],
    )


EDGE_CASE_NAMES = [
    'a,"b"\nc',
    "",
    None,
    " x ",
    "cr\rlf\r\n",
    "\r",
    '"',
    '""',
    "\\",
    "#ñ🍺",
    "null",
    "a\0b",
]


def run_export(spark, store: Path, sales: list[dict], **options):
    materials = [
        {"material_id": key, "nombre": name} for key, name in enumerate(EDGE_CASE_NAMES)
    ]
    tables = source(spark, dm_venta=sales, dm_material=materials)
    return upkeep.export_sales_files(spark, tables, store=str(store), **options)


def test_export_writes_sorted_standard_csv_within_record_limit(spark, tmp_path):
    sales = [
        make_sale(direccion="../Sur", material_id=key)
        for key in reversed(range(len(EDGE_CASE_NAMES)))
    ]
    sales += [
        make_sale(direccion=name, cliente_id=None)
        for name in (None, "", "../sur", "x" * 300)
    ]
    run_export(spark, tmp_path, sales * 2, records_per_file=5)
    files_by_division = defaultdict(list)
    for entry in (
        export.read_latest_manifest(spark, str(tmp_path))
        .orderBy("file_number")
        .collect()
    ):
        with open(entry.file, encoding="utf-8", newline="") as file:
            files_by_division[entry.direccion].append(list(csv.DictReader(file)))
    assert list(map(len, files_by_division["../Sur"])) == [5, 5, 2]
    records = [record for file in files_by_division["../Sur"] for record in file]
    assert [record["nombre"] for record in records] == [
        name or "" for name in EDGE_CASE_NAMES
    ]
    assert {record["nr"] for record in records} == {"200.0000"}
    assert len(files_by_division) == 5
    assert len(list(tmp_path.rglob("*.csv"))) == 7


def test_export_is_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    sales = [make_sale(material_id=3), make_sale(direccion="Sur")]
    run_export(spark, tmp_path, sales)
    files_before = set(tmp_path.rglob("*.csv"))
    run_export(spark, tmp_path, sales)
    with monkeypatch.context() as patch, pytest.raises(
        csv_files.ExportVerificationError
    ):
        patch.setitem(csv_files._CSV_OPTIONS, "ignoreLeadingWhiteSpace", True)
        run_export(spark, tmp_path, sales[:1])
    assert set(tmp_path.rglob("*.csv")) == files_before

    day = date(2026, 1, 15)
    assert_rows_equal(
        run_export(spark, tmp_path, sales[1:]), [("Sur", 1, 1, 1, day, day, 1, 100)]
    )
    (entry,) = export.read_latest_manifest(spark, str(tmp_path)).collect()
    assert list(Path(entry.file).parents[2].rglob("*.csv")) == [Path(entry.file)]
    with pytest.raises(ValueError, match="period is required"):
        run_export(spark, tmp_path, sales, start=None)


def test_label_standardization_uses_most_frequent_spelling_and_is_idempotent(
    spark, tmp_path
):
    # The misspellings are synthetic test data.
    areas = [
        "Ñu",
        "Ñu",
        " N\N{COMBINING TILDE}U ",
        "Nu",
        "a b",
        "A b",
        "a  b",
        "",
        " ",
        None,
    ]
    sales = [
        make_sale(posicion_venta=position, gerencia=area)
        for position, area in enumerate(areas)
    ]
    sales[2] |= {"agrupador": "VENTA"}
    tables = source(spark, dm_venta=sales)
    store = str(tmp_path / "store")
    standardized_df = upkeep.standardize_billing_labels(spark, tables, store=store)
    expected = ["Ñu", "Ñu", "Ñu", "Nu", "A b", "A b", "a  b", "", "", None]
    assert_rows_equal(
        standardized_df.select("posicion_venta", "gerencia", "changed_labels"),
        zip(range(10), expected, [0, 0, 2, 0, 1, 0, 0, 0, 1, 0], strict=True),
    )
    replacements_df = scan(spark, f"{store}/spellings")
    assert_rows_equal(
        replacements_df.select("label_column", "spelling", "standard", "line_count"),
        [
            ("agrupador", "VENTA", "Venta", 1),
            ("gerencia", areas[2], "Ñu", 1),
            ("gerencia", "a b", "A b", 1),
            ("gerencia", " ", "", 1),
        ],
    )
    stored_df = scan(spark, f"{store}/lines")
    assert set(stored_df.columns) > set(tables["dm_venta"].columns)
    stored_df.write.parquet(str(tmp_path / "dm_venta.parquet"))
    rerun_df = upkeep.standardize_billing_labels(spark, tmp_path, store=store)
    assert_rows_equal(
        rerun_df.select("gerencia", "changed_labels"), [(area, 0) for area in expected]
    )


def make_snapshot(customer: int, month: str, area: str | None) -> dict:
    return {"cliente_id": customer, "mes": month, "gerencia": area}


def recompute_report(
    lines: list[dict], changes: list[dict], snapshots: list[dict]
) -> dict:
    latest_changes = {
        c["numero_documento_venta"]: c
        for c in sorted(changes, key=lambda c: c["cambio_id"])
    }
    areas = {
        s["cliente_id"]: s["gerencia"]
        for s in sorted(snapshots, key=lambda s: s["mes"])
    }
    current_lines = [
        line for line in lines if line["numero_documento_venta"] not in latest_changes
    ]
    current_lines += [
        change for change in latest_changes.values() if change["operacion"] != "D"
    ]
    report = {}
    for line in current_lines:
        key = line["mes"], line["material_id"], areas.get(line["cliente_id"]), None
        count, hl, nr = report.get(key, (0, 0, 0))
        report[key] = count + 1, hl + line["hl"], nr + (line["nr"] or 0)
    return report


def test_incremental_runs_with_mixed_inputs_match_full_recompute(spark, tmp_path):
    rng, all_inputs, previous, expected_log = random.Random(3), ([], [], []), {}, []
    change_ids = iter(rng.sample(range(99), 99))
    months = iter(["202603", "202601", "202605"])

    def random_fields() -> dict:
        return {
            "numero_documento_venta": rng.randrange(25),
            "cliente_id": rng.choice([1, 2, 3, None]),
            "material_id": rng.choice([1, None]),
            "fecha_venta": rng.choice(["2026-01-31", "2026-02-01"]),
            "nr": rng.choice([5, -5, None]),
        }

    for run_number, month in enumerate(months, 1):
        changes = [
            make_change(next(change_ids), rng.choice("UD"), **random_fields())
            for _ in range(9)
        ]
        batch = (
            [make_sale(**random_fields()) for _ in range(15)],
            changes + all_inputs[1][:2],
            [
                make_snapshot(customer, month, rng.choice("ABC"))
                for customer in range(1, run_number + 1)
            ],
        )
        table_names = ("dm_venta", "cambio_venta", "dm_cliente_mensual")
        report = PublishedReport(spark, str(tmp_path))
        tables = source(spark, **dict(zip(table_names, batch, strict=True)))
        report.run(run_number, *(df.coalesce(1) for df in tables.values()))
        all_inputs = tuple(
            old + new for old, new in zip(all_inputs, batch, strict=True)
        )
        current = recompute_report(*all_inputs)
        assert_rows_equal(
            report.read().drop("run_number"), [(*k, *v) for k, v in current.items()]
        )
        expected_log += [
            (run_number, *key, "removed", 0, 0, 0) for key in previous.keys() - current
        ]
        expected_log += [
            (run_number, *key, "changed" if key in previous else "added", *measures)
            for key, measures in current.items() - previous.items()
        ]
        previous = current
    assert {row[5] for row in expected_log} == {"added", "changed", "removed"}
    assert_rows_equal(report.change_log(), expected_log)


@pytest.mark.parametrize(
    "stop", [(PublishedReport, "_differences"), (VersionedStore, "publish")]
)
def test_run_retried_after_failure_is_applied_exactly_once(spark, tmp_path, stop):
    sales_df = make_dataframe(spark, "dm_venta", [make_sale()]).coalesce(1)
    with stopped_after(*stop):
        PublishedReport(spark, str(tmp_path)).run(2, sales_df)
    report = PublishedReport(spark, str(tmp_path))
    report.run(2, sales_df)
    report.run(2, sales_df)
    assert_rows_equal(report.read(), [("202601", 1, None, None, 1, 1, 100, 2)])
    assert report.change_log().count() == 1
    with pytest.raises(ValueError, match="too late"):
        report.run(1, sales_df)


def test_sku_history_ingests_new_upload_after_failure(spark, tmp_path):
    def update_history(*brands: str):
        uploads = [
            {
                "carga_id": upload_id,
                "numero_linea": line_number,
                "texto": text,
                "subido_en": "2026-01-01",
            }
            for upload_id, brand in enumerate(brands)
            for line_number, text in enumerate(
                [",".join(HEADERS), f"1,{brand},,,,,,", "unreadable"], 1
            )
        ]
        tables = source(spark, carga_sku=uploads, dm_venta=[])
        return products.sku_classification_history(spark, tables, store=str(tmp_path))

    update_history("A")
    with stopped_after(PartitionedTable, "replace_all_of"):
        update_history("A", "B")
    versions_df = update_history("A", "B").select("marca", "from_upload", "to_upload")
    assert_rows_equal(versions_df, [("A", 0, 1), ("B", 1, None)])
    assert scan(spark, tmp_path / "rejected").count() == 2
