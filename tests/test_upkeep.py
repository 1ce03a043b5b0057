"""Tests for stored tables: partition rewrites, idempotent reruns and crash recovery."""

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from casetally import Tables
from casetally.operators.filters import scan_period
from casetally.plans.upkeep import (
    close_sales_period,
    dedupe_billing_lines,
    load_billing_extract,
    merge_billing_changes,
    refresh_monthly_summary,
    store_sales_by_month,
)
from casetally.plans.upkeep.customers import upsert_customers
from casetally.plans.upkeep.extract import BillingLoadStore
from casetally.plans.upkeep.merge import MergedFact
from casetally.plans.upkeep.summary import MonthlySummary
from casetally.sources.folders import Folder
from casetally.sources.partitioned import (
    NULL_PARTITION,
    WRITERS_PER_PARTITION,
    PartitionedTable,
    open_monthly_table,
)
from casetally.sources.ranged import RangedTable
from casetally.sources.schemas import SchemaError
from casetally.sources.tables import scan_sales
from tests.builders import make_change, make_dataframe, make_sale, source
from tests.stops import files_by_partition, get_rewritten_partitions, stopped_after
from tests.support import assert_rows_equal


def test_interrupted_rewrite_recovers_from_staged_rows(spark, tmp_path):
    df = spark.createDataFrame(
        [("01", 1), ("02", 2), ("03", 3), ("", 4)], "mes string, n int"
    )
    table = open_monthly_table(spark, str(tmp_path), df.schema)
    table.replace(df)
    updated_df = table.read(["01", None]).withColumn("n", col("n") + 10)
    with stopped_after(Folder, "write_json"):
        table.rewrite(updated_df, ["01", "02", None], batch_id=7)
    # Simulate a crash just after a partition's old rows were deleted.
    (data_file,) = (tmp_path / "mes=01").glob("*.parquet")
    pq.write_table(pq.ParquetFile(data_file).read().slice(0, 0), data_file)

    reopened_table = open_monthly_table(spark, str(tmp_path), df.schema)
    assert_rows_equal(reopened_table.read(), [("01", 11), ("03", 3), ("", 14)])
    assert reopened_table.holds(7)
    assert not reopened_table.holds(8)


def test_path_unsafe_partition_values_round_trip(spark, tmp_path):
    months = [None, "", NULL_PARTITION, "9" * 300, "20\0", "~1", "202601"]
    df = spark.createDataFrame([(month,) for month in months], "mes string").coalesce(1)
    table = open_monthly_table(spark, str(tmp_path), df.schema)
    table.replace(df)
    assert len(table.partitions()) == len(months) - 1
    assert set(table.partitions_of(df)) == table.partitions()
    assert_rows_equal(table.read(), df)


@pytest.mark.parametrize(
    ("month", "clustered"), [("id div 1000000", True), ("id % 2", False)]
)
def test_copy_shuffles_only_when_input_is_not_clustered_by_month(
    spark, tmp_path, month, clustered
):
    df = spark.range(0, 2_000_000, numPartitions=10).selectExpr(
        f"string({month}) AS mes", "id"
    )
    table = open_monthly_table(spark, str(tmp_path), df.schema)
    table.copy_in(df)
    assert table.read().count() == 2_000_000
    file_count = len(table.read().inputFiles())
    assert file_count == 10 if clustered else file_count <= 2 * WRITERS_PER_PARTITION


@pytest.mark.parametrize("first", [-5000, 10**9, 2**63 - 10_001])
def test_range_partitions_split_when_full_regardless_of_id_magnitude(
    spark, tmp_path, first
):
    for start, end in ((0, 100), (100, 10_000)):
        table = RangedTable(spark, str(tmp_path), spark.range(0).schema, "id")
        table.absorb(spark.range(first + start, first + end), lambda df: df)
    partition_sizes = [
        count
        for _, count in spark.read.parquet(str(tmp_path))
        .groupBy("ids_from")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == table.read().distinct().count() == 10_000
    assert max(partition_sizes) <= 500
    assert len(partition_sizes) < 40


def test_month_too_long_for_a_directory_name_gets_its_own_partition(spark, tmp_path):
    long_month = "202607" + "x" * 70
    sales = [
        make_sale(mes=long_month),
        make_sale(mes="202608"),
        make_sale(mes=None, fecha_carga="2026-12-05"),
    ]
    for late_sales in ([], [make_sale(mes=long_month, fecha_carga="2026-12-06")]):
        tables = source(spark, dm_venta=sales + late_sales)
        months_df = store_sales_by_month(
            spark, tables, store=str(tmp_path), first_load=not late_sales
        )
        assert_rows_equal(
            months_df.select("mes", "replaced"),
            [(long_month, bool(late_sales)), ("202608", False), (None, True)],
        )
        stored_df = scan_period(scan_sales(spark, tmp_path), "202607", "202609").select(
            "mes"
        )
        assert_rows_equal(
            stored_df, [("202608",), *[(long_month,)] * (1 + len(late_sales))]
        )


def test_concurrent_writer_is_rejected(spark, tmp_path):
    df = spark.createDataFrame([("01", 1)], "mes string, n int")
    first_writer, second_writer = (
        open_monthly_table(spark, str(tmp_path), df.schema) for _ in range(2)
    )
    first_writer.rewrite(df, ["01"])
    assert not list(tmp_path.glob("_journal/staged-*"))
    with pytest.raises(FileExistsError):
        second_writer.rewrite(df.withColumn("n", lit(2)), ["01"])
    assert_rows_equal(first_writer.read(), df)


def test_monthly_table_matches_fact_table_after_refresh(
    spark, awkward_folder, tmp_path
):
    sales_df = Tables(spark, awkward_folder).sales
    store_sales_by_month(spark, awkward_folder, store=str(tmp_path))
    store_sales_by_month(spark, awkward_folder, store=str(tmp_path), first_load=False)
    assert_rows_equal(
        open_monthly_table(spark, str(tmp_path), sales_df.schema).read(), sales_df
    )


EXISTING_LINES = [
    make_sale(fecha_venta=f"2026-0{month}-10", nr=month) for month in (1, 2, 3)
]
LATE_ARRIVING_LINE = make_sale(
    fecha_venta="2026-02-28", nr=10, fecha_carga="2026-12-01 00:00"
)


def test_refresh_overwrites_only_months_with_new_lines(spark, tmp_path):
    store_sales_by_month(
        spark, source(spark, dm_venta=EXISTING_LINES), store=str(tmp_path)
    )
    files_before = files_by_partition(tmp_path)
    updated_tables = source(spark, dm_venta=[*EXISTING_LINES, LATE_ARRIVING_LINE])
    months_df = store_sales_by_month(
        spark, updated_tables, store=str(tmp_path), first_load=False
    )
    assert get_rewritten_partitions(files_before, tmp_path) == {"mes=202602"}
    expected = [("202601", 1, False), ("202602", 12, True), ("202603", 3, False)]
    assert_rows_equal(months_df.select("mes", "nr", "replaced"), expected)


def test_summary_resumes_and_recomputes_only_affected_months(spark, tmp_path):
    store = str(tmp_path)
    refresh_monthly_summary(spark, source(spark, dm_venta=EXISTING_LINES), store=store)
    files_before = files_by_partition(tmp_path)
    updated_tables = source(spark, dm_venta=[*EXISTING_LINES, LATE_ARRIVING_LINE])
    with stopped_after(PartitionedTable, "replace"):
        refresh_monthly_summary(spark, updated_tables, store=store)
    summary_df = refresh_monthly_summary(spark, updated_tables, store=store)

    expected = [("202601", 1, False), ("202602", 12, True), ("202603", 3, False)]
    assert_rows_equal(summary_df.select("sale_month", "nr", "refreshed"), expected)
    assert get_rewritten_partitions(files_before, tmp_path) == {"sale_month=202602"}
    assert MonthlySummary(
        updated_tables["dm_venta"], store
    ).complete_through() == datetime(2026, 12, 1)

    files_after_refresh = files_by_partition(tmp_path)
    refresh_monthly_summary(spark, updated_tables, store=store)
    assert not get_rewritten_partitions(files_after_refresh, tmp_path)


@pytest.fixture
def fact_and_changes(spark):
    def make_document_fields(document_number: int, month: int, **overrides) -> dict:
        return {
            "numero_documento_venta": document_number,
            "fecha_venta": f"2026-0{month}-10",
            **overrides,
        }

    return source(
        spark,
        dm_venta=[
            make_sale(**make_document_fields(n, n, glosa="kept"))
            for n in (1, 1, 2, 2, 3, 3)
        ],
        cambio_venta=[
            make_change(5, "D", **make_document_fields(1, 3)),
            make_change(7, "U", **make_document_fields(2, 4, glosa="moved")),
            make_change(6, "D", **make_document_fields(2, 2)),
            make_change(8, "D", **make_document_fields(9, 3)),
        ],
    )


EXPECTED_MERGED_ROWS = [(2, "202604", 7), (3, "202603", None), (3, "202603", None)]
MERGED_COLUMNS = ("numero_documento_venta", "mes", "cambio_id")


def test_merge_rewrites_only_months_with_deleted_or_inserted_rows(
    spark, fact_and_changes, tmp_path
):
    sales_df, changes_df = fact_and_changes.values()
    fact = MergedFact(spark, str(tmp_path), sales_df.schema)
    fact.open_with(sales_df)
    files_before = files_by_partition(tmp_path / "lines")
    fact.merge(changes_df)
    assert get_rewritten_partitions(files_before, tmp_path / "lines") == {
        "mes=202601",
        "mes=202602",
        "mes=202604",
    }
    assert_rows_equal(
        fact.lines.read().select("glosa"), [("moved",), ("kept",), ("kept",)]
    )

    stale_change_df = make_dataframe(
        spark, "cambio_venta", [make_change(4, "U", numero_documento_venta=1)]
    )
    assert fact.merge(changes_df.union(stale_change_df)) == []
    assert_rows_equal(fact.lines.read().select(*MERGED_COLUMNS), EXPECTED_MERGED_ROWS)


@pytest.mark.parametrize(
    "step",
    [
        (PartitionedTable, "copy_in"),
        (Folder, "write_json", 2),
        (PartitionedTable, "rewrite"),
    ],
)
def test_interrupted_merge_completes_on_rerun(spark, fact_and_changes, tmp_path, step):
    with stopped_after(*step):
        merge_billing_changes(spark, fact_and_changes, store=str(tmp_path))
    merged_df = merge_billing_changes(spark, fact_and_changes, store=str(tmp_path))
    assert_rows_equal(merged_df.select(*MERGED_COLUMNS), EXPECTED_MERGED_ROWS)


def test_merge_rejects_changes_that_do_not_match_fact_schema(spark, fact_and_changes):
    changes_df = fact_and_changes["cambio_venta"]
    for invalid_df in (changes_df.drop("igv"), changes_df.withColumn("igv", lit(0.18))):
        with pytest.raises(SchemaError, match="igv"):
            merge_billing_changes(
                spark, {**fact_and_changes, "cambio_venta": invalid_df}
            )


def test_dedupe_kept_and_dropped_rows_union_to_fact_table(
    spark, awkward_folder, tmp_path
):
    sales_df = Tables(spark, awkward_folder).sales
    store = str(tmp_path / "store")
    dropped_counts_df = dedupe_billing_lines(spark, awkward_folder, store=store).select(
        "dropped_rows"
    )
    kept_df, dropped_df = (
        spark.read.parquet(f"{store}/outcome={outcome}")
        for outcome in ("kept", "dropped")
    )
    assert_rows_equal(kept_df.union(dropped_df).select(*sales_df.columns), sales_df)
    assert_rows_equal(dropped_counts_df.groupBy().sum(), [(dropped_df.count(),)])
    with pytest.raises(AnalysisException, match="already exists"):
        dedupe_billing_lines(spark, awkward_folder, store=store)


def test_customer_upsert_handles_interrupted_duplicate_and_out_of_order_loads(
    spark, tmp_path
):
    def upsert_rows(*rows):
        snapshots = [dict(zip(("cliente_id", "mes", "canal"), row)) for row in rows]
        return upsert_customers(
            make_dataframe(spark, "dm_cliente_mensual", snapshots), str(tmp_path)
        )

    upsert_rows(
        (1, "202505", "Bar"), (2, "202505", "Bar"), (5_000_000, "202505", "Kiosk")
    )
    with stopped_after(Folder, "write_json"):
        upsert_rows((1, "202506", None))
    upsert_rows((1, "202506", None), (1, "202506", None))
    assert_rows_equal(
        upsert_rows((1, "202401", "Old")).select(
            "cliente_id", "mes", "first_mes", "canal"
        ),
        [
            (1, "202506", "202401", None),
            (2, "202505", "202505", "Bar"),
            (5_000_000, "202505", "202505", "Kiosk"),
        ],
    )


def test_customer_upsert_rewrites_only_changed_range_partitions(spark, tmp_path):
    snapshots_df = spark.range(4_100_000_000, 4_100_002_500).selectExpr(
        "id AS cliente_id", "'202601' AS mes", "'Bar' AS canal"
    )
    upsert_customers(snapshots_df, str(tmp_path))
    files_before = files_by_partition(tmp_path)
    upsert_customers(snapshots_df, str(tmp_path))
    assert not get_rewritten_partitions(files_before, tmp_path)
    updated_df = snapshots_df.filter("cliente_id = 4100001234").withColumn(
        "mes", lit("202602")
    )
    assert upsert_customers(updated_df, str(tmp_path)).count() == 2500
    assert len(files_before) > 10
    assert len(get_rewritten_partitions(files_before, tmp_path)) == 1


def make_raw_line(line_id: int, file_name: str, document_number: int | str) -> dict:
    """Build a synthetic raw line of a billing extract file."""
    text = f"{document_number}|10|7|2|1|2027-01-20|Sur|A|B|Venta|Agua|1|1|1|1|1|1|1"
    return {"linea_id": line_id, "archivo": file_name, "texto": text}


@pytest.mark.parametrize("appends", [1, 2])
def test_interrupted_load_resumes_without_loading_a_file_twice(
    spark, tmp_path, appends
):
    store = str(tmp_path)
    monday_lines = [make_raw_line(1, "monday", 100), make_raw_line(2, "monday", "x")]
    tuesday_lines = [
        make_raw_line(3, "tuesday", 100),
        make_raw_line(4, "tuesday", 101),
        make_raw_line(5, "tuesday", ""),
    ]
    load_billing_extract(spark, source(spark, extracto_venta=monday_lines), store=store)
    updated_tables = source(
        spark,
        extracto_venta=[*monday_lines, *tuesday_lines, make_raw_line(6, "monday", 102)],
    )
    with stopped_after(PartitionedTable, "append", appends):
        load_billing_extract(spark, updated_tables, store=store)

    result_df = load_billing_extract(spark, updated_tables, store=store)
    expected_statuses = [
        (1, "ok"),
        (2, "bad_value"),
        (3, "repeat"),
        (4, "ok"),
        (5, "missing_key"),
    ]
    assert_rows_equal(
        result_df.select("linea_id", "status"), [*expected_statuses, (6, "ok")]
    )
    duplicates_df = BillingLoadStore(spark, store).quarantine.read(["repeat"])
    assert_rows_equal(duplicates_df, [(*tuesday_lines[0].values(), "repeat")])


def test_file_arriving_in_two_parts_is_fully_loaded_and_rerun_is_noop(spark, tmp_path):
    lines = [
        make_raw_line(line_id, "monday", line_id % 3 or "x") for line_id in range(6)
    ]
    for received_lines in (lines[:2], lines):
        result_df = load_billing_extract(
            spark, source(spark, extracto_venta=received_lines), store=str(tmp_path)
        )
    expected_statuses = ["bad_value", "ok", "ok", "bad_value", "repeat", "repeat"]
    assert_rows_equal(
        result_df.select("linea_id", "status"), enumerate(expected_statuses)
    )
    paths_before_rerun = set(tmp_path.rglob("*"))
    load_billing_extract(
        spark, source(spark, extracto_venta=lines), store=str(tmp_path)
    )
    assert set(tmp_path.rglob("*")) == paths_before_rerun


@pytest.mark.parametrize("moment", ["2026-06-01 03:00", "2026-12-20 03:00"])
def test_summary_is_complete_when_one_load_spans_two_runs(spark, tmp_path, moment):
    batch = [
        make_sale(fecha_venta=f"2026-0{month}-20", nr=10, fecha_carga=moment)
        for month in (1, 2, 2, 3)
    ]

    def run_refresh(new_lines):
        return refresh_monthly_summary(
            spark,
            source(spark, dm_venta=EXISTING_LINES + new_lines),
            store=str(tmp_path),
        )

    run_refresh(batch[:2])
    files_before = files_by_partition(tmp_path)
    assert_rows_equal(
        run_refresh(batch).select("sale_month", "nr"),
        [("202601", 11), ("202602", 22), ("202603", 13)],
    )
    assert get_rewritten_partitions(files_before, tmp_path) == {
        "sale_month=202602",
        "sale_month=202603",
    }
    paths_before_rerun = set(tmp_path.rglob("*"))
    run_refresh(batch)
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_period_close_publishes_passing_months_and_preserves_other_published_months(
    spark, tmp_path
):
    def run_close(lines, start="202601", end="202602"):
        dimensions = {
            "dm_cliente": [{"cliente_id": 1, "mes": "202601"}] * 2,
            "dm_material": [{"material_id": 1}],
        }
        tables = source(spark, dm_venta=lines, **dimensions)
        return close_sales_period(
            spark,
            tables,
            start=start,
            end=end,
            pass_mark=Decimal("0.5"),
            store=str(tmp_path),
        )

    def read_stored_table(table_name, *columns):
        return scan_sales(spark, tmp_path / table_name).select("mes", *columns)

    january, february, march = (
        make_sale(fecha_venta=f"2026-0{month}-10") for month in (1, 2, 3)
    )
    run_close([january, make_sale(material_id=9), february, march], end="202603")
    assert_rows_equal(
        read_stored_table("quarantine", "status"), [("202601", "unknown_product")]
    )

    corrected_lines = [january, january, february | {"cliente_id": 9}]
    with stopped_after(PartitionedTable, "replace"):
        run_close(corrected_lines)
    totals_df = run_close(corrected_lines).select(
        "mes", "status", "line_count", "published"
    )
    assert_rows_equal(
        totals_df, [("202601", "ok", 2, True), ("202602", "unknown_customer", 1, False)]
    )
    assert_rows_equal(
        read_stored_table("published"),
        [("202601",), ("202601",), ("202602",), ("202603",)],
    )
    assert_rows_equal(
        read_stored_table("quarantine", "status"), [("202602", "unknown_customer")]
    )
    with pytest.raises(ValueError, match="period is required"):
        run_close(corrected_lines, start=None)
