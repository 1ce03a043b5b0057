"""Streaming tests: late and duplicate data, batch boundaries, recovery and incremental loads."""

from datetime import date
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from casetally.catalog import get_equivalent_sql
from casetally.operators.changes import filter_changed_lines
from casetally.sources.folders import Folder
from casetally.sources.partitioned import Ledger, PartitionedTable, write_sales_by_month
from casetally.sources.ranged import RangedTable
from casetally.sources.schemas import SchemaError
from casetally.streaming import (
    stream_billing_changes,
    stream_buying_spells,
    stream_corrected_daily_totals,
    stream_weekly_volume,
)
from casetally.streaming.feed import MAX_STATE_STORES, SourceRewritten
from casetally.streaming.sales import compute_session_changes
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    make_change,
    write_batches,
    make_dataframe,
    make_sale,
    write_tables,
)
from tests.stops import files_by_partition, get_rewritten_partitions, stopped_after
from tests.support import assert_matches_sql, assert_rows_equal


def count_committed_batches(store) -> int:
    return len(list((store / "checkpoint" / "commits").glob("[0-9]*")))


def test_single_file_is_split_into_batches_and_processed_once(spark, tmp_path):
    folder = write_tables(tmp_path, {"dm_venta": [make_sale()] * 8})
    store = tmp_path / "store"
    for _ in range(2):
        sessions_df = stream_buying_spells(spark, folder, store=str(store), batches=2)
        assert_rows_equal(sessions_df.select("line_count"), [(8,)])
        assert count_committed_batches(store) == 2


def test_month_partitioned_fact_is_streamed_in_place(spark, tmp_path):
    sales_df = make_dataframe(
        spark,
        "dm_venta",
        [make_sale(mes=month) for month in ("202601", "202602", None)],
    )
    write_sales_by_month(sales_df, f"{tmp_path}/dm_venta.parquet")
    store = tmp_path / "store"
    sessions_df = stream_buying_spells(spark, tmp_path, store=str(store))
    assert_rows_equal(sessions_df.select("line_count"), [(3,)])
    assert count_committed_batches(store) == 3
    assert not list(store.glob("feed*"))


def test_rejects_table_with_schema_mismatch(spark):
    sales_df = make_dataframe(spark, "dm_venta", [make_sale()]).withColumn(
        "hl", lit("1")
    )
    with pytest.raises(SchemaError, match="hl is string"):
        stream_weekly_volume(spark, {"dm_venta": sales_df})


def test_weekly_windows_include_very_late_lines_after_restart(spark, tmp_path):
    store = str(tmp_path / "store")
    first_batch = [
        make_sale(fecha_venta="2025-01-02", nr=1),
        make_sale(fecha_venta="2026-12-01", nr=None),
    ]
    stream_weekly_volume(
        spark, write_batches(tmp_path, "dm_venta", first_batch), store=store
    )
    folder = write_batches(
        tmp_path, "dm_venta", [make_sale(fecha_venta="2024-12-27", nr=10)]
    )
    with stopped_after(PartitionedTable, "replace"):
        stream_weekly_volume(spark, folder, store=store)

    windows_df = stream_weekly_volume(spark, folder, store=store)
    assert_rows_equal(
        windows_df.groupBy("nr").count(), [(1, 6), (10, 6), (11, 1), (None, 7)]
    )
    shared_window_df = windows_df.filter("line_count = 2").select(
        "first_day", "last_day"
    )
    assert_rows_equal(shared_window_df, [(date(2024, 12, 27), date(2025, 1, 2))])


@pytest.mark.parametrize(
    "step", [(Folder, "write_json", 3), (PartitionedTable, "rewrite", 2)]
)
def test_late_line_merges_two_sessions_exactly_once(spark, tmp_path, step):
    store = str(tmp_path / "store")
    folder = write_batches(
        tmp_path,
        "dm_venta",
        [
            make_sale(fecha_venta=day)
            for day in ("2026-01-01", "2026-03-02", "2026-04-02")
        ],
        [make_sale(fecha_venta="2026-01-31")],
        [make_sale(fecha_venta="2026-01-02")],
    )
    with stopped_after(*step):
        stream_buying_spells(spark, folder, store=store)
    assert_rows_equal(
        stream_buying_spells(spark, folder, store=store),
        [
            (1, date(2026, 1, 1), date(2026, 3, 2), 4, 4, 400),
            (1, date(2026, 4, 2), date(2026, 4, 2), 1, 1, 100),
        ],
    )


def write_out_of_order_changes(folder) -> str:
    """Write three batches of out-of-order and duplicate CDC events.

    Line 1 is updated twice to February dates, line 2 is deleted, and line 3 is
    deleted and then reinserted.
    """

    def make_document_change(document_id, change_id, operation, **overrides):
        return make_change(
            change_id, operation, numero_documento_venta=document_id, **overrides
        )

    date_update = make_document_change(1, 2, "U", fecha_venta="2026-02-01", nr=20)
    return write_batches(
        folder,
        "cambio_venta",
        [
            date_update,
            date_update,
            make_document_change(2, 9, "D"),
            make_document_change(3, 4, "D"),
        ],
        [
            make_document_change(1, 7, "U", fecha_venta="2026-02-02", nr=70),
            make_document_change(2, 1, "U"),
            make_document_change(3, 5, "I", nr=None),
        ],
        [date_update],
    )


@pytest.mark.parametrize("step", [(RangedTable, "absorb", 2), (Ledger, "append", 2)])
def test_line_states_are_correct_after_restart_and_redelivery(spark, tmp_path, step):
    folder = write_out_of_order_changes(tmp_path)
    store = str(tmp_path / "store")
    with stopped_after(*step):
        stream_billing_changes(spark, folder, store=store)
    states_df = stream_billing_changes(spark, folder, store=store)
    assert_rows_equal(
        states_df.select(
            "numero_documento_venta", "cambio_id", "deleted", "nr", "change_count"
        ),
        [(1, 7, False, 70, 2), (2, 9, True, None, 2), (3, 5, False, None, 2)],
    )


@pytest.mark.parametrize(
    "step", [(PartitionedTable, "replace", 2), (PartitionedTable, "absorb", 3)]
)
def test_corrected_totals_recover_after_restart_and_drop_empty_days(
    spark, tmp_path, step
):
    initial_sales = [
        make_sale(numero_documento_venta=n, fecha_venta="2025-06-01")
        for n in (1, 1, 2, 3)
    ]
    write_batches(
        tmp_path,
        "dm_venta",
        [*initial_sales, make_sale(numero_documento_venta=4, fecha_venta=None)],
    )
    folder = write_out_of_order_changes(tmp_path)
    store = str(tmp_path / "store")
    with stopped_after(*step):
        stream_corrected_daily_totals(spark, folder, store=store)
    assert_rows_equal(
        stream_corrected_daily_totals(spark, folder, store=store).drop(
            "direccion", "hl"
        ),
        [(None, 1, 100), (date(2026, 1, 15), 1, 0), (date(2026, 2, 2), 1, 70)],
    )


@pytest.mark.parametrize(
    "job", [stream_billing_changes, stream_buying_spells, stream_corrected_daily_totals]
)
def test_reverse_ordered_input_in_uneven_batches_matches_sql(spark, tmp_path, job):
    tables = generate_edge_case_tables(seed=2)
    for table_name, order_column in (
        ("dm_venta", "fecha_carga"),
        ("cambio_venta", "cambio_id"),
    ):
        rows = sorted(tables[table_name], key=itemgetter(order_column), reverse=True)
        write_batches(tmp_path, table_name, rows[:1], [], rows[1:100], rows[100:])
    assert_matches_sql(
        job(spark, tmp_path, batches=4), get_equivalent_sql(job), tmp_path
    )


def make_insert_changes(change_ids: range) -> list[dict]:
    return [
        make_change(change_id, "I", numero_documento_venta=9_000_000_000 + change_id)
        for change_id in change_ids
    ]


@pytest.mark.parametrize(
    ("job", "table", "counted", "times"),
    [
        (stream_weekly_volume, "dm_venta", "line_count", 7),
        (stream_buying_spells, "dm_venta", "line_count", 1),
        (stream_billing_changes, "cambio_venta", "change_count", 1),
        (stream_corrected_daily_totals, "cambio_venta", "line_count", 1),
    ],
)
def test_next_run_processes_rows_appended_to_catalog_table(
    spark, tmp_path, job, table, counted, times
):
    tables = {
        "dm_venta": make_dataframe(spark, "dm_venta", []),
        table: f"table:{job.__name__}",
    }
    for row_ids in (range(3), range(3, 5)):
        rows = (
            [make_sale()] * len(row_ids)
            if table == "dm_venta"
            else make_insert_changes(row_ids)
        )
        make_dataframe(spark, table, rows).coalesce(1).write.saveAsTable(
            job.__name__, mode="append", partitionBy="mes"
        )
        result_df = job(spark, tables, store=str(tmp_path))
        assert_rows_equal(result_df.agg(F.sum(counted)), [(row_ids.stop * times,)])


def test_single_file_source_accepts_appended_duplicates_but_rejects_changed_rows(
    spark, tmp_path
):
    def run_stream(*lines):
        folder = write_tables(tmp_path, {"dm_venta": lines})
        return stream_buying_spells(
            spark, folder, store=str(tmp_path / "store"), batches=1
        )

    run_stream(make_sale(), make_sale(nr=1))
    assert_rows_equal(
        run_stream(make_sale(), make_sale(nr=1), make_sale()).select(
            "line_count", "nr"
        ),
        [(3, 201)],
    )
    with pytest.raises(SourceRewritten, match="1 rows have been changed or removed"):
        run_stream(make_sale(), make_sale(nr=2), make_sale())


@pytest.mark.parametrize("job", [stream_weekly_volume, stream_buying_spells])
def test_rejects_overwritten_partition_or_different_source_to_avoid_double_counting(
    spark, tmp_path, job
):
    sales_df = make_dataframe(spark, "dm_venta", [make_sale()])
    store = str(tmp_path / "store")
    write_sales_by_month(sales_df, f"{tmp_path}/dm_venta.parquet")
    job(spark, tmp_path, store=store)
    write_sales_by_month(sales_df, f"{tmp_path}/dm_venta.parquet")
    with pytest.raises(SourceRewritten, match="files have gone"):
        job(spark, tmp_path, store=store)
    with pytest.raises(SourceRewritten, match="was fed from"):
        job(spark, {"dm_venta": sales_df}, store=store)


def test_caps_state_stores_without_changing_session_config(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    set_calls = []
    session.conf.set(conf_key, "500")
    monkeypatch.setattr(session.conf, "set", lambda *args: set_calls.append(args))
    stream_weekly_volume(
        session,
        write_batches(tmp_path, "dm_venta", [make_sale()]),
        store=str(tmp_path / "store"),
    )
    assert (
        len(list(tmp_path.glob("store/checkpoint/state/0/[0-9]*"))) == MAX_STATE_STORES
    )
    assert (set_calls, session.conf.get(conf_key)) == ([], "500")


def test_single_change_rewrites_only_one_range_partition(spark, tmp_path):
    store = tmp_path / "store"
    folder = write_batches(tmp_path, "cambio_venta", make_insert_changes(range(2000)))
    stream_billing_changes(spark, folder, store=str(store))
    files_before = files_by_partition(store / "states")
    write_batches(
        tmp_path,
        "cambio_venta",
        [make_change(5000, "D", numero_documento_venta=9_000_000_700)],
    )
    states_df = stream_billing_changes(spark, folder, store=str(store))
    assert_rows_equal(
        states_df.groupBy("deleted", "change_count").count(),
        [(False, 1, 1999), (True, 2, 1)],
    )
    assert len(files_before) > 10
    assert len(get_rewritten_partitions(files_before, store / "states")) == 1


def test_late_line_updates_only_its_session_and_quarter_partition(spark, tmp_path):
    store = tmp_path / "store"
    history = [
        make_sale(cliente_id=customer_id, fecha_venta=date(2025, month, 1))
        for customer_id in (1, 2)
        for month in (2, 5, 8)
    ]
    sessions_df = stream_buying_spells(
        spark, write_batches(tmp_path, "dm_venta", history), store=str(store)
    )
    single_day_df = sessions_df.filter("cliente_id = 1 AND first_day = '2025-02-01'")
    assert_rows_equal(
        compute_session_changes(sessions_df, single_day_df, 30).select(
            "cliente_id", "line_count", "edit"
        ),
        [(1, 1, -1), (1, 2, 1)],
    )

    files_before = files_by_partition(store / "spells")
    folder = write_batches(tmp_path, "dm_venta", [make_sale(fecha_venta="2025-01-20")])
    assert stream_buying_spells(spark, folder, store=str(store)).count() == 6
    assert get_rewritten_partitions(files_before, store / "spells") == {
        "quarter=2025-01-01"
    }


def test_correction_to_old_line_does_not_scan_later_history(spark, tmp_path):
    keys_df = spark.range(0, 100_000, numPartitions=20).selectExpr(
        "id AS numero_documento_venta", "10 AS posicion_venta"
    )
    keys_df.write.parquet(str(tmp_path / "fact"))
    changes_df = keys_df.filter(
        "numero_documento_venta = 7 OR numero_documento_venta > 99000"
    )
    matched_df = filter_changed_lines(
        spark.read.parquet(str(tmp_path / "fact")), changes_df
    )
    assert len(matched_df.collect()) == 1000
    leaf_nodes = (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
    )
    assert leaf_nodes.head().metrics().apply("numOutputRows").value() <= 10_000


def test_corrected_totals_include_rows_appended_to_fact(spark, tmp_path):
    def refresh_totals():
        daily_totals_df = stream_corrected_daily_totals(
            spark, tmp_path, store=str(tmp_path / "store"), batches=1
        )
        return daily_totals_df.select("line_count", "nr")

    # The delete arrives before the line it targets, so it does not affect the totals yet.
    write_batches(tmp_path, "dm_venta", [make_sale(nr=1)])
    write_batches(
        tmp_path, "cambio_venta", [make_change(1, "D", numero_documento_venta=2)]
    )
    assert_rows_equal(refresh_totals(), [(1, 1)])
    write_batches(
        tmp_path,
        "dm_venta",
        [make_sale(numero_documento_venta=n, nr=10**n) for n in (2, 3, 4)],
    )
    write_batches(
        tmp_path, "cambio_venta", [make_change(2, "U", numero_documento_venta=3, nr=20)]
    )
    assert_rows_equal(refresh_totals(), [(3, 10_021)])

    files_before = files_by_partition(tmp_path / "store" / "totals")
    assert_rows_equal(refresh_totals(), [(3, 10_021)])
    assert not get_rewritten_partitions(files_before, tmp_path / "store" / "totals")
