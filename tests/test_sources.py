"""Test table scans, upload loading and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, to_timestamp

from casetally import Tables
from casetally.sources.partitioned import write_sales_by_month
from casetally.sources.schemas import (
    CHANGE_TYPES,
    SchemaError,
    declared_schema,
    require_schema,
)
from casetally.sources.sku_upload import BYTE_ORDER_MARK, HEADERS, load_sku_upload
from casetally.sources.tables import scan_sales, scan_sku_master
from casetally.sources.workspace import (
    materialize,
    scratch_tables,
    broadcast_value,
    shared_folder,
)
from tests.builders import make_dataframe, make_sale
from tests.support import assert_rows_equal, get_data_dir

HEADER = ",".join(HEADERS)


def test_declared_change_types_match_stored_schema(spark):
    stored_schema = Tables(spark, get_data_dir("sf0.001")).changes.schema
    assert {field.name: field.dataType for field in stored_schema} == CHANGE_TYPES


def test_schema_error_reports_mismatched_types(spark):
    with pytest.raises(SchemaError, match=r"hl is double, not decimal\(18,4\)"):
        require_schema(
            spark.range(1).select(lit(1.0).alias("hl")), declared_schema(["hl"]), "x"
        )


def test_resolves_tables_from_catalog_schema(spark):
    spark.sql("CREATE DATABASE billing")
    make_dataframe(spark, "dm_venta", [make_sale(nr=5)]).write.saveAsTable(
        "billing.dm_venta"
    )
    assert_rows_equal(Tables(spark, "table:billing").sales.select("nr"), [(5,)])


def test_rejects_timestamp_sale_date(spark):
    sales_df = make_dataframe(spark, "dm_venta", [make_sale()])
    with pytest.raises(SchemaError, match="cast it to date"):
        scan_sales(
            spark, sales_df.withColumn("fecha_venta", to_timestamp("fecha_venta"))
        )


def test_month_partitioned_fact_round_trips(spark, tmp_path):
    sales_df = make_dataframe(
        spark,
        "dm_venta",
        [make_sale(), make_sale(), make_sale(mes="020261"), make_sale(mes=None)],
    )
    write_sales_by_month(sales_df, str(tmp_path))
    reloaded_df = scan_sales(spark, tmp_path)
    assert sorted(reloaded_df.dtypes) == sorted(sales_df.dtypes)
    assert_rows_equal(reloaded_df.select(*sales_df.columns), sales_df)


def write_upload_file(tmp_path: Path, *lines: str) -> str:
    path = tmp_path / "upload.csv"
    path.write_bytes("\r\n".join(lines).encode())
    return str(path)


def test_upload_preserves_headers_and_is_usable_as_sku_master(spark, tmp_path):
    path = write_upload_file(
        tmp_path, BYTE_ORDER_MARK + HEADER, ' 07,"Lima, ""Sal""", ,Lata,a,b,Core,SS', ""
    )
    upload_df = load_sku_upload(spark, path)
    assert upload_df.columns == list(HEADERS)
    assert_rows_equal(
        upload_df, [(7, 'Lima, "Sal"', None, "Lata", "a", "b", "Core", "SS")]
    )
    assert_rows_equal(
        scan_sku_master(spark, upload_df).select("sku", "agrupador_tipo_2_0"),
        [(7, "b")],
    )


@pytest.mark.parametrize("first_line", [HEADER.replace("marca,", "pack,", 1), ""])
def test_rejects_upload_with_unexpected_header(spark, tmp_path, first_line):
    with pytest.raises(SchemaError, match="header"):
        load_sku_upload(spark, write_upload_file(tmp_path, first_line))


# The malformed lines are synthetic test data.
@pytest.mark.parametrize("damaged", ["1,a,b", "1.0,a,b,c,d,e,f,g", '1,a,b,c,d,e,f,"g'])
def test_malformed_upload_line_fails_load(spark, tmp_path, damaged):
    with pytest.raises(Exception, match="Unusable line"):
        load_sku_upload(spark, write_upload_file(tmp_path, HEADER, damaged)).count()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def make_unconfigured_session(master: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_unconfigured_session("yarn"))


def test_local_session_reuses_one_temp_dir():
    session = make_unconfigured_session("local[2]")
    assert shared_folder(session) == shared_folder(session)
    assert Path(shared_folder(session)).is_dir()


def test_broadcast_variable_is_released_on_scratch_context_exit(spark):
    unscoped = broadcast_value(spark, "kept")
    with scratch_tables():
        scoped = broadcast_value(spark, "released")
    assert [broadcast._jbroadcast.isValid() for broadcast in (unscoped, scoped)] == [
        True,
        False,
    ]
