"""Export each division's sales as spreadsheet-compatible CSV files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat, count, lit

from casetally.functions.amounts import totals
from casetally.functions.columns import fingerprint
from casetally.operators.filters import validate_period, filter_official_lines
from casetally.operators.joins import join_small_lookup
from casetally.operators.ranking import add_running_totals
from casetally.sources.csv_files import (
    FILE,
    FILE_NUMBER,
    FOLDER,
    safe_folder_name,
    write_verified_files,
)
from casetally.sources.editions import VersionedStore
from casetally.sources.period import Period, PerRun
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import (
    new_scratch_path,
    materialize,
    save,
    scratch_tables,
)

SORT_COLUMNS = ("fecha_venta", "cliente_id", "material_id")
RECORD_COLUMNS = ("direccion", *SORT_COLUMNS, "nombre", "hl", "nr")


def _assign_output_files(tables: Tables, records_per_file: int) -> DataFrame:
    """Build the export records and assign each an output folder and file number.

    Avoids sorting or numbering a whole division in a single task.
    """
    daily_sales = (
        filter_official_lines(tables.sales)
        .groupBy("direccion", *SORT_COLUMNS)
        .agg(*totals("hl", "nr"))
    )
    ranked = add_running_totals(
        daily_sales, ["direccion"], SORT_COLUMNS, {"records": lit(1)}
    )
    product_names = tables.materials.groupBy("material_id").agg(
        F.min("nombre").alias("nombre")
    )
    return join_small_lookup(ranked, product_names, ["material_id"]).select(
        *RECORD_COLUMNS,
        safe_folder_name(col("direccion")).alias(FOLDER),
        ceil(col("records_so_far") / records_per_file).cast("int").alias(FILE_NUMBER),
    )


def _build_manifest(written_records: DataFrame) -> DataFrame:
    return written_records.groupBy("direccion", FILE_NUMBER, FILE).agg(
        count("*").alias("record_count"),
        count("nombre").alias("named_records"),
        F.min("fecha_venta").alias("first_day"),
        F.max("fecha_venta").alias("last_day"),
        *totals("hl", "nr"),
    )


def read_latest_manifest(spark: SparkSession, store: str) -> DataFrame:
    """Read the manifest of the latest completed export, with the full path of each `file`."""
    versions = VersionedStore(spark, store)
    if versions.latest is None:
        raise ValueError(f"No export has been completed in {store}")
    path = versions.path_of(versions.latest)
    manifest = spark.read.parquet(f"{path}/manifest")
    return manifest.withColumn(FILE, concat(lit(f"{path}/files/"), FILE))


def export_sales_files(
    spark: SparkSession,
    source: Source,
    *,
    start: PerRun[date] = date(2025, 1, 1),
    end: PerRun[date] = date(2026, 12, 31),
    records_per_file: int = 10_000,
    store: str | None = None,
) -> DataFrame:
    """Export each division's daily sales by customer and product as sorted CSV files.

    Each export gets its own folder in `store`, containing `files` and their `manifest`, and is
    published only after every file has been read back and verified. A rerun with unchanged records
    writes nothing. Returns the manifest without file paths; use `read_latest_manifest` for those.
    """
    validate_period(start, end)
    if records_per_file < 1:
        raise ValueError("A file must hold at least one record")
    store = store or new_scratch_path(spark, "sales-export")
    versions = VersionedStore(spark, store)
    tables = Tables(spark, source, Period(start, end))
    with scratch_tables():
        records = materialize(
            _assign_output_files(tables, records_per_file), "export-records"
        )
        row_hash = fingerprint(*records.columns).cast("decimal(20,0)")
        (checksum,) = records.agg(F.sum(row_hash)).first()
        metadata = {"start": str(start), "end": str(end), "checksum": str(checksum)}
        if not metadata.items() <= (versions.latest or {}).items():
            with versions.draft() as draft:
                written_records = write_verified_files(
                    records, SORT_COLUMNS, f"{draft.path}/files"
                )
                save(_build_manifest(written_records), f"{draft.path}/manifest")
                versions.publish(draft, **metadata)
    return read_latest_manifest(spark, store).drop(FILE)
