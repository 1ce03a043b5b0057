"""Incrementally update a report by current territory from new lines, CDC and territory changes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from casetally.domain import DOCUMENT_KEY, LINE_KEY
from casetally.functions.amounts import TOTAL_TYPE, or_zero, sum_or_zero
from casetally.functions.columns import is_distinct_from
from casetally.functions.dates import month_key
from casetally.operators.changes import is_delete, latest_changes, filter_changed_lines
from casetally.operators.filters import filter_official_lines
from casetally.operators.joins import join_null_safe, join_spread, filter_to_batch_range
from casetally.operators.masters import get_latest_per_key
from casetally.sources.editions import VersionedStore
from casetally.sources.partitioned import PartitionedTable
from casetally.sources.period import PerRun
from casetally.sources.tables import Source, Tables
from casetally.sources.workspace import (
    new_scratch_path,
    materialize,
    save,
    scratch_tables,
)

TERRITORY_COLUMNS = ("gerencia", "centro")
CELL_KEY = ("cliente_id", "sale_month", "material_id")
REPORT_KEY = ("sale_month", "material_id", *TERRITORY_COLUMNS)
MEASURES = ("line_count", "hl", "nr")
INPUT_NAMES = ("lines", "changes", "snapshots")

_LINE_KEY_SCHEMA = "numero_documento_venta long, posicion_venta int"
_REPORT_KEY_SCHEMA = (
    "sale_month string, material_id long, gerencia string, centro string"
)
_MEASURES_SCHEMA = f"line_count long, hl {TOTAL_TYPE}, nr {TOTAL_TYPE}"
_TABLE_SCHEMAS = {
    "entries": f"{_LINE_KEY_SCHEMA}, cliente_id long, sale_month string, material_id long, {_MEASURES_SCHEMA}",
    "versions": f"{_LINE_KEY_SCHEMA}, cambio_id long",
    "customers": "cliente_id long, mes string, gerencia string, centro string",
    "change_log": f"run_number int, {_REPORT_KEY_SCHEMA}, change_type string, {_MEASURES_SCHEMA}",
}


class PublishedReport:
    """Incrementally maintained totals by sale month, product and the customer's current territory.

    `entries` is a ledger of signed amounts: each line is recorded once, and a change reverses the
    entries for its key and adds its own. A run aggregates only its own entries, and transfers the
    historical totals of customers whose territory changed. `versions` tracks the latest change per
    key, so neither an older change nor a late-arriving original line can overwrite it.

    Each run commits all of its output atomically as one version of the store. That run's
    `change_log` is then merged into the `<store>/report` table. If the run fails before the merge
    finishes, it is completed the next time the store is opened.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._spark = spark
        self._runs = VersionedStore(spark, store)
        schema = StructType.fromDDL(
            f"{_REPORT_KEY_SCHEMA}, {_MEASURES_SCHEMA}, run_number int"
        )
        self._report = PartitionedTable(spark, f"{store}/report", schema, "sale_month")
        self._update_report()

    def read(self) -> DataFrame:
        """Return the report, with the `run_number` that last changed each row."""
        return self._report.read()

    def change_log(self) -> DataFrame:
        """Return the rows each run 'added', 'changed' or 'removed', with their new totals."""
        return self._read("change_log", self._runs.records)

    @scratch_tables()
    def run(
        self,
        run_number: int,
        lines: DataFrame | None = None,
        changes: DataFrame | None = None,
        snapshots: DataFrame | None = None,
    ) -> None:
        """Apply any combination of new lines, changes and customer snapshots.

        Run numbers must increase, and a completed run is skipped. Replaying changes or snapshots in
        a later run has no effect, but lines are counted every time they are supplied.
        """
        completed_runs = [record["run"] for record in self._runs.records]
        if run_number in completed_runs:
            return
        if completed_runs and run_number < completed_runs[-1]:
            raise ValueError(
                f"Run {run_number} comes too late: run {completed_runs[-1]} is already published"
            )
        with self._runs.draft() as staging:
            written = {}

            def write_table(table: str, df: DataFrame) -> DataFrame:
                schema = StructType.fromDDL(_TABLE_SCHEMAS[table])
                typed = df.select(
                    *(col(field.name).cast(field.dataType) for field in schema)
                )
                written[table] = save(typed, f"{staging.path}/{table}")
                return written[table]

            prior_runs = self._runs.records
            ledger, versions = self._read("entries", prior_runs), self._read(
                "versions", prior_runs
            )
            customer_runs = [run for run in prior_runs if "customers" in run["tables"]]
            customers = self._read("customers", customer_runs[-1:])
            entries, deltas = [], []
            if snapshots is not None:
                old_customers = customers
                combined = customers.union(snapshots.select(*customers.columns))
                customers = write_table(
                    "customers", get_latest_per_key(combined, ["cliente_id"], "mes")
                )
                deltas.append(
                    _build_territory_transfers(ledger, old_customers, customers)
                )
            if changes is not None:
                new_changes = materialize(
                    _get_unapplied_changes(versions, changes), "new-changes"
                )
                versions = versions.union(write_table("versions", new_changes))
                balances = _sum_entries(
                    filter_changed_lines(ledger, new_changes), [*LINE_KEY, *CELL_KEY]
                )
                entries += [
                    _negate_entries(balances),
                    _entries(new_changes.filter(~is_delete())),
                ]
            if lines is not None:
                changed_keys = filter_to_batch_range(
                    versions, lines, DOCUMENT_KEY
                ).select(*LINE_KEY)
                entries.append(
                    join_spread(_entries(lines), changed_keys, LINE_KEY, "anti")
                )
            if entries:
                new_entries = write_table(
                    "entries", reduce(DataFrame.unionByName, entries)
                )
                deltas.append(
                    _join_territories(_sum_entries(new_entries, CELL_KEY), customers)
                )
            if deltas:
                write_table(
                    "change_log",
                    self._differences(reduce(DataFrame.union, deltas), run_number),
                )
            self._runs.publish(staging, run=run_number, tables=list(written))
        self._update_report()

    def _read(self, table: str, runs: Sequence[dict]) -> DataFrame:
        paths = [
            f"{self._runs.path_of(run)}/{table}"
            for run in runs
            if table in run["tables"]
        ]
        return self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(*paths)

    def _differences(self, deltas: DataFrame, run_number: int) -> DataFrame:
        """Return the report rows that have a non-zero net delta, with their updated totals."""
        net_deltas = materialize(_sum_entries(deltas, REPORT_KEY), "net-movements")
        published = self._report.read(self._report.partitions_of(net_deltas))
        published = published.select(*REPORT_KEY, struct(*MEASURES).alias("before"))
        updated = join_null_safe(net_deltas, published, REPORT_KEY, "left").withColumns(
            {name: col(name) + or_zero(col("before")[name]) for name in MEASURES}
        )
        change_type = when(col("before").isNull(), "added").when(
            col("line_count") == 0, "removed"
        )
        audit_columns = {
            "run_number": lit(run_number),
            "change_type": change_type.otherwise("changed"),
        }
        return updated.withColumns(audit_columns)

    def _update_report(self) -> None:
        def get_current_rows(df: DataFrame) -> DataFrame:
            return get_latest_per_key(df, REPORT_KEY, "run_number").filter(
                col("line_count") > 0
            )

        if latest := self._runs.latest:
            self._report.absorb(
                self._read("change_log", [latest]), get_current_rows, latest["run"]
            )


def _entries(lines: DataFrame) -> DataFrame:
    return filter_official_lines(lines, "fecha_venta").select(
        *LINE_KEY,
        "cliente_id",
        month_key("fecha_venta").alias("sale_month"),
        "material_id",
        lit(1).alias("line_count"),
        "hl",
        "nr",
    )


def _negate_entries(entries: DataFrame) -> DataFrame:
    return entries.withColumns({name: -col(name) for name in MEASURES})


def _sum_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the measures by key, dropping groups whose totals are all zero."""
    amounts = (sum_or_zero(name).alias(name) for name in ("hl", "nr"))
    sums = entries.groupBy(*keys).agg(F.sum("line_count").alias("line_count"), *amounts)
    return sums.filter((col("line_count") != 0) | (col("hl") != 0) | (col("nr") != 0))


def _get_unapplied_changes(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest change per line, unless it or a newer one has already been applied."""
    required_columns = (
        "operacion",
        "indicadores_comerciales",
        "cliente_id",
        "material_id",
        "fecha_venta",
    )
    latest = latest_changes(
        changes.select(*LINE_KEY, "cambio_id", *required_columns, "hl", "nr")
    )
    applied = filter_to_batch_range(versions, changes, DOCUMENT_KEY)
    applied = applied.groupBy(*LINE_KEY).agg(F.max("cambio_id").alias("applied"))
    is_newer = col("applied").isNull() | (col("cambio_id") > col("applied"))
    return latest.join(applied, list(LINE_KEY), "left").filter(is_newer)


def _join_territories(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Join customer totals to territories. Rows per customer are bounded by months x products."""
    return totals.join(customers, "cliente_id", "left").select(*REPORT_KEY, *MEASURES)


def _build_territory_transfers(
    ledger: DataFrame, old_customers: DataFrame, new_customers: DataFrame
) -> DataFrame:
    """Build deltas that move reassigned customers' totals from their old territory to the new."""
    old_territories = old_customers.select(
        "cliente_id", struct(*TERRITORY_COLUMNS).alias("old")
    )
    has_moved = is_distinct_from("gerencia", col("old.gerencia")) | is_distinct_from(
        "centro", col("old.centro")
    )
    moved_ids = (
        new_customers.join(old_territories, "cliente_id", "left")
        .filter(has_moved)
        .select("cliente_id")
    )
    moved_entries = join_spread(
        ledger, materialize(moved_ids, "moved-customers"), ["cliente_id"], "semi"
    )
    totals = materialize(_sum_entries(moved_entries, CELL_KEY), "moved-cells")
    return _negate_entries(_join_territories(totals, old_customers)).union(
        _join_territories(totals, new_customers)
    )


def republish_report(
    spark: SparkSession,
    source: Source,
    *,
    run: PerRun[int] = 1,
    brings: Sequence[str] = INPUT_NAMES,
    store: str | None = None,
) -> DataFrame:
    """Update the report by current territory in `store` and return the rows this run changed.

    `brings` lists the inputs to read from the source: new billing 'lines', 'changes' to lines,
    customer 'snapshots', or any combination. A line's latest change replaces all lines with its
    key, and a customer's full history is attributed to the territory in its latest snapshot.
    Rerunning the same run number is idempotent.
    """
    if unknown := set(brings) - set(INPUT_NAMES):
        raise ValueError(
            f"Unknown input {min(unknown)!r}; choose from {', '.join(INPUT_NAMES)}"
        )
    tables = Tables(spark, source)
    report = PublishedReport(
        spark, store or new_scratch_path(spark, "published-report")
    )
    report.run(
        run,
        tables.sales if "lines" in brings else None,
        tables.changes if "changes" in brings else None,
        tables.customer_snapshots if "snapshots" in brings else None,
    )
    return report.change_log().filter(col("run_number") == run)
