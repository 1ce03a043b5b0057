"""Ingest deliveries into a fact table with schema evolution."""

import json
from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    nullif,
    sort_array,
    struct,
    to_json,
    unix_date,
    when,
)
from pyspark.sql.types import StructField, StructType

from casetally.functions.amounts import total
from casetally.functions.columns import comparable, quoted
from casetally.sources.controls import (
    NO_EXPECTATIONS,
    ControlExpectations,
    content_checksum,
    control_aggregates,
)
from casetally.sources.editions import JsonLog
from casetally.sources.partitioned import (
    RAW_PARTITION_COLUMN,
    PartitionValues,
    open_monthly_table,
)
from casetally.sources.period import ALL_TIME, Period, PerRun
from casetally.sources.schemas import SchemaError, declared_schema
from casetally.sources.tables import SALES, Location, Source, Tables, resolve_locations
from casetally.sources.workspace import new_scratch_path

DELIVERY_COLUMN = "delivery"
_EPOCH = date(1970, 1, 1)


class TypeConflictError(SchemaError):
    """Raised when a delivery's column types conflict with the stored schema."""

    def __init__(self, receipt: dict):
        conflicts = map(
            "{column} is {delivered}, not {stored}".format_map, receipt["conflicts"]
        )
        super().__init__(
            f"Delivery {receipt[DELIVERY_COLUMN]} is refused: {'; '.join(conflicts)}"
        )


class ControlCheckError(ValueError):
    """Raised when a delivery fails its control totals or reuses an accepted number for new data."""

    def __init__(self, receipt: dict):
        failures = "; ".join(receipt["failures"])
        super().__init__(f"Delivery {receipt[DELIVERY_COLUMN]} is refused: {failures}")


class SchemaEvolvingFact:
    """Numbered deliveries of billing lines exposed as one table. Supports a single writer.

    Each delivery is stored in `<store>/lines/delivery=<number>`, partitioned by month, with only
    its own columns. It is committed once its receipt is in `<store>/_receipts`. Receipts also track
    the table schema, so adding a column needs no rewrite and readers don't merge file footers.

    The other receipt fields are collected during the write: control totals to validate the
    delivery, a checksum to detect redeliveries, and the sale dates in each month.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._spark, self._lines = spark, f"{store}/lines"
        self._log = JsonLog(spark, f"{store}/_receipts")

    @property
    def receipts(self) -> list[dict]:
        """All receipts in order, each with `delivery` and `conflicts`, `failures` or `controls`."""
        return self._log.records

    @property
    def schema(self) -> StructType:
        """The merged schema: `mes`, then every delivered column in order of first appearance."""
        added_fields = (
            field for receipt in self._accepted().values() for field in receipt["added"]
        )
        return StructType(
            [*declared_schema(["mes"]), *map(StructField.fromJson, added_fields)]
        )

    def read(
        self, months: PartitionValues | None = None, period: Period = ALL_TIME
    ) -> DataFrame:
        """Read the accepted lines with their `delivery`, optionally filtered by month or period.

        Columns missing from a delivery are null. For a date range, partitions with no sales in
        that range are pruned.
        """
        table = open_monthly_table(
            self._spark, self._lines, self.schema.add(DELIVERY_COLUMN, "integer")
        )
        return period.select(table.read(months, self._folders_holding(period)))

    def in_place_of(
        self, source: Source, period: Period = ALL_TIME
    ) -> dict[str, Location]:
        """Return a source for any job, with the period's accepted lines as its fact table."""
        return {
            **resolve_locations(source),
            SALES: self.read(period=period).drop(DELIVERY_COLUMN),
        }

    def offer(
        self,
        delivery: int,
        lines: DataFrame,
        expected: ControlExpectations = NO_EXPECTATIONS,
    ) -> dict:
        """Ingest a delivery and return its receipt, with control totals collected during the write.

        Columns are matched by name, ignoring order and case. Type conflicts are logged and raised
        before anything is written; mismatches with the `expected` totals, before any line is
        visible to readers. A rejected or interrupted delivery can be resubmitted under the same
        number, overwriting whatever was written. An accepted delivery is never rewritten:
        identical lines return the existing receipt, and different lines are rejected.
        """
        lines = self._under_known_names(lines)
        stored_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        conflicts = [
            {"column": name, "stored": stored_types[name], "delivered": dtype}
            for name, dtype in lines.dtypes
            if stored_types.get(name, dtype) != dtype
        ]
        if conflicts:
            raise TypeConflictError(self._refusal(delivery, conflicts=conflicts))
        checksum_columns = {field.name: comparable(field) for field in lines.schema}
        if receipt := self._accepted().get(delivery):
            if (
                lines.agg(content_checksum(checksum_columns)).first()[0]
                != receipt["checksum"]
            ):
                self._refuse_for(
                    delivery, ["other lines were accepted under this number"]
                )
            self._refuse_for(delivery, expected.failures(receipt["controls"]))
            return receipt

        metrics = self._write(delivery, lines, checksum_columns)
        self._refuse_for(delivery, expected.failures(metrics["controls"]))
        added_fields = [
            field.jsonValue()
            for field in lines.schema
            if field.name not in stored_types
        ]
        self._log.add({DELIVERY_COLUMN: delivery, **metrics, "added": added_fields})
        return self._log.latest

    def _write(
        self, delivery: int, lines: DataFrame, checksum_columns: dict[str, Column]
    ) -> dict:
        """Write the lines and return their `controls`, `checksum` and `sale_days`."""
        table = open_monthly_table(
            self._spark, f"{self._lines}/{DELIVERY_COLUMN}={delivery:d}", lines.schema
        )
        # During the write, `mes` holds the partition directory name, so prefer the raw value.
        checksum = content_checksum(
            {**checksum_columns, "mes": coalesce(RAW_PARTITION_COLUMN, "mes")}
        )
        aggregates = [*control_aggregates(lines.columns), checksum]
        if ("fecha_venta", "date") in (
            (name.lower(), dtype) for name, dtype in lines.dtypes
        ):
            month = coalesce("mes", lit(""))
            day = unix_date("fecha_venta")
            month_day = when(
                day.isNotNull(), struct(month.alias("month"), day.alias("day"))
            )
            aggregates.append(
                to_json(sort_array(collect_set(month_day))).alias("sale_days")
            )
        controls = table.replace_all_of(lines, table.partitions(), *aggregates)
        checksum = controls.pop("checksum")
        days = controls.pop("sale_days", None)
        return {
            "controls": controls,
            "checksum": checksum,
            "sale_days": days and _group_days_by_month(days),
        }

    def _folders_holding(self, period: Period) -> Column:
        """Build a partition filter for accepted partitions that may have sales in the period."""
        accepted = self._accepted()
        delivery = col(DELIVERY_COLUMN)
        if not (period.start or period.end):
            return delivery.isin(list(accepted))
        start_offset = (period.start or date.min) - _EPOCH
        end_offset = (period.end or date.max) - _EPOCH
        undated_deliveries = [
            number
            for number, receipt in accepted.items()
            if receipt["sale_days"] is None
        ]
        matching_partitions = [
            f"{number}/{month}"
            for number, receipt in accepted.items()
            for month, days in (receipt["sale_days"] or {}).items()
            if any(start_offset.days <= day <= end_offset.days for day in days)
        ]
        partition_key = concat_ws("/", delivery, coalesce("mes", lit("")))
        return delivery.isin(undated_deliveries) | partition_key.isin(
            matching_partitions
        )

    def _refusal(self, delivery: int, **reasons) -> dict:
        rejection = {DELIVERY_COLUMN: delivery, **reasons}
        if rejection not in self.receipts:
            self._log.add(rejection)
        return rejection

    def _refuse_for(self, delivery: int, failures: list[str]) -> None:
        if failures:
            raise ControlCheckError(self._refusal(delivery, failures=failures))

    def _accepted(self) -> dict[int, dict]:
        return {
            receipt[DELIVERY_COLUMN]: receipt
            for receipt in self.receipts
            if "controls" in receipt
        }

    def _under_known_names(self, lines: DataFrame) -> DataFrame:
        """Match column name casing to the stored schema, drop void columns and add `mes` if absent."""
        names = [
            name.lower()
            for name in (*lines.columns, DELIVERY_COLUMN, RAW_PARTITION_COLUMN)
        ]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise SchemaError(
                f"Repeated or reserved column names: {', '.join(duplicates)}"
            )
        stored_names = {name.lower(): name for name in self.schema.names}
        typed_columns = (name for name, dtype in lines.dtypes if dtype != "void")
        lines = lines.select(
            *(quoted(n).alias(stored_names.get(n.lower(), n)) for n in typed_columns)
        )
        return _add_missing_columns(lines, "mes")


def _group_days_by_month(sale_days: str) -> dict[str, list[int]]:
    """Parse JSON pairs of month partition and epoch day into a list of days per month."""
    days_by_month = defaultdict(list)
    for pair in json.loads(sale_days):
        days_by_month[pair["month"]].append(pair["day"])
    return days_by_month


def _add_missing_columns(lines: DataFrame, *names: str) -> DataFrame:
    """Add any of the named fact columns that are missing, as typed nulls."""
    missing_fields = declared_schema(set(names) - set(map(str.lower, lines.columns)))
    return lines.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def accept_sales_delivery(
    spark: SparkSession,
    source: Source,
    *,
    delivery: PerRun[int] = 1,
    store: str | None = None,
    expected: ControlExpectations = NO_EXPECTATIONS,
) -> DataFrame:
    """Ingest the source's lines as a delivery to the fact table in `store`, evolving its schema.

    The whole delivery is rejected if it changes an existing column's type, doesn't match the
    `expected` totals, or reuses an accepted number for different lines. The result is read back
    from the store and has one row per delivery and month: the line count, the non-null counts of
    `porte` and `glosa`, the number of lines whose net revenue doesn't reconcile, and the totals.
    """
    fact = SchemaEvolvingFact(
        spark, store or new_scratch_path(spark, "delivered-sales")
    )
    fact.offer(delivery, Tables(spark, source).stored(SALES), expected)
    lines = _add_missing_columns(fact.read(), "porte", "glosa")
    non_null_counts = (
        count(name).alias(f"{name}_lines") for name in ("porte", "glosa")
    )
    monthly_totals = lines.groupBy(
        DELIVERY_COLUMN, nullif("mes", lit("")).alias("mes")
    ).agg(
        *control_aggregates(lines.columns),
        *non_null_counts,
        total("porte").alias("porte"),
    )
    count_columns = ("line_count", "porte_lines", "glosa_lines", "mismatched_lines")
    return monthly_totals.select(DELIVERY_COLUMN, "mes", *count_columns, "nr", "porte")
