"""Test raw text parsing jobs against line-by-line reference parsers in plain Python."""

import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from casetally.plans.products import check_sku_upload, sku_reclassification_impact
from casetally.plans.upkeep import load_billing_extract
from tests.builders import read_rows
from tests.support import assert_rows_equal, connect_duckdb

HEADER = (
    "sku,marca,marca_gpa,pack,Agrupador (Sku),Agrupador (Tipo 2.0),kpi_premium,ms_ss"
)


def whole_number(text: str, max_digits: int = 18) -> int:
    if not (text.isascii() and text.isdigit() and len(text) <= max_digits):
        raise ValueError(text)
    return int(text)


def small_number(text: str) -> int:
    return whole_number(text, 9)


def amount(text: str) -> Decimal:
    integer_part, point, fractional_part = text.removeprefix("-").partition(".")
    whole_number(integer_part, 14)
    if point:
        whole_number(fractional_part, 4)
    return Decimal(text)


def day(text: str) -> date:
    value = date.fromisoformat(text)
    if value.isoformat() != text or value.year < 1900:
        raise ValueError(text)
    return value


FIELD_PARSERS = [
    whole_number,
    small_number,
    whole_number,
    whole_number,
    small_number,
    day,
]
FIELD_PARSERS += [str] * 5 + [amount] * 7


def parse_extract_line(text: str | None) -> tuple[str, tuple | None]:
    fields = [field.strip(" ") for field in (text or "").split("|")]
    if len(fields) != len(FIELD_PARSERS):
        return "malformed", None
    try:
        values = tuple(
            parse(field) if field else None
            for parse, field in zip(FIELD_PARSERS, fields)
        )
    except ValueError:
        return "bad_value", None
    return ("missing_key", None) if None in (*values[:2], values[5]) else ("ok", values)


def test_billing_extract(session, folder):
    expected, seen = [], set()
    for raw_row in sorted(
        read_rows(folder, "extracto_venta"), key=lambda row: row["linea_id"]
    ):
        status, values = parse_extract_line(raw_row["texto"])
        if status == "ok" and values in seen:
            status = "repeat"
        seen.add(values)
        output_values = (
            (*values, f"{values[5]:%Y%m}") if status == "ok" else [None] * 19
        )
        expected.append(
            (raw_row["linea_id"], raw_row["archivo"], status, *output_values)
        )
    assert len(Counter(row[2] for row in expected)) == 5
    assert_rows_equal(load_billing_extract(session, folder), expected)


def parse_csv_record(text: str) -> list[str | None] | None:
    """Split a strict CSV record on commas outside quotes, returning None if it is malformed."""
    tokens = []
    for token in text.split(","):
        if tokens and tokens[-1].count('"') % 2:
            tokens[-1] += "," + token
        else:
            tokens.append(token)
    fields = []
    for token in tokens:
        is_quoted = len(token) > 1 and token[0] == token[-1] == '"'
        if (
            '"' in token[1:-1].replace('""', "")
            if is_quoted
            else re.search('["\r\n]', token)
        ):
            return None
        fields.append(
            (token[1:-1].replace('""', '"') if is_quoted else token).strip(" ") or None
        )
    return fields


@pytest.fixture
def upload(folder) -> list[tuple]:
    """Return (upload ID, line number, status, SKU, brand, pack) rows of the latest valid upload."""
    rows = read_rows(folder, "carga_sku")
    headers = (HEADER, "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER)
    latest_id = max(
        r["carga_id"] for r in rows if r["numero_linea"] == 1 and r["texto"] in headers
    )

    def parse_line(text: str | None) -> tuple:
        fields = parse_csv_record(text or "")
        if fields is None or len(fields) != 8:
            return "malformed", None, None, None
        try:
            return "ok", whole_number(fields[0] or ""), fields[1], fields[3]
        except ValueError:
            return "bad_sku", None, fields[1], fields[3]

    data_rows = [
        row for row in rows if row["carga_id"] == latest_id and row["numero_linea"] != 1
    ]
    return [
        (latest_id, row["numero_linea"], *parse_line(row["texto"])) for row in data_rows
    ]


@pytest.fixture
def billed(folder) -> dict[int, tuple]:
    """Return the current brand, line count, volume and revenue of each billed product."""
    cursor = connect_duckdb(folder).execute("""
        SELECT material_id, (SELECT min(marca) FROM revenue_maestro_sku WHERE sku = material_id),
            count(*), sum(hl), sum(nr)
        FROM dm_venta WHERE indicadores_comerciales = 1 AND material_id IS NOT NULL
        GROUP BY material_id
        """)
    return {product: rest for product, *rest in cursor.fetchall()}


def test_upload_validation(session, folder, upload, billed):
    expected = [(*row, *billed.get(row[3], (None, 0, None))[1:3]) for row in upload]
    assert {row[2] for row in expected} == {"ok", "bad_sku", "malformed"}
    assert_rows_equal(check_sku_upload(session, folder), expected)


def test_reclassification_impact(session, folder, upload, billed):
    expected = []
    for product, (old_brand, *totals) in billed.items():
        new_brand = min(
            (row[4] for row in upload if row[3] == product and row[4]), default=None
        )
        if new_brand != old_brand:
            expected.append((product, old_brand, new_brand, *totals))
    assert expected
    assert_rows_equal(sku_reclassification_impact(session, folder), expected)
