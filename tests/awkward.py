"""Small edge-case tables with many nulls, ties, duplicates, boundary dates and confusable strings.

All data here is synthetic, including the misspellings and malformed lines.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from casetally import domain

HOT_CUSTOMER = 7
CUSTOMER_IDS = [*range(-2, 22), 2**62]
MATERIAL_IDS = [-5, 0, 2, 9, 10, 11, 12, 13, 14, 15, 16, 17, 100, 2**40]
# The last two sort one way by code point and the other way in UTF-16.
LABELS = ["A", "A", "B", "B", "a", "A ", "", "\N{FULLWIDTH TILDE}", "\N{BEER MUG}"]
DIVISIONS = ["PE Dir Centro Orient"] * 5 + ["Sur", "Sur", "pe dir centro orient", ""]
MOVEMENTS = ["Venta"] * 16 + [domain.CREDIT_NOTE] * 3
MOVEMENTS += ["VENTA", "Nota De Cre\N{COMBINING ACUTE ACCENT}dito"]
NAMES = [
    "Bar Ñu",
    " bar  ñu ",
    "BAR N\N{COMBINING TILDE}U",
    "Bar Nu",
    "Bar Ñus",
    "ar ñu",
    "Bar uÑ",
]
NAMES += [" ", "x", "\N{BEER MUG}", "Bar Ñ\N{BEER MUG}"]
MALFORMED_MONTHS = [
    "",
    "2026-08",
    "202608 ",
    "0202608",
    "20261",
    "a/b=c",
    "%41",
    "null",
]
BOUNDARY_DATES = [
    date.fromisoformat(text)
    for text in (
        "2024-02-29 2024-12-31 2025-01-01 2025-09-07 2025-09-30 2025-10-01 2025-12-31 2026-01-01 "
        "2026-04-03 2026-04-04 2026-06-30 2026-07-01 2026-09-06 2026-09-30 2026-10-01 2026-12-29 "
        "2026-12-30 2026-12-31 2027-01-01 2027-01-15 2027-01-16 1969-12-31"
    ).split()
]
AMOUNTS = [
    Decimal(text)
    for text in "0 1 1 2 2 3 0.5 0.0001 0.01 20 20000 -1 -3 77.7777".split()
]


class RandomDataGenerator(random.Random):
    def maybe(self, values, null_probability=0.08):
        """Return a random element of `values`, or None with probability `null_probability`."""
        return None if self.random() < null_probability else self.choice(values)

    def with_copies(self, rows):
        """Return the rows shuffled, with some of them duplicated."""
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _random_line(rng: RandomDataGenerator) -> dict:
    gap = timedelta(rng.choice([0, 1, 27, 28, 29, 30, 31, 60, 61, 89, 90, 91, 365]))
    sale_date = rng.choice([rng.choice(BOUNDARY_DATES), date(2026, 8, 10) - gap])
    load_delay = timedelta(days=rng.choice([0, 1, 1, 2, 62]), hours=rng.choice([0, 23]))
    row = {
        "numero_documento_venta": rng.choice(
            [rng.randrange(-3, 60), rng.randrange(400)]
        ),
        "posicion_venta": rng.randrange(6),
        "cliente_id": HOT_CUSTOMER if rng.random() < 1 / 3 else rng.maybe(CUSTOMER_IDS),
        "material_id": rng.maybe(MATERIAL_IDS[:5] * 9 + MATERIAL_IDS),
        "fecha_venta": rng.maybe([sale_date]),
        "mes": rng.maybe([f"{sale_date:%Y%m}"] * 60 + MALFORMED_MONTHS),
        "anomes": rng.maybe([f"{sale_date:%Y%m}"] * 9 + [""]),
        "semana": rng.maybe([1, 53]),
        "semana_dia": rng.maybe([1, 7]),
        "indicadores_comerciales": rng.maybe([1] * 20 + [0, 2], 0.04),
        "agrupador": rng.maybe(MOVEMENTS, 0.04),
        "estratificacion": rng.maybe(
            [*domain.BEVERAGES, "Cervezas", "Cervezas ", "Envases"]
        ),
        "estado_venta": rng.maybe(["Liquidado", "Pendiente", "Anulado", "anulado"]),
        "clase_venta": rng.maybe(
            "ZPP1 ZPO1 ZPO3 ZPO6 ZPO7 ZPOB BKNC zpo1 ZZZZ".split()
        ),
        "unidad_negocio_revenue_1yp": rng.maybe(LABELS),
        "glosa": rng.maybe(['a "remark"\nin two lines'], 0.9),
        "fecha_carga": datetime.combine(sale_date, datetime.min.time()) + load_delay,
    }
    for division_column, area_column in domain.STORED_TERRITORY_COLUMNS.values():
        row |= {
            division_column: rng.maybe(DIVISIONS),
            area_column: rng.maybe(LABELS[:5]),
        }
    measures = (
        *domain.VOLUME_COLUMNS,
        *domain.REVENUE_COLUMNS,
        *domain.DISCOUNT_COLUMNS,
        *domain.COST_COLUMNS,
        "ptr",
    )
    row |= {
        name: rng.maybe(AMOUNTS) for name in (*measures, *domain.INVOICE_AMOUNT_COLUMNS)
    }
    revenue_components = [row["gsi"], row["excise"], row["descuento"]]
    if None not in revenue_components and rng.random() < 0.5:
        row["nr"] = sum(revenue_components) + Decimal(
            rng.choice(["0", "0.01", "-0.0101"])
        )
    return row


def _random_change(rng: RandomDataGenerator, change_id: int) -> dict:
    row = {
        **_random_line(rng),
        "cambio_id": change_id,
        "operacion": rng.choice("IUUDDd"),
    }
    return {**row, "numero_documento_venta": rng.choice([rng.randrange(25), 10**12])}


def _customer(rng: RandomDataGenerator, customer_id: int, month: str) -> dict:
    label_columns = "zona_venta centro unidad_negocio_revenue_volumen_meta".split()
    return {
        "cliente_id": customer_id,
        "mes": month,
        "direccion": rng.maybe(DIVISIONS),
        "gerencia": rng.maybe(LABELS[:3]),
        "canal": rng.maybe(LABELS[:3]),
        "estado": rng.maybe(["Activo", "Activo", "Activo", "activo", "Baja"]),
        "fecha_alta": rng.maybe(BOUNDARY_DATES),
        "fecha_baja": rng.maybe(BOUNDARY_DATES, 0.5),
        "linea_credito": rng.maybe(AMOUNTS),
        **{
            name: rng.maybe([f"Z{customer_id // 3}"] * 90 + LABELS)
            for name in label_columns
        },
    }


def _random_customer_details(rng: RandomDataGenerator) -> dict:
    label_columns = (
        "supervisor vendedor segmento departamento club_b kkaa_cadena".split()
    )
    return {
        "nombre": rng.maybe(NAMES),
        "cxc_liq_perc": rng.maybe(AMOUNTS),
        "cxc_envase": rng.maybe(AMOUNTS),
        "distrito": rng.maybe(["Centro"] * 6 + ["centro"]),
        **{name: rng.maybe(LABELS) for name in label_columns},
    }


def _random_sku(rng: RandomDataGenerator) -> dict:
    label_columns = "marca marca_gpa pack agrupador_sku agrupador_tipo_2_0 price_segment_obppc".split()
    label_columns += ["agrupador_c_nc", "premium_inno"]
    return {
        "sku": rng.maybe([*MATERIAL_IDS[1:], 999]),
        "kpi_premium": rng.maybe(["Premium", "Core", "premium"]),
        "ms_ss": rng.maybe(["MS", "SS", "MS "]),
        "categoria": rng.maybe(["Cervezas", "Agua"]),
        "innovacion": rng.maybe(["Si", "No", "Sí"]),
        **{name: rng.maybe(LABELS, 0.25) for name in label_columns},
    }


def _make_material_row(rng: RandomDataGenerator, material_id: int) -> dict:
    label_columns = ("nombre", "marca", "pack", "familia", "tipo_envase")
    return {
        "material_id": material_id,
        "estratificacion": rng.maybe(["Cervezas", "Agua"], 0.2),
        "unidades_caja": rng.maybe([0, 1, 100]),
        "volumen": rng.maybe(AMOUNTS[:6]),
        **{name: rng.maybe(LABELS) for name in label_columns},
    }


def _make_extract_line(rng: RandomDataGenerator, line_id: int) -> dict:
    fields = (
        f"{rng.randrange(9)}|10|7|2|1|2027-0{rng.randint(1, 2)}-28|Sur|A|B|Venta|Agua"
    )
    fields = [*fields.split("|"), *["1.5"] * 7]
    edge_case_values = [
        *(
            "",
            " ",
            " 10 ",
            "010",
            "1.50",
            "-0",
            "+1",
            "1.",
            ".5",
            "1,5",
            "1-",
            "1e3",
            "1.00000",
        ),
        *(
            "\t1",
            "1\n",
            "\N{ARABIC-INDIC DIGIT ONE}",
            '"1"',
            "1|1",
            "9" * 9,
            "9" * 10,
            "9" * 14,
        ),
        *("9" * 15, "9" * 18, "9" * 19),
    ]
    edge_case_dates = [
        "2027-02-29",
        "2028-02-29",
        "1899-12-31",
        "1900-01-01",
        "2027-1-05",
        "2027-01",
        "",
    ]
    if rng.random() < 0.7:
        field_index = rng.choice([*range(18), 0, 1, 5, 5])
        fields[field_index] = rng.choice(
            edge_case_dates if field_index == 5 else edge_case_values
        )
    text = rng.maybe(
        ["|".join(fields)] * 20 + ["", "|" * 17, "|".join(fields[1:])], 0.02
    )
    file_name = rng.choice(["one.txt", "two.txt", "", "a/b.txt"])
    return {
        "linea_id": line_id,
        "archivo": file_name,
        "recibido_en": "2027-03-01",
        "texto": text,
    }


def _make_upload_lines(rng: RandomDataGenerator) -> list[dict]:
    header = "sku,marca,marca_gpa,pack,Agrupador (Sku),Agrupador (Tipo 2.0),kpi_premium,ms_ss"
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    headers = {1: header, 2: bom + header, 3: header + " ", 4: 2 * bom + header}
    brands = [
        *LABELS,
        '"A, ""B"""',
        '" B "',
        ' "A"',
        '"A" ',
        'A"B',
        '"A',
        '"A\nB"',
        "A\nB",
        '""',
    ]
    rows = []
    for upload_id, header_line in headers.items():
        lines = [header_line, None, ""]
        for sku in rng.choices(MATERIAL_IDS, k=30):
            sku_field = rng.choice([sku, sku, sku, f" 0{sku}", f'"{sku}"', f"{sku}.0"])
            lines.append(
                f"{sku_field},{rng.choice(brands)}"
                + ",x" * rng.choice([6] * 8 + [5, 7])
            )
        rows += [
            {
                "carga_id": upload_id,
                "numero_linea": line_number,
                "texto": text,
                "subido_en": "2027-01-01",
            }
            for line_number, text in enumerate(lines, 1)
        ]
    return [{**row, "linea_id": line_id} for line_id, row in enumerate(rows)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all eight tables, with only the kinds of duplicate keys that real data can have."""
    rng = RandomDataGenerator(seed)
    months = [
        "202412",
        "202501",
        "202508",
        "202512",
        "202606",
        "202607",
        "202608",
        "20269",
        "",
    ]
    return {
        "dm_venta": rng.with_copies([_random_line(rng) for _ in range(1500)]),
        "cambio_venta": rng.with_copies(
            [_random_change(rng, change_id) for change_id in range(-5, 200)]
        ),
        "extracto_venta": [
            _make_extract_line(rng, line_id) for line_id in rng.sample(range(900), 500)
        ],
        "dm_cliente": rng.with_copies(
            [
                _customer(rng, customer_id, month) | _random_customer_details(rng)
                for customer_id in [*CUSTOMER_IDS[3:], *range(30, 45)]
                for month in rng.sample(months, rng.choice([1, 1, 2]))
            ]
        ),
        "dm_cliente_mensual": rng.with_copies(
            [
                _customer(rng, customer_id, month)
                for customer_id in CUSTOMER_IDS[2:]
                for month in rng.sample(months, rng.randint(1, 8))
            ]
        ),
        "dm_material": [
            _make_material_row(rng, material_id)
            for material_id in MATERIAL_IDS
            if material_id != 2
        ],
        "revenue_maestro_sku": rng.with_copies([_random_sku(rng) for _ in range(22)]),
        "carga_sku": _make_upload_lines(rng),
    }
