"""Domain constants for the billing star schema: business codes, keys and column groups."""

# Movement types in `agrupador` (not exhaustive). Credit notes are stored with reversed signs.
SALE = "Venta"
CREDIT_NOTE = "Nota De Crédito"

# Beverage categories in `estratificacion`.
BEVERAGES = ("Cervezas", "Licores", "Ready To Drink", "Gaseosas", "Agua", "Maltas")

# Document type codes in `clase_venta`, by business class.
DOCUMENT_CLASSES = {
    "presale": ("ZPP1",),
    "sales_order": ("ZPP3",),
    "gift": ("ZPO1", "ZPO3"),
    "presale_exchange": ("ZPO6",),
    "sale_exchange": ("ZPO7",),
    "office_order": ("ZPPV", "ZPOB"),
    "edi": ("ZPP5",),
    "credit_note": ("ZPD1", "ZPD3", "ZPD5", "ZPD6", "BKNC", "ZPDF", "ZPDB"),
}

# Document and line number form a billing line's business key. It is not unique: duplicates occur.
DOCUMENT_KEY = "numero_documento_venta"
LINE_KEY = (DOCUMENT_KEY, "posicion_venta")

# Additive measures of the fact table. `ptr` and `ptc` are per-case prices, so they are excluded.
VOLUME_COLUMNS = ("hl", "caja_fisica", "caja_equivalente")
REVENUE_COLUMNS = ("gsi", "excise", "descuento", "nr")
DISCOUNT_COLUMNS = ("descuento_canal", "descuento_promocion", "descuento_combo")
COST_COLUMNS = ("porte", "vic", "vlc", "maco")
INVOICE_AMOUNT_COLUMNS = (
    "subtotal",
    "valor_venta",
    "valor_neto",
    "isc",
    "igv",
    "total",
)

# Division and area columns for each territory attribution method. The first three pairs are
# stored on the billing line; the current pair is joined from the customer master.
STORED_TERRITORY_COLUMNS = {
    "at_sale": ("direccion", "gerencia"),
    "historia": ("direccion_historia", "gerencia_historia"),
    "venta": ("direccion_venta", "gerencia_venta"),
}
TERRITORY_COLUMNS = {
    **STORED_TERRITORY_COLUMNS,
    "current": ("cliente_direccion", "cliente_gerencia"),
}
