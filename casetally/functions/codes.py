"""Predicates and mappings for the business codes on a billing line."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from casetally.domain import CREDIT_NOTE, DOCUMENT_CLASSES, SALE
from casetally.functions.columns import ColumnOrName, as_column


def is_official() -> Column:
    """Return whether the line is included in the official commercial figures."""
    return col("indicadores_comerciales") == 1


def is_sale() -> Column:
    """Return whether the line is a regular sale rather than a credit note, gift or exchange."""
    return col("agrupador") == SALE


def is_credit_note() -> Column:
    """Return whether the line is a credit note, which reverses an earlier sale."""
    return col("agrupador") == CREDIT_NOTE


def classify_document_type(code: ColumnOrName = "clase_venta") -> Column:
    """Map a document type code to its business class, or 'unknown' if it is null or unmapped."""
    matches = (
        when(as_column(code).isin(*codes), name)
        for name, codes in DOCUMENT_CLASSES.items()
    )
    return coalesce(*matches, lit("unknown"))
