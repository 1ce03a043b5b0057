"""Change data capture (CDC) helpers for billing lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from casetally.domain import DOCUMENT_KEY, LINE_KEY
from casetally.operators.joins import join_spread, filter_to_batch_id_ranges
from casetally.operators.masters import get_latest_per_key


def is_delete() -> Column:
    """Return true where the change is a delete. Any other operation is an upsert."""
    return col("operacion") == "D"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest `cambio_id` for each line, regardless of arrival order."""
    return get_latest_per_key(changes, LINE_KEY, "cambio_id")


def filter_changed_lines(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the lines whose key appears in `changes`."""
    candidate_lines = filter_to_batch_id_ranges(lines, changes, DOCUMENT_KEY)
    return join_spread(candidate_lines, changes.select(*LINE_KEY), LINE_KEY, "semi")
