"""Structured Streaming jobs that process a table incrementally.

Each job processes all available input, updates its tables in `store`, and returns them. Rerun it
with the same store to resume after an interruption or to ingest new rows. Late data is always
accepted, so there are no watermarks. Sources must be append-only: a rewritten one is rejected.
"""

from casetally.streaming.changes import (
    stream_billing_changes,
    stream_corrected_daily_totals,
)
from casetally.streaming.sales import stream_buying_spells, stream_weekly_volume

__all__ = [
    "stream_billing_changes",
    "stream_buying_spells",
    "stream_corrected_daily_totals",
    "stream_weekly_volume",
]
