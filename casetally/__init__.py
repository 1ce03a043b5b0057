"""Spark jobs for commercial analytics on a beverage distributor's billing data."""

from casetally.operators.filters import Scope
from casetally.session import build_session
from casetally.sources.period import Period
from casetally.sources.tables import Tables
from casetally.sources.workspace import scratch_tables

__all__ = ["Period", "Scope", "Tables", "build_session", "scratch_tables"]
