"""Registry of the library's jobs."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from casetally import streaming
from casetally.plans import (
    audits,
    customers,
    estimates,
    extracts,
    models,
    pricing,
    products,
    reports,
    territory,
    upkeep,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    reports,
    extracts,
    territory,
    pricing,
    customers,
    products,
    audits,
    estimates,
    models,
    upkeep,
    streaming,
)

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default options, or None if absent."""
    if not (package := inspect.getmodule(job).__package__):
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
