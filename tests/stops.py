"""Fault injection helpers for testing that a rerun recovers from a failed job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest


@contextmanager
def stopped_after(owner: type, method: str, calls: int = 1) -> Iterator[None]:
    """Inject a failure after the method's `calls`-th call and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise RuntimeError("simulated stop")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(owner, method, failing_wrapper)
        yield


def files_by_partition(table_path: Path) -> dict[str, set[str]]:
    """Return the Parquet file names in each partition directory of a table."""
    return {
        part.name: {file.name for file in part.glob("*.parquet")}
        for part in table_path.glob("*=*")
    }


def get_rewritten_partitions(before: dict[str, set[str]], table_path: Path) -> set[str]:
    """Return the partitions whose file names differ from the `before` listing."""
    after = files_by_partition(table_path)
    return {name for name in before | after if before.get(name) != after.get(name)}
