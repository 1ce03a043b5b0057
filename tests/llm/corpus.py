"""Small synthetic corpora and pure-Python reference implementations of the distributed operators."""

import random
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_data_dir

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = tuple(
    "row key id node digest hash start end label _key _salt _splits a.b".split()
)


def words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    """Generate one line of random words."""
    return " ".join(words(count, seed))


def random_han_text(count: int, seed: int) -> str:
    """Generate a string of random Han characters without spaces."""
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x9000), k=count))
    )


def documents(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with `doc_id` and `text` columns."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_columns`, each with its own name as a literal value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    """Assert that collected rows still have the values set by `with_conflicting_columns`."""
    assert {tuple(row[name] for name in CONFLICTING_COLUMNS) for row in rows} == {
        CONFLICTING_COLUMNS
    }


def read_shared_table(name: str, scale: str = "sf0.01") -> list[dict]:
    """Read a table from the shared dataset as a list of dicts."""
    return pq.read_table(f"{get_data_dir(scale)}/{name}.parquet").to_pylist()


def shingle_set(tokens: list[str], width: int = 5) -> set[tuple]:
    """Return the shingles of `width` tokens. Shorter non-empty input forms a single shingle."""
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each id to its degree and the smallest id in its connected component."""
    neighbors = {node: set() for node in ids}
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    component_ids = {}
    for start in sorted(neighbors):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(neighbors[node])
    return {node: (len(neighbors[node]), component_ids[node]) for node in neighbors}
