"""Discover single-column and composite foreign keys from a table to its master tables.

Comparing every pair of column combinations is infeasible. Following Zhang et al. (2010), a
candidate must reference a key of the master table, and each of its columns must match individually.
Key discovery runs only on the master tables, so the large table is scanned twice regardless of the
number of keys: once for single columns and once for all candidates together.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, to_json, when

from casetally.functions.columns import all_not_null, quoted, make_unique_name
from casetally.operators.inclusion import find_inclusion_dependencies
from casetally.operators.unique_keys import ApproximateKey, minimal_keys
from casetally.sources.workspace import materialize


@dataclass(frozen=True)
class _ForeignKeyCandidate:
    columns: tuple[str, ...]
    parent: str
    key: ApproximateKey


def foreign_keys(
    child: DataFrame,
    parents: Mapping[str, DataFrame],
    min_containment: float = 0.5,
    allowed_bp: int = 0,
) -> DataFrame:
    """Find the `child_columns` whose value tuples appear in a parent's `parent_columns`.

    The parent columns form a minimal key within the `allowed_bp` tolerance (see `minimal_keys`),
    with `parent_surplus_rows` duplicate rows. Both the tuples and each individual column must reach
    `min_containment`. The counts come from `find_inclusion_dependencies` and exclude tuples that
    contain a null, since a join would never match them.
    """
    child_name = make_unique_name("child", parents)

    def find_child_matches(
        child_df: DataFrame, parent_dfs: Mapping[str, DataFrame]
    ) -> DataFrame:
        matches = find_inclusion_dependencies(
            {child_name: child_df, **parent_dfs}, min_containment
        )
        return matches.filter(col("child_table") == child_name).drop("child_table")

    column_matches = materialize(find_child_matches(child, parents), "matching-columns")
    candidates = dict(
        enumerate(_generate_candidates(column_matches, parents, allowed_bp))
    )
    child_keys = _build_composite_keys(
        child, {i: c.columns for i, c in candidates.items()}
    )
    parent_keys = {
        name: _build_composite_keys(
            df, {i: c.key.columns for i, c in candidates.items() if c.parent == name}
        )
        for name, df in parents.items()
    }
    key_matches = find_child_matches(child_keys, parent_keys).filter(
        col("child_column") == col("parent_column")
    )
    candidate_metadata = child.sparkSession.createDataFrame(
        [
            (str(i), ",".join(c.columns), ",".join(c.key.columns), c.key.surplus_rows)
            for i, c in candidates.items()
        ],
        "child_column string, child_columns string, "
        "parent_columns string, parent_surplus_rows long",
    )
    metadata_columns = (
        "child_columns",
        "parent_table",
        "parent_columns",
        "parent_surplus_rows",
    )
    metric_columns = key_matches.drop(
        "child_column", "parent_table", "parent_column"
    ).columns
    return key_matches.join(candidate_metadata, "child_column").select(
        *metadata_columns, *metric_columns
    )


def _generate_candidates(
    column_matches: DataFrame, parents: Mapping[str, DataFrame], allowed_bp: int
) -> Iterator[_ForeignKeyCandidate]:
    """Yield every one-to-one mapping from a parent key's columns to matching child columns."""
    matches_by_parent = defaultdict(lambda: defaultdict(list))
    # Safe to collect: there is at most one row per column pair.
    for match in sorted(column_matches.collect()):
        matches_by_parent[match.parent_table][match.parent_column].append(
            match.child_column
        )
    for parent, parent_to_child_columns in matches_by_parent.items():
        for key in minimal_keys(
            parents[parent], sorted(parent_to_child_columns), [allowed_bp]
        ):
            for columns in product(*map(parent_to_child_columns.get, key.columns)):
                if len(set(columns)) == len(columns):
                    yield _ForeignKeyCandidate(columns, parent, key)


def _build_composite_keys(
    df: DataFrame, columns_by_candidate: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Build one string key column per candidate, which is null if any of its columns is null."""
    composite_keys = []
    for candidate_id, columns in columns_by_candidate.items():
        serialized_key = to_json(
            array(*(quoted(name).cast("string") for name in columns))
        )
        composite_keys.append(
            when(all_not_null(*columns), serialized_key).alias(str(candidate_id))
        )
    return df.select(*composite_keys)
