"""Discovery of minimal exact and approximate unique keys by searching the lattice of column sets.

A column set's *surplus* is its duplicate count: the row count minus the number of distinct value
combinations. Adding a column never increases it. The search therefore proceeds level by level and
prunes the supersets of a key, and an exact count that rules out a set also rules out its subsets.

An exact count shuffles a hash of every row, and then the values behind the duplicate hashes. A
sketch shuffles only a sample of the hashes. Sketches are used to skip likely non-keys, and only the
maximal non-keys are then verified, counting just enough values to rule them out. Results never
depend on an estimate: if one proves wrong, the search is rerun with the exact count.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from casetally.functions.columns import ColumnOrName, comparable, fingerprint, quoted
from casetally.operators.joins import join_small_lookup, join_spread, bloom_prefilter
from casetally.sources.schemas import require_columns
from casetally.sources.workspace import materialize, scratch_tables

BASIS_POINTS = 10_000
MAX_COLUMNS = 63
# Number of column sets evaluated per table scan, which bounds the size of each shuffle.
SETS_PER_PASS = 32
# A sketch samples up to about 2**16 values, so its distinct count has a standard error of 0.4% of
# the row count. The margin is three standard errors.
_SKETCH_BITS = 16
_SKETCH_ERROR_MARGIN = 0.012
# To rule out a set, sample enough values that the expected surplus is this multiple of the limit.
_VERIFICATION_FACTOR = 1.5

# Indices into the caller's list of candidate columns.
ColumnSet = frozenset[int]


@dataclass(frozen=True)
class ApproximateKey:
    """A minimal column set whose surplus is at most `allowed_bp` basis points of the row count.

    `repeated_values` is the number of key values that occur in more than one row.
    """

    allowed_bp: int
    columns: tuple[str, ...]
    row_count: int
    surplus_rows: int
    repeated_values: int


@scratch_tables()
def minimal_keys(
    table: DataFrame, columns: Sequence[str], allowances_bp: Collection[int] = (0,)
) -> list[ApproximateKey]:
    """Find all minimal keys among `columns` for each duplicate tolerance in `allowances_bp`.

    Exact duplicate rows count once, and null is treated as a regular value. An empty table has no
    keys. The cost can double with each additional column, so pass only plausible candidates.
    """
    columns = list(dict.fromkeys(columns))
    if not 1 <= len(columns) <= MAX_COLUMNS:
        raise ValueError(f"Give from 1 to {MAX_COLUMNS} candidate columns")
    if not all(0 <= allowed_bp <= BASIS_POINTS for allowed_bp in allowances_bp):
        raise ValueError(f"An allowance is in basis points, from 0 to {BASIS_POINTS}")
    lattice = _KeyLattice(_deduplicate_rows(table, columns))
    results = []
    for allowed_bp in sorted(set(allowances_bp), reverse=True):
        for key in lattice.keys_within(allowed_bp * lattice.row_count // BASIS_POINTS):
            key_columns = tuple(columns[i] for i in sorted(key))
            results.append(
                ApproximateKey(
                    allowed_bp, key_columns, lattice.row_count, *lattice.counts[key]
                )
            )
    return results


def find_key_violations(table: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """For each approximate key, report the other columns that differ among rows sharing a key value.

    `differing_values` counts the key's `repeated_values` whose rows differ in the column. Adding
    the column to the key would reduce `surplus_rows` to `surplus_with_column`. Rows are counted as
    in `minimal_keys`. All columns are evaluated at once, on the colliding rows only. Each is
    compared with a reference row for its key value, and only the differing cells are counted.
    """
    colliding_df = _find_colliding_cells(table, keys)
    groups_df = colliding_df.groupBy("key", "value").agg(
        (count("*") - 1).alias("surplus"), F.min("cells").alias("first")
    )
    groups_df = materialize(groups_df.filter(col("surplus") > 0), "groups")
    totals_df = groups_df.groupBy("key").agg(
        count("*").alias("repeated_values"), F.sum("surplus").alias("surplus_rows")
    )
    gains_df = (
        join_spread(colliding_df, groups_df, ["key", "value"], "inner")
        .select("key", "value", "first", posexplode("cells").alias("column", "cell"))
        .filter(col("cell") != col("first")[col("column")])
        .groupBy("key", "value", "column")
        .agg(count_distinct("cell").alias("gain"))
        .groupBy("key", "column")
        .agg(count("*").alias("differing_values"), F.sum("gain").alias("gain"))
    )
    key_names = lit([",".join(key) for key in keys]).cast("array<string>")
    return gains_df.join(totals_df, "key").select(
        key_names[col("key")].alias("key_columns"),
        lit(table.columns)[col("column")].alias("column_name"),
        "repeated_values",
        "differing_values",
        "surplus_rows",
        (col("surplus_rows") - col("gain")).alias("surplus_with_column"),
    )


def _find_colliding_cells(table: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """For each `key`, return the hashed `cells` of distinct rows that share a `value` hash.

    Non-colliding rows are prefiltered before the join, which might otherwise shuffle their cells.
    """
    require_columns(table, [name for key in keys for name in key], "the table")
    key_hashes = array(*map(_hash_128, keys)).cast("array<struct<h0: long, h1: long>>")
    cell_hashes = array(*(fingerprint(comparable(field)) for field in table.schema))
    keyed_df = (
        table.select(key_hashes.alias("values"), cell_hashes.alias("cells"))
        .withColumn("row", xxhash64("cells"))
        .select(posexplode("values").alias("key", "value"), "row", "cells")
        .withColumn("hash", xxhash64("key", "value"))
    )
    hashes_df = keyed_df.groupBy("hash").agg(
        (F.min("row") < F.max("row")).alias("repeats")
    )
    duplicates_df = materialize(hashes_df.filter("repeats").drop("repeats"), "repeated")
    colliding_df = join_small_lookup(
        bloom_prefilter(keyed_df, duplicates_df, ["hash"]),
        duplicates_df,
        ["hash"],
        "semi",
    )
    return materialize(colliding_df.drop("hash").distinct(), "colliding-cells")


def _hash_128(columns: Sequence[ColumnOrName]) -> Column:
    return struct(
        *(fingerprint(*columns, seed=seed).alias(f"h{seed}") for seed in (0, 1))
    )


def _deduplicate_rows(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate rows, shuffling only the candidate columns and a 128-bit hash of the full row."""
    require_columns(table, columns, "the table")
    candidates = [quoted(name).alias(f"c{i}") for i, name in enumerate(columns)]
    row_hash = _hash_128(list(map(comparable, table.schema)))
    return materialize(
        table.select(*candidates, row_hash.alias("identity")).distinct(), "rows"
    )


def _batch_candidates(candidates: Collection[ColumnSet]) -> Iterator[list[ColumnSet]]:
    sorted_sets = sorted(candidates, key=sorted)
    return (
        sorted_sets[i : i + SETS_PER_PASS]
        for i in range(0, len(sorted_sets), SETS_PER_PASS)
    )


def _hash_column_sets(
    rows: DataFrame, fractions: Mapping[ColumnSet, float]
) -> DataFrame:
    """Emit each row once per column set, with the set's `number` and the `hash` of its values.

    Each set is sampled by hash at the given fraction, so rows with equal values are kept or dropped
    together. Each column is hashed once, however many sets contain it.
    """
    cell_hashes = {
        f"h{i}": fingerprint(f"c{i}", seed=i) for i in ColumnSet().union(*fractions)
    }
    set_hashes = (expr(" ^ ".join(f"h{i}" for i in col_set)) for col_set in fractions)
    thresholds = lit([fraction * 2.0**32 for fraction in fractions.values()])
    return (
        rows.withColumns(cell_hashes)
        .select(*rows.columns, posexplode(array(*set_hashes)).alias("number", "hash"))
        .filter(shiftrightunsigned("hash", 32) < thresholds[col("number")])
    )


def _count_duplicates(
    rows: DataFrame, value_columns: Sequence[ColumnOrName]
) -> dict[int, Row]:
    """Count distinct values (`different`), `repeated` values and `surplus` rows per set `number`."""
    totals_df = (
        rows.groupBy("number", *value_columns)
        .agg(count("*").alias("rows"))
        .groupBy("number")
        .agg(
            count("*").alias("different"),
            count_if(col("rows") > 1).alias("repeated"),
            F.sum(col("rows") - 1).alias("surplus"),
        )
    )
    zero_counts = Row(different=0, repeated=0, surplus=0)
    return defaultdict(
        lambda: zero_counts, {row.number: row for row in totals_df.collect()}
    )


def _search_levelwise(
    all_columns: ColumnSet, select_keys: Callable[[set[ColumnSet]], set[ColumnSet]]
) -> tuple[list[ColumnSet], list[ColumnSet]]:
    """Return the minimal keys and maximal non-keys, evaluating one lattice level at a time."""
    min_keys, max_non_keys, non_keys = [], [], {ColumnSet()}
    while non_keys:
        supersets = {
            col_set | {i} for col_set in non_keys for i in all_columns - col_set
        }
        level = {
            col_set
            for col_set in supersets
            if all(col_set - {i} in non_keys for i in col_set)
        }
        keys = select_keys(level)
        min_keys += sorted(keys, key=sorted)
        max_non_keys += non_keys - {
            col_set - {i} for col_set in level - keys for i in col_set
        }
        non_keys = level - keys
    return min_keys, list(filter(None, max_non_keys))


class _KeyLattice:
    """Key search state that caches each column set's surplus. Query limits in descending order."""

    def __init__(self, rows: DataFrame):
        self.row_count = rows.count()
        # Exact (surplus, repeated values) for each fully counted set.
        self.counts: dict[ColumnSet, tuple[int, int]] = {}
        # Proven lower bound on each set's surplus, from a partial or full count.
        self._floors: dict[ColumnSet, int] = {}
        # For each fully counted set, a DataFrame containing its duplicate hashes.
        self._repeated: dict[ColumnSet, DataFrame] = {}
        self._everything = ColumnSet(range(len(rows.columns) - 1))
        self._looser_keys: list[ColumnSet] | None = None
        self._focus_on(rows, self.row_count)

    def keys_within(self, limit: int) -> list[ColumnSet]:
        """Return the minimal column sets with a surplus of at most `limit`."""
        self._count([self._everything])
        if not self.row_count or self._is_ruled_out(self._everything, limit):
            return []
        if self._looser_keys:
            self._keep_colliding_rows(self._looser_keys)
        while True:
            keys, non_keys = _search_levelwise(
                self._everything, lambda level: self._qualifying(level, limit)
            )
            self._refute(
                [
                    col_set
                    for col_set in non_keys
                    if not self._is_ruled_out(col_set, limit)
                ],
                limit,
            )
            unverified = [
                col_set
                for col_set in non_keys
                if not self._is_ruled_out(col_set, limit)
            ]
            self._count(unverified)
            if all(self.counts[col_set][0] > limit for col_set in unverified):
                self._looser_keys = keys
                return keys

    def _focus_on(self, rows: DataFrame, size: int) -> None:
        self._rows, self._size = rows, size
        self._estimates: dict[ColumnSet, int] = {}

    def _keep_colliding_rows(self, keys: list[ColumnSet]) -> None:
        """Drop rows that are unique under every key, as they are also unique under any superset."""
        duplicate_dfs = dict.fromkeys(self._repeated[key] for key in keys)
        duplicates_df = reduce(lambda acc, df: acc.union(df), duplicate_dfs)
        hashed_df = bloom_prefilter(
            _hash_column_sets(self._rows, dict.fromkeys(keys, 1)),
            duplicates_df,
            ["hash"],
        )
        colliding_df = materialize(
            hashed_df.select(self._rows.columns).distinct(), "colliding-rows"
        )
        self._focus_on(colliding_df, colliding_df.count())

    def _qualifying(self, level: set[ColumnSet], limit: int) -> set[ColumnSet]:
        candidates = {
            col_set for col_set in level if not self._is_ruled_out(col_set, limit)
        }
        uncounted = candidates - self.counts.keys()
        self._estimate(uncounted - self._estimates.keys())
        self._count(
            [col_set for col_set in uncounted if self._estimates[col_set] <= limit]
        )
        return {
            col_set
            for col_set in candidates & self.counts.keys()
            if self.counts[col_set][0] <= limit
        }

    def _is_ruled_out(self, candidate: ColumnSet, limit: int) -> bool:
        if self._looser_keys and not any(key <= candidate for key in self._looser_keys):
            return True
        return any(
            candidate <= col_set and lower_bound > limit
            for col_set, lower_bound in self._floors.items()
        )

    def _estimate(self, candidates: Collection[ColumnSet]) -> None:
        """Estimate each set's surplus from a sample of its values, each with all of its rows.

        A sample may miss a few heavy hitters, but their surplus then shows as a low distinct count.
        """
        fraction = min(1, 2**_SKETCH_BITS / max(self._size, 1))
        for batch in _batch_candidates(candidates):
            samples = _count_duplicates(
                _hash_column_sets(self._rows, dict.fromkeys(batch, fraction)), ["hash"]
            )
            for set_index, col_set in enumerate(batch):
                distinct_shortfall = (1 - _SKETCH_ERROR_MARGIN) * self._size - samples[
                    set_index
                ].different / fraction
                self._estimates[col_set] = round(
                    max(samples[set_index].surplus / fraction, distinct_shortfall)
                )

    def _refute(self, candidates: Collection[ColumnSet], limit: int) -> None:
        """Try to prove that each set's surplus exceeds `limit` from only a sample of its values."""
        target_surplus = _VERIFICATION_FACTOR * (limit + 1)
        for batch in _batch_candidates(candidates):
            self._count_shares(
                {
                    col_set: min(1, target_surplus / self._estimates[col_set])
                    for col_set in batch
                }
            )

    def _count(self, candidates: Collection[ColumnSet]) -> None:
        for batch in _batch_candidates(set(candidates) - self.counts.keys()):
            self._count_shares(dict.fromkeys(batch, 1))

    def _count_shares(self, fractions: Mapping[ColumnSet, float]) -> None:
        """Count a fraction of each set's values exactly. Hashes only filter out unique rows."""
        hashed_df = _hash_column_sets(self._rows, fractions)
        duplicates_df = (
            hashed_df.groupBy("hash").count().filter(col("count") > 1).select("hash")
        )
        duplicates_df = materialize(duplicates_df, "repeated")
        value_columns = [
            when(
                lit([i in col_set for col_set in fractions])[col("number")],
                col(f"c{i}"),
            )
            for i in ColumnSet().union(*fractions)
        ]
        stats = _count_duplicates(
            bloom_prefilter(hashed_df, duplicates_df, ["hash"]), value_columns
        )
        for set_index, (col_set, fraction) in enumerate(fractions.items()):
            self._floors[col_set] = stats[set_index].surplus
            if fraction == 1:
                self.counts[col_set] = (
                    stats[set_index].surplus,
                    stats[set_index].repeated,
                )
                self._repeated[col_set] = duplicates_df
