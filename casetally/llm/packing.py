"""Pack document pieces into few training sequences using best-fit decreasing and local search.

Pieces are hash-partitioned into batches of bounded size, and each batch is first packed with
best-fit decreasing. Underfull bins then swap pieces whenever that increases the sum of squared
fills, which makes fuller bins fuller and eventually empties the others. Bins that are still
underfull are repartitioned for a second pass, so they can swap with bins from other batches.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from casetally.llm.rows import unpack_row, pack_row
from casetally.llm.tasks import ship_package
from casetally.sources.workspace import materialize

# A bin is a list of piece lengths; a swap candidate is one or two of those lengths.
Bin = list[int]
SwapCandidate = tuple[int, ...]

# Maps the number of outgoing pieces in a swap to the allowed numbers of incoming pieces.
_SWAP_SIZES = {0: (1,), 1: (1, 2), 2: (1,)}


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, *, batch_pieces: int = 8192
) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it.

    A sequence holds at most `capacity` tokens, without gaps. Every row is placed exactly once,
    including duplicates and rows with null ids; pieces of equal length are placed in id order. A
    null length counts as 0, and a length above `capacity` raises ValueError. Only lengths affect
    the search. Other columns are preserved unless they share a name with an output column. Empty
    input returns an empty DataFrame.
    """
    key = monotonically_increasing_id().alias("key")
    length = zeroifnull("length").cast("long").alias("length")
    keyed = materialize(pieces.select(pack_row(), key, length), "pieces")
    count, min_length, max_length = keyed.agg(
        F.count("*"), F.min("length"), F.max("length")
    ).first()
    if count and not 0 <= min_length <= max_length <= capacity:
        raise ValueError(f"Lengths must be between 0 and {capacity}")

    num_batches = count // batch_pieces + 1
    lengths = keyed.select("key", "length", "row.doc_id", "row.piece")
    piece_hash = xxhash64("doc_id", "piece", when(col("doc_id").isNull(), col("key")))
    placed = _optimize_batches(lengths, pmod(piece_hash, lit(num_batches)), capacity)
    if num_batches > 1:
        placed = materialize(placed, "placements")
        underfull = placed.where(col("fill") < capacity)
        # Round the batch count down so that as many underfull bins as possible share a batch.
        repack_batch = pmod(
            xxhash64("sequence_id"), lit(max(underfull.count() // batch_pieces, 1))
        )
        repacked = _optimize_batches(underfull, num_batches + repack_batch, capacity)
        placed = placed.where(col("fill") == capacity).unionByName(repacked)
    placements = placed.select("key", "sequence_id", "offset")
    return unpack_row(keyed.join(placements, "key"), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _optimize_batches(lengths: DataFrame, batch_id: Column, capacity: int) -> DataFrame:
    """Run local search per batch, starting from best fit and from any existing `sequence_id`s."""

    def pack_batch(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "doc_id", "piece", "key"], ignore_index=True)
        initial_packings = [best_fit_decreasing(pdf["length"].tolist(), capacity)]
        if "sequence_id" in pdf:
            initial_packings.append(
                pdf.groupby("sequence_id")["length"].agg(list).tolist()
            )
        bins = min(
            (SwapSearch(packing, capacity).run() for packing in initial_packings),
            key=len,
        )
        placements = pd.DataFrame(
            [
                (sequence_id, length)
                for sequence_id, bin_lengths in enumerate(bins, int(key[0]) << 32)
                for length in bin_lengths
            ],
            columns=["sequence_id", "length"],
        )
        lengths_by_sequence = placements.groupby("sequence_id")["length"]
        placements["offset"] = lengths_by_sequence.cumsum() - placements["length"]
        placements["fill"] = lengths_by_sequence.transform("sum")
        # Pieces of equal length are interchangeable, so sorting both frames by length aligns them.
        placements = placements.sort_values("length", kind="stable", ignore_index=True)
        return placements.join(pdf[["key", "doc_id", "piece"]])

    ship_package(lengths.sparkSession)
    base_schema = lengths.select("key", "length", "doc_id", "piece").schema.toDDL()
    return (
        lengths.withColumn("batch", batch_id)
        .groupBy("batch")
        .applyInPandas(
            pack_batch, f"{base_schema}, sequence_id long, offset long, fill long"
        )
    )


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each length, longest first, in the bin where it leaves the least free space."""
    bins, free_space = [], []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(free_space, (length, 0))
        if best_fit == len(free_space):
            free_space.append((capacity, len(bins)))
            bins.append([])
        remaining, bin_id = free_space.pop(best_fit)
        bins[bin_id].append(length)
        insort(free_space, (remaining - length, bin_id))
    return bins


class SwapSearch:
    """Local search over underfull bins using moves, one-for-one swaps and two-for-one swaps."""

    def __init__(self, bins: list[Bin], capacity: int):
        self._bins = [list(lengths) for lengths in bins]
        self._capacity = capacity
        self._fills = list(map(sum, bins))
        # Swap candidates in underfull bins: piece count -> total length -> bin id -> candidate.
        self._offered = {1: defaultdict(dict), 2: defaultdict(dict)}
        for bin_id in range(len(bins)):
            self._list_offers(bin_id)

    def run(self) -> list[Bin]:
        """Swap until no swap helps or the bin count hits its lower bound; return non-empty bins."""
        num_over_half = sum(
            2 * length > self._capacity for lengths in self._bins for length in lengths
        )
        lower_bound = max(-(-sum(self._fills) // self._capacity), num_over_half)
        improved = True
        while improved and sum(map(bool, self._bins)) > lower_bound:
            improved = False
            for target in sorted(
                range(len(self._bins)), key=self._fills.__getitem__, reverse=True
            ):
                while self._is_underfull(target) and (swap := self._best_trade(target)):
                    source, outgoing, incoming = swap
                    self._exchange(target, outgoing, incoming)
                    self._exchange(source, incoming, outgoing)
                    improved = True
        return [lengths for lengths in self._bins if lengths]

    def _best_trade(
        self, target: int
    ) -> tuple[int, SwapCandidate, SwapCandidate] | None:
        """Return the improving swap that fills `target` most, as (source, outgoing, incoming)."""
        fill = self._fills[target]
        candidates = [(), *self._offers(target)]
        for delta in range(self._capacity - fill, 0, -1):
            swaps = [
                (self._fills[source], source, outgoing, incoming)
                for outgoing in candidates
                for count in _SWAP_SIZES[len(outgoing)]
                if (sources := self._offered[count].get(sum(outgoing) + delta))
                for source, incoming in sources.items()
                # The sum of squared fills changes by 2 * delta * (fill + delta - source fill).
                if self._fills[source] < fill + delta and source != target
            ]
            if swaps:
                return min(swaps)[1:]
        return None

    def _exchange(
        self, bin_id: int, outgoing: SwapCandidate, incoming: SwapCandidate
    ) -> None:
        for candidate in self._offers(bin_id):
            self._offered[len(candidate)][sum(candidate)].pop(bin_id, None)
        for length in outgoing:
            self._bins[bin_id].remove(length)
        self._bins[bin_id].extend(incoming)
        self._fills[bin_id] += sum(incoming) - sum(outgoing)
        self._list_offers(bin_id)

    def _list_offers(self, bin_id: int) -> None:
        if self._is_underfull(bin_id):
            for candidate in self._offers(bin_id):
                self._offered[len(candidate)][sum(candidate)][bin_id] = candidate

    def _offers(self, bin_id: int) -> list[SwapCandidate]:
        counts = Counter(self._bins[bin_id])
        equal_pairs = [
            (length, length) for length, count in counts.items() if count > 1
        ]
        return [*combinations(counts, 1), *combinations(counts, 2), *equal_pairs]

    def _is_underfull(self, bin_id: int) -> bool:
        return 0 < self._fills[bin_id] < self._capacity
