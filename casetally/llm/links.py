"""Verification and clustering stages of a similarity join.

Exact duplicates are collapsed into one *node*, identified by their smallest id. Candidate
generation assigns nodes to *buckets* (the `meeting` column) with the role HOST or GUEST. Hosts are
compared with each other and with guests. Large buckets are split into slices, and each pair of
slices forms a *tile* of bounded size for one task. A tile emits only one row per linked node, so no
stage produces a row per pair.

The *core* of a skewed bucket is a clique of hosts that are all provably linked to each other. Links
within a core are counted without tiles, so a dense cluster of near duplicates takes linear time.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from casetally.llm.tasks import ship_package
from casetally.operators.components import connected_components
from casetally.operators.joins import join_small_lookup, join_spread
from casetally.sources.workspace import materialize

Pairs = tuple[np.ndarray, np.ndarray]
# Takes a tile and the row indices of its two sides, and yields the row indices of linked pairs.
# If both sides are the same array object, it yields each pair of distinct rows once.
PairComparator = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[Pairs]]
# Takes host rows and a mask of their bucket's sample, and returns a mask of the core members. Any
# two hosts selected using the same sample must be linked.
CorePredicate = Callable[[pa.Table, np.ndarray], np.ndarray]

# Roles of a node within a bucket. A bucket's slices are numbered in this order.
CORE, HOST, GUEST = range(3)
# Core detection runs on buckets with at least this many host slices, sampling about this many hosts.
SKEW_THRESHOLD_SLICES = 3
HOST_SAMPLE_SIZE = 16


def mark_cores(
    assignments_df: DataFrame,
    contents_df: DataFrame,
    slice_weight: int,
    predicate: CorePredicate,
) -> DataFrame:
    """Set the role to CORE for hosts that satisfy `predicate` on `contents_df`, joined on `node`.

    Every host in a skewed bucket is tested, one slice at a time. The sample only affects the size
    of the core, and therefore the cost: hosts outside the core are still compared in tiles.
    """
    hosts_df = assignments_df.filter(col("role") == HOST)
    num_slices = col("slices")
    bucket_sizes_df = hosts_df.groupBy("meeting").agg(
        ceil(F.sum("weight") / slice_weight).alias("slices"),
        ceil(count("*") / HOST_SAMPLE_SIZE).alias("stride"),
    )
    skewed_df = materialize(
        bucket_sizes_df.filter(num_slices >= SKEW_THRESHOLD_SLICES), "crowded-meetings"
    )
    if skewed_df.isEmpty():
        return assignments_df

    def filter_core_members(table: pa.Table) -> pa.Table:
        table = _deduplicate_nodes(table)
        is_core = predicate(table, table["is_sampled"].to_numpy())
        return table.select(["meeting", "node"]).filter(is_core)

    node_hash = xxhash64("meeting", "node")
    is_sampled = pmod(node_hash, greatest("stride", num_slices)) == 0
    target_slices = when(is_sampled, sequence(lit(0), num_slices - 1))
    target_slices = target_slices.otherwise(array(pmod(node_hash, num_slices)))
    sliced_df = join_small_lookup(hosts_df, skewed_df, ["meeting"], "inner").select(
        "meeting",
        "node",
        is_sampled.alias("is_sampled"),
        explode(target_slices).alias("slice"),
    )
    by_slice = _repartition_and_group(
        sliced_df.join(contents_df, "node"), "meeting", "slice"
    )
    cores_df = by_slice.applyInArrow(
        filter_core_members, "meeting long, node long"
    ).distinct()
    cores_df = materialize(cores_df.withColumn("new_role", lit(CORE)), "cores")
    marked_df = assignments_df.join(cores_df, ["meeting", "node"], "left")
    return marked_df.withColumn("role", coalesce("new_role", "role")).drop("new_role")


def build_core_links(assignments_df: DataFrame) -> DataFrame:
    """Return the rows that `compare_in_tiles` would produce if each core were a single tile."""
    members_df = assignments_df.filter(col("role") == CORE).select(
        "meeting", "node", "copies"
    )
    cores_df = members_df.groupBy("meeting").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    return join_small_lookup(
        members_df, materialize(cores_df, "core-sizes"), ["meeting"], "inner"
    ).select("node", "root", (col("size") - col("copies")).alias("links"))


def assign_tiles(assignments_df: DataFrame, slice_weight: int) -> DataFrame:
    """Replicate each bucket assignment (`meeting`, `node`, `role`, `weight`) to all of its tiles.

    Every pair of slices in a bucket forms a tile, except core-core and guest-guest pairs.
    """
    role, bounds = col("role"), col("bounds")
    slice_counts = (
        ceil(F.sum(when(role == role_id, col("weight")).otherwise(0)) / slice_weight)
        for role_id in (CORE, HOST, GUEST)
    )
    bounds_df = assignments_df.groupBy("meeting").agg(
        array(lit(0), *accumulate(slice_counts)).alias("bounds")
    )
    active_buckets_df = materialize(bounds_df.filter(bounds[GUEST] > 0), "meetings")
    slice_id = bounds[role] + pmod(
        xxhash64("meeting", "node"), bounds[role + 1] - bounds[role]
    )
    first_partner = when(role == CORE, bounds[HOST]).otherwise(0)
    last_partner = when(role == GUEST, bounds[GUEST]).otherwise(bounds[GUEST + 1]) - 1
    partner_slices = when(
        first_partner <= last_partner, sequence(first_partner, last_partner)
    )
    return (
        join_small_lookup(assignments_df, active_buckets_df, ["meeting"], "inner")
        .withColumns({"slice": slice_id, "partner": explode(partner_slices)})
        .select(
            *assignments_df.drop("role", "weight").columns,
            "slice",
            least("slice", "partner").alias("left_slice"),
            greatest("slice", "partner").alias("right_slice"),
        )
    )


def compare_in_tiles(tiles_df: DataFrame, comparator: PairComparator) -> DataFrame:
    """Run `comparator` on every tile. Rows must have `copies`, the number of records in the node.

    Returns one row per tile and linked `node`. `links` is the total `copies` of its neighbors in
    that tile, and `root` is the smallest node reachable from it within the tile.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = _deduplicate_nodes(tile)
        nodes, copies, slices = (
            tile[name].to_numpy() for name in ("node", "copies", "slice")
        )
        sides = tile["left_slice"][0].as_py(), tile["right_slice"][0].as_py()
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        indices_by_side = {side: np.flatnonzero(slices == side) for side in sides}
        for left, right in comparator(tile, *(indices_by_side[side] for side in sides)):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = _union_components(roots, left, right)
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)

    by_tile = _repartition_and_group(tiles_df, "meeting", "left_slice", "right_slice")
    return by_tile.applyInArrow(compare_tile, "node long, root long, links long")


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    ship_package(df.sparkSession)
    # Comparisons cost far more than the data size suggests, so stop AQE from coalescing partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _deduplicate_nodes(table: pa.Table) -> pa.Table:
    """Return one row per node, sorted by node."""
    return table.take(np.unique(table["node"].to_numpy(), return_index=True)[1])


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a path-compressed union-find forest and return each element's minimum root."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_connected_components(
    members_df: DataFrame, nodes_df: DataFrame, tile_links_df: DataFrame
) -> DataFrame:
    """Return each member's `id`, `n_links` and `class_id`, the smallest id in its component.

    `members_df` has `id` and `digest`, and `nodes_df` has `digest`, `node` and `copies`. Members
    with a null digest have no links.
    """
    linked_df = materialize(
        tile_links_df.groupBy("node").agg(
            F.sum("links").alias("links"),
            F.min("root").alias("root"),
            collect_set("root").alias("roots"),
        ),
        "linked",
    )
    # Most components fit within one tile. Only the roots of those spanning tiles need merging.
    components_df = connected_components(linked_df.select("root", explode("roots")))
    min_nodes_df = components_df.groupBy("component").agg(
        F.min("node").alias("smallest")
    )
    labels_df = join_spread(components_df, min_nodes_df, ["component"], "inner")
    labels_df = materialize(
        labels_df.select(col("node").alias("root"), "smallest"), "labels"
    )
    clusters_df = nodes_df.join(
        join_spread(linked_df, labels_df, ["root"]), "node", "left"
    ).select(
        "digest",
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        coalesce("smallest", "root", "node").alias("class_id"),
    )
    return join_spread(
        members_df, clusters_df.filter(col("n_links") > 0), ["digest"]
    ).select(
        "id",
        zeroifnull("n_links").alias("n_links"),
        coalesce("class_id", "id").alias("class_id"),
    )
