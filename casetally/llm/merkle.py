"""Merkle manifests: a root hash that authenticates a dataset, and an inclusion proof for each row.

Each group of rows has its own tree, whose root is the group's *subroot*, and a top-level tree
combines the subroots. Each level is built with a pivot: conditional aggregates put a parent's
children into one column per slot. Hashing the concatenated slots gives the parent's hash, and a
child's siblings are the other slots. Each key has at most `fanout` rows, however large the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_compact,
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    struct,
    transform,
    when,
)

from casetally.functions.columns import ColumnOrName, as_column
from casetally.llm.rows import unpack_row, pack_row
from casetally.operators.joins import join_spread
from casetally.operators.ranking import add_running_totals
from casetally.sources.workspace import materialize

FANOUT = 8
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# The left and right sibling hashes of each node on the path from the leaf to the root.
PROOF_TYPE = "array<struct<before: string, after: string>>"


def leaf_hash(columns: Sequence[ColumnOrName] = DOCUMENT_COLUMNS) -> Column:
    """Return a row's SHA-256, encoding each value as `<UTF-8 byte length>:<text>`, or `-` if null."""
    texts = (as_column(column).cast("string") for column in columns)
    fields = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return _sha256(*(coalesce(field, lit("-")) for field in fields))


def build_manifest(
    leaves: DataFrame,
    group: ColumnOrName = "lang",
    order: ColumnOrName = "doc_id",
    fanout: int = FANOUT,
) -> DataFrame:
    """Add `subroot`, `root` and `proof` columns to rows that have a `leaf` hash.

    Leaves are sorted by `order` within a group, and subroots by `group`, both ascending with nulls
    first and strings in byte order. Each run of `fanout` nodes, including a shorter final run, is
    hashed into a parent until one node remains. A single leaf is its own subroot, and a single
    subroot is the root.

    Every row is a leaf, including duplicates. Ties in `order` are broken by `leaf`, and a null leaf
    is treated as an empty string. Empty input returns no rows. Other columns are preserved unless
    their names match an output column. They are shuffled with the leaves, so drop large text
    columns first.
    """
    group_levels, top_levels = _build_group_and_root_trees(leaves, group, order, fanout)
    root = top_levels[-1].select(
        "tree",
        "place",
        col("hash").alias("root"),
        array().cast(PROOF_TYPE).alias("proof"),
    )
    subroot_proofs = _propagate_proofs(top_levels, root, fanout).select(
        col("row").alias("tree"),
        lit(0).cast("long").alias("place"),
        col("hash").alias("subroot"),
        "root",
        "proof",
    )
    return unpack_row(
        _propagate_proofs(group_levels, subroot_proofs, fanout),
        "subroot",
        "root",
        "proof",
    )


def compute_merkle_root(
    leaves: DataFrame,
    group: ColumnOrName = "lang",
    order: ColumnOrName = "doc_id",
    fanout: int = FANOUT,
) -> str | None:
    """Return the same root as `build_manifest` without building proofs, or None for empty input."""
    _, top_levels = _build_group_and_root_trees(leaves, group, order, fanout)
    return top_levels[-1].agg(F.max("hash")).first()[0]


def build_document_manifest(
    docs: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS
) -> DataFrame:
    """Build a document manifest grouped by language. Each text is read once and never shuffled."""
    return build_manifest(
        docs.select("doc_id", "lang", leaf_hash(columns).alias("leaf"))
    )


def compute_root_from_proof(
    leaf: ColumnOrName = "leaf", proof: ColumnOrName = "proof"
) -> Column:
    """Recompute the root from a leaf. It matches the manifest only if the proof is for that leaf."""
    return aggregate(
        proof, leaf, lambda node, step: _sha256(step["before"], node, step["after"])
    )


def proof_digest(proof: ColumnOrName = "proof") -> Column:
    """Return the SHA-256 of a proof's sibling hashes, ordered leaf to root and left to right."""
    return _sha256(transform(proof, lambda step: concat(step["before"], step["after"])))


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
) -> DataFrame:
    """Return `doc_id` and a `verified` flag for each row of `docs`, which may be a dataset subset.

    Only `root` is trusted: a row is verified if a proof in the manifest leads from its content to
    that hash. A modified or added row therefore fails, even if the manifest was altered to match.
    Proofs cannot detect missing or duplicated rows; use `audit_documents` for that.
    """
    verified_leaves = manifest.filter(compute_root_from_proof() == root).select(
        "leaf", lit(True).alias("verified")
    )
    leaves = materialize(
        docs.select("doc_id", leaf_hash(columns).alias("leaf")), "leaves"
    )
    joined = join_spread(leaves, verified_leaves.distinct(), ["leaf"])
    return joined.select("doc_id", col("verified").isNotNull().alias("verified"))


def audit_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str | None,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
) -> DataFrame:
    """Reconcile a full dataset against its manifest and return each `doc_id` that differs.

    `lost_rows` counts rows found only in the manifest and `new_rows` those only in the dataset.
    `problem` is 'missing' for lost rows, 'added' for new rows, or 'changed' for both. Duplicates are
    counted, null ids are grouped together, and other columns are ignored. An empty result means the
    dataset is intact. The root of an empty dataset is None.

    Raises ValueError unless the manifest's leaves reproduce `root`, which rejects a manifest that
    was truncated or forged to match the dataset. Each text is read once; only hashes are shuffled.
    """
    if compute_merkle_root(manifest.select("doc_id", "lang", "leaf")) != root:
        raise ValueError("The manifest is not the one that the root vouches for")
    expected = manifest.select("doc_id", "leaf", lit(-1).alias("balance"))
    actual = docs.select("doc_id", leaf_hash(columns), lit(1))
    balance = col("balance")
    lost_rows = col("lost_rows")
    new_rows = col("new_rows")
    problem = (
        when(new_rows == 0, "missing")
        .when(lost_rows == 0, "added")
        .otherwise("changed")
    )
    return (
        expected.union(actual)
        .groupBy("doc_id", "leaf")
        .agg(F.sum(balance).alias("balance"))
        .filter(balance != 0)
        .groupBy("doc_id")
        .agg(
            F.sum(greatest(-balance, lit(0))).alias("lost_rows"),
            F.sum(greatest(balance, lit(0))).alias("new_rows"),
        )
        .select("doc_id", problem.alias("problem"), lost_rows, new_rows)
    )


def _sha256(*parts: Column) -> Column:
    return sha2(concat_ws("", *parts), 256)


def _slot_columns(fanout: int) -> list[str]:
    return [f"slot_{slot}" for slot in range(fanout)]


def _build_group_and_root_trees(
    leaves: DataFrame, group: ColumnOrName, order: ColumnOrName, fanout: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return the levels of the per-group trees and of the top-level tree over their subroots."""
    if fanout < 2:
        raise ValueError("A tree needs a fanout of at least 2")
    keyed_leaves = leaves.select(
        # Wrap the join key in a struct to make it null-safe: structs holding null compare equal.
        struct(as_column(group).alias("value")).alias("tree"),
        as_column(order).alias("order"),
        coalesce("leaf", lit("")).alias("hash"),
        pack_row(),
    )
    group_levels = _build_tree_levels(keyed_leaves, fanout)
    subroots = group_levels[-1].select(
        lit(0).alias("tree"),
        col("tree").alias("order"),
        "hash",
        col("tree").alias("row"),
    )
    return group_levels, _build_tree_levels(subroots, fanout)


def _build_tree_levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Build the levels of all trees, from the leaves' parents up to one root per tree."""
    # `copy` is only a tiebreaker, so that many identical rows can be split across range partitions.
    leaves = materialize(
        leaves.withColumn("copy", monotonically_increasing_id()), "leaves"
    )
    max_leaf_count = leaves.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    ranked = add_running_totals(
        leaves, ["tree"], ["order", "hash", "copy"], {"leaves": lit(1)}
    )
    nodes = ranked.withColumns(
        {"place": col("leaves_so_far") - 1, "width": col("leaves_in_group")}
    )
    levels = [_build_parent_level(nodes, struct("hash", "row"), fanout)]
    while fanout ** len(levels) < max_leaf_count:
        levels.append(_build_parent_level(levels[-1], struct("hash"), fanout))
    return levels


def _build_parent_level(nodes: DataFrame, child: Column, fanout: int) -> DataFrame:
    """Pivot nodes into their parents' slot columns. A tree's root hash passes through unchanged."""
    position = col("place")
    width = col("width")
    slot_names = _slot_columns(fanout)
    slot_aggs = (
        any_value(when(position % fanout == slot, child), ignoreNulls=True).alias(name)
        for slot, name in enumerate(slot_names)
    )
    hashes = [col(name)["hash"] for name in slot_names]
    parents = (
        nodes.groupBy("tree", "width", floor(position / fanout).alias("place"))
        .agg(*slot_aggs)
        .select(
            "tree",
            "place",
            ceil(width / fanout).alias("width"),
            (width > 1).alias("is_hashed"),
            when(width > 1, _sha256(*hashes)).otherwise(hashes[0]).alias("hash"),
            *slot_names,
        )
    )
    return materialize(parents, "merkle-level")


def _propagate_proofs(
    levels: list[DataFrame], roots: DataFrame, fanout: int
) -> DataFrame:
    """Propagate each root's columns down to its leaves, extending `proof` at each hashed level."""
    slot = col("slot")
    slot_names = _slot_columns(fanout)
    hashes = list(enumerate(col(name)["hash"] for name in slot_names))
    siblings = struct(
        concat_ws(
            "", *(when(index < slot, slot_hash) for index, slot_hash in hashes)
        ).alias("before"),
        concat_ws(
            "", *(when(index > slot, slot_hash) for index, slot_hash in hashes)
        ).alias("after"),
    )
    proof = when(col("is_hashed"), array_prepend("proof", siblings)).otherwise(
        col("proof")
    )
    nodes = roots
    for level in reversed(levels):
        # Use a sort-merge join, never a broadcast: proofs are far larger than their source tables.
        nodes = (
            level.join(nodes.select(*roots.columns).hint("merge"), ["tree", "place"])
            .select(
                "*",
                posexplode(array_compact(array(*slot_names))).alias("slot", "child"),
            )
            .withColumns({"place": col("place") * fanout + slot, "proof": proof})
        )
    return nodes.select(*roots.columns, "child.*")
