"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from casetally.functions.columns import explode_rows
from casetally.operators.joins import join_spread
from casetally.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in an undirected, two-column edge list.

    A component is labelled by one of its nodes. Nodes that have only self-loops are omitted.

    Each iteration merges every node into the node with the smallest hash among itself and its
    neighbours. Reseeding the hash shrinks any graph, including long chains, by a constant factor on
    average, so the iteration count is roughly logarithmic in the size of the largest component.
    """
    edges = _deduplicate_edges(edges.toDF("a", "b"))
    labels = edges.select(col("a").alias("node"), col("a").alias("component"))
    merge_steps = []
    while not edges.isEmpty():
        targets = _select_merge_targets(edges, seed=len(merge_steps))
        merge_steps.append(targets)
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", targets), "b", targets)
        )

    # Compose the mappings from the last (smallest) step, so each step's nodes are processed once.
    if merge_steps:
        labels = merge_steps.pop()
    while merge_steps:
        labels = materialize(
            _relabel_nodes(merge_steps.pop(), "component", labels), "components"
        )
    return labels.select("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct(), "links")


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = least(
        *(
            struct(
                xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node")
            )
            for endpoint in ("a", "b")
        )
    )
    endpoints = edges.select(
        explode_rows({"node": col("a")}, {"node": col("b")}),
        min_hash_endpoint.alias("target"),
    )
    targets = endpoints.groupBy("node").agg(F.min("target")["node"].alias("component"))
    return materialize(targets, "merges")


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = join_spread(df, lookup, [column])
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
