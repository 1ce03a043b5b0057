"""Similarity self-join of documents on word-shingle Jaccard similarity, using a MinHash LSH forest.

The forest (Bawa, Condie and Ganesan, WWW 2005) gives each text one path per tree, whose labels are
MinHash values. Two texts of similarity s share the first d labels with probability s**d. Sorting a
tree's paths lays out its prefix trie, with every subtree a contiguous range. Prefix lengths are
then reduced greedily, in the tree that adds the fewest candidates, until a pair at the threshold
is found with the target recall. Candidates are verified exactly: pairwise or, in a large group of
near-duplicates, against the group's consensus shingles when that is enough to prove similarity.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    explode,
    first,
    greatest,
    lit,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from casetally.llm.links import (
    GUEST,
    HOST,
    Pairs,
    compare_in_tiles,
    assign_tiles,
    find_connected_components,
    build_core_links,
    mark_cores,
)
from casetally.llm.rows import text_digest
from casetally.llm.tasks import to_list_array, to_struct_array, make_text_udf
from casetally.llm.text import (
    SHINGLE_WORDS,
    Ragged,
    minhash_multipliers,
    sizes_to_offsets,
    mix64,
    shingles,
    split_spaced_words_or_characters,
)
from casetally.operators.joins import join_small_lookup, join_spread
from casetally.sources.workspace import materialize

# A path is packed into one non-negative long, with its first label in the highest bits.
MAX_DEPTH = 7
LABEL_BITS = 9
# Approximate number of shingles per tile slice. Short texts count as MIN_WEIGHT shingles, which
# also bounds the number of texts per slice.
SLICE_SHINGLES = 2**18
MIN_WEIGHT = 2**8
_COLUMN_BATCH_SIZE = 2**11


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    width: int = SHINGLE_WORDS,
    recall: float = 0.99999,
    trees: int = 32,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Cluster documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Returns one row per row of `docs` (`doc_id`, `text`), with `doc_id`, `class_id` (the smallest id
    in its connected component), `n_links` (the number of other rows linked directly) and `kept`
    (whether `doc_id` equals `class_id`). A pair exactly at the threshold is found with probability
    `recall`, and more similar pairs with higher probability. Pairs below it are never linked.

    Words are split on whitespace and lowercased. In scripts without spaces, such as Chinese, each
    character is a word. A text of fewer than `width` words is one shingle. A text without words
    links only to identical texts, and a null text is never linked. Each task that compares a long
    text needs extra memory proportional to its length. Repeated rows count as duplicates. Each id
    should identify one text; rows with a null id are never linked. Empty input returns no rows.
    Other columns are ignored.
    """
    min_depth = _compute_min_depth(threshold, recall, trees)
    docs = docs.select(col("doc_id").cast("long").alias("id"), "text")
    digest = when(col("id").isNotNull(), text_digest("text")).alias("digest")
    signature_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_signatures, width=width, trees=trees),
        "shingles long, paths array<long>",
    )
    signatures = materialize(
        docs.select("id", digest, signature_udf("text").alias("signature")),
        "signatures",
    )
    nodes = materialize(
        signatures.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            greatest(first("signature.shingles"), lit(MIN_WEIGHT)).alias("weight"),
            first("signature.paths").alias("paths"),
        ),
        "texts",
    )
    leaves = _drop_singleton_leaves(nodes, min_depth)
    depths = choose_depths(
        _count_candidates_by_depth(leaves, min_depth), threshold, recall, trees
    )
    assignments = _assign_buckets(leaves, depths).join(
        nodes.select("node", "copies", "weight"), "node"
    )
    assignments = materialize(assignments, "seats")
    texts = join_small_lookup(
        docs.toDF("node", "text"), assignments.select("node"), ["node"], "semi"
    )
    links = _verify_candidates(
        assignments,
        materialize(texts, "seated-texts"),
        width,
        threshold,
        slice_shingles,
    )
    return find_connected_components(
        signatures.select("id", "digest"), nodes, links
    ).select(
        col("id").alias("doc_id"),
        "class_id",
        "n_links",
        col("id").eqNullSafe(col("class_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, **options
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the smallest id per `cluster_by_jaccard` cluster.

    All columns are preserved. Rows with a null id are kept.
    """
    clusters = cluster_by_jaccard(docs, threshold, **options).dropna(subset="doc_id")
    id_stats = clusters.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize(
        id_stats.filter(~col("kept") | (col("rows") > 1)), "duplicates"
    )
    repeated_ids = materialize(
        duplicate_ids.filter("kept").select("doc_id"), "repeated-ids"
    )
    unique_docs = join_small_lookup(
        docs, duplicate_ids.select("doc_id"), ["doc_id"], "anti"
    )
    deduplicated_docs = join_small_lookup(
        docs, repeated_ids, ["doc_id"], "semi"
    ).dropDuplicates(["doc_id"])
    return unique_docs.unionByName(deduplicated_docs).to(docs.schema)


def choose_depths(
    candidate_counts: Mapping[tuple[int, int], int],
    threshold: float,
    recall: float,
    trees: int,
) -> list[int]:
    """Choose the prefix length to match in each tree, given candidate counts by (tree, depth)."""
    min_depth = _compute_min_depth(threshold, recall, trees)
    depths = [MAX_DEPTH] * trees

    def marginal_cost(tree: int) -> float:
        depth = depths[tree]
        added = candidate_counts.get((tree, depth - 1), 0) - candidate_counts.get(
            (tree, depth), 0
        )
        return (added + 1) / math.log(
            (1 - threshold**depth) / (1 - threshold ** (depth - 1))
        )

    while math.prod(1 - threshold**depth for depth in depths) > 1 - recall:
        eligible_trees = (tree for tree in range(trees) if depths[tree] > min_depth)
        depths[min(eligible_trees, key=marginal_cost)] -= 1
    return depths


def _compute_min_depth(threshold: float, recall: float, trees: int) -> int:
    """Return one less than the greatest uniform depth that meets `recall`, but at least 1.

    The extra level lets some trees use shorter prefixes so that others can keep longer ones.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    for depth in range(MAX_DEPTH, 0, -1):
        if (1 - threshold**depth) ** trees <= 1 - recall:
            return max(depth - 1, 1)
    raise ValueError(f"{trees} trees can't reach a recall of {recall} at {threshold}")


def _compute_signatures(texts: pa.Array, width: int, trees: int) -> pa.Array:
    """Return each text's shingle count and, if it has any shingles, its path in every tree."""
    shingled = shingles(split_spaced_words_or_characters(texts), width)
    hashes = shingled.values.astype(np.uint32)
    starts = shingled.offsets[:-1][shingled.sizes > 0]
    paths = np.zeros((trees, len(starts)), np.uint64)
    permuted = np.empty_like(hashes)
    for index, multiplier in enumerate(minhash_multipliers(trees * MAX_DEPTH)):
        min_hashes = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
        label = mix64(min_hashes.astype(np.uint64)) >> (64 - LABEL_BITS)
        paths[index // MAX_DEPTH] = paths[index // MAX_DEPTH] << LABEL_BITS | label
    offsets = sizes_to_offsets((shingled.sizes > 0) * trees)
    return to_struct_array(
        shingles=shingled.sizes,
        paths=to_list_array(offsets, paths.T.ravel().view(np.int64)),
    )


def _path_prefix(depth: Column) -> Column:
    return call_function("shiftright", col("path"), (MAX_DEPTH - depth) * LABEL_BITS)


def _drop_singleton_leaves(nodes: DataFrame, depth: int) -> DataFrame:
    """Sort each tree's paths and drop leaves whose prefix of length `depth` is unique.

    Including `node` in the sort key lets a very large subtree span multiple partitions.
    """

    def drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch["path"].to_numpy() >> (MAX_DEPTH - depth) * LABEL_BITS
            # Always keep the first and last rows, which may match a row in an adjacent batch.
            same_prefix = np.ones(len(batch) + 1, bool)
            same_prefix[1:-1] = (np.diff(prefixes) == 0) & (
                np.diff(batch["tree"].to_numpy()) == 0
            )
            yield batch.filter(same_prefix[:-1] | same_prefix[1:])

    leaves = nodes.select(posexplode("paths").alias("tree", "path"), "node")
    sorted_leaves = leaves.orderBy("tree", "path", "node")
    return materialize(
        sorted_leaves.mapInArrow(drop_singletons, leaves.schema), "leaves"
    )


def _count_candidates_by_depth(
    leaves: DataFrame, min_depth: int
) -> dict[tuple[int, int], int]:
    """Count, per (tree, depth), the texts that share a prefix of that length with another text."""
    subtrees = (
        leaves.withColumn("depth", explode(sequence(lit(min_depth), lit(MAX_DEPTH))))
        .groupBy("tree", "depth", _path_prefix(col("depth")))
        .count()
    )
    totals = subtrees.filter(col("count") > 1).groupBy("tree", "depth").sum("count")
    return {(tree, depth): count for tree, depth, count in totals.collect()}


def _assign_buckets(leaves: DataFrame, depths: list[int]) -> DataFrame:
    """Assign texts to buckets (`meeting`) so that each candidate pair is compared exactly once.

    A text is a HOST in its home bucket, keyed by the smallest node hash among the texts it shares a
    prefix with. It is a GUEST in those texts' home buckets that have smaller keys. A group of
    near-duplicates almost always has one home bucket, so its texts are shuffled once rather than
    once per tree.
    """
    depth = lit(depths)[col("tree")]
    members = leaves.select(
        "node", xxhash64("tree", _path_prefix(depth)).alias("subtree")
    )
    subtree_stats = members.groupBy("subtree").agg(
        F.min(xxhash64("node")).alias("name"), F.count("*").alias("texts")
    )
    home_buckets = (
        join_spread(
            members,
            materialize(subtree_stats.filter("texts > 1"), "subtrees"),
            ["subtree"],
            "inner",
        )
        .groupBy("node")
        .agg(F.min("name").alias("home"), collect_set("subtree").alias("subtrees"))
    )
    node_subtrees = materialize(home_buckets, "homes").withColumn(
        "subtree", explode("subtrees")
    )
    subtree_buckets = node_subtrees.select(
        "subtree", col("home").alias("meeting")
    ).distinct()
    role = when(col("meeting") == col("home"), HOST).otherwise(GUEST)
    return (
        join_spread(
            node_subtrees.drop("subtrees"),
            materialize(subtree_buckets, "hosts"),
            ["subtree"],
            "inner",
        )
        .filter(col("meeting") <= col("home"))
        .select("meeting", "node", role.alias("role"))
        .distinct()
    )


def _verify_candidates(
    assignments: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: float,
    slice_shingles: int,
) -> DataFrame:
    """Return the exactly verified links between candidates, in the `compare_in_tiles` schema."""
    in_core = partial(near_consensus, width=width, threshold=threshold)
    assignments = mark_cores(assignments, texts, slice_shingles, in_core)
    tiles = assign_tiles(assignments, slice_shingles).join(texts, "node")
    pairwise_links = compare_in_tiles(
        tiles, partial(_find_similar_pairs, width=width, threshold=threshold)
    )
    return pairwise_links.unionByName(build_core_links(assignments))


def near_consensus(
    rows: pa.Table, is_sampled: np.ndarray, width: int, threshold: float
) -> np.ndarray:
    """Return a mask of texts close enough to the consensus that any two of them meet `threshold`.

    The consensus is the set of c shingles found in a majority of the sampled texts. If two texts
    are missing m and n of them and have x and y extra shingles, their intersection is at least
    c - m - n and their union at most c + x + y. Each text may use half of the slack that the
    threshold allows.
    """
    shingle_sets = _build_shingle_sets(rows, width)
    values, doc_freqs = np.unique(
        shingle_sets.values[is_sampled[shingle_sets.owners]], return_counts=True
    )
    consensus = values[2 * doc_freqs > is_sampled.sum()]
    n_shared = np.bincount(
        shingle_sets.owners[np.isin(shingle_sets.values, consensus)],
        minlength=len(shingle_sets),
    )
    n_missing = len(consensus) - n_shared
    n_extra = shingle_sets.sizes - n_shared
    return len(consensus) - 2 * n_missing > threshold * (len(consensus) + 2 * n_extra)


def _build_shingle_sets(rows: pa.Table, width: int) -> Ragged:
    return shingles(
        split_spaced_words_or_characters(rows["text"].combine_chunks()), width
    ).as_sets()


def _find_similar_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, width: int, threshold: float
) -> Iterator[Pairs]:
    shingle_sets = _build_shingle_sets(tile, width)
    intersections = _compute_intersection_sizes(shingle_sets, left, right)
    similarity = intersections / (
        shingle_sets.sizes[left, None] + shingle_sets.sizes[right] - intersections
    )
    is_similar = similarity >= threshold
    rows, columns = np.nonzero(np.triu(is_similar, 1) if left is right else is_similar)
    yield left[rows], right[columns]


def _compute_intersection_sizes(
    shingle_sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary text-by-shingle matrices.

    Only shingles that occur in more than one text are included.
    """
    order = np.argsort(shingle_sets.values)
    _, doc_freqs = np.unique(shingle_sets.values[order], return_counts=True)
    text_indices = shingle_sets.owners[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = sizes_to_offsets(doc_freqs)
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, len(doc_freqs), _COLUMN_BATCH_SIZE):
        counts = doc_freqs[start : start + _COLUMN_BATCH_SIZE]
        incidence = np.zeros((len(shingle_sets), len(counts)), np.float32)
        rows = text_indices[offsets[start] : offsets[start + len(counts)]]
        incidence[rows, np.repeat(np.arange(len(counts)), counts)] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
