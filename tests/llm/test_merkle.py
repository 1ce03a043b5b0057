"""Tests for Merkle manifests, checked against a pure-Python reference implementation."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, when

from casetally.llm.merkle import (
    DOCUMENT_COLUMNS,
    audit_documents,
    build_manifest,
    build_document_manifest,
    compute_root_from_proof,
    leaf_hash,
    compute_merkle_root,
    proof_digest,
    verify_documents,
)
from casetally.sources.workspace import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row: tuple) -> str:
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def reference_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """Return the root hash and each input node's proof (sibling hashes, from leaf to root)."""
    proofs, subtree_size = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, slot = divmod(leaf_index // subtree_size, fanout)
            proof += groups[group_index][:slot] + groups[group_index][slot + 1 :]
        nodes, subtree_size = list(map(digest, groups)), subtree_size * fanout
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fanout: int) -> list[tuple]:
    def nulls_first(value):
        return value is not None, value

    subtrees = []
    for lang in sorted({row[2] for row in rows}, key=nulls_first):
        members = sorted(
            (nulls_first(row[0]), reference_leaf_hash(row))
            for row in rows
            if row[2] == lang
        )
        subtrees.append(
            (members, *reference_merkle_tree([leaf for _, leaf in members], fanout))
        )
    root, subroot_proofs = reference_merkle_tree(
        [subroot for _, subroot, _ in subtrees], fanout
    )
    return [
        (doc_id, leaf, subroot, root, digest(leaf_proof + subroot_proof), root)
        for (members, subroot, leaf_proofs), subroot_proof in zip(
            subtrees, subroot_proofs, strict=True
        )
        for ((_, doc_id), leaf), leaf_proof in zip(members, leaf_proofs, strict=True)
    ]


def assert_manifest(manifest_df, rows: list[tuple], fanout: int = 8) -> None:
    actual_df = manifest_df.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(), compute_root_from_proof()
    )
    assert_rows_equal(actual_df, reference_manifest(rows, fanout))


@pytest.mark.parametrize("fanout", [3, 8])
def test_manifest_matches_reference_at_boundary_group_sizes(large_spark, fanout):
    # The last two languages sort in opposite orders in UTF-8 and UTF-16.
    languages = [
        None,
        "",
        "B",
        "a",
        "b",
        "c",
        "d",
        "e",
        "\N{FULLWIDTH TILDE}",
        "\N{BEER MUG}",
    ]
    sizes = [2, 1, 8, 9, 64, 65, 73, 1, 3, 27]
    rows = [
        (index * 37 % 101 - 50 + 1000 * group, "web", lang, index, f"Text {index} ñ")
        for group, (lang, size) in enumerate(zip(languages, sizes, strict=True))
        for index in range(size)
    ]
    leaves_df = large_spark.createDataFrame(rows, SCHEMA).withColumn(
        "leaf", leaf_hash()
    )
    assert_manifest(build_manifest(leaves_df, fanout=fanout), rows, fanout)


def test_single_document_root_equals_leaf_hash(spark):
    rows = [(7, "web", "en", 2, "é!")]
    (entry,) = build_document_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert entry.leaf == entry.subroot == entry.root == digest("1:73:web2:en1:23:é!")
    assert entry.proof == []


def test_handles_edge_case_rows(spark):
    rows = [(None,) * 5, (1, "", "en", 0, ""), (2, "-", "en", None, prose(200_000, 1))]
    rows += [(3, "web", "en", 1, "a")] * 20 + [
        (3, "web", "en", 1, "b"),
        (None, "x", "en", 1, "c"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "tree", "place", "root"
    )
    manifest_df = materialize(
        build_manifest(docs_df.withColumn("leaf", leaf_hash())), "manifest"
    )
    assert_manifest(manifest_df, rows)
    assert_conflicting_columns_preserved(manifest_df.collect())
    assert build_document_manifest(docs_df.limit(0)).isEmpty()


def test_only_unmodified_rows_verify_against_forged_manifest(spark):
    rows = [
        (doc_id, "web", "en" if doc_id % 2 else "fr", 4, "Text") for doc_id in range(20)
    ]
    manifest_df = materialize(
        build_document_manifest(spark.createDataFrame(rows, SCHEMA)), "manifest"
    )
    changed = (1, "web", "en", 4, "text")
    added = (99, "web", "en", 4, "Text")
    forged_leaf = when(col("doc_id") == 1, reference_leaf_hash(changed)).otherwise(
        col("leaf")
    )
    actual_df = verify_documents(
        spark.createDataFrame([rows[0], rows[0], changed, rows[2], added], SCHEMA),
        manifest_df.withColumn("leaf", forged_leaf),
        manifest_df.first().root,
        DOCUMENT_COLUMNS,
    )
    assert_rows_equal(
        actual_df, [(0, True), (0, True), (1, False), (2, True), (99, False)]
    )


def test_audit_detects_missing_and_duplicated_rows_and_rejects_incomplete_manifest(
    spark,
):
    def make_docs_df(rows: list[tuple]):
        return with_conflicting_columns(
            spark.createDataFrame(rows, SCHEMA), "leaf", "balance"
        )

    unchanged = [
        (None,) * 5,
        (1, "", "en", 0, ""),
        (2, "web", "fr", 9, prose(100_000, 1)),
    ]
    deleted, changed, duplicated, deduplicated = (
        (doc_id, "web", "en", 4, "Text") for doc_id in range(3, 7)
    )
    rows = [*unchanged, deleted, changed, duplicated, deduplicated, deduplicated]
    manifest_df = materialize(build_document_manifest(make_docs_df(rows)), "manifest")
    root = reference_manifest(rows, 8)[0][3]
    assert compute_merkle_root(manifest_df) == root

    current_df = make_docs_df(
        [
            *unchanged,
            (*changed[:4], "text"),
            duplicated,
            duplicated,
            deduplicated,
            (7, *deleted[1:]),
        ]
    )
    assert_rows_equal(
        audit_documents(current_df, manifest_df, root),
        [
            (3, "missing", 1, 0),
            (4, "changed", 1, 1),
            (5, "added", 0, 1),
            (6, "missing", 1, 0),
            (7, "added", 0, 1),
        ],
    )
    with pytest.raises(ValueError, match="not the one"):
        audit_documents(
            current_df, manifest_df.filter(~col("doc_id").eqNullSafe(3)), root
        )
    assert audit_documents(current_df.limit(0), manifest_df.limit(0), None).isEmpty()
