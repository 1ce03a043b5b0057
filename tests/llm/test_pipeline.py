"""End-to-end pipeline tests on the shared dataset, with synthetic test documents added."""

from collections import Counter

import pytest

import corpus_pipeline
from casetally.llm.jobs import read_table
from casetally.sources.workspace import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_shared_table,
    with_conflicting_columns,
)
from tests.support import get_data_dir

ORIGINAL, COPY, NEAR_COPY, JUNK, NULL, BLANK, LEAK, PRIVATE, LONG = range(
    10_001, 10_010
)


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module", params=["broadcast", "shuffled"])
def joining_spark(request, spark, large_spark):
    """Yield a session that uses either broadcast or shuffle joins for ID and span tables."""
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "shuffled":
            patch.setattr("casetally.operators.joins.MAX_SMALL_BYTES", -1)
        yield large_spark if request.param == "shuffled" else spark


@pytest.fixture(scope="module")
def stages(joining_spark, folder):
    """Return each stage's output rows. The email address and corrupted text are synthetic."""
    high_quality_ids = {
        row["doc_id"]
        for row in read_shared_table("labels", "sf0.001")
        if row["quality"]
    }
    docs = read_shared_table("documents", "sf0.001")
    word_pool = " ".join(
        doc["text"] for doc in docs if doc["doc_id"] in high_quality_ids
    ).split()
    word_pool = [word for word in reversed(word_pool) if word.strip(".,").isalpha()]
    first, second, third = (
        " ".join(word_pool[start : start + 300]) for start in (0, 300, 600)
    )
    synthetic_texts = {
        ORIGINAL: first,
        COPY: first,
        None: first,
        NEAR_COPY: f"{first} and more",
        JUNK: second.upper().replace(" ", "!! "),
        NULL: None,
        BLANK: "",
        LEAK: f"{second} {read_shared_table('benchmark', 'sf0.001')[0]['text']}",
        PRIVATE: f"{third} someone@example.com",
        LONG: " ".join(word_pool[900:] * 3),
    }
    spark = joining_spark
    df = read_table(spark, folder, "documents")
    rows = [
        (doc_id, synthetic_texts[doc_id], None, None, None)
        for doc_id in (*synthetic_texts, PRIVATE)
    ]
    df = with_conflicting_columns(
        df.union(spark.createDataFrame(rows, df.schema)), "score"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = df.dtypes
        df = materialize(stage(spark, df, folder), name)
        assert name == "packing" or df.dtypes == input_dtypes
        results[name] = df.collect()
    return results


@pytest.mark.parametrize(
    ("stage", "left"),
    [
        ("quality", {ORIGINAL, COPY, NEAR_COPY, LEAK, PRIVATE, LONG}),
        ("near_duplicates", {ORIGINAL, LEAK, PRIVATE, LONG}),
        ("decontamination", {ORIGINAL, PRIVATE, LONG}),
    ],
)
def test_each_filter_stage_removes_expected_documents(stages, stage, left):
    doc_ids = {row.doc_id for row in stages[stage]}
    assert doc_ids.difference(range(ORIGINAL)) == {*left, None}


def test_redaction_and_packing_keep_every_document(stages):
    id_counts = Counter(row.doc_id for row in stages["decontamination"])
    assert Counter(row.doc_id for row in stages["personal_data"]) == id_counts
    assert (
        Counter(row.doc_id for row in stages["packing"] if row.piece == 0) == id_counts
    )
    (redacted_row,) = (row for row in stages["personal_data"] if row.doc_id == PRIVATE)
    assert redacted_row.text.endswith(" <EMAIL>")
    assert (redacted_row.n_chars, redacted_row.score) == (
        len(redacted_row.text),
        "score",
    )
    assert_conflicting_columns_preserved(stages["personal_data"])


def test_empty_tables_produce_no_sequences(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
