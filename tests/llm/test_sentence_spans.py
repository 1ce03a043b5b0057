"""Tests for span deduplication, checked against a sequential reference implementation."""

import random
import re
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.llm.jobs import texts_without_repeats
from casetally.llm.sentence_spans import (
    SpanRule,
    remove_repeated_spans,
    split_sentences,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_han_text,
    prose,
    read_shared_table,
    with_conflicting_columns,
    words,
)
from tests.plans import collect_scan_metrics
from tests.support import assert_rows_equal, get_data_dir

PASSAGE = "".join(f"{prose(7, seed)}. " for seed in range(4))


def reference_span_dedup(texts: dict[int, str], rule: SpanRule) -> list[tuple]:
    seen_spans = set()
    seen_passages = set()
    results = []
    for doc_id, text in sorted(texts.items()):
        sentences = split_sentences(text)
        num_sentences, spans, removed_sentences = len(sentences), set(), set()

        def get_span_words(bounds: tuple[int, int], sentences=sentences) -> tuple:
            return tuple(" ".join(sentences[slice(*bounds)]).lower().split())

        def is_span(bounds: tuple[int, int]) -> bool:
            required_words = (
                rule.min_words
                if bounds[1] - bounds[0] >= rule.sentences
                else rule.enough_words
            )
            return len(get_span_words(bounds)) >= required_words

        for i in range(num_sentences):
            spans.add(
                next(
                    filter(
                        is_span, ((i, end) for end in range(i + 1, num_sentences + 1))
                    ),
                    None,
                )
            )
            spans.add(
                next(
                    filter(is_span, ((start, i + 1) for start in range(i, -1, -1))),
                    None,
                )
            )
        for span in sorted(spans - {None}):
            if get_span_words(span) in seen_spans:
                removed_sentences.update(range(*span))
            seen_spans.add(get_span_words(span))
        sentence_ranges = [
            range(*bounds)
            for bounds in pairwise(accumulate(map(len, sentences), initial=0))
        ]
        removed_offsets = {
            offset for i in removed_sentences for offset in sentence_ranges[i]
        }

        word_matches = list(re.finditer(r"\s*\S+\s*", text))
        lowercase_words = text.lower().split()
        for i in range(len(word_matches) - 49):
            if (passage := " ".join(lowercase_words[i : i + 50])) in seen_passages:
                removed_offsets.update(
                    range(word_matches[i].start(), word_matches[i + 49].end())
                )
            seen_passages.add(passage)
        deduped_text = "".join(
            character for i, character in enumerate(text) if i not in removed_offsets
        )
        results.append(
            (
                doc_id,
                deduped_text,
                sum(map(removed_offsets.issuperset, sentence_ranges)),
                len(removed_offsets),
            )
        )
    return results


@settings(deadline=None, database=None, derandomize=True)
@given(st.text('a .!?"\n。)'))
def test_sentence_splitting_is_lossless(text):
    assert "".join(split_sentences(text)) == text


def test_detects_sentence_boundaries():
    expected = [
        " Pi is 3.14 or so. ",
        '"Really?!"  ',
        "A heading\n\n",
        "你好。",
        "The end.",
    ]
    assert split_sentences("".join(expected)) == expected


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(sentences=2, min_words=1, enough_words=999)]
)
def test_highly_repetitive_texts_match_reference(large_spark, rule):
    rng = random.Random(1)
    sentence_pool = [prose(rng.choice([1, 3, 8, 30]), seed) for seed in range(14)]
    texts = {
        doc_id: "".join(
            sentence + rng.choice([". ", ".\n"])
            for sentence in rng.choices(sentence_pool, k=doc_id % 12)
        )
        + PASSAGE * (doc_id % 3 == 0)
        for doc_id in rng.sample(range(-300, 300), 150)
    }
    assert_rows_equal(
        remove_repeated_spans(documents(large_spark, texts), rule),
        reference_span_dedup(texts, rule),
    )


def test_splits_run_on_text_losslessly_and_keeps_long_sentences_intact():
    run_on = " \t" + prose(500, 1).replace("a ", "a \N{NO-BREAK SPACE}") + "\n\n"
    long_sentence = prose(50, 2)
    *clauses, last = split_sentences(run_on + long_sentence)
    assert ("".join(clauses), last) == (run_on, long_sentence)
    assert max(len(clause.split()) for clause in clauses) == 12


def test_removes_duplicate_passage_inside_unpunctuated_text(spark):
    def make_transcript(doc_id: int) -> list[str]:
        return [
            *words(doc_id % 31, 1000 + doc_id),
            *words(51, doc_id // 2),
            *words(doc_id % 17, 2000 + doc_id),
        ]

    docs_df = documents(
        spark, {doc_id: " ".join(make_transcript(doc_id)) for doc_id in range(200)}
    )
    for doc_id, text, *_ in remove_repeated_spans(docs_df).collect():
        removed_words = set(make_transcript(doc_id)) - set(text.split())
        assert removed_words <= set(words(51, doc_id // 2))
        assert len(removed_words) >= 24 if doc_id % 2 else not removed_words


@pytest.mark.parametrize("length", [50, 51, 76])
def test_removes_entire_passage_starting_and_ending_mid_sentence(spark, length):
    texts, expected = {}, {}
    for doc_id in range(0, 60, 3):
        passage = f"{prose(38, doc_id)}. {prose(length - 38, doc_id + 1)} "
        a, b, c, d = (
            f"{prose(1 + doc_id % 11, 1000 * part + doc_id)} " for part in range(1, 5)
        )
        texts[doc_id] = expected[doc_id] = f"{a}{passage}{b}end."
        texts[doc_id + 1], expected[doc_id + 1] = (
            f"{c}{passage.upper()}{d}end.",
            f"{c}{d}end.",
        )
        intra_doc_passage = (
            f"{prose(38, 100 + doc_id)}. {prose(length - 38, 101 + doc_id)} "
        )
        texts[doc_id + 2] = (
            f"{a}{intra_doc_passage}{b}end. {c}{intra_doc_passage}{d}end."
        )
        expected[doc_id + 2] = f"{a}{intra_doc_passage}{b}end. {c}{d}end."
    actual_df = remove_repeated_spans(documents(spark, texts))
    assert_rows_equal(actual_df.select("doc_id", "text"), expected.items())


def test_overlapping_excerpts_match_reference(large_spark):
    rng = random.Random(2)
    source_words = "".join(
        f"{prose(rng.randint(20, 50), seed)}. " for seed in range(100)
    ).split()
    texts = {-1: "again " * 300, -2: "again " * 50, -3: "again and " * 60}
    for doc_id in range(80):
        start = rng.randrange(len(source_words))
        texts[doc_id] = " ".join(
            source_words[start : start + rng.choice([49, 50, 51, 90, 200])]
        )
    assert_rows_equal(
        remove_repeated_spans(documents(large_spark, texts)),
        reference_span_dedup(texts, SpanRule()),
    )


def test_detects_passages_in_every_slice_of_large_batch(spark):
    passage = f"{prose(30, 1)}. {prose(30, 2)} "
    affixes_by_doc = {
        doc_id: (f"{'é' * (400_000 + doc_id)} ", f"{prose(5, 10 + doc_id)}.")
        for doc_id in range(6)
    }
    docs_df = documents(
        spark,
        {doc_id: passage.join(affixes) for doc_id, affixes in affixes_by_doc.items()},
    )
    actual_df = remove_repeated_spans(docs_df).select("doc_id", "removed_chars")
    assert_rows_equal(
        actual_df,
        [(doc_id, len(passage) if doc_id else 0) for doc_id in affixes_by_doc],
    )


def test_removes_duplicate_spans_from_text_without_spaces(spark):
    passage = random_han_text(50, 1)
    sentences = "".join(f"{random_han_text(6, n)}。" for n in (2, 3, 4))
    a, b, c, d, e = (random_han_text(30, seed) for seed in range(5, 10))
    texts = {
        1: f"{a}{passage}{b}。{sentences}",
        2: f"{c}ok{passage}{d}",
        3: f"{sentences}{e}",
    }
    actual_df = remove_repeated_spans(documents(spark, texts)).select("doc_id", "text")
    assert_rows_equal(actual_df, [(1, texts[1]), (2, f"{c}ok{d}"), (3, e)])


def test_all_passes_reuse_one_input_scan_and_shuffle(spark, tmp_path):
    with_conflicting_columns(
        documents(spark, {1: prose(60, 1), 2: prose(70, 1)})
    ).write.parquet(f"{tmp_path}/docs")
    scans = collect_scan_metrics(
        remove_repeated_spans(spark.read.parquet(f"{tmp_path}/docs"))
    )
    assert sum(scan["numOutputRows"] for scan in scans) == 2


def test_handles_edge_case_rows(spark):
    long_text = "".join(f"{prose(9, seed)}. " for seed in range(10, 20_000))
    short_text = "Yes. No. Maybe. "
    rows = [
        (1, None),
        (2, ""),
        (None, PASSAGE),
        (3, PASSAGE),
        (3, PASSAGE),
        (4, long_text + PASSAGE),
    ]
    rows += [
        (5, PASSAGE.upper()),
        (5, PASSAGE.upper()),
        (6, short_text),
        (7, short_text),
    ]
    actual_df = remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows), "cuts", "removed_chars")
    )
    expected = [
        None,
        "",
        PASSAGE,
        PASSAGE,
        PASSAGE,
        long_text,
        "",
        "",
        short_text,
        short_text,
    ]
    assert_rows_equal(
        actual_df.select("doc_id", "text"),
        zip((doc_id for doc_id, _ in rows), expected, strict=True),
    )
    assert_conflicting_columns_preserved(actual_df.collect())
    assert remove_repeated_spans(documents(spark, {})).isEmpty()


def test_shared_dataset_matches_reference(spark):
    texts = {row["doc_id"]: row["text"] for row in read_shared_table("documents")}
    assert_rows_equal(
        texts_without_repeats(spark, get_data_dir("sf0.01")),
        reference_span_dedup(texts, SpanRule()),
    )
