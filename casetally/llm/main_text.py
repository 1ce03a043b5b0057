"""Web page main text extraction by maximum-scoring subsequence (Pasternack and Roth, WWW 2009).

Words get positive scores and tags negative ones, weighted by how often tokens with the same feature
occur in the content of labelled pages. One linear scan then finds the highest-scoring span.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache
from itertools import starmap, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from casetally.llm.furniture import FURNITURE, PASSAGE
from casetally.llm.markup import (
    BLOCK_ELEMENTS,
    LAYOUT_BLOCKS,
    LINK,
    TABLE_ELEMENTS,
    TAG,
    TEXT,
    Page,
    Token,
    read_page,
)
from casetally.llm.tasks import iter_batch_slices, ship_package, make_text_udf

# A token's (kind, cue or element, role, location). The location is inside or outside the page's
# marked content, or anywhere. Each field has a fixed set of values, which bounds the feature space.
Feature = tuple[str, str, str, str]
INSIDE = "inside"
OUTSIDE = "outside"
ANYWHERE = "anywhere"

# Penalty for a tag that never occurs in content, relative to a word that always does.
TAG_COST = 3.25
# Weight of the prior, as a pseudocount of observed tokens.
PRIOR_TOKENS = 2


@dataclass(frozen=True)
class ContentWeights:
    """Per-feature counts of labelled tokens, as (total tokens, content tokens)."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def score(self, feature: Feature) -> float:
        """Score one word or tag. Rare features back off to the same token's ANYWHERE counts.

        There is no backoff inside marked content: a `div` usually ends an article, but that says
        nothing about a `div` nested within one.
        """
        kind, *token, location = feature
        probability = _content_prior(*feature)
        for level in dict.fromkeys(
            [INSIDE if location == INSIDE else ANYWHERE, location]
        ):
            n_total, n_content = self.counts.get((kind, *token, level), (0, 0))
            probability = (n_content + PRIOR_TOKENS * probability) / (
                n_total + PRIOR_TOKENS
            )
        return probability if kind == TEXT else TAG_COST * (probability - 1)

    def extract(self, sources: pa.Array) -> pa.Array:
        """Extract the main text of each HTML page."""
        cached_score, texts = cache(self.score), []
        for page in map(read_page, sources.to_pylist()):
            scored_tokens = list(
                zip(
                    page.tokens, map(cached_score, _extract_features(page)), strict=True
                )
            )
            region = _expand_to_block_boundaries(
                page,
                find_best_region(token.size * score for token, score in scored_tokens),
            )
            texts.append(render_text(scored_tokens[region.start : region.stop]))
        return pa.array(texts, pa.string())


def learn_content_weights(pages: DataFrame, label: str | None = None) -> ContentWeights:
    """Learn weights by counting total and content tokens per feature in labelled pages (`html`).

    `label` names the column that holds each page's main text. A page without a label uses its
    `article` or `main` element as the content, and is ignored if it marks no content that way.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_counts = Counter()
        content_counts = Counter()
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["html"]):
                for row in batch[batch_slice].to_pylist():
                    _count_tokens(
                        read_page(row["html"]),
                        row["label"],
                        total_counts,
                        content_counts,
                    )
        if total_counts:
            columns = (
                list(map(list, total_counts)),
                list(total_counts.values()),
                [content_counts[key] for key in total_counts],
            )
            yield pa.record_batch(list(columns), ["feature", "seen", "content"])

    ship_package(pages.sparkSession)
    feature_counts = (
        pages.select(
            "html", (col(label) if label else lit(None)).cast("string").alias("label")
        )
        .mapInArrow(count_partition, "feature array<string>, seen long, content long")
        .groupBy("feature")
        .sum("seen", "content")
    )
    total_counts = Counter()
    content_counts = Counter()
    for (*token, location), n_total, n_content in feature_counts.collect():
        for feature in {(*token, location), (*token, ANYWHERE)}:
            total_counts[feature] += n_total
            content_counts[feature] += n_content
    return ContentWeights(
        {
            feature: (total_counts[feature], content_counts[feature])
            for feature in total_counts
        }
    )


def extract_main_text(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """Add a `text` column with the highest-scoring region of the full `html`, one block per line.

    Boilerplate within the region, such as an advert, is filtered out by its score. Character
    references are decoded, and whitespace within a block is collapsed to one space. A null page, or
    one without content, gives an empty string. Ties go to the first region. Each row is processed
    independently, in time and memory linear in its length. Empty input returns no rows. Other
    columns are preserved, and an existing `text` column is replaced.
    """
    return pages.withColumn(
        "text", make_text_udf(pages.sparkSession, weights.extract, "string")("html")
    )


def find_best_region(scores: Iterable[float]) -> range:
    """Return the first maximum-sum subarray's range (Kadane), empty if no score is positive."""
    best_region = range(0)
    best_total = 0.0
    start = 0
    total = 0.0
    for end, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            start, total = end, 0.0
        elif total > best_total:
            best_region, best_total = range(start, end), total
    return best_region


def render_text(scored_tokens: Iterable[tuple[Token, float]]) -> str:
    """Render tokens as plain text, with one line per non-empty block.

    Text that the page marks as boilerplate is kept only if its content probability is at least 0.5.
    """
    blocks = [[]]
    for token, score in scored_tokens:
        if _is_block_boundary(token):
            blocks.append([])
        elif not token.cue or score >= 0.5:
            blocks[-1].append(token.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _is_block_boundary(token: Token) -> bool:
    return token.kind == TAG and token.element in BLOCK_ELEMENTS


def _expand_to_block_boundaries(page: Page, region: range) -> range:
    """Extend the region to whole blocks, since a low-scoring link can cut a block short."""
    start, stop = region.start, region.stop
    while region and start > 0 and not _is_block_boundary(page.tokens[start - 1]):
        start -= 1
    while (
        region and stop < len(page.tokens) and not _is_block_boundary(page.tokens[stop])
    ):
        stop += 1
    return range(start, stop)


def _content_prior(kind: str, element: str, role: str, location: str) -> float:
    """Return the prior probability that a token is content."""
    if role == LINK:
        return 0.2 if kind == TEXT else 0.8
    if kind == TAG and (location == INSIDE or element in TABLE_ELEMENTS):
        return 0.98
    if role == FURNITURE or (role == PASSAGE and location == OUTSIDE):
        return 0.01 if kind == TEXT else 0.5
    if element in LAYOUT_BLOCKS:
        return 0.6 if kind == TEXT else 0.05
    return 0.9


def _extract_features(page: Page) -> list[Feature]:
    marked = page.marked
    default_location = OUTSIDE if page.marked else ANYWHERE
    return [
        (
            token.kind,
            token.cue or token.element,
            token.role,
            INSIDE if index in marked else default_location,
        )
        for index, token in enumerate(page.tokens)
    ]


def _count_tokens(
    page: Page, label: str | None, total_counts: Counter, content_counts: Counter
) -> None:
    if label is None and not page.marked:
        return
    region = _find_labelled_region(page, label)
    normalized_label = " ".join((label or "").split())
    for index, (token, feature) in enumerate(
        zip(page.tokens, _extract_features(page), strict=True)
    ):
        total_counts[feature] += token.size
        if token.role == FURNITURE and not _is_confirmed_by_label(
            token, normalized_label
        ):
            # Boilerplate words are not content, but its tags don't end the surrounding content.
            content_counts[feature] += token.kind == TAG and (
                index in region or index in page.marked
            )
        elif index in region:
            content_counts[feature] += token.size


def _is_confirmed_by_label(token: Token, normalized_label: str) -> bool:
    """Return whether the label contains the token's text, overriding its boilerplate role.

    Short texts are excluded because they could match by chance.
    """
    return token.size >= 5 and " ".join(token.text.split()) in normalized_label


def _find_labelled_region(page: Page, label: str | None) -> range:
    """Find the token range that best matches the label or, without one, the page's marked content.

    Link lists at either end of the marked content are excluded. The tags of the outermost blocks
    are included.
    """
    normalized_label = " ".join((label or "").split())

    def score_by_markup(index: int, token: Token) -> float:
        if token.kind == TAG or token.role == FURNITURE:
            return 0
        return (
            token.size if index in page.marked and token.role != LINK else -token.size
        )

    def score_by_label(index: int, token: Token) -> float:
        # A small tag penalty excludes menu entries that happen to match a word in the label.
        if token.kind == TAG or (
            token.role == FURNITURE
            and not _is_confirmed_by_label(token, normalized_label)
        ):
            return -0.4
        return (
            token.size
            if " ".join(token.text.split()) in normalized_label
            else -token.size
        )

    def count_padding_tokens(neighbours: Iterable[Token]) -> int:
        tags = takewhile(lambda token: token.kind == TAG or not token.size, neighbours)
        return len(
            list(takewhile(lambda token: token.element not in LAYOUT_BLOCKS, tags))
        )

    region = find_best_region(
        starmap(
            score_by_markup if label is None else score_by_label, enumerate(page.tokens)
        )
    )
    before = reversed(page.tokens[: region.start])
    after = page.tokens[region.stop :]
    return range(
        region.start - count_padding_tokens(before),
        region.stop + count_padding_tokens(after),
    )
