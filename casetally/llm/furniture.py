"""Detect boilerplate candidates from HTML markup and filter out false positives.

Tag and class names are only hints. A `form` or a "content-sidebar-wrap" may contain the whole
article, and a section may be named "social-impact". Each candidate (`Claim`) is therefore checked
against the content of its element.
"""

import re
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# Roles for a candidate's text: boilerplate, or prose whose element just happens to have a
# boilerplate keyword in its name. The weight of each role is learned.
FURNITURE, PASSAGE = "furniture", "passage"

_BOILERPLATE_ELEMENTS = frozenset(
    "nav menu header footer aside dialog form button select".split()
)
# ARIA roles and class or id keywords that indicate boilerplate. Strong keywords rarely mean
# anything else, layout keywords also name article wrappers, and topic keywords can name a subject.
_STRONG_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement alert breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog newsletter notice pager pagination popup
    promo replies reply sponsor sponsored subscribe""".split()
)
_LAYOUT_KEYWORDS = frozenset(
    "banner footer header masthead menu modal nav navbar navigation sidebar toolbar widget".split()
)
_TOPIC_KEYWORDS = frozenset("advertising related share social".split())
_BOILERPLATE_KEYWORDS = _STRONG_KEYWORDS | _LAYOUT_KEYWORDS | _TOPIC_KEYWORDS
# Classes with these prefixes describe the page or its topic, e.g. "has-sidebar" or "tag-cookies".
_MODIFIER_CLASS_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
# Class, id and itemprop values commonly used for an article.
_ARTICLE_LABEL_PATTERN = re.compile(
    r"(article|post|entry|story)([-_]*(body|content|text))?"
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# When locating the main content, word counts are multiplied by this factor next to a headline or
# landmark, and divided by it for each enclosing boilerplate candidate.
_EMPHASIS = 4
_MIN_CORE_WORDS = 25
_MIN_PROSE_RATIO = 0.9


class ElementHint(NamedTuple):
    """An element's landmark type, or the `cue` that marks it as possible boilerplate."""

    landmark: str = ""
    cue: str = ""
    may_wrap: bool = False
    may_be_topic: bool = False


@dataclass(slots=True)
class Claim:
    """A boilerplate candidate and its content statistics, excluding nested candidates."""

    declaration: ElementHint
    outer: "Claim | None"
    in_landmark: bool = False
    words: int = 0
    plain_words: int = 0
    prose_words: int = 0
    has_headline: bool = False
    has_landmark: bool = False
    # Set by `resolve_roles`. An element that only wraps the page has no role.
    role: str = ""
    credit: float = 1.0
    is_around_headline: bool = False
    is_wrapper: bool = False

    @property
    def weight(self) -> int:
        """Score how strongly the element's own text resembles the main content."""
        return self.plain_words * (
            _EMPHASIS if self.has_headline or self.has_landmark else 1
        )

    def unwrap(self) -> None:
        """Mark this element and its ancestors as wrappers."""
        claim = self
        while claim and not claim.is_wrapper:
            claim.is_wrapper, claim = True, claim.outer


@lru_cache(maxsize=1024)
def declared(name: str, attributes: str) -> ElementHint:
    """Derive an element's hint from its tag name and attributes."""
    attrs = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return ElementHint(cue="hidden")
    if "main" in (name, attrs.get("role")):
        return ElementHint("main")
    if re.fullmatch("html|body|h[1-6]", name):
        return ElementHint()
    if name in _BOILERPLATE_ELEMENTS:
        return ElementHint(cue=name, may_wrap=name == "form")
    labels = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    base_labels = [
        label for label in labels if not label.startswith(_MODIFIER_CLASS_PREFIXES)
    ]
    # Articles need an exact label match: "comment" is boilerplate, but "comments-open" is not.
    keywords = _BOILERPLATE_KEYWORDS & set(
        base_labels
        if name == "article"
        else re.findall("[a-z]+", " ".join(base_labels))
    )
    if strong_keywords := keywords & _STRONG_KEYWORDS:
        return ElementHint(cue=min(strong_keywords), may_wrap=True)
    if keywords:
        id_tokens = re.findall("[a-z]+", attrs.get("id", ""))
        topic_signals = (
            (name == "section")
            + (keywords <= _TOPIC_KEYWORDS)
            + (keywords < set(id_tokens))
        )
        return ElementHint(
            cue=min(keywords), may_wrap=True, may_be_topic=topic_signals >= 2
        )
    is_container = name in ("div", "section", "td")
    is_article = name == "article" or (
        is_container and any(map(_ARTICLE_LABEL_PATTERN.fullmatch, labels))
    )
    return ElementHint("article" if is_article else "")


def resolve_roles(claims: list[Claim]) -> None:
    """Assign roles in place. `claims` must be in document order, starting with the page itself.

    Candidates that enclose the main content are wrappers. Anything nested inside confirmed
    boilerplate is also boilerplate.
    """
    for claim in reversed(claims[1:]):
        claim.is_around_headline |= claim.has_headline
        claim.outer.is_around_headline |= claim.is_around_headline
    for claim in claims[1:]:
        is_strong_cue = (
            claim.declaration.cue in _STRONG_KEYWORDS and not claim.is_around_headline
        )
        may_wrap = claim.declaration.may_wrap and not is_strong_cue
        claim.credit = (
            1.0 if claim.is_wrapper else may_wrap * claim.outer.credit / _EMPHASIS
        )
    content_candidates = (
        claim for claim in claims[1:] if claim.weight >= _MIN_CORE_WORDS
    )
    max(
        [claims[0], *content_candidates], key=lambda claim: claim.credit * claim.weight
    ).unwrap()

    for claim in claims:
        if not claim.is_wrapper:
            is_prose = claim.prose_words > _MIN_PROSE_RATIO * claim.words
            is_passage = is_prose and claim.declaration.may_be_topic
            claim.role = (
                PASSAGE if is_passage and claim.outer.role != FURNITURE else FURNITURE
            )
