"""Tokenize HTML, including malformed HTML, into a flat sequence of tags and text runs."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from typing import NamedTuple

from casetally.llm.furniture import PASSAGE, Claim, ElementHint, declared, resolve_roles

TAG, TEXT = "tag", "text"
PLAIN, LINK = "plain", "link"

# HTML elements grouped by display type. Unlisted elements are treated as inline.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_BLOCKS = _HEADINGS.union(
    "p br blockquote pre ul ol li dl dt dd figure figcaption".split()
)
TABLE_ELEMENTS = frozenset("caption thead tbody tfoot tr td th".split())
LAYOUT_BLOCKS = frozenset(
    """html head body main article section div header footer nav aside menu dialog form fieldset
    address center details summary hgroup hr table""".split()
)
BLOCK_ELEMENTS = PROSE_BLOCKS | TABLE_ELEMENTS | LAYOUT_BLOCKS
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# End-tag patterns for elements whose content is not rendered as text.
_NON_RENDERED_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in "script style title textarea noscript template iframe svg".split()
}
# Elements implicitly closed by a start tag of the same name when they are the innermost open block.
_OPTIONAL_END_TAG_ELEMENTS = frozenset("li dt dd tr td th".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(?P<end>/?) (?P<name>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?""",
    re.VERBOSE | re.DOTALL,
)
_HINT_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|id|role|itemprop|style|hidden)\b", re.IGNORECASE
)


class Token(NamedTuple):
    """A tag with its element name, or a text run with the name of its enclosing block element.

    `cue` is the element name or keyword that marks the token as boilerplate, if any.
    """

    kind: str
    element: str
    role: str
    text: str = ""
    size: int = 1
    cue: str = ""


class Page(NamedTuple):
    """A page's tokens and the range of them marked as main content, which may be empty."""

    tokens: list[Token]
    marked: range


@dataclass(slots=True)
class _OpenElement:
    """An open element and the state that its children inherit."""

    name: str
    claim: Claim
    block: str = "body"
    is_link: bool = False
    in_landmark: bool = False
    landmark: str = ""
    start: int = 0

    @property
    def role(self) -> str:
        return LINK if self.is_link else PLAIN


def read_page(source: str | None) -> Page:
    """Tokenize a page in one pass. The `size` of a text token is its word count."""
    parser = _PageParser()
    for text, name, attributes in _lex(source or ""):
        if text:
            parser.add_text(html.unescape(text))
        if name and attributes is None:
            parser.close(name)
        elif name:
            parser.open(name, attributes)
    return parser.finish()


def _lex(source: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield (preceding text, tag name, attributes) tuples. Attributes are None for end tags."""
    position = int(source.startswith("\ufeff"))
    while match := _MARKUP_PATTERN.search(source, position):
        text = source[position : match.start()]
        position = match.end()
        is_end, name, attributes = match.groups("")
        name = name.lower()
        if name in _NON_RENDERED_END_PATTERNS:
            if not (is_end or attributes.endswith("/")):
                position = (
                    _NON_RENDERED_END_PATTERNS[name].search(source, position).end()
                )
            name = ""
        yield text, name, None if is_end else attributes
    yield source[position:], "", None


@cache
def _make_tag_token(element: str, role: str, cue: str = "") -> Token:
    return Token(TAG, element, role, cue=cue)


def _apply_resolved_role(token: Token, claim: Claim) -> Token:
    if not claim.role:
        return token
    if token.kind == TAG:
        return _make_tag_token(token.element, claim.role, claim.declaration.cue)
    return Token(
        TEXT, token.element, claim.role, token.text, token.size, claim.declaration.cue
    )


class _PageParser:
    """Builds a `Page`, tracking a stack of open elements and closing any left unclosed."""

    def __init__(self):
        self._tokens: list[Token] = []
        self._claims = [Claim(ElementHint(), None)]
        self._claim_of_token: list[Claim] = []
        self._stack = [_OpenElement("", self._claims[0])]
        self._open_names = Counter()
        self._landmarks: list[tuple[str, range]] = []

    def add_text(self, text: str) -> None:
        parent = self._stack[-1]
        word_count = len(text.split())
        parent.claim.words += word_count
        if not parent.is_link:
            parent.claim.plain_words += word_count
            parent.claim.prose_words += word_count * (parent.block not in LAYOUT_BLOCKS)
        self._tokens.append(Token(TEXT, parent.block, parent.role, text, word_count))
        self._claim_of_token.append(parent.claim)

    def open(self, name: str, attributes: str) -> None:
        block = self._stack[-1].block
        ends_paragraph = block == "p" and name in BLOCK_ELEMENTS and name != "br"
        if ends_paragraph or (block == name and name in _OPTIONAL_END_TAG_ELEMENTS):
            self._end(block)
        parent = self._stack[-1]
        hint = declared(
            name, attributes if _HINT_ATTRIBUTE_PATTERN.search(attributes) else ""
        )
        element = _OpenElement(
            name,
            self._claim_within(parent, name, hint),
            block=name if name in BLOCK_ELEMENTS else parent.block,
            is_link=parent.is_link or name == "a",
            in_landmark=parent.in_landmark or bool(hint.landmark),
            landmark=hint.landmark,
            start=len(self._tokens),
        )
        self._add_tag(name, element)
        if name not in _VOID_ELEMENTS and not attributes.endswith((" /", '"/', "'/")):
            self._stack.append(element)
            self._open_names[name] += 1

    def close(self, name: str) -> None:
        self._add_tag(
            name, self._end(name) if self._open_names[name] else self._stack[-1]
        )

    def finish(self) -> Page:
        """Close any open elements, resolve token roles and return the page.

        The marked content is the article with the most words, falling back to the main element.
        A candidate must hold more than 10% of the page's non-link, non-boilerplate words.
        """
        while len(self._stack) > 1:
            self._end(self._stack[-1].name)
        resolve_roles(self._claims)
        tokens = list(map(_apply_resolved_role, self._tokens, self._claim_of_token))
        word_counts = (
            token.size if token.kind == TEXT and token.role in (PLAIN, PASSAGE) else 0
            for token in tokens
        )
        prefix_sums = [0, *accumulate(word_counts)]
        candidates = [
            (landmark == "article", span_words, span.start, span.stop)
            for landmark, span in self._landmarks
            if 10 * (span_words := prefix_sums[span.stop] - prefix_sums[span.start])
            > prefix_sums[-1]
        ]
        return Page(tokens, range(*max(candidates)[2:]) if candidates else range(0))

    def _claim_within(
        self, parent: _OpenElement, name: str, hint: ElementHint
    ) -> Claim:
        claim = parent.claim
        if hint.cue:
            self._claims.append(Claim(hint, claim, parent.in_landmark))
            return self._claims[-1]
        # An article's header holds the headline as well as bylines and dates, so exempt the h1.
        if name == "h1" and claim.declaration.cue == "header" and claim.in_landmark:
            claim = claim.outer
        claim.has_headline |= name == "h1"
        claim.has_landmark |= bool(hint.landmark)
        if hint.landmark == "main":
            claim.unwrap()
        return claim

    def _add_tag(self, name: str, element: _OpenElement) -> None:
        is_known = name in BLOCK_ELEMENTS or name in _VOID_ELEMENTS
        self._tokens.append(
            _make_tag_token(name if is_known else "inline", element.role)
        )
        self._claim_of_token.append(element.claim)

    def _end(self, name: str) -> _OpenElement:
        while True:
            element = self._stack.pop()
            self._open_names[element.name] -= 1
            if element.landmark:
                self._landmarks.append(
                    (element.landmark, range(element.start + 1, len(self._tokens)))
                )
            if element.name == name:
                return element
