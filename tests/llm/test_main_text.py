"""Tests for main text extraction, using synthetic HTML pages."""

import html
import random
import re

import pyarrow as pa
import pytest

from casetally.llm.jobs import page_texts, read_table
from casetally.llm.main_text import (
    ContentWeights,
    find_best_region,
    extract_main_text,
    learn_content_weights,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    read_shared_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_by_key, get_data_dir

FIRST = prose(40, 1)
SECOND = prose(30, 2)
CHATTER = prose(50, 3)
MENU = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
ARTICLE_HTML = f"<h1>A headline</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"A headline\n{FIRST}\n{SECOND}\nEnd."
LAYOUTS = [
    f"<header>Site name</header><nav><ul>{MENU}</ul></nav><main>{ARTICLE_HTML}</main><footer>{CHATTER}",
    f"<div><ul>{MENU}</ul></div><div><div>{ARTICLE_HTML}</div></div><div><div>All rights reserved</div>",
    f'<div id="cookie-notice">{CHATTER}</div><div>{ARTICLE_HTML}</div><div class="comments"><p>{CHATTER}',
    f'<article>{ARTICLE_HTML}</article><div class="x7"><p>{CHATTER}</p></div>',
    f'<body class="sidebar"><form><article>{ARTICLE_HTML}</article><label>Your name</label></form>',
    f'<div class="sidebar-layout"><article class="comments-open">{ARTICLE_HTML}<ul>{MENU}</ul></article>',
    f'<div class="k1"><p>{CHATTER}</div><div class="post-body">{ARTICLE_HTML}</div><div><p>{CHATTER}',
    f"<aside><article><p>{CHATTER}</article></aside><article>{ARTICLE_HTML}</article><article>Teaser",
    f"""<article><header><h1>A headline</h1>By someone</header><p>{FIRST}<div class='ad top'><p>Buy
        this now</p></div><p>{SECOND}<form><label>Subscribe</label></form><p>End.</article>""",
]


def make_pages_df(spark, sources):
    return spark.createDataFrame(
        list(enumerate(sources)), "page_id long, html string"
    ).coalesce(2)


def extract_text(source: str | None) -> str:
    return ContentWeights().extract(pa.array([source], pa.string()))[0].as_py()


@pytest.mark.parametrize("seed", range(20))
def test_best_region_matches_brute_force_max_subarray(seed):
    scores = random.Random(seed).choices(range(-5, 5), k=30)
    max_sum = max(
        sum(scores[start:end]) for end in range(31) for start in range(end + 1)
    )
    assert sum(scores[index] for index in find_best_region(scores)) == max_sum


def test_best_region_tie_selects_first_region():
    assert find_best_region([2, -9, 2]) == range(1)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (None, ""),
        ("<nav>Only a menu</nav>", ""),
        ("Bare 1 < 2 text", "Bare 1 < 2 text"),
        (
            "<P> Fish &amp;\n chips&nbsp;&#x41;&#66; &lt;b&gt;</P>",
            "Fish & chips AB <b>",
        ),
        (
            "<p>One un<b>broken</b> <i>word</i> here<br>and a line",
            "One unbroken word here\nand a line",
        ),
        (
            '<title>No</title><script>x="</p><p>no"</script><!-- <p>no --><p title="a>b">Yes',
            "Yes",
        ),
        ("<p>Shown text</p><p hidden>Not shown</p><style>p {", "Shown text"),
    ],
)
def test_html_parsing_matches_browser_behavior(source, text):
    assert extract_text(source) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<p><b>", "</span>", '<a b="', "<", "<!--", "<a =x="]
)
def test_parses_repeated_malformed_html_in_linear_time(piece):
    assert extract_text(f"<p>{FIRST}</p>" + piece * 50_000).startswith(FIRST)


def test_extracts_article_from_every_layout(spark):
    pages_df = make_pages_df(spark, LAYOUTS * 3)
    texts_df = extract_main_text(pages_df, learn_content_weights(pages_df)).select(
        "page_id", "text"
    )
    assert_rows_equal(texts_df, enumerate([ARTICLE_TEXT] * len(LAYOUTS) * 3))


@pytest.fixture(scope="module")
def shared_weights(spark):
    return learn_content_weights(read_table(spark, get_data_dir("sf0.01"), "pages"))


CELLS = [str(number) for number in range(30)]
TABLE = (
    "<table><tbody>"
    + "<tr><td>{}</td><td>{}</td><td></td><td>{}</td></tr>" * 10
    + "</table>"
)
ADVERT = '<div class="ad-slot"><p>Buy this fine thing now, while it lasts</p></div>'
SHARE_LINKS = (
    '<section id="social-links"><h2>Share</h2><a href="/">By mail</a></section>'
)
COMMENTS = (
    f'<section id="reader-comments">{f"<article><p>{CHATTER}</article>" * 9}</section>'
)
SECTION = f'<section id="social-impact"><h2>Impact</h2><p>{SECOND}</p></section>'
SIDEBAR = f'<div class="sidebar-primary"><p>{CHATTER} {CHATTER}</p></div>'


@pytest.mark.parametrize(
    "page",
    [
        "<article>{}</article>",
        "<div>{}</div>",
        '<div class="content-sidebar-wrap"><div class="entry-content">{}</div>'
        f"{SIDEBAR}</div>",
        '<form id="page"><div>{}</div><form><label>Search</label></form></form>',
        '<div class="sticky-header"><article>{}</article></div>' + SIDEBAR,
        '<div class="cookie-consent-given"><form><div>{}</div></form></div>',
    ],
)
@pytest.mark.parametrize(
    ("middle", "lines"),
    [
        (ADVERT + SHARE_LINKS, []),
        (TABLE.format(*CELLS), CELLS),
        (SECTION, ["Impact", SECOND]),
    ],
    ids=["furniture", "table", "section"],
)
def test_preserves_full_article_in_common_layouts(shared_weights, page, middle, lines):
    article = f'<h1>A headline</h1><p>{FIRST}</p>{middle}<p>{SECOND}</p><p>See <a href="/">this</a>.'
    source = f"<nav><ul>{MENU}</ul></nav>{page.format(article)}{COMMENTS}<footer>All rights</footer>"
    (text,) = shared_weights.extract(pa.array([source])).to_pylist()
    assert text.split("\n") == ["A headline", FIRST, *lines, SECOND, "See this."]


def test_labels_override_markup_hints(spark):
    source = f'<div>{ARTICLE_HTML}<div class="promo"><p>{CHATTER}</div>{ADVERT}</div>'
    assert extract_text(source) == ARTICLE_TEXT
    ground_truth = f"{ARTICLE_TEXT}\n{CHATTER}"
    labelled_df = spark.createDataFrame(
        [(source, ground_truth)], "html string, truth string"
    )
    weights = learn_content_weights(labelled_df, "truth")
    assert weights.extract(pa.array([source])).to_pylist() == [ground_truth]


def test_learns_boilerplate_from_labels_without_markup_hints(spark):
    source = f"<div>{ARTICLE_HTML}</div><table><td>{CHATTER}</td></table>"
    assert CHATTER in extract_text(source)
    labelled_df = spark.createDataFrame(
        [(source, ARTICLE_TEXT)] * 3, "html string, truth string"
    )
    weights = learn_content_weights(labelled_df, "truth")
    unseen_df = make_pages_df(spark, [source.replace(CHATTER, prose(70, 4))])
    assert_rows_equal(
        extract_main_text(unseen_df, weights).select("text"), [(ARTICLE_TEXT,)]
    )
    assert all((weights.score(key) > 0) == (key[0] == "text") for key in weights.counts)


def test_handles_edge_case_rows(spark):
    long_html = f"<article>{f'<p>{FIRST}</p>' * 5000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (None, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (4, long_html),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    actual = extract_main_text(pages_df, learn_content_weights(pages_df)).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        *[ARTICLE_TEXT] * 3,
        "\n".join([FIRST] * 5000),
    ]
    assert_conflicting_columns_preserved(actual)
    empty_df = pages_df.limit(0)
    assert extract_main_text(empty_df, learn_content_weights(empty_df)).isEmpty()


def test_extracts_shared_dataset_articles_with_and_without_markup_hints(spark):
    pages, expected = read_shared_table("pages"), []
    for page in pages:
        blocks = re.split(
            "</?(?:p|h1|br|b)>",
            re.search("(?s)<article>(.*)</article>", page["html"])[1],
        )
        expected.append(
            "\n".join(
                filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
            )
        )
    actual = collect_by_key(page_texts(spark, get_data_dir("sf0.01")), "page_id")
    assert [actual[page["page_id"]].text for page in pages] == expected

    stripped_pages = [
        re.sub('<(/?)(article|nav|footer|div class="ad")>', r"<\1div>", p["html"])
        for p in pages
    ]
    labelled_df = spark.createDataFrame(
        list(zip(stripped_pages, expected))[:100], "html string, truth string"
    )
    texts = (
        learn_content_weights(labelled_df, "truth")
        .extract(pa.array(stripped_pages[100:]))
        .to_pylist()
    )
    assert texts == expected[100:]
