"""Tests that HTML extraction returns the full article text without boilerplate. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.llm.html_text import extract_main_text, main_text, page_texts
from tests.llm.support import sample_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows

SENTENCES = [
    f"Paragraph {number} tells, at some length, what happened next. Then it ends."
    for number in range(4)
]
PARAGRAPHS = "".join(f"<p>{sentence}</p>" for sentence in SENTENCES)
LINKS = " | ".join(
    f'<a href="/{word}">{word} section</a>'
    for word in ("Home", "World", "Sports", "Weather")
)
FRAGMENTS = "<p> </p> <li> <td> <a> </a> </div> <nav> <br/> <script> <![ <!-- &# < > x . \n".split(
    " "
)


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=a>{LINKS}</div><div class=b><h1>Title</h1>{PARAGRAPHS}</div>"
        "<div class=c>Buy now, it is cheap.</div>",
        f"<body><div>{LINKS}</div><h1>Title</h1>{PARAGRAPHS}</body>",
        f"<table><tr><td class=l><b>Weather</b><br>Rain<td class=r><h2>Title</h2>{PARAGRAPHS}</table>",
        f"<div id=x>Title<br>{'<br><br>'.join(SENTENCES)}</div><div id=y><span>All rights reserved</span></div>",
        f'<body class="has-sidebar"><form><input><article><h1><a href=/>Title</a></h1>{PARAGRAPHS}</article></form>',
        f"""<head><title>Title</title><style>p {{}}</style><script>let end = "</p>";</script></head>
            <header>{PARAGRAPHS}</header><nav>{LINKS}</nav><div id="cookieNotice">{PARAGRAPHS}</div>
            <article><h1>Title</h1><div class=body>{PARAGRAPHS}<div class="ad-slot">{PARAGRAPHS}</div></div>
            <form>{PARAGRAPHS}</form><p hidden>Unseen.</p><!-- {PARAGRAPHS} -->
            <section class=comments><article>{PARAGRAPHS * 9}</article></section></article>
            <aside>{PARAGRAPHS}</aside><div>{PARAGRAPHS}</div><footer>{PARAGRAPHS}</footer>""",
    ],
    ids=[
        "unlabelled boxes",
        "flat",
        "table layout",
        "line breaks",
        "wrapped in a form",
        "all kinds of furniture",
    ],
)
def test_extracts_article_from_any_layout(page):
    assert main_text(page).split("\n") == ["Title", *SENTENCES]


def test_decodes_entities_and_preserves_blocks():
    page = """<article><p> A&nbsp;b &amp;lt;\n\t<a href=/>c</a><i>d</i> &#x1F600;.<p><b>Open<br><p><a>Only a link</a>
              <ul><li>One<li>Two</ul><blockquote><p>Quoted, </b>at length.</blockquote>Tail</article>"""
    assert (
        main_text(page)
        == "A b &lt; cd 😀.\nOpen\nOnly a link\nOne\nTwo\nQuoted, at length.\nTail"
    )


def test_parses_very_long_and_deeply_nested_pages_without_truncation():
    assert main_text(PARAGRAPHS * 5000).split("\n") == SENTENCES * 5000
    assert main_text("<div><span>" * 10_000 + "Deep." + "</i>" * 10_000) == "Deep."
    assert main_text(f"&#{'9' * 5000};a") == "\N{REPLACEMENT CHARACTER}a"


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, raw_html in sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", raw_html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir).collect(), expected)


def test_ratio_heuristics_extract_most_articles_without_semantic_markup(sample_dir):
    pages = [raw_html for (raw_html,) in sample_rows(sample_dir, "pages", "html")]
    stripped_pages = [
        re.sub("<(/?)(?:nav|article|footer|div)[^>]*>", r"<\1div>", raw_html)
        for raw_html in pages
    ]
    assert sum(
        map(str.__eq__, map(main_text, stripped_pages), map(main_text, pages))
    ) >= 0.9 * len(pages)


def test_preserves_rows_for_null_empty_and_duplicate_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<nav>Menu</nav>"),
        (3, "plain 😀"),
        (3, "plain 😀"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, html string")
    ).withColumn("text", F.lit(0))
    extracted = extract_main_text(pages).select("page_id", "text", "n_chars").collect()
    assert_same_rows(
        extracted, [(1, "", 0), (2, "", 0), (None, "", 0), *[(3, "plain 😀", 7)] * 2]
    )
    assert extract_main_text(pages.limit(0)).isEmpty()
