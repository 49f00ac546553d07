"""Test main text extraction on synthetic pages built around a known article."""

import math
import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotwise.llm import queries
from slotwise.llm.html_extraction import (
    composite_density,
    extract_main_text,
    extract_article_text,
)
from tests.llm.corpora import create_docs_df, generate_text, row_multiset

BLOCKS = [
    "A headline",
    generate_text(1, 70),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 40),
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
BODY = "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader</b><p>{generate_text(10 + n, 120)}</p></div>" for n in range(8)
)
NOTE = generate_text(4, 20)
REPLIES = "".join(
    f"<article><p>{generate_text(10 + n, 120)}</p></article>" for n in range(4)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{HEADLINE}</header>{BODY}"
    f"<footer>{NOTE}</footer></article><aside>{NOTE}</aside><section id=comments>{COMMENTS}</section></main>",
    "labelled": f'<div class="cookieBanner">{NOTE}</div><div id="post">{HEADLINE}{PARAGRAPHS[0]}'
    f'<div class="ad-slot">{NOTE}</div>{"".join(PARAGRAPHS[1:])}<form><p>{NOTE}</form></div>'
    f"<div class='comment-list'>{COMMENTS}</div>",
    "unlabelled": f"<div>{LINKS}</div><div>{NOTE}</div><div><div>{HEADLINE}{BODY}</div><div>{LINKS}{NOTE}</div></div>"
    f"<div>{NOTE} <a href=/>Home</a></div>",
    "headline apart": f"<div>{LINKS}</div><div>{HEADLINE}<div>{BODY}{LINKS}</div></div>",
    "two regions": f"<div>{HEADLINE}{''.join(PARAGRAPHS[:2])}</div><div>{LINKS}</div><div>{''.join(PARAGRAPHS[2:])}",
    "sections": f"<article>{HEADLINE}{''.join(f'<section>{p}</section>' for p in PARAGRAPHS)}</article><p>{NOTE}",
    "table": f"<table><tr><td>{LINKS}<td>{HEADLINE}{BODY}<tr><td>{NOTE}</table>",
    "wrapped in a form": f'<form><div class="page sidebar-left"><div>{HEADLINE}{BODY}</div>{LINKS}</div></form>',
    "unclosed": f"<DIV>{LINKS}</div></span><ARTICLE>{HEADLINE}"
    + "".join(f"<P><b>{b}<br>" for b in BLOCKS[1:]),
    "hidden parts": f"<div>{HEADLINE}<p hidden>{NOTE}</p><p style='display: none'>{NOTE}</p>{BODY}<!-- <p>x --></div>",
    "unlabelled comments": f"<article>{HEADLINE}{BODY}</article><div>{COMMENTS}</div>",
    "bare comments": f"<div>{LINKS}</div><div>{HEADLINE}{BODY}</div><div>{COMMENTS[: len(COMMENTS) // 3]}",
    "lead apart": f"<div>{HEADLINE}{''.join(PARAGRAPHS[:2])}<div>{''.join(PARAGRAPHS[2:])}</div></div><p>{NOTE}",
    "like sections": f"<main>{HEADLINE}<div>{''.join(f'<div class=part>{p}</div>' for p in PARAGRAPHS)}",
    "line breaks": f"<div>{LINKS}</div><div>{HEADLINE}{'<br> <BR/>'.join(BLOCKS[1:])}</div>",
    "long thread": f"<div>{LINKS}</div><div>{HEADLINE}{BODY}</div><div>{COMMENTS * 5}</div>",
    "headed comments": f"<div>{HEADLINE}{BODY}</div><div><h3>99 Comments</h3>{f'<p>{NOTE}' * 99}</div>",
    "headed comments inside": f"<article>{HEADLINE}{BODY}<section><h2>Comments (8)</h2>{COMMENTS}</section>",
    "nested articles": f"<article>{HEADLINE}{BODY}<section>{REPLIES}</section></article>",
    "body in a nested article": f"<article>{HEADLINE}<article>{BODY}</article></article>",
    "further articles": f"<main><article>{HEADLINE}{BODY}</article><section>{REPLIES}</section></main>",
    "captioned advert": f"<div>{HEADLINE}<div><span>Advertisement</span><p>{NOTE}</p></div>{BODY}</div>",
    "linked advert": f"<div>{HEADLINE}<div><a href=/buy>{NOTE}</a></div>{BODY}</div>",
    "layout with a sidebar": f"<div>{HEADLINE}</div><div class=content-sidebar-wrap><div>{BODY}</div><aside>{NOTE}",
    "site name as h1": f"<div><h1>Site</h1>{LINKS}</div><div><h2>{BLOCKS[0]}</h2>{BODY}</div>",
    "field without a form": f"<div>{HEADLINE}{BODY}<label>Mail <input></label></div>",
    "nameless comments": f"<div>{HEADLINE}{BODY}</div><div>{f'<div><p>{generate_text(9, 120)}</p></div>' * 40}</div>",
    "page-wide form": f"<form>{LINKS}<div><h2>{BLOCKS[0]}</h2>{BODY}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><head><title>Tab</title><style>p>b{}</style><script>s='</p><p>x'</script></head><body>"
    assert extract_article_text(head + LAYOUTS[layout]).split("\n\n") == BLOCKS


SHORT_ARTICLE = (
    "The bridge over the river opens again on Monday, after two months of repairs."
)
SHORT_ARTICLE_LAYOUTS = {
    "layout with a sidebar": f"<div class=content-sidebar-wrap><div>{HEADLINE}<p>{SHORT_ARTICLE}</div><aside>{NOTE}</aside>",
    "page-wide form": f"<form><nav>{LINKS}</nav><div>{HEADLINE}<p>{SHORT_ARTICLE}</div></form>",
    "long thread": f"<div>{HEADLINE}<p>{SHORT_ARTICLE}</div><div>{COMMENTS}</div>",
    "headline as h2": f"<div><h2>{BLOCKS[0]}</h2><p>{SHORT_ARTICLE}</div><div>{COMMENTS}</div>",
    "unlabelled notices": f"<div><p>We use cookies. {NOTE}</div><div>{HEADLINE}<p>{SHORT_ARTICLE}</div><div>&copy; {NOTE}",
    "banner and sidebar": f"<div><p>{NOTE}</div><div>{HEADLINE}<p>{SHORT_ARTICLE}</div><div><p>{NOTE}</p>{LINKS}</div>",
}


@pytest.mark.parametrize("layout", SHORT_ARTICLE_LAYOUTS)
def test_finds_short_article_by_page_title(layout):
    assert (
        extract_article_text(
            f"<title>{BLOCKS[0]} | Site</title>{SHORT_ARTICLE_LAYOUTS[layout]}"
        )
        == f"{BLOCKS[0]}\n\n{SHORT_ARTICLE}"
    )


@pytest.mark.parametrize(
    "ending",
    [
        "<div><p>{}</div>",
        "<div><p>{}<p>{}<p>{}<p>{}<p>{}</div>",
        "<div class=more><p>{}<p>{}</div><div class=last><p>{}</div>",
        "<div><div><p>{}<p>{}<p>{}</div><div><p>{}</div></div>",
        "<p>{}<p>{}</p>",
        "<h2>{}</h2><div><p>{}</div>",
    ],
)
def test_keeps_short_trailing_sections_of_split_article(ending):
    leading_blocks = [generate_text(20 + n, 40) for n in range(20)]
    trailing_blocks = [generate_text(50 + n, 40) for n in range(ending.count("{}"))]
    html = f"<div>{HEADLINE}<p>{'<p>'.join(leading_blocks)}</div><div>{LINKS}</div>{ending.format(*trailing_blocks)}"
    assert extract_article_text(f"{html}<div><p>&copy; {NOTE}</div>").split("\n\n") == [
        BLOCKS[0],
        *leading_blocks,
        *trailing_blocks,
    ]


def test_banner_does_not_replace_headline_in_separate_container():
    html = f"<div><p>{generate_text(5, 40)}</div><div>{LINKS}</div><div>{HEADLINE}</div><div>{BODY}</div>"
    assert extract_article_text(html).split("\n\n") == BLOCKS


def test_long_form_is_not_extracted_as_article():
    assert (
        extract_article_text(
            f"{LINKS}<form><h2>Terms</h2>{BODY}<button>Agree</button></form>"
        )
        == ""
    )


def test_keeps_cookie_text_inside_article():
    assert "We use cookies." in extract_article_text(
        f"<div>{HEADLINE}{BODY}<div>We use cookies.</div></div>"
    )


@pytest.mark.parametrize("opening", ["<h2>Part</h2>", "<p>Short.</p>"])
def test_article_sections_in_divs_are_not_classified_as_comments(opening):
    sections = "".join(
        f"<div class=part>{opening}<p>{generate_text(20 + n, 120)}</p></div>"
        for n in range(30)
    )
    blocks = extract_article_text(
        f"<div>{HEADLINE}{PARAGRAPHS[0]}</div><div>{sections}</div>"
    ).split("\n\n")
    assert all(generate_text(20 + n, 120) in blocks for n in range(30))


@pytest.mark.parametrize(
    "opening", ["<p>Advertisement</p>", "<a href=#end>3 comments</a>"]
)
def test_keeps_article_body_after_boilerplate_caption(opening):
    assert (
        extract_article_text(f"<div>{HEADLINE}</div><div>{opening}{BODY}</div>").split(
            "\n\n"
        )[-4:]
        == BLOCKS[1:]
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;lt; &#233;&#x1F600; &copy; 1 < 2", "a &lt; é😀 © 1 < 2"),
        (
            "<p> in<b>line</b>\n <a href='a>b'>link</a><br>end <img alt='>'></p>",
            "inline link end",
        ),
        (
            "<div>lead<ul><li>one<li>two</ul>tail<hr>rule</div>",
            "lead\n\none\n\ntwo\n\ntail\n\nrule",
        ),
        ("<article><h1>a</h1><p><b>b<br></article>", "a\n\nb"),
        (
            '<h2 id="social-history">Social history</h2><p>text',
            "Social history\n\ntext",
        ),
        (
            '<pre><code>x = 1 <span class="comment"># why</span></code></pre>',
            "x = 1 # why",
        ),
        ("no markup at all", "no markup at all"),
        (f"<nav>{LINKS}</nav><footer>{NOTE}</footer>", ""),
        (LINKS, ""),
        ("<p>kept<script>never closed", "kept"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_block_text(html, text):
    assert extract_article_text(html) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' a&!",
                "<p>",
                "</p>",
                "<a href>",
                "<li>",
                "</h2>",
                "<h1>",
                "<svg>",
                "<!--",
            ]
        )
    )
)
@settings(deadline=None)
def test_malformed_html_yields_normalized_whitespace(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_article_text("".join(fragments)).split("\n\n")
    )


def test_density_matches_published_formula_and_decreases_with_links():
    assert composite_density(200, 4, 50, 2, 0.1) == pytest.approx(
        50 * math.log(8, math.log(200 / 3 + 20 + math.e))
    )
    assert composite_density(200, 4, 0, 0, 0.1) > composite_density(200, 4, 50, 2, 0.1)
    assert composite_density(200, 4, 200, 4, 0.1) == 0


def test_handles_edge_case_rows(spark):
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (None, "u", "<div>" * 20_000 + "deep", "deep"),
        (3, "u", "<p>again" * 20_000, "\n\n".join(["again"] * 20_000)),
        *[(4, "u", "<a " * 50_000, "")] * 2,
    ]
    schema = "page_id long, url string, html string"
    texts = extract_main_text(
        create_docs_df(spark, [case[:3] for case in cases], schema)
    )
    assert row_multiset(texts) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(create_docs_df(spark, [], schema)).collect() == []


def test_page_texts_query_returns_article_blocks(spark, season_dir):
    pages = dict(
        queries.read_table(spark, season_dir, "pages")
        .select("page_id", "html")
        .collect()
    )
    for row in queries.page_texts(spark, season_dir).collect():
        article = re.search(
            "<article>(.*)</article>", pages.pop(row.page_id), re.DOTALL
        )[1]
        blocks = [
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        ]
        assert row.text == "\n\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)
    assert not pages
