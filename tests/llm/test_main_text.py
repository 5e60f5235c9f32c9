"""All pages and reader comments in this file are synthetic test data."""

import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riderisk.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpus import documents
from tests.support import assert_rows

FIRST_PARAGRAPH = "The lane opened in May, after years of talk. Riders came at once, and shops followed."
SECOND_PARAGRAPH = (
    "Counts rose by a third, the city says. Injuries fell, though not at every corner."
)
BODY = f"<h1>A new lane</h1><p>{FIRST_PARAGRAPH}</p><h2>Counts</h2><p>{SECOND_PARAGRAPH}</p><ul><li>One<li>Two</ul>"
ARTICLE = f"A new lane\n{FIRST_PARAGRAPH}\nCounts\n{SECOND_PARAGRAPH}\nOne\nTwo"
BOILERPLATE = (
    "We use cookies, and so do our partners. By staying, you agree to that, and to more. "
    * 4
)
LINKS = (
    "<ul>" + "<li><a href='/x'>Some other story, with a long title.</a>" * 9 + "</ul>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"""<html><head><title>Site</title><script>let p = "</p>";</script></head>
            <body class="has-sidebar"><header>{BOILERPLATE}</header><nav>{LINKS}</nav>
            <div id=cookieBar><p>{BOILERPLATE}</div><main><article>{BODY}<div class="ad">{BOILERPLATE}</div>
            <form><p>{BOILERPLATE}<button>Go</button></form><p hidden>{BOILERPLATE}</p></article>
            <section class="comments"><article><p>{BOILERPLATE}</article></section></main>
            <aside>{BOILERPLATE}</aside><footer>{BOILERPLATE}""",
        f"""<div class=a>{LINKS}</div><div class=b>Buy now!</div>
            <div class=c>{BODY}</div><div class=d><p>© Example Ltd.</p></div>""",
        f"<table><tr><td class=l>{LINKS}<td class=r>{BODY}<tr><td>Imprint</table>",
        f"<form><div class='with-sidebar'>{BODY}<div class=sidebar>Hello.</div></div></form>",
        f"<div class=a>{BODY}</div><div class=b>"
        + "<div><p>Well, so they say. Is it?</div>" * 4,
        "<div>" + BODY.replace("</h1>", "</h1><div>"),
        f"<head><meta charset=utf-8>{BODY}",
    ],
)
def test_extracts_article_from_different_layouts(page):
    assert extract_page_text(page) == ARTICLE


PAGE_TEMPLATES = [
    "<article>{story}</article>{thread}{side}",
    "<article>{story}{thread}</article>{side}",
    "<main><div class=post>{story}</div>{thread}</main>{side}",
    "<div class=page><div class=post>{story}</div>{thread}{side}</div>",
    "<div class=post>{story}</div>{thread}{side}",
    "<table><tr><td>{side}<td><div class=post>{story}</div>{thread}</table>",
]
COMMENT_THREADS = [
    "",
    "<h3>5 Comments</h3><ol>" + f"<li><p>{BOILERPLATE}</li>" * 5 + "</ol>",
    f"<div class=comment><b>Sam</b><p>{BOILERPLATE}</p><a href=#>Reply</a></div>" * 5,
]


@pytest.mark.parametrize("frame", PAGE_TEMPLATES)
def test_extracts_article_without_class_names_even_when_comments_are_longer(frame):
    sidebar = f"<div class=sidebar><h3>About</h3><p>{SECOND_PARAGRAPH}</p>{LINKS}</div>"
    for thread, heading_tag in product(COMMENT_THREADS, ["h1", "h2"]):
        story = BODY.replace("h1", heading_tag)
        thread = f"<div class=comments>{thread}</div>"
        page = f"""<title>A new lane | Site</title><body><div class=cookie><p>{BOILERPLATE}</div>
            {frame.format(story=story, thread=thread, side=sidebar)}
            <div class=footer><p>&copy; Example Ltd. {BOILERPLATE}</div>"""
        assert (
            extract_page_text(page)
            == extract_page_text(re.sub(r" class=\w+", "", page))
            == ARTICLE
        )


def test_identifies_linked_headline_in_header_by_page_title():
    page = f"""<title>Site: A new lane</title><div><h1>Site</h1><p>All the news, daily.</div>
        <div><div class=post-header><h2><a href=/1>A new lane</a></h2></div><p>{FIRST_PARAGRAPH}</div>"""
    assert extract_page_text(page) == f"A new lane\n{FIRST_PARAGRAPH}"


@pytest.mark.parametrize(
    "rest",
    [
        f"<h2>Comments</h2><p>{SECOND_PARAGRAPH}</p><ul><li>One</li></ul>",
        "<div>" + f"<div><div>Step</div><p>{SECOND_PARAGRAPH}</p></div>" * 3 + "</div>",
        f"<section><h2>Part</h2><p>{SECOND_PARAGRAPH}</p></section>" * 3,
        "</div><div>" + f"<p>{SECOND_PARAGRAPH}</p>" * 3,
    ],
)
def test_article_sections_are_not_misclassified_as_comments_or_sidebars(rest):
    page = f"<div><div><h1>A new lane</h1><p>{FIRST_PARAGRAPH}</p>{rest}</div></div>"
    assert extract_page_text(page) == re.sub(r"(<[^>]*>)+", "\n", page).strip()


def test_extracts_headline_with_little_or_no_body_text():
    assert (
        extract_page_text(
            f"<div>{BOILERPLATE}</div><article><h1>Hi</h1><p>there</article>"
        )
        == "Hi\nthere"
    )
    assert extract_page_text("<h1>Hi</h1>") == "Hi"


def test_prefers_short_article_over_long_boilerplate():
    page = f"<div>{BOILERPLATE}</div><article><header><h1>Hi</h1></header><p>Yes.</p></article>"
    assert extract_page_text(page) == "Hi\nYes."


def test_handles_inline_markup_entities_and_whitespace():
    page = """<article><P title="a>b">A&nbsp;<b>bo</b>ld,\n <a href=x>linked</a> &lt;p&gt; &amp;amp;
              1 < 2 &#233;<!-- <p>gone --><svg><text>icon</text></svg>!<br>Next<p><b>Open<p>End"""
    assert (
        extract_page_text(page) == "A bold, linked <p> &amp; 1 < 2 é!\nNext\nOpen\nEnd"
    )


HTML_FRAGMENTS = [*'<>/"= x&#;', "<p>", "</p>", "<svg>", "<!--", "<head>", "<td>"]
HTML_FRAGMENTS += [
    "<h1>Hi",
    "<h2>Comments</h2>",
    "<div>",
    "</div>",
    "<article>",
    "<main>",
    "<li>",
    "So.",
]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{LINKS}</nav>", ""),
        (4, f"<p>{FIRST_PARAGRAPH}" * 20_000, "\n".join([FIRST_PARAGRAPH] * 20_000)),
        (5, "<div>" * 30_000 + "Deep &#" + "9" * 5000 + ";", "Deep �"),
        *[(None, "Plain", "Plain")] * 2,
    ]
    schema = "page_id long, html string, text string, url string"
    result_df = extract_main_text(
        documents(spark, [(page_id, html, "old") for page_id, html, _ in cases], schema)
    )
    assert_rows(result_df, [(page_id, None, text) for page_id, _, text in cases])
    assert extract_main_text(documents(spark, [], schema)).isEmpty()
