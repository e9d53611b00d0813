"""Tests for HTML parsing and boilerplate removal. All pages are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokeflow.llm import queries
from spokeflow.llm.markup import ARTICLE, PLAIN, Page
from spokeflow.llm.style_tree import PRIORS, Prior, build_style_tree, extract_main_text
from tests.comparison import assert_rows_equal, fetch_rows
from tests.llm.made_up import make_df, random_text


def extract_expected_text(markup: str) -> str:
    segments = Page("host", markup).contents()
    content = (
        text for _, role, text in segments if role in (ARTICLE, PLAIN) or text.isspace()
    )
    return " ".join("".join(content).split())


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>un<b>bro</b>ken<br>line<p>next<li>item", "unbroken line next item"),
        ("a &amp;lt; b &#x41;&copy; 1 < 2", "a &lt; b A© 1 < 2"),
        ('<title>t</title><script>x="</p>"</SCRIPT>a<!-- <p>b -->c<style>d', "ac"),
        ('<p title="a>b">text<img alt="a < b" src=x>more<div class="cut', "textmore"),
        (
            "<article><header>Title</header>a<footer>x</footer></article><header>x</header>",
            "Title a",
        ),
        ("<main>a<div id=comments><article>x</article></div>b</main>x", "a b"),
        ("<form><article>a</article><select><option>x</select></form>", "a"),
        (
            '<body class="sidebar"><div class="has-sidebar">a<div class="ad-slot">x</div>',
            "a",
        ),
        ('a <span class="ad">x<span>x</span>x</span> b<p hidden>x</p></div>c', "a b c"),
        (
            "<div><a href=1>x</a> | <a href=2>x</a></div><h1><a href=3>a</a></h1>b <a href=4>c",
            "a b c",
        ),
        (
            '<main><h2 id="related-work">a</h2><pre>b <span class="comment"># c',
            "a b # c",
        ),
        (f"&#{'0' * 5_000}65; &#{'9' * 5_000};", "A \ufffd"),
        ("<div>" * 5_000 + "a<nav>x</nav>b", "a b"),
    ],
    ids=lambda value: value[:30],
)
def test_parses_html_leniently(markup, expected):
    assert extract_expected_text(markup) == expected


@pytest.mark.parametrize(
    "markup",
    [
        '<form id="page"><div class="menu">x</div><div><p>{}</div></form><form>x</form>',
        '<div class="content-sidebar-wrap"><article>{}</article><div class="left-sidebar">x</div>',
        '<form><div class="sticky-header"><p>{}<div class="site-footer">x</div></div></form>',
        '<p>{}<div class="left-sidebar"><article>x</article></div>',
        '<p>{}<section><article><a href="/x">x</a></article></section>',
        '<main><article>{}</article><ul><li><a href="/1">x</a><li><a href="/2">x</a></ul></main>',
        '<article>{}</article><div class="commentList"><article>x</article></div>',
        '<div ID="mainMenu">x</div><div class="hasSidebar">{}</div><p class="cookieBanner">x',
        '<div itemProp="articleBody">{}</div><p>x',
        "<div>" * 99 + '{}<div class="site-footer"><p>x',
    ],
    ids=lambda value: value[:40],
)
def test_extracts_article_from_surrounding_wrappers_and_boilerplate(rng, markup):
    article = random_text(rng, 40)
    assert extract_expected_text(markup.format(article)) == article


@pytest.mark.parametrize(
    "markup",
    [
        '<article></article><div class="site-footer">{}</div>',
        '<div class="sidebar">{}</div>',
        '<div class="comment-list"><article>{}</article></div>',
        '<form>Sign in</form><footer class="site-footer">{}</footer>',
    ],
)
def test_boilerplate_only_page_yields_empty_text(rng, markup):
    assert extract_expected_text(markup.format(random_text(rng, 40))) == ""


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <b> </b> <br> </body> x y".split()
        )
    )
)
def test_arbitrary_nesting_of_plain_tags_preserves_text_and_order(parts):
    expected = "".join(part for part in parts if len(part) == 1)
    assert extract_expected_text("".join(parts)).replace(" ", "") == expected


def test_detects_template_by_repetition_without_semantic_markup(spark, rng):
    rows, expected = [], []
    for host, page_count in (("big", 40), ("small", 3)):
        menu = random_text(rng, 12)
        legal = random_text(rng, 30)
        teasers = [random_text(rng, 6) for _ in range(3)]
        for page_num in range(page_count):
            blocks = [
                random_text(rng, 5),
                *(random_text(rng, 40) for _ in range(rng.randint(1, 4))),
            ]
            markup = f"""<div class="k1">{menu}</div>
                <div class="k2"><h1>{blocks[0]}</h1><p>{"<p>".join(blocks[1:])}</div>
                <div><div>{legal} Page {page_num}.</div><div>{teasers[page_num % 3]}</div></div>"""
            rows.append((len(rows), f"https://{host}.example/{page_num}", markup))
            expected.append((*rows[-1][:2], " ".join(blocks)))
    assert_rows_equal(extract_main_text(make_df(spark, rows, "pages")), expected)


def test_keeps_repeated_headings_but_drops_repeated_boilerplate_in_article(spark, rng):
    articles = [random_text(rng, 30) for _ in range(40)]
    markup = (
        '<article><h2>Method</h2><p>{}</p><div class="k7">Tell a friend</div></article>'
    )
    rows = [
        (n, "http://a.example", markup.format(article))
        for n, article in enumerate(articles)
    ]
    extracted_df = extract_main_text(make_df(spark, rows, "pages")).select(
        "page_id", "text"
    )
    assert_rows_equal(
        extracted_df, enumerate(f"Method {article}" for article in articles)
    )


def test_handles_single_page_hosts_duplicate_pages_and_empty_pages(spark):
    duplicate_html = "<nav>Home</nav><h1>Title</h1><p>Same&nbsp; story."
    rows = [
        (n, "http://copies.example/", duplicate_html) for n in [1, 1, *range(2, 30)]
    ]
    expected = [(*row[:2], "Title Same story.") for row in rows]
    rows += [
        (40, None, "Bare <i>text</i>"),
        (None, "", None),
        (42, "http://b.example", "<nav>x"),
    ]
    expected += [(40, None, "Bare text"), (None, "", ""), (42, "http://b.example", "")]
    assert_rows_equal(extract_main_text(make_df(spark, rows, "pages")), expected)


def test_importance_combines_text_and_style_entropy(spark):
    bodies = ["<h1>aa</h1><p>cc", "<h1>aa</h1><p>dd", "<h1>aa</h1>", "<h1>bb</h1>"]
    pages = make_df(
        spark, [(n, "http://a.example", body) for n, body in enumerate(bodies)], "pages"
    )
    tree = build_style_tree(pages, PRIORS | {PLAIN: Prior(1.0, 1e-12)})
    title_importance = 1 - 3 / 4 * math.log(3, 4)
    style_importance = (1 - 0.9**2) * math.log(2, 4)
    body_importance = (
        style_importance
        + (1 - style_importance) * (8 * title_importance + 4 * 1.0) / 12
    )
    expected = [
        ("h1", 4, title_importance),
        ("p", 2, 1.0),
        ("body", 4, body_importance),
    ]
    assert_rows_equal(tree.nodes.select("label", "pages", "importance"), expected)


def test_main_text_of_sample_pages_matches_article_element(spark, sample_dir):
    expected = []
    for page_id, url, markup in fetch_rows(
        "SELECT page_id, url, html FROM pages", sample_dir
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.main_texts(spark, sample_dir), expected)
