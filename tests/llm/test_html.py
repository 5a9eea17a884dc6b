"""Tests for HTML main-text extraction, using synthetic sites and the shared ``pages`` table."""

import html
import re

import pytest

from tests.llm.corpus import generate_text, load_fixture_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_data_folder, table
from tickerchorus.llm import queries
from tickerchorus.llm.html import extract_main_text
from tickerchorus.llm.html.dom import Page
from tickerchorus.llm.html.pruning import main_text

PAGES_SCHEMA = "page_id long, url string, html string"


def test_extracts_article_text_from_fixture_pages(spark):
    expected = []
    for page_id, url, markup in load_fixture_rows(
        "pages", "page_id", "url", "html", scale="sf0.1"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text_blocks = (html.unescape(re.sub("<.*?>", "", block)) for block in blocks)
        text = "\n".join(
            " ".join(block.split()) for block in text_blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, get_data_folder("sf0.1")), expected)


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1000])
def test_detects_per_host_boilerplate_from_entropy_alone(spark, max_broadcast_nodes):
    rows = []
    expected = []
    slogan = generate_text(0, 12)
    for n in range(40):
        article = [generate_text(100 * n + k + 1, 5 + 7 * k) for k in range(2 + n % 4)]
        body = f"<h2>{article[0]}</h2>" + "".join(
            f"<p>{paragraph}" for paragraph in article[1:]
        )
        rotating_banner = generate_text(9000 + n % 3, 20)
        dated_footer = f"Printed on day {n} by our press. {generate_text(9100, 300)}"
        markup = f"<div>{slogan}</div><div><div>{body}</div><div>{rotating_banner}</div></div><div><p>{dated_footer}</p></div>"
        rows.append((n, f"https://{'WWW.' * (n % 2)}big.example:80/{n}", markup))
        expected.append((n, "\n".join(article)))
    rows.append((40, "https://other.example/", f"<div>{slogan}</div>"))
    extracted_df = extract_main_text(
        table(spark, PAGES_SCHEMA, rows).repartition(3), max_broadcast_nodes
    )
    assert_same_rows(extracted_df.drop("url"), [*expected, (40, slogan)])


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a\n\t b<br>c<b>d</b> &amp;lt; &#x1F600;&eacute; 1 < 2</p><P>e",
            "a b cd &lt; 😀é 1 < 2\ne",
        ),
        (
            "<title>t</title><script>'</p>x'</script><STYLE>y</STYLE ><!-- <p>z --><p title='a>b'>kept<a href=",
            "kept",
        ),
        (
            "<header>x</header><article><header><h1>a</h1></header><p>b<footer>x</footer></article><div>x</div>",
            "a\nb",
        ),
        (
            "<main><p>a<div class='adSlot'>x</div>b<form>x</form><div id=comments><article>x</article></div>",
            "a\nb",
        ),
        (
            "<main><article><h1>a</h1><p><svg/>b<article>x</article></article><article>x</article><div>x",
            "a\nb",
        ),
        ("x<div>x<article>a</article>x</div>", "a"),
        (
            "<a href=/>Home</a> | <a href=/>About</a><p>The story itself",
            "The story itself",
        ),
        (
            "<form><div class=with-sidebar><article>a</article><aside>x</aside></div></form>",
            "a",
        ),
        (
            "<ul><li><a href=/>x</a><li><a href=/>x</a></ul><div class=shadow>abc <a href=/>d</a> ef</div>",
            "abc d ef",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><p hidden>x</p><p style='display: none'>x</p>",
            "a\nb\nc",
        ),
        ("<nav>x</nav><div class='cookie-notice'>x</div>", ""),
    ],
)
def test_standalone_page_uses_markup_heuristics(markup, text):
    assert main_text(Page(b"", markup), {}) == text


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1000])
def test_handles_edge_cases_and_host_with_identical_pages(spark, max_broadcast_nodes):
    long_text = generate_text(1, 50_000)
    cases = [
        *[
            (
                None,
                "http://copies.example/",
                "<nav>x</nav><h1>Top</h1><p>One long story",
                "Top\nOne long story",
            )
        ]
        * 30,
        (1, None, None, ""),
        (1, None, "", ""),
        (2, "not a url", "plain text", "plain text"),
        (
            3,
            "http://deep.example",
            "<div>" * 20_000 + long_text + "</p>" * 20_000,
            long_text,
        ),
        (4, "http://cut.example", "<p>a<!--" + "<a b='" * 20_000, "a"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [case[:3] for case in cases]),
        "text",
        "host",
        "key",
        "nodes",
    )
    assert_same_rows(
        extract_main_text(pages_df, max_broadcast_nodes),
        [(*case[:2], case[3]) for case in cases],
    )


def test_empty_input(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []
