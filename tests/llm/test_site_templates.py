"""Main text extraction on synthetic pages, detecting boilerplate by markup and by repetition."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, rows_of
from tests.llm.samples import random_text, with_clashing_columns
from ticketloom.llm import queries
from ticketloom.llm.page import Page
from ticketloom.llm.site_templates import extract_main_text

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just 1 < 2 &amp; text": "just 1 < 2 & text",
    "<p>in<b>line</b>\n\t&eacute;&#233;&#xE9;&nbsp;x<br>y<p>&lt;p&gt;": "inline ééé x y <p>",
    "<TITLE>t</TITLE><script>a='</p>'</script ><style>p{}</style><!-- <p>c --><P>body": "body",
    "<p title='a > b' data-x=\"<p>\">kept</p><p>cut off<a href='": "kept cut off",
    "<header>h</header><nav>n</nav><div>text</div><aside>a</aside><footer>f</footer>": "text",
    "<div class='cookie-notice'>c</div><form>f<input></form><p hidden>h</p><p>text": "text",
    "<ul><li><a>Home</a><li><a>About</a></ul><p>Read <a>this</a> text now": "Read this text now",
    "<p>outside</p><article><header><h1>Title</h1></header><p>Body</article>": "Title Body",
    "<article><p class=ad>buy<p>text <span class=sponsored>buy</span></article>": "text",
    "<main><p>Post<section id=comments><article>First!</article></section></main>": "Post",
    "<form><div class=has-sidebar><main><h2 id=related-work>A</h2>B</main></div></form>": "A B",
    "<table><tr><td>a<td>b<tr><td>c</table></div></b>d": "a b c d",
    "<p>site slogan</p><article></article>": "",
    "<article><p>before <svg/> after</p></article>": "before after",
    "<p>a<!-->b<!--->c<!-- hidden --!>d</p><p>e</p>": "abcd e",
    "<article><p>Post</p><DIV CLASS='commentList'>First!</DIV></article>": "Post",
    "<article><p class='sc-xAdQ'>Post</p><p ROLE=Banner>b<p style='DISPLAY: None'>n": "Post",
    f"<p>&#{'1' * 5_000}; &#{'0' * 5_000}65; &#{'0' * 5_000}": "\ufffd A \ufffd",
    "<form><main>a</main></form><div class=has-sidebar><main>b</main></div>": "a b",
    "<div>" * 30_000 + "<article>" + "<h1>x</h1>" * 30_000: " ".join("x" * 30_000),
    "<div>" * 20_000 + "deep" + "</b>" * 20_000: "deep",
    "<article>" + "<p>long" * 30_000: " ".join(["long"] * 30_000),
}


def run_extraction(spark, rows):
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return rows_of(extract_main_text(with_clashing_columns(pages)))


def test_extracts_standalone_malformed_and_duplicate_pages(spark):
    rows = [
        (n, f"https://host{n}.example/", markup)
        for n, markup in enumerate(SINGLE_PAGE_CASES)
    ]
    rows += [rows[2], rows[2], (None, None, rows[3][2]), (2, "not a url", rows[3][2])]
    assert_same_rows(
        run_extraction(spark, rows),
        [(n, url, SINGLE_PAGE_CASES[page]) for n, url, page in rows],
    )
    assert run_extraction(spark, []) == []


def test_removes_host_boilerplate_and_keeps_duplicate_articles(spark, as_if_huge):
    slogan = "Best site since 1999"
    notice = "Please support us"
    story = random_text(0, 80)
    cases = []
    for n in range(1, 31):
        body = random_text(n, 30)
        layout = f"<div class=x{n}><b>{slogan}</b></div><div><p>{body}</p><p>{notice}</p></div>"
        quote = f" {notice}" if n % 3 == 0 else ""
        cases += [
            (
                f"http://user@PLAIN.example:80/{n}" if n % 2 else "//plain.example",
                layout,
                body,
            ),
            (f"http://other{n}.example/", layout, f"{slogan} {body} {notice}"),
            (
                "http://notice.example/",
                f"<article><p>{body}<p>{notice}</article>",
                body,
            ),
            (
                "http://quotes.example/",
                f"<article><p>{body}<p>{quote}</article>",
                body + quote,
            ),
            ("http://copies.example/", f"<p class=ad>{body}</p><p>{story}</p>", story),
            (
                "http://versions.example/",
                f"<article><p>{story}<p>{n}</article>",
                f"{story} {n}",
            ),
        ]
    actual = run_extraction(
        spark, [(n, url, markup) for n, (url, markup, _) in enumerate(cases)]
    )
    assert_same_rows(actual, [(n, url, text) for n, (url, _, text) in enumerate(cases)])


def test_removes_frequent_notices_regardless_of_share_or_length(spark, as_if_huge):
    notices = [random_text(seed, 60) for seed in (1, 2, 3)]
    story = random_text(0, 80)
    cases = []
    for n in range(10, 370):
        body, notice = random_text(n, 20), notices[n % 3]
        tag = "article" if n % 2 else "div"
        cases += [
            ("http://sections.example/", f"<{tag}><p>{body}<p>{notice}</{tag}>", body),
            (
                "http://briefs.example/",
                f"<article><p>{body}<p>{notices[0]}</article>",
                body,
            ),
            (
                "http://versions.example/",
                f"<article><p>{story}<p>{n}</article>",
                f"{story} {n}",
            ),
        ]
    actual = run_extraction(
        spark, [(n, url, markup) for n, (url, markup, _) in enumerate(cases)]
    )
    assert_same_rows(actual, [(n, url, text) for n, (url, _, text) in enumerate(cases)])


HTML_FRAGMENTS = """< > / ' " = & <!-- --> <p> </p> <div> </div> <a> </a> <li> <tr> <td> <main> </main> <h1>
    <article> </article> <header> <form> <script> </script> <button> </button> text""".split()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, " ", "<b role=main>", "</b>"]), max_size=30
    )
)
def test_arbitrary_markup_parses_into_properly_nested_elements(fragments):
    page = Page("".join(fragments))
    spans = [(element.start, element.end) for element in page.elements]
    assert all(0 <= start < end <= len(page.runs) for start, end in spans)
    assert not any(a < c < b < d for a, b in spans for c, d in spans)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_extracts_articles_from_stored_pages(spark, data_dir, scale):
    expected = []
    for page in pq.read_table(f"{data_dir}/{scale}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        rows_of(queries.page_texts(spark, f"{data_dir}/{scale}")), expected
    )
