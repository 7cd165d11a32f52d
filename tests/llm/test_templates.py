"""Tests for article extraction on synthetic sites with known article text."""

from random import Random

import pytest

from tests.llm.corpus import (
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from wattmill.llm.markup import tokenize_html
from wattmill.llm.templates import extract_articles

SCHEMA = "page_id long, url string, html string"

# In each layout, {noise} varies per page; all other boilerplate is constant.
LAYOUTS = {
    "declared": """<html><head><title>{title}</title><script>a="</p><p>"</script></head><body>
        <header><h1>The site</h1></header><nav><a href=/>{noise}</a></nav>
        <div class="top-ad">{noise}</div><main><article><header><h1>{title}</h1></header>{body}
        <aside>{noise}</aside><form><input value="a>b">Search</form></article>
        <section id=comments><article><p>{noise}</p></article></section></main><footer>{noise}""",
    "undeclared": """<div class=a><a href=/1>{noise}</a> | <a href=/2>Home</a></div>
        <div class=b><div class=c><h1>{title}</h1><p>Printed from our site</p>{body}
        <p>All rights reserved</p></div><div class=d>{noise}</div></div>
        <div class=e>Imprint</div>""",
    "tabular": """<table><tr><td><ul><li><a href=/1>{noise}</a><li><a href=/2>More</a></ul>
        <td><h1>{title}</h1>Filed under news{body}<tr><td>Since 1999</table>""",
    "threaded": """<h1>{title}</h1><div id=x>{body}</div>
        <div id=y><div class=z><b>Someone</b><p>{noise}</p></div></div>""",
}


def make_site(layout, count):
    """Yield (url, html, article) tuples. Every tenth article is shorter than the page's noise."""
    rng = Random(layout)
    for i in range(count):
        title, noise = (" ".join(prose(rng, size)) for size in (3, 12))
        lengths = [2] if i % 10 == 0 else [40] * rng.randint(1, 5)
        paragraphs = [" ".join(prose(rng, length)) for length in lengths]
        paragraphs += ["A line that many articles quote."] * (i % 2)
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        html = LAYOUTS[layout].format(title=title, noise=noise, body=body)
        yield f"https://{layout}.example/{i}", html, " ".join([title, *paragraphs])


def extract_texts(spark, pages):
    pages_df = spark.createDataFrame(
        [(i, *page[:2]) for i, page in enumerate(pages)], SCHEMA
    )
    rows = (
        extract_articles(with_conflicting_columns(pages_df, "text"))
        .orderBy("page_id")
        .collect()
    )
    assert preserves_conflicting_columns(rows)
    return [row.text for row in rows]


def test_removes_template_boilerplate_per_host(spark, either_scale):
    pages = [page for layout in LAYOUTS for page in make_site(layout, 30)]
    assert extract_texts(spark, pages) == [article for _, _, article in pages]


def test_supports_multiple_layouts_per_host(spark):
    pages = [
        ("http://one.example", *page[1:])
        for layout in LAYOUTS
        for page in make_site(layout, 30)
    ]
    assert extract_texts(spark, pages) == [article for _, _, article in pages]


def test_handles_edge_cases_and_pages_without_template(spark):
    pages = [
        (None, None, ""),
        ("not a url", "", ""),
        (None, "<div class=page-with-sidebar>text<p class=sidebar>aside", "text"),
        (None, "plain 1 < 2 text", "plain 1 < 2 text"),
        ("http://long.example", "<p>word</p>" * 50_000, " ".join(["word"] * 50_000)),
        ("http://deep.example", "<div><b>" * 20_000 + "deep", "deep"),
        ("http://bare.example", "<nav>menu</nav><!-- <p>cut off", ""),
        *[("http://copies.example", "<nav>menu</nav><p>the same</p>", "the same")] * 9,
        *(
            ("http://ads.example", f"<p class=ad>{i}<p>one story", "one story")
            for i in range(9)
        ),
        *((None, *page[1:]) for page in make_site("declared", 3)),
    ]
    assert extract_texts(spark, pages) == [article for _, _, article in pages]
    assert extract_texts(spark, []) == []


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<P>a&amp;b\n\t &#233;&lt;i&gt;", ["a&b é<i>"]),
        ("<p>un<B>broken</B><br>line<p>next", ["unbroken line", "next"]),
        ("<div>before<p>in</p>after</div></span></p>", ["before", "in", "after"]),
        ("<p>kept <span hidden>gone</span><button>gone</button>too", ["kept too"]),
        ("<style>p{}</STYLE ><svg/><p title='>'>text<script>never closed", ["text"]),
    ],
)
def test_parses_malformed_html_like_a_browser(html, texts):
    assert [token.text for token in tokenize_html(html) if token.text] == texts
