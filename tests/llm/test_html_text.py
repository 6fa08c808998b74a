"""Test main text extraction on synthetic HTML pages with different layouts."""

import html
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import TextGenerator, read_parquet_rows
from tests.support import frame, collect_rows
from visitloom.llm.html_text import extract_main_text, with_main_text
from visitloom.llm.queries import page_texts

TEXT_GENERATOR = TextGenerator(5)
TITLE, *PARAGRAPHS = (TEXT_GENERATOR.text(size) for size in (5, 60, 2, 35, 80))
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "body": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "open_body": "".join(f"<P><b>{text}" for text in PARAGRAPHS),
    "divs": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "lines": "<br>".join(PARAGRAPHS),
    "first": "".join(f"<p>{text}</p>" for text in PARAGRAPHS[:2]),
    "second": "".join(f"<p>{text}</p>" for text in PARAGRAPHS[2:]),
    "links": "<ul>"
    + "".join(f'<li><a href="/a?b>c">{TEXT_GENERATOR.text(2)}</a>' for _ in range(8))
    + "</ul>",
    "note": TEXT_GENERATOR.text(25),
    "chat": "".join(
        f"<div><a href=/u>{TEXT_GENERATOR.text(1)}</a><p>{TEXT_GENERATOR.text(40)}</p></div>"
        for _ in range(3)
    ),
    "talk": "".join(
        f"<div class=k3><p>{TEXT_GENERATOR.text(70)}</p></div>" for _ in range(6)
    ),
    "flood": "".join(
        f"<article><p>{TEXT_GENERATOR.text(90)}</p></article>" for _ in range(20)
    ),
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{links}</header><main><article>{title}{body}</article></main><footer>{note}",
    "named": '<div id="cookieNotice"><p>{note}</div><div class="post has-sidebar">{title}{body}</div>',
    "nameless": "<div><div>{links}</div><div>{note}</div><div>{title}{body}</div><div>{chat}</div></div>",
    "no paragraphs": "<div class=a>{links}</div><div class=b>{title}{divs}</div><div class=c>{note}</div>",
    "table": "<table><tr><td>{links}<td>{title}{lines}<tr><td>{note}</table>",
    "bare": "<html><head><title>{note}</title></head><body>{links}{title}{open_body}",
    "long comments": '<article>{title}{body}<section class="comments">{flood}</section></article>',
    "own header": "<article><header>{title}<p>{note}</p></header><div>{body}</div>{links}</article>",
    "title apart": "<div>{links}</div><div class=x>{title}<div class=y>{body}</div></div><div>{note}</div>",
    "split": "{links}<div class=part>{title}{first}</div><div class=x>{note}</div><div class=part>{second}</div>",
    "inserts": "<article>{title}{first}<aside>{note}</aside><p hidden>{note}<form>{note}</form>{second}</article>",
    "nameless replies": "{links}<div class=k1>{title}{body}</div><div class=k2><h3>{note}</h3>{talk}</div>",
    "in a form": "<form><div class=menu>{links}</div><div>{title}{body}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert extract_main_text(LAYOUTS[layout].format(**PARTS)) == " ".join(
        [TITLE, *PARAGRAPHS]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#xE9;&nbsp;\n c &amp;amp; &am</p>",
            "a&b <i> éé c &amp; &am",
        ),
        (
            "<p>un<i>bro</i>ken <a href=x>link</a>, 1 < 2<br>next</p>",
            "unbroken link, 1 < 2 next",
        ),
        (
            '<p>one<script>x="</p><p>no"</script><!-- <p>no --><style>p{}</style> two<!-- cut',
            "one two",
        ),
        (
            '<div>a much longer remark than the text</div><div role="main">short</div>',
            "short",
        ),
        ("just text", "just text"),
        ("<nav>only a menu</nav>", ""),
        ("<p>cut <a href=", "cut"),
        pytest.param(
            "<p>&#" + "9" * 5000 + ";",
            "\N{REPLACEMENT CHARACTER}",
            id="endless reference",
        ),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep nesting"),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_main_text(page) == text


def test_handles_edge_case_rows(spark):
    long = "<article>" + "<p>word</p>" * 20_000
    pages = frame(
        spark,
        [(1, None), (2, ""), (None, "<p>x"), (3, long), (3, long)],
        "page_id bigint, html string",
    )
    result = with_main_text(pages.withColumn("text", lit(7))).select("page_id", "text")
    assert collect_rows(result) == [
        (1, ""),
        (2, ""),
        (None, "x"),
        *[(3, " ".join(["word"] * 20_000))] * 2,
    ]


def test_page_texts_returns_article_element_text(spark, shop_dir):
    expected = []
    for page_id, url, page in read_parquet_rows(
        shop_dir, "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "<[^>]*>", " ", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(collect_rows(page_texts(spark, shop_dir))) == sorted(expected)
