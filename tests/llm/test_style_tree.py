"""Test main-text extraction on synthetic sites, with and without semantic markup."""

import html
import math
import re

import pytest

from tests.llm.corpus import read_input_rows, generate_text, with_conflicting_columns
from tests.support import data_dir, create_df
from wattloom.llm import queries
from wattloom.llm.dom import Page
from wattloom.llm.style_tree import build_style_trees, extract_main_text

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def create_pages_df(spark, pages):
    rows = [(n, f"https://A.example/{n}", page) for n, page in enumerate(pages)]
    return create_df(spark, rows, PAGES_SCHEMA)


def collect_main_texts(pages_df, style_trees=None):
    texts_df = extract_main_text(pages_df, style_trees or build_style_trees(pages_df))
    return [row.text for row in texts_df.orderBy("page_id").collect()]


def generate_article(n):
    return [
        generate_text(("title", n), 5),
        *(generate_text((n, p), 25) for p in range(1 + n % 4)),
    ]


def render_html(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])


def test_entropy_alone_removes_boilerplate_longer_than_article(either_session):
    boilerplate = generate_text("legal", 400)
    pages_df = create_pages_df(
        either_session,
        [
            f"<div><a href=/{n}>{generate_text(('link', n), 30)}</a></div>"
            f"<div>{generate_text(('offer', n), 5)}</div>"
            f"<div><div>{render_html(generate_article(n))}<div>Seen {n} times</div></div>"
            f"<div>{boilerplate}</div></div>"
            for n in range(120)
        ],
    )
    assert collect_main_texts(pages_df) == [
        "\n".join(generate_article(n)) for n in range(120)
    ]
    assert all(
        boilerplate in text
        for text in collect_main_texts(pages_df, build_style_trees(pages_df.limit(0)))
    )


def test_removes_boilerplate_from_rare_layout_on_large_host(either_session):
    boilerplate = generate_text("legal", 400)
    rare_pages = [
        f"<div><div>{render_html(generate_article(n))}</div><div>{boilerplate}</div></div>"
        for n in range(12)
    ]
    common_pages = [f"<section><p>Item {n}</section>" for n in range(1500)]
    texts = collect_main_texts(
        create_pages_df(either_session, rare_pages + common_pages)
    )
    assert texts[:12] == ["\n".join(generate_article(n)) for n in range(12)]
    assert texts[12:] == [f"Item {n}" for n in range(1500)]


@pytest.mark.parametrize("n_pages", [1, 20])
def test_removes_boilerplate_identified_by_markup_even_if_text_varies(spark, n_pages):
    pages = [
        f"<form><header><h1>Site</h1></header><div class='has-sidebar'>"
        f"<article>{render_html(generate_article(n))}"
        f"<div class=ad-slot>{generate_text(('ad', n), 20)}</div><form>Sign up</form></article>"
        f"<div id=readerComments><article>{generate_text(('said', n), 300)}</article></div>"
        f"<aside>{generate_text(('aside', n), 90)}</aside></div><footer>{generate_text(n, 9)}</footer></form>"
        for n in range(n_pages)
    ]
    assert collect_main_texts(create_pages_df(spark, pages)) == [
        "\n".join(generate_article(n)) for n in range(n_pages)
    ]


def test_keeps_article_when_all_pages_are_duplicates(spark):
    page = f"<div>Welcome</div><div>{render_html(generate_article(3))}</div>"
    assert set(collect_main_texts(create_pages_df(spark, [page] * 30))) == {
        "\n".join(generate_article(3))
    }


def test_presentation_and_content_entropy_of_small_site(spark):
    pages_df = create_pages_df(
        spark, ["<div>a<p>x</div>", "<div>a<p>x</div>", "<div>a</div>", "<div>b</div>"]
    )
    node = build_style_trees(pages_df).filter("styles = 2").first()
    assert node.presentation == pytest.approx(0.5)
    assert node.content == pytest.approx(
        -0.75 * math.log(0.75, 4) - 0.25 * math.log(0.25, 4)
    )


@pytest.mark.parametrize(
    "source, lines",
    [
        ("<P>a &amp;lt; <b>b</B>c\n d<br>e<p>&#233;&nbsp;", ["a &lt; bc d e", "é"]),
        ('<script>"</p>"</script>a<!-- <p> -->b<img alt="1 > 0"> < c', ["ab < c"]),
        ("</div><ul><li>a<li>b</ul>c<svg/>d<style>p{", ["a", "b", "cd"]),
        (
            "a<span hidden><span>b</span>c</span>d<p>e<i class=ad>f<p>g",
            ["ad", "e", "g"],
        ),
        ("a<div class='cut", ["a"]),
    ],
)
def test_parses_malformed_html(source, lines):
    assert [line.text for line in Page(source).lines] == lines


def test_query_returns_exact_article_text(spark):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    actual = queries.page_texts(spark, data_dir("sf0.01")).collect()
    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_input_rows("pages")
    }
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_edge_case_rows_and_empty_tables(spark):
    long_text = generate_text("long", 200_000)
    rows = [
        (None, None, None),
        (1, "http://a.example", ""),
        (2, None, "bare text"),
        (3, "::", "<div>" * 5000 + long_text),
        (4, "http://b.example", "<p>twice"),
        (4, "http://b.example", "<p>twice"),
        (5, "http://a.example", "<p>&#" + "9" * 5000),
    ]
    texts = collect_main_texts(
        with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA))
    )
    assert texts == [
        "",
        "",
        "bare text",
        long_text,
        "twice",
        "twice",
        "\N{REPLACEMENT CHARACTER}",
    ]
    assert collect_main_texts(create_pages_df(spark, [])) == []
