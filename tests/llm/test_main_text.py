"""Tests for article extraction from synthetic web pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadmart.llm.main_text import extract_main_text, extract_article
from tests.llm.made_up import generate_text, with_colliding_columns

FIRST, SECOND, THIRD, NOISE = (
    f"{generate_text(seed, 15)}, {generate_text(seed + 9, 15)}." for seed in range(4)
)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
LINKS = "".join(
    f'<li><a href="/{seed}">{generate_text(seed, 25)}, more</a>' for seed in range(12)
)
POST = f'<div class="c3"><b>Reader</b> 3 May<p>{NOISE}</p></div>'
BOILERPLATE = f"""<header><h1>Site</h1></header><nav>{NOISE}</nav><div id="cookieNotice"><p>{NOISE}</p></div>
    <aside><p>{NOISE}</aside><form><label>{NOISE}</label></form><div role="banner">{NOISE}</div><p hidden>{NOISE}</p>
    <section class="post-comments">{f"<article><p>{NOISE}</p></article>" * 9}</section><footer>{NOISE}</footer>"""


@pytest.mark.parametrize(
    "html",
    [
        f"<title>{NOISE}</title>{BOILERPLATE}<article>{BODY}</article>{BOILERPLATE}",
        f'<div class="c1"><ul>{LINKS}</ul></div><div class="c2">{BODY}</div><div class="c3">A short notice.</div>',
        f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST}<br><br>{SECOND}<br> <br>{THIRD}<tr><td>Imprint</table>",
        f"<div><div>{FIRST}</div><div>{SECOND}</div><div>{THIRD}</div></div><div><a href=/>{NOISE}</a></div>",
        f'<div class="x"><p>{FIRST}<p>{SECOND}</div><div class="ad">{NOISE}</div><div class="x"><p>{THIRD}</div>',
        f"<div><p>{FIRST}</p><div class=story><p>{SECOND}<p>{THIRD}</div><ul>{LINKS}</ul></div>",
        f"<article><section><p>{FIRST}<p>{SECOND}</section><div><p><b>{THIRD}</div><ul>{LINKS[:99]}</ul></article>",
        f'<body class="sidebar"><form><div class="has-sidebar"><main>{BODY}</main></div></form>',
        f'<article>{BODY}<script>write("</p>{NOISE}")</script><style>p {{}}</style><!-- {NOISE} --></article>',
        f'<p>A short notice.</p><div class="c1">{BODY}</div><div class="c2">{POST * 12}</div>',
        f"<p>{NOISE}</p><article>{BODY}</article><div><p>{NOISE * 4}<p>{NOISE * 4}</div>",
    ],
    ids="semantic nameless table divs split siblings sections wrapped scripts thread enclosed".split(),
)
def test_extracts_article_from_different_layouts(html):
    assert extract_article(html).split("\n") == [FIRST, SECOND, THIRD]


@pytest.mark.parametrize(
    "html",
    [
        f'<div class="layout sidebar-right"><article>{BODY}</article><aside>{NOISE}</aside></div>',
        f'<div class="content-sidebar-wrap"><div class="entry">{BODY}</div><div class="sidebar">{NOISE}</div></div>',
        f'<a href="#content">Skip</a><form><nav>{NOISE}</nav><div id="content">{BODY}</div></form>',
        f'<div class="menu-layout"><div role="main">{BODY}</div></div>',
        f'<a name="top"><div>{BODY}</div>',
        f"<article><b><p>{FIRST[:20]}</b>{FIRST[20:]}<p>{SECOND}<p>{THIRD}</article>",
        f'<span><div class="comments"><p>First!</span>{f"<p>{NOISE}" * 5}</div><div>{BODY}</div>',
        f"<div>{FIRST}</p>{SECOND}</p>{THIRD}</div>",
    ],
    ids="layout wrap form role anchor misnested misnested_comments stray_ends".split(),
)
def test_extracts_full_article_despite_misleading_wrappers_and_malformed_html(html):
    assert extract_article(html).split("\n") == [FIRST, SECOND, THIRD]


def test_code_tokens_table_headers_and_titled_articles_are_not_boilerplate():
    html = f"""<article class="post comments-open"><h1>Title</h1><p>{FIRST}</p>
        <pre><code>x = 1 <span class="comment"># why</span></code></pre>
        <table><thead><tr class="header"><th>key</tr></thead><tr><td>1</table></article>"""
    assert extract_article(html).split("\n") == [
        "Title",
        FIRST,
        "x = 1 # why",
        "key",
        "1",
    ]


def test_does_not_fall_back_to_boilerplate_when_article_is_missing():
    assert (
        extract_article(
            f'<article></article><div class="sidebar"><div class="text">{BODY}</div></div>'
        )
        == ""
    )
    assert (
        extract_article(f'<div id="content"><div class="sidebar">{BODY}</div></div>')
        == ""
    )
    assert (
        extract_article(f'<div class="sidebar-content">{BODY}</div>')
        == extract_article(BOILERPLATE)
        == ""
    )


def test_preserves_block_order_link_text_and_short_lines():
    html = """<article><h1> A &amp; B </h1>Loose <i>te</i>xt<p>One
        <a href=/>link</a>,<br>caf&eacute; &#x1F642;&lt;p&gt;
        <ul><li>x<li>y</ul><pre>a\n\tb</pre><table><tr><td>1<td>2</table>End</article>"""
    assert (
        extract_article(html)
        == "A & B\nLoose text\nOne link, café 🙂<p>\nx\ny\na b\n1\n2\nEnd"
    )


def test_returns_empty_text_without_article_but_keeps_short_article():
    assert (
        extract_article(f"{BOILERPLATE}<article></article>")
        == extract_article(f"<ul>{LINKS}</ul>")
        == ""
    )
    assert (
        extract_article(f"{BOILERPLATE}<div>{NOISE}</div><article><p>Yes.</article>")
        == "Yes."
    )


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <li> <td> </div> <div> <br> <![x <!-- <h1> </h2> < & x".split()
        )
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_malformed_html_yields_whitespace_normalized_lines(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_null_duplicate_deeply_nested_and_long_pages(spark):
    pages = [
        (1, None),
        (None, ""),
        (3, BODY),
        (3, BODY),
        (4, "<div><b>" * 20_000 + "deep"),
        (5, BODY * 3_000),
    ]
    pages_df = spark.createDataFrame(pages, "page_id bigint, html string")
    rows = extract_main_text(
        with_colliding_columns(pages_df.selectExpr("*", "1 AS text"))
    ).collect()
    article = f"{FIRST}\n{SECOND}\n{THIRD}"
    assert [row.text for row in rows] == [
        "",
        "",
        article,
        article,
        "deep",
        "\n".join([article] * 3_000),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
