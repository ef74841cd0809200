"""Tests for HTML template inference, using synthetic sites with known article text."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    to_multiset,
    clashing_columns_preserved,
    prose,
    table,
    with_clashing_columns,
)
from wardlake.llm.html_slots import Template, extract_article_text
from wardlake.llm.html_templates import infer_templates, extract_main_text
from wardlake.llm.html_tokens import Page

NOTICE = prose("notice", 40)

LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><script>x="</p>"</script></head>
        <body><header><h1>Site</h1></header><nav>{links}</nav><main><article>
        <header><h1>{title}</h1><p>By {name}</p></header>{paragraphs}<div class="ad">{advert}</div>
        <form><label>Mail</label></form><section id="comments">{comments}</section></article></main>
        <aside>{advert}</aside><footer>{notice}</footer>""",
    "nameless": """<div class="k1">{links}</div><div class="k2"><div class="m"><h1>{title}</h1>
        {paragraphs}</div><div class="n">{comments}</div><div class="o"><p>{notice}</p></div></div>
        <div class="q">{advert}</div>""",
    "mingled": """<div class="w"><h1>{title}</h1><p>{notice}</p>{paragraphs}<ul>{links}</ul>
        <div class="z">{slogan}</div>{comments}</div>""",
    "bare": """<div><ul>{links}</ul></div><div><h1>{title}</h1>{paragraphs}</div>
        <div>{notice}</div><div>{advert}</div>""",
    "tabular": """<form><table><tr><td>{links}<td><h1>{title}</h1>{breaks}<td>{notice}</table>
        </form>""",
    "split": """<div class="page has-sidebar"><div class="t"><h1>{title}</h1></div>
        <div class="b">{boxes}</div><div class="sidebar">{name}</div></div>""",
}


def generate_page(layout, page_number):
    """Return a synthetic page's HTML and its expected article text."""
    seed = f"{layout} {page_number}"
    rng, title = random.Random(seed), prose(seed, 6)
    blocks = [
        prose(f"{seed} {n}", rng.randint(1, 80)) for n in range(1 + page_number % 5)
    ]
    comments = [prose(f"{seed} reader {n}", 60) for n in range(rng.randint(0, 7))]
    html = LAYOUTS[layout].format(
        title=title,
        name=prose(f"{seed} name", 2),
        notice=NOTICE,
        slogan=prose(f"slogan {page_number % 2}", 8),
        advert=prose(f"{seed} advert", 12),
        links="".join(
            f'<li><a href="/{w}">{w}</a>' for w in prose(f"{seed} menu", 9).split()
        ),
        paragraphs="".join(f"<p>{block}</p>" for block in blocks),
        breaks="<br><br>".join(blocks),
        boxes="".join(
            f'<div class="p{n}"><p>{block}</div>' for n, block in enumerate(blocks)
        ),
        comments="".join(
            f'<div class="c"><i>{c[:9]}</i><p>{c}</p></div>' for c in comments
        ),
    )
    return html, " ".join([title, *blocks])


def make_pages_df(spark, rows):
    return table(spark, rows, url=pa.string(), html=pa.string(), article=pa.string())


def run_extraction(pages_df):
    return extract_main_text(pages_df, infer_templates(pages_df))


def test_extracts_articles_from_every_layout(spark):
    rows = [
        (f"//{name}.example", *generate_page(name, n))
        for name in LAYOUTS
        for n in range(30)
    ]
    mismatched_df = run_extraction(make_pages_df(spark, rows)).filter("text <> article")
    assert to_multiset(mismatched_df, "url", "text", "article") == {}


def test_equivalence_classes_are_ordered_and_nested(spark):
    def make_html(n):
        first, second = ("h2", "h3") if n % 2 else ("h3", "h2")
        optional_headings = f"<{first}></{first}><{second}></{second}>" if n < 4 else ""
        return f"<main>{optional_headings}<dl>{'<dt>Name<dd>' * (n + 1)}</dl></main>"

    rows = [(f"https://A.example/{n}", make_html(n)) for n in range(6)]
    (template,) = infer_templates(make_pages_df(spark, rows)).collect()
    classes = {
        element.tag: (element.class_id, element.outer_class)
        for element in template.elements
    }
    assert template.host == "a.example" and len(template.fixed) == 1
    assert (
        classes["body"] == classes["main"] == classes["dl"]
        and classes["body"][1] is None
    )
    assert classes["dt"] == classes["dd"] and classes["dt"][1] == classes["body"][0]
    assert classes["h2"] == classes["h3"] == (None, None)


def test_preserves_repeated_text_that_is_not_boilerplate(spark):
    def make_page(host, title, *blocks):
        html = (
            f"<div><h1>{title}</h1>{''.join(f'<p>{block}' for block in blocks)}</div>"
        )
        return f"http://{host}.example/", html, " ".join([title, *blocks])

    rows = [make_page("copies", "One title", prose(0, 50))] * 8
    rows += [make_page("most", "One title", prose(0, 50))] * 18 + [
        make_page("most", "Other", prose(1, 50))
    ]
    rows += [
        make_page("few", "One title", prose(n, 50), "All rights reserved.")
        for n in range(3)
    ]
    rows += [
        make_page("some", f"Title {n}", prose(n, 50), *["Thanks."] * (n % 2))
        for n in range(12)
    ]
    assert (
        to_multiset(
            run_extraction(make_pages_df(spark, rows)).filter("text <> article"),
            "url",
            "text",
        )
        == {}
    )


def test_preserves_shared_paragraphs_when_long_article_is_duplicated(spark):
    def make_page(title, *blocks):
        html = (
            f"<div><h1>{title}</h1>{''.join(f'<p>{block}' for block in blocks)}</div>"
        )
        return "http://one.example/", html, " ".join([title, *blocks])

    shared_paragraph = prose("shared", 20)
    rows = [
        make_page(f"Title {n}", prose(n, 50), *[shared_paragraph] * (n % 4 == 0))
        for n in range(40)
    ]
    rows += [make_page("Long", *(prose(f"long {n}", 100) for n in range(4)))] * 20
    assert (
        to_multiset(
            run_extraction(make_pages_df(spark, rows)).filter("text <> article"), "text"
        )
        == {}
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;amp;</p>",
            "a&b <i> é\U0001f600 &amp;",
        ),
        (
            "<p> in<b>line</b>\n\t text<br>next<p><b>open</P><p>3 < 4",
            "inline text next open 3 < 4",
        ),
        (
            '<p title="a > b">x<!-- <p>no --><style>p{}</style>y<span hidden>no</span>z',
            "xyz",
        ),
        ("<article>a<div>b</div>c<svg/>d<button>no</button></article>e", "a b cd"),
        ("<article><p>cut</p><script>never closed<p>no", "cut"),
        ('<article><p>cut <a href="/in the middle', "cut"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("only text", "only text"),
    ],
)
def test_parses_markup_like_a_browser(html, text):
    assert extract_article_text(Page(html), Template({}, frozenset())) == text


def test_handles_edge_case_rows_and_clashing_columns(spark):
    long_text = prose("long", 100_000)
    rows = [
        (None, None, ""),
        ("", "", ""),
        *[("not a url", "<p>twice", "twice")] * 2,
        ("http://long.example", f"<p>{long_text}", long_text),
        ("http://deep.example", "<div>" * 5000 + "deep", "deep"),
    ]
    result_rows = run_extraction(
        with_clashing_columns(make_pages_df(spark, rows))
    ).collect()
    assert Counter((row.url, row.html, row.text) for row in result_rows) == Counter(
        rows
    )
    assert clashing_columns_preserved(result_rows)


def test_handles_empty_input(spark):
    assert run_extraction(make_pages_df(spark, [])).count() == 0
