"""Test main text extraction on synthetic sites with known article text."""

from __future__ import annotations

import random
import re
from functools import reduce
from string import ascii_lowercase

import pytest

from shelftrace.llm.article_slots import TermProfile, extract_article_text
from shelftrace.llm.html_tokens import tokens
from shelftrace.llm.main_text import infer_wrappers, with_main_text
from shelftrace.llm.wrappers import (
    TemplateNode,
    align_siblings,
    generalise,
    build_page_template,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    to_sorted_tuples,
    pages,
    generate_text,
)

ARTICLE_FOOTER = "Every article ends with this paragraph."

LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><script>var p = "</p>";</script></head><body>
        <header><h1>Site</h1></header><nav>{menu}</nav><div class="cookie-notice">{notice}</div><main><article>
        <header><h1>{title}</h1></header><div class="ad">{advert}</div>{body}<form><p>Sign up</p></form></article>
        <section id="comments"><article>{comments}</article></section></main>
        <aside><p>{advert}</p></aside><footer>Site""",
    "meaningless-classes": """<div class="k">{menu}</div>{notice}<div class="w"><div class="q"><h1>{title}</h1>{body}
        <div class="z">Tell your friends</div><div class="y"><h3>What readers say</h3><p>{advert}</p></div></div>
        <div class="r">{comments}</div><div class="s"><p>{advert}</p></div></div>
        <div class="f">All rights reserved</div>""",
    "no-classes": """<div>{menu}</div>{notice}<div><h1>{title}</h1>{body}</div>
        <div>{comments}</div><div>{advert}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}</table><p>All rights reserved""",
    "headline-apart": """<form><div class="page has-sidebar"><div id="top-{number}"><h1>{title}</h1></div>
        <div id="post-{number}">{body}</div><div class="box">{advert}</div></div></form>""",
}


def make_synthetic_page(layout: str, page_no: int) -> tuple[str, str]:
    """Return the HTML and expected article text of a page in the given layout."""
    rng = random.Random(f"{layout}{page_no}")
    title = generate_text(rng.random(), 5)
    blocks = [generate_text(rng.random(), 40) for _ in range(rng.randrange(1, 9))]
    block_templates = [
        "<p>{}</p>",
        "<p>{}",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
    ]
    comments = [
        f"<div><h4>Reader</h4><p>{generate_text(rng.random(), 50)}</p></div>"
        for _ in range(rng.randrange(12))
    ]
    html = LAYOUTS[layout].format(
        number=page_no,
        title=title,
        body="".join(rng.choice(block_templates).format(block) for block in blocks)
        + f"<p>{ARTICLE_FOOTER}</p>",
        menu="<ul>"
        + "".join(
            f"<li><a href='/{n}'>{generate_text(rng.random(), 2)}</a>" for n in range(5)
        )
        + "</ul>",
        notice=rng.choice(["", "<div>We use biscuits. <button>Fine</button></div>"]),
        advert=generate_text(rng.random(), 12),
        comments="".join(comments),
    )
    return html, "\n".join([title, *blocks, ARTICLE_FOOTER])


def make_themed_page(theme: int, page_no: int) -> tuple[str, str]:
    """Return the HTML and expected article text of a page whose CSS class names are unique to its theme."""
    html, article = make_synthetic_page("meaningless-classes", 1000 * theme + page_no)
    suffix = "".join(ascii_lowercase[digit] for digit in divmod(theme, 26))
    return re.sub(r'class="(\w)"', rf'class="\1x{suffix}"', html), article


def induce_wrapper(*htmls: str) -> TemplateNode:
    return reduce(generalise, (build_page_template(tokens(html)) for html in htmls))


def text_of(html: str, wrapper: TemplateNode | None = None) -> str:
    return extract_article_text(
        induce_wrapper(html), TermProfile(wrapper or induce_wrapper(html))
    )


def test_mismatches_generalise_to_slots_optionals_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>Shop</h1><h2>Ann</h2><dl><dt>a<dd>1</dl><ul><li>x</ul>",
        "<h1>Shop</h1><p>New!</p><h2>Bo</h2><dl><dt>b<dd>2<dt>c<dd>3</dl><ul><li>y<li>z</ul>",
    )
    expected = "<h1>#fixed</h1>(<p>#fixed</p>)?<h2>#text</h2><dl>((<dt>#text</dt>)?(<dd>#text</dd>)?)+</dl>"
    assert (
        TemplateNode.from_json(wrapper.to_json()).expression()
        == expected + "<ul>(<li>#text</li>)+</ul>"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_host_wrapper_extracts_every_article(layout):
    htmls, articles = zip(
        *(make_synthetic_page(layout, page_no) for page_no in range(40))
    )
    wrapper = induce_wrapper(*htmls)
    assert tuple(text_of(html, wrapper) for html in htmls) == articles


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("just  text", "just text"),
        (
            "<P title='a > b'> a&amp;b &lt;p&gt;\n&#233;&#x41;&nbsp;<B>bo</B>ld <!-- <p>no --></P></i></div><p>1 < 2",
            "a&b <p> éA bold\n1 < 2",
        ),
        (
            "<article><p>one<br>two<style>p{}</style><span hidden>no</span> <a href=x>link</a><p><a href=y>alone</a>",
            "one\ntwo link\nalone",
        ),
        ("<div>advert</div><article></article>", ""),
        ("<p>before<script>never closed", "before"),
        ("<p>cut <a href='off", "cut"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article>" + "<div>same</div>" * 5000, "\n".join(["same"] * 5000)),
    ],
    ids=range(8),
)
def test_extracts_single_page_with_malformed_html(html, expected):
    assert text_of(html) == expected


def test_extracts_elements_missing_from_wrapper():
    htmls = [
        f"<article><h1>{n}</h1><p class='{'x' * n}'>text {n}</p></article>"
        for n in range(1, 40)
    ]
    wrapper = induce_wrapper(*htmls[:3])

    assert len(list(wrapper.walk())) == 10
    assert [text_of(html, wrapper) for html in htmls] == [
        f"{n}\ntext {n}" for n in range(1, 40)
    ]


def test_handles_multiple_hosts_and_edge_case_rows(spark):
    site_rows = [
        (n, f"https://{layout}.example/{n}", *make_synthetic_page(layout, n))
        for layout in LAYOUTS
        for n in range(40)
    ]
    duplicate_rows = [
        (1, "http://copies.example/", *make_synthetic_page("no-classes", 5))
    ] * 4
    long_text = generate_text("long", 200_000)
    edge_case_rows = [
        (None, None, f"<p>{long_text}", long_text),
        (2, "http://table.example/", None, ""),
        (3, "nowhere", "", ""),
    ]
    rows = site_rows + duplicate_rows + edge_case_rows
    pages_df = pages(spark, [row[:3] for row in rows])

    assert to_sorted_tuples(with_main_text(pages_df).collect()) == to_sorted_tuples(
        (*row[:3], *CONFLICTING_COLUMN_NAMES, row[3]) for row in rows
    )
    assert dict(infer_wrappers(pages_df).collect()) == dict(
        infer_wrappers(pages_df.repartition(11)).collect()
    )


def test_multi_theme_host_retains_every_template(spark):
    themed_pages = [
        make_themed_page(theme, n)
        for theme in range(60)
        for n in range(8 if theme else 600)
    ]
    host_wrapper = induce_wrapper(*(html for html, _ in themed_pages))
    profile = TermProfile(host_wrapper)
    assert len(list(host_wrapper.walk())) > 1500
    assert [
        extract_article_text(induce_wrapper(html), profile) for html, _ in themed_pages
    ] == [article for _, article in themed_pages]

    rows = [
        (n, f"https://themes.example/{n}", *page) for n, page in enumerate(themed_pages)
    ]
    rows += [
        (n, f"https://more.example/{n}", *make_themed_page(60 + n // 8, n))
        for n in range(400)
    ]
    rows += [
        (n, f"https://table.example/{n}", *make_synthetic_page("table", n))
        for n in range(40)
    ]
    rows += [
        rows[0],
        (None, "https://themes.example/", None, ""),
        (None, None, "<p>alone", "alone"),
    ]
    extracted_df = with_main_text(pages(spark, [row[:3] for row in rows]))

    assert to_sorted_tuples(extracted_df.collect()) == to_sorted_tuples(
        (*row[:3], *CONFLICTING_COLUMN_NAMES, row[3]) for row in rows
    )


def test_candidate_alignment_matches_full_sibling_alignment():
    rng = random.Random(0)

    def make_random_node(num_children: int) -> TemplateNode:
        tags = rng.choices("abcdefghijkl", k=num_children)
        return TemplateNode(
            "div",
            "div",
            children=[TemplateNode(tag, tag + rng.choice(["", ">p"])) for tag in tags],
        )

    for _ in range(500):
        wrapper, page = make_random_node(40), make_random_node(rng.randrange(8))
        expected = [
            pair for pair in align_siblings(wrapper.children, page.children) if pair[1]
        ]
        assert [
            pair
            for pair in align_siblings(
                TermProfile(wrapper).candidates(page), page.children
            )
            if pair[1]
        ] == expected


def make_deeply_nested_page(
    depth: int, page_no: int, container_tag: str = "article"
) -> tuple[str, str]:
    """Return the HTML and expected article text of a page with unclosed divs and boilerplate at the deepest level."""
    title = f"Title {page_no}"
    blocks = [f"Block {n} of page {page_no}." for n in range(depth)]
    boilerplate = "<nav>Menu</nav><aside>More</aside><div class='ad'>Buy</div><p hidden>No</p><footer>Site</footer>"
    body = "".join(f"<div><p>{block}</p>" for block in blocks)
    return (
        f"<{container_tag}><h1>{title}</h1>{body}{boilerplate}<p>{ARTICLE_FOOTER}",
        "\n".join([title, *blocks, ARTICLE_FOOTER]),
    )


@pytest.mark.parametrize("frame", ["article", "section"])
@pytest.mark.parametrize("depth", [10, 70, 5000])
def test_removes_boilerplate_at_any_nesting_depth(depth, frame):
    html, article = make_deeply_nested_page(depth, 0, frame)
    assert text_of(html).split("\n") == article.split("\n")


def test_infers_wrappers_at_any_nesting_depth(spark):
    inner_pages = [make_synthetic_page("meaningless-classes", n) for n in range(8)]
    rows = [
        (n, "https://buried.example/", "<div>" * 3000 + html, text)
        for n, (html, text) in enumerate(inner_pages)
    ]
    rows += [
        (n, "https://deep.example/", *make_deeply_nested_page(3000 + n, n))
        for n in range(4)
    ]
    extracted_df = with_main_text(pages(spark, [row[:3] for row in rows])).select(
        "page_id", "url", "text"
    )

    assert to_sorted_tuples(extracted_df.collect()) == to_sorted_tuples(
        (*row[:2], row[3]) for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert with_main_text(pages(spark, [])).collect() == []
