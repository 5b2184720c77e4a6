"""Test wrapper induction on known examples and article extraction on generated pages."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultlake.llm import queries
from faultlake.llm.corpus import read_corpus_table
from faultlake.llm.html_extraction import extract_main_text, infer_wrappers
from faultlake.llm.html_tokens import tokenize_html
from faultlake.llm.main_content import extract_article_text
from faultlake.llm.wrappers import (
    Term,
    build_page_expression,
    from_json,
    generalise,
    walk_terms,
)
from tests.llm.support import generate_text, generate_words
from tests.support import make_df, collect_sorted_rows

PAGES_DDL = "page_id bigint, url string, html string"
# Synthetic templates: one with semantic tags, one with descriptive classes, and two with neither.
TEMPLATES = {
    "tags": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1></header>{body}<aside>{aside}</aside><form><p>{aside}</p></form></article>
        <section id="comments"><article><p>{comment}</p></article></section></main>
        <footer>{aside}</footer>""",
    "classes": """<form><div class="page has-sidebar">
        <div class="cookieNotice">We use cookies.</div>
        <div class="post"><h1>{title}</h1><div class="ad-slot">{aside}</div>{body}
        <div class="x">Follow us!</div></div><div class="sidebar"><p>{aside}</p></div>
        <div class="comment-list"><p>{comment}</p></div></div></form>""",
    "bare": """<div>{menu}</div>{banner}<div><div><h1>{title}</h1>{body}</div>
        <div><h3>Replies</h3><div><p>{comment}</p></div></div></div><div><p>{legal}</p></div>""",
    "table": """<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td><p>{legal}</table>""",
}


def induce_wrapper(*pages: str) -> Term:
    return reduce(
        generalise,
        (build_page_expression(tokenize_html(page), False)[0] for page in pages),
    )


def build_pages() -> list[tuple]:
    rng, pages = random.Random(1), []
    for i, host in enumerate(list(TEMPLATES) * 8):
        blocks = [generate_text(10 * i + j, 30) for j in range(rng.randint(1, 6))]
        page = TEMPLATES[host].format(
            title=f"Story {i}",
            body="".join(f"<p>{block}</p>" for block in blocks),
            menu="".join(
                f'<a href="/{n}">{generate_text(n, 9)}</a> ' for n in range(i, i + 9)
            ),
            banner="<div><h4>Sale</h4></div>" * (i % 3 == 0),
            aside=generate_text(-i, 20),
            comment=generate_text(1000 + i, 100),
            legal=generate_text(999, 500),
        )
        pages.append(
            (
                i,
                f"https://{host}.example/{i}",
                page,
                "\n\n".join([f"Story {i}", *blocks]),
            )
        )
    return pages


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<h1>a</h1><p>b", "<h1>c</h1><p>d<p>e"], "<h1>#text</>(<p>#text</>)+"),
        (
            ["<h1>a</h1><h2>b</h2><p>c", "<h1>d</h1><p>e"],
            "<h1>#text</>(<h2>#text</>)?<p>#text</>",
        ),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "(<dt>#text</><dd>#text</>)+"),
        (["<div>a</div>", "<div>b</div><div>c</div>"], "(<div>#text</>)+"),
        (
            ["<h1>a</h1>", "<h1>b</h1><li>c<li>d", "<h1>e</h1><li>f"],
            "<h1>#text</>(<li>#text</>)*",
        ),
    ],
)
def test_mismatches_become_optional_or_repeated(pages, expected):
    assert str(induce_wrapper(*pages)) == f"<body>{expected}</>"


TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from("<p> </p> <div> </div> <li> <h1> <td> <a href> <!-- < x y".split())
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(TAG_SOUP_STRATEGY.map("".join), min_size=2, max_size=4))
def test_alignment_assigns_each_text_block_to_exactly_one_slot(pages):
    expression, texts = build_page_expression(tokenize_html(pages[0]))
    aligned = generalise(induce_wrapper(*pages[1:]), expression)
    assert sorted(i for term in walk_terms(aligned) for i in term.blocks) == list(
        range(len(texts))
    )
    assert set(
        extract_article_text(pages[0], induce_wrapper(*pages)).split("\n\n")
    ) <= {"", *texts}


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a <b>b</b>c<br>d\n\t&amp;lt; &eacute;&#33; 1 < 2", "a bc d &lt; é! 1 < 2"),
        (
            '<title>t</title><script>s="</p>"</script><P title="a>b">x<!-- <p>y -->z<p>w',
            "xz\n\nw",
        ),
        (
            "<article>a<p hidden>b</p><svg><text>c</text></svg><ul><li>d<li>e</ul>f",
            "a\n\nd\n\ne\n\nf",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav>only a menu</nav>", ""),
        ("no markup", "no markup"),
        (f"<h2 id=related-work>&#{'9' * 5000};", "\ufffd"),
    ],
    ids=range(7),
)
def test_html_parsing_matches_browser_behavior(page, expected):
    assert extract_article_text(page, induce_wrapper(page)) == expected


def test_extracts_articles_from_each_template(either_spark):
    pages = build_pages()
    result_df = extract_main_text(
        make_df(either_spark, [page[:3] for page in pages], PAGES_DDL)
    )
    assert sorted(result_df.collect()) == [
        (i, url, text, len(text)) for i, url, _, text in pages
    ]


def test_removing_long_boilerplate_requires_multi_page_wrapper():
    pages = [page for page in build_pages() if "table" in page[1]]
    *_, page, text = pages[0]
    assert extract_article_text(page, induce_wrapper(page)) != text
    assert (
        extract_article_text(page, induce_wrapper(*(other[2] for other in pages[1:])))
        == text
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<main><section><h1>{}</h1><p>{}</section><section><p>{}</section><section><p>{}</main>",
        "<div><h1>{}</h1><p>{}</div><div><p>{}<p>{}</div>",
        '<div class="top"><h2>{}</h2></div><div class="text"><p>{}<p>{}<p>{}</div>',
    ],
    ids=["sections", "lead and body", "no h1"],
)
def test_extracts_full_article_across_containers(layout):
    # Synthetic pages with a menu before the article, and replies and boilerplate after it.
    articles = [
        [f"Story {i}", *(generate_text(3 * i + j) for j in range(3))] for i in range(5)
    ]
    pages = [
        f'<div><a href="/">{generate_text(50 + i, 9)}</a></div>{layout.format(*blocks)}'
        f"<div><h3>{i} replies</h3><p>{generate_text(60 + i)}</div><div><p>{generate_text(99)}</div>"
        for i, blocks in enumerate(articles)
    ]
    wrapper = induce_wrapper(*pages)
    assert [
        extract_article_text(page, wrapper).split("\n\n") for page in pages
    ] == articles


def test_wrappers_are_not_truncated_for_large_templates_or_rare_layouts(spark):
    # Synthetic hosts: one with a very large footer, and one with 300 layouts of three pages each.
    footer = "<footer>" + "".join(
        f'<p class="{name}">{name}' for name in generate_words(0, 600)
    )
    layouts = [("large", "story", footer)] + [
        ("varied", f"x{name}", "") for name in generate_words(1, 300)
    ]
    rows, expected = [], []
    for i, (host, name, suffix) in enumerate(layouts * 3):
        article = f'<div><h2 id="own-{"-".join(generate_words(i, 2))}">Story {i}</h2><p>{generate_text(i)}</div>'
        page = f'<div class="{name}">{article}<div><p>{generate_text(9999, 200)}</div></div>{suffix}'
        rows.append((i, f"https://{host}.example/{i}", page))
        expected.append(f"Story {i}\n\n{generate_text(i)}")
    pages_df = make_df(spark, rows, PAGES_DDL)
    wrappers_df = infer_wrappers(pages_df)
    for row in wrappers_df.collect():
        labels = [term.label for term in walk_terms(from_json(row.wrapper))]
        assert len(labels) > 1000 and not any(
            "own" in label.split() for label in labels
        )
    assert [
        row.text for row in sorted(extract_main_text(pages_df, wrappers_df).collect())
    ] == expected


def test_wrappers_are_independent_of_partitioning(spark):
    pages_df = make_df(spark, [page[:3] for page in build_pages()], PAGES_DDL)
    assert collect_sorted_rows(infer_wrappers(pages_df)) == collect_sorted_rows(
        infer_wrappers(pages_df.repartition(7))
    )


def test_extracts_article_blocks_from_sample_data(spark, sample_dir):
    pages_df = read_corpus_table(spark, sample_dir, "pages")
    rows = (
        queries.page_main_text(spark, sample_dir)
        .join(pages_df, ["page_id", "url"])
        .collect()
    )
    for row in rows:
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        blocks = (" ".join(html.unescape(part).split()) for part in parts)
        assert row.text == "\n\n".join(filter(None, blocks))
    assert len(rows) == pages_df.count()


def test_handles_edge_cases_and_empty_input(spark):
    paragraphs = [generate_text(i, 10) for i in range(5000)]
    rows = [(1, None, None), (2, "", ""), (None, "::", "<p>" + "<p>".join(paragraphs))]
    rows += [(4, "https://copies.example", "<div>the same</div>")] * 5
    pages_df = make_df(spark, rows, PAGES_DDL).selectExpr(
        "*", "1 AS host", "2 AS wrapper", "3 AS text"
    )
    texts = [row.text for row in extract_main_text(pages_df).sort("page_id").collect()]
    assert texts == ["\n\n".join(paragraphs), "", "", *["the same"] * 5]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
