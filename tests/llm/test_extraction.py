"""Main text extraction tests. All pages, including the malformed ones, are synthetic."""

import random

import pytest

from plumbline.llm import wrappers
from plumbline.llm.dom import parse_page
from plumbline.llm.extraction import extract_main_text
from plumbline.llm.wrappers import Wrapper
from tests.llm.corpus import prose
from tests.support.results import as_multiset, max_partition_fraction

SCHEMA = "page_id long, url string, html string"

SEMANTIC_TEMPLATE = """<!DOCTYPE html><html><head><title>{title}</title><style>p{{color:red}}</style>
    <script>var end = "</p>";</script></head><body class="has-sidebar">
    <header><h1>Site</h1></header>
    <nav><a href="/">{noise}</a></nav><div class="ad">{noise}</div><main><article><h1>{title}</h1>
    <div class="adSlot-3">{noise}</div>{body}<form><label>Mail</label></form><!-- <p>draft</p> -->
    <section id="comments"><article><p>{chatter}</p></article></section></article></main>
    <aside>{chatter}</aside><footer>{noise}</footer>"""
DIV_TEMPLATE = """<div><a href="/a">{noise}</a> <a href="/b">More</a></div><div><p>{noise}</p></div>
    <div><div>We use biscuits, and tell you so at great length. {constant}</div>
    <div><h2>{title}</h2>{body}<p>Please tell your friends.</p><div>Filed by the desk</div></div>
    <div><ul><li><a href="/c">{chatter}</a></ul></div></div><div>Printed {noise}</div>"""
TABLE_TEMPLATE = """<form id="page"><table><tr><td><a href=/x>{noise}</a><td><h1>{title}</h1>{body}
    <tr><td>{constant}</table></form>"""


def page(template, seed):
    """Render a synthetic page and return its HTML and expected main text."""
    title = prose(seed, 4)
    paragraphs = [prose(100 * seed + n, 30) for n in range(1, 2 + seed % 4)]
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    noise = prose(-seed - 7, 6)
    comments = prose(seed + 0.5, 200)
    boilerplate = prose(0, 300)
    html = template.format(
        title=title, body=body, noise=noise, chatter=comments, constant=boilerplate
    )
    return html, " ".join([title, *paragraphs])


def extract(*html_pages):
    trees = [parse_page(html) for html in html_pages]
    wrapper = Wrapper(trees)
    return tuple(map(wrapper.main_text, trees))


@pytest.mark.parametrize(
    "layouts",
    [
        [SEMANTIC_TEMPLATE],
        [DIV_TEMPLATE],
        [TABLE_TEMPLATE],
        [SEMANTIC_TEMPLATE, DIV_TEMPLATE, TABLE_TEMPLATE],
    ],
)
def test_removes_boilerplate_and_keeps_article(layouts):
    html_pages, texts = zip(
        *[page(layouts[seed % len(layouts)], seed) for seed in range(1, 16)]
    )
    assert extract(*html_pages) == texts


def test_removes_unmarked_comments_longer_than_article():
    template = (
        "<div class=x><h1>{title}</h1>{body}</div><div class=y><p>{chatter}</div>"
    )
    html_pages, texts = zip(*[page(template, seed) for seed in range(1, 9)])
    assert extract(*html_pages) == texts


def test_joins_paragraphs_in_separate_divs():
    articles = [
        [prose(9 * seed + n, 50 - 9 * n) for n in range(1 + seed % 3)]
        for seed in range(9)
    ]
    html_pages = [
        "".join(f"<div><p>{text}</div>" for text in article) for article in articles
    ]
    assert extract(*html_pages) == tuple(map(" ".join, articles))


def test_unmarked_boilerplate_is_not_detected_from_single_page():
    assert "biscuits" in extract(page(DIV_TEMPLATE, 1)[0])[0]


def test_keeps_article_for_single_duplicate_and_near_duplicate_pages():
    html, text = page(SEMANTIC_TEMPLATE, 3)
    assert extract(html) == (text,)
    assert extract(*[html] * 9) == (text,) * 9
    assert extract(html, html.replace("main>", "div>")) == (text, text)
    versions = [html.replace("<form>", f"<p>Update {i}</p><form>") for i in range(9)]
    assert extract(*versions) == tuple(f"{text} Update {i}" for i in range(9))


def test_keeps_line_coincidentally_shared_by_two_articles():
    html_pages = [f"<article><p>{prose(seed)}<p>Shared.</article>" for seed in range(2)]
    assert all(text.endswith("Shared.") for text in extract(*html_pages))


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<P>a &amp;lt; b&nbsp;&#x4E2D;\n c<BR>d<p><b>e<i>f</i><p>g",
            "a &lt; b 中 c d ef g",
        ),
        ("<p title='a > b'>1 < 2 <span hidden>x</span></b></div>end", "1 < 2 end"),
        ("<article>a<p>b</p>c<ul><li>d<li>e</ul></article>", "a b c d e"),
        (
            "<p>See <a href=/x>this</a> for more.<script>never closed <p>x",
            "See this for more.",
        ),
        ("<p>cut off<a href=", "cut off"),
        (
            "<div class=has-sidebar><article class=tag-ads><h2 id=search-tips>a</h2>b",
            "a b",
        ),
        ("no markup", "no markup"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_parses_html_like_a_browser(source, text):
    assert extract(source) == (text,)


def test_keeps_all_text_in_very_deep_and_very_wide_pages():
    deep_pages = ["<p>a</p>" + f"<div>{char}" * 5_000 for char in "xy"]
    assert extract(*deep_pages) == tuple("a" + f" {char}" * 5_000 for char in "xy")
    articles = [[f"{char}{i}" for i in range(3_000)] for char in "xy"]
    wide_pages = [
        "".join(f"<h2>{text}</h2><p>{text}.</p>" for text in article)
        for article in articles
    ]
    assert extract(*wide_pages) == tuple(
        " ".join(f"{text} {text}." for text in article) for article in articles
    )


def test_removes_footer_shared_by_short_and_long_flat_pages():
    articles = [
        [prose(500 * size + n, 5) for n in range(size)] for size in (200, 2, 3, 30)
    ]
    html_pages = [
        "".join(f"<h2>{text}</h2><p>{text}</p>" for text in article)
        + "<div>Filed by the desk</div>"
        for article in articles
    ]
    expected = tuple(
        " ".join(f"{text} {text}" for text in article) for article in articles
    )
    assert extract(*html_pages) == expected


@pytest.mark.parametrize("seed", range(10))
def test_wide_tree_matching_finds_as_many_nodes_as_full_dp_table(seed, monkeypatch):
    rng = random.Random(seed)
    fragments = [
        "<h2>a</h2>",
        "<p>a</p>",
        "<div><p>a</div>",
        "<div><h3>a</h3><p>a</div>",
    ]
    a, b = (
        parse_page("".join(rng.choices(fragments, k=rng.randint(60, 300))))
        for _ in range(2)
    )
    n_matched, alignment = wrappers._match_trees(a, b, {})
    assert list(alignment.values()) == sorted(set(alignment.values()))
    monkeypatch.setattr(wrappers, "_TABLE_PAIRS", 300**2)
    assert n_matched == wrappers._match_trees(a, b, {})[0]


@pytest.mark.usefixtures("many_partitions")
def test_skewed_host_is_split_across_partitions_and_wrappers_are_learned_per_host(
    cluttered,
):
    sites = [("https://Big.example:80", DIV_TEMPLATE)] * 3_000 + [
        ("//small.example", TABLE_TEMPLATE)
    ] * 5
    pages = [
        (n, f"{host}/{n}", *page(template, n))
        for n, (host, template) in enumerate(sites, 1)
    ]
    result_df = extract_main_text(cluttered(SCHEMA, [row[:3] for row in pages]))
    assert as_multiset(result_df) == as_multiset(
        (page_id, url, text) for page_id, url, _, text in pages
    )
    assert max_partition_fraction(result_df) < 0.5


@pytest.mark.usefixtures("many_partitions")
def test_removes_host_level_boilerplate_from_rare_template(cluttered):
    same_paths_template = (
        "<div><div><h1>{title}</h1>{body}</div><div>All our own work.</div></div>"
    )
    pages = [
        (
            n,
            f"//{host}.example/{n}",
            *page(DIV_TEMPLATE if n % 100 < 3 else common_template, n),
        )
        for host, common_template in [
            ("marked", SEMANTIC_TEMPLATE),
            ("plain", same_paths_template),
        ]
        for n in range(1, 3_001)
    ]
    result_df = extract_main_text(cluttered(SCHEMA, [row[:3] for row in pages]))
    assert as_multiset(result_df) == as_multiset(
        (page_id, url, text) for page_id, url, _, text in pages
    )


def test_single_page_wrapper_learns_boilerplate_from_host_but_not_near_duplicates(
    cluttered,
):
    base_html, base_text = page(SEMANTIC_TEMPLATE, 3)
    pages = [("//a.example", *page(DIV_TEMPLATE, seed)) for seed in range(1, 7)]
    pages += [("//b.example", *page(TABLE_TEMPLATE, seed)) for seed in range(1, 7)]
    pages += [("//c.example", "<div>Copied.</div>", "Copied.")] * 6
    for i in range(6):
        updated_html = base_html.replace("<form>", f"<p>Update {i}</p><form>")
        pages.append(("//a.example", updated_html, f"{base_text} Update {i}"))
    rows = [(n, url, html) for n, (url, html, _) in enumerate(pages)]
    result_df = extract_main_text(cluttered(SCHEMA, rows), pages_per_wrapper=1)
    assert as_multiset(result_df) == as_multiset(
        (n, url, text) for n, (url, _, text) in enumerate(pages)
    )


def test_handles_edge_case_rows(cluttered):
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no url", "<p>a"),
        *[(3, "http://x/", "<p>b")] * 2,
    ]
    expected = [(*row[:2], text) for row, text in zip(rows, ["", "", "a", "b", "b"])]
    assert as_multiset(extract_main_text(cluttered(SCHEMA, rows))) == as_multiset(
        expected
    )
    assert extract_main_text(cluttered(SCHEMA)).isEmpty()
