"""Tests for main-text extraction from synthetic HTML pages."""

import html
import random
import re
from collections import defaultdict

import pytest

from cohortweave.llm import queries
from cohortweave.llm.html_containers import ScoredPage
from cohortweave.llm.html_extraction import extract_main_text
from cohortweave.sources.tables import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    load_test_rows,
    with_conflicting_columns,
)
from tests.support import data_dir

PAGES_SCHEMA = "page_id long, url string, html string"
ONE = generate_text(1, 30)
TWO = generate_text(2, 30)
OTHER = generate_text(3, 40)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title\n{ONE}\n{TWO}"
LINKS = "<ul>" + '<li><a href="/x">Some section</a>' * 4 + "</ul>"


def own_text(page: str) -> str:
    scored = ScoredPage(page)
    return scored.text_of(scored.best()) if scored.candidates else ""


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article><aside>{OTHER}</aside></main>",
        f'<div id="top">{LINKS}</div><div class="wrap"><div class="post">{BODY}</div><div id="sidebar">{OTHER}',
        f"<table><tr><td>{LINKS}<td>{BODY}<tr><td class=footer>{OTHER}</table>",
        f'<body class="has-sidebar"><a href="/">Home</a> | <a href="/b">About</a>{BODY}<footer>{OTHER}</footer>',
        f'<form id="page"><div class="menu">Menu</div><div class="c1">{BODY}</div></form>',
        f'<div class="content-sidebar-wrap"><main>{BODY}</main><div class="widget">{OTHER}</div></div>',
        f'<article>{BODY}<section id="comments">{f"<article><p>{OTHER}</p></article>" * 9}</section></article>',
        f'<div class="q1">{BODY}<div class="q2"><h3>9 Comments</h3>{f"<p>{OTHER}</p>" * 9}</div></div>',
        f"<article><header><h1>Title</h1><p>By someone</p></header><section>{ONE}</section><section>{TWO}</section>",
        f'<div class="z"><h1>Title</h1><div class="y">{ONE}</div><div class="ad-slot">Buy</div><div class="y">{TWO}',
        f"<article>{BODY}{LINKS}<form><label>Mail</label><input><button>Go</button></form><p hidden>{OTHER}</article>",
        f'<div class="cookieBanner">{OTHER}</div><div>{LINKS}</div><div>{BODY}</div><div>Small print</div>',
        f'<script>a("<p>x</p>")</script><style>p{{}}</style><!-- <p>y</p> --><ARTICLE title="a > b">{BODY}<script>z',
        f'<div class="w"><div class="x">{BODY}</div><div class="y">{f"<div class=z>{OTHER}</div>" * 7}</div></div>',
        f'<div class="w"><div class="x"><h1>Title</h1></div><div class="y"><p>{ONE}<p>{TWO}</div></div><div>End',
    ],
    ids=range(15),
)
def test_extracts_article_from_common_layouts(page):
    assert own_text(page) == TEXT


BODY_WITH_H2 = BODY.replace("h1", "h2")
FOOT = f"<div>{generate_text(4, 15)}</div>"
THREAD = f"<article><p>{OTHER}</p></article>" * 9
TABLE_ROWS_HTML = "".join(
    f'<tr><td><a href="/{name}">{name}</a><td><a href="/t">Town</a>'
    for name in ("Ann", "Bo")
)
# Pages with misleading class names, IDs or tags, mapped to their expected article text.
MISLEADING_PAGES = {
    f'<nav>{LINKS}</nav><article class="post comments-open">{BODY_WITH_H2}</article>{FOOT}': TEXT,
    f'<div class="right-sidebar"><div class="c">{BODY_WITH_H2}</div><div class="sidebar">{OTHER}</div></div>{FOOT}': TEXT,
    f'<form><div class="menu">Menu</div><div class="c">{BODY_WITH_H2}<form>Mail</form></div></form>{FOOT}': TEXT,
    f'<div class="c">{BODY_WITH_H2}</div><div class="right-sidebar"><h2>About</h2><p>{OTHER}<p>{OTHER}</div>': TEXT,
    f'<article>{BODY}<section id="related-work"><h2>Before</h2><p>{OTHER}</section>': f"{TEXT}\nBefore\n{OTHER}",
    f'<article>{BODY}<section id="immune-responses"><p>{OTHER}</section>': f"{TEXT}\n{OTHER}",
    f'<article>{BODY}<div id="social-history"><h2>Social history</h2><p>{OTHER}': f"{TEXT}\nSocial history\n{OTHER}",
    f'<article>{BODY}<div class="related-posts"><h3>More</h3><p>{OTHER}</div><div id="ad-top">{OTHER}': TEXT,
    f'<article>{BODY}<p>An <span id="ad-hoc">ad hoc</span> <i class="social-norm">law</i>.': f"{TEXT}\nAn ad hoc law.",
    f"<article><header><h1>Title</h1><p>Posted by Ann on a Monday.<p>{ONE}</header><p>{TWO}</article>": TEXT,
    f"<article>{BODY}<table>{TABLE_ROWS_HTML}</table></article>": f"{TEXT}\nAnn\nTown\nBo\nTown",
    f'<div class="c">{BODY}</div><div class="user-comments"><h3>Views</h3>{f"<p>{OTHER}</p>" * 99}</div>': TEXT,
    f'<article>{BODY}<section id="user-comments"><p>{OTHER}</section><section id="promo-box"><p>{OTHER}<input>': TEXT,
    f"<main><article><h3>Teaser</h3><p>{OTHER}</p></article><article>{BODY}</article></main>": TEXT,
    f'<div id="logo"><h1>Site</h1></div><div class="right-sidebar"><div>{BODY_WITH_H2}</div></div>': TEXT,
    f"<article>{BODY}<h3>Comments</h3><div>{OTHER}</div><h3>Leave a reply</h3><p>Your address stays with us.": TEXT,
    f"<main><article>{BODY}</article>{THREAD}</main>": TEXT,
    f"<main><article>{BODY_WITH_H2}</article><h2>Comments</h2>{THREAD}</main>": TEXT,
    f"<article>{BODY}<h2>Comments</h2>{f'<p>{OTHER}</p>' * 9}</article>": TEXT,
    f"<article><h1>Title</h1><h2>Comments</h2><p>{ONE}<h2>Loops</h2><p>{TWO}": f"Title\nComments\n{ONE}\nLoops\n{TWO}",
    f'<nav>{LINKS}</nav><div class="ad">{OTHER}</div><div class="cookie-box">{OTHER}</div><article></article>': "",
}


@pytest.mark.parametrize("page", MISLEADING_PAGES, ids=range(len(MISLEADING_PAGES)))
def test_element_content_takes_precedence_over_misleading_names(page):
    assert own_text(page) == MISLEADING_PAGES[page]


def test_extracts_misleading_pages_with_host_consensus(spark):
    cases = [
        (
            f"//host{host_idx}.example",
            page.replace(ONE, generate_text(seed, 20)),
            text.replace(ONE, generate_text(seed, 20)),
        )
        for host_idx, (page, text) in enumerate(MISLEADING_PAGES.items())
        for seed in range(10, 15)
    ]
    pages_df = create_local_df(
        spark,
        [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    actual = extract_main_text(pages_df).orderBy("page_id").collect()
    assert [(row.text, row.by_consensus) for row in actual] == [
        (text, bool(text)) for *_, text in cases
    ]


def test_handles_html_entities_whitespace_and_block_elements():
    page = """<article><p> a&amp;b\n\t&lt;c&gt; &#233;&#x1F600;&nbsp;d<b>e</b>f 1 < 2<br>g <a href="/">link</a>
        <span class="ad">buy <span>now</span></span><ul><li>x<li>x</ul><pre><span class="comment"># y</span></pre>
        <blockquote><p><a href="/">z</a></blockquote><table><tr><th>k<td>v</table>"""
    assert own_text(page) == "a&b <c> é😀 def 1 < 2\ng link\nx\nx\n# y\nz\nk\nv"


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</p>", "<p>", '<div class="a">', "<a href=x></a>"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert own_text(unit * 30_000 + "<p>The end.&#" + "0" * 5000 + "33;") == "The end.!"


def make_site_page(
    seed: int, n_article_words: int, n_thread_words: int
) -> tuple[str, str]:
    """Return a page with uninformative class names and its expected article text."""
    article = generate_text(seed, n_article_words).replace("\n", " ")
    thread = f'<div class="k2"><p>{generate_text(-seed, n_thread_words)}</p></div>'
    return (
        f'<div class="k0">{LINKS}</div><div class="k1 item-{seed}"><p>{article}</p></div>{thread}',
        article,
    )


def test_host_consensus_overrides_page_level_score(spark, no_broadcasts):
    site_pages = {
        page_id: make_site_page(page_id, 200, 20) for page_id in range(100, 130)
    } | {130: make_site_page(130, 10, 900)}
    rows = [
        (page_id, f"https://WWW.One.example:80/{page_id}", page)
        for page_id, (page, _) in site_pages.items()
    ]
    rows[-1] = (130, "http://one.example/130", site_pages[130][0])
    rows += [(1130, "http://alone.example/", site_pages[130][0])]
    notice = f'<div class="n"><p>{generate_text(0, 300)}</p></div>'
    for page_id in range(1, 12):
        rows.append(
            (
                page_id,
                "http://two.example",
                f'{notice}<div class="m">{generate_text(page_id, 400 if page_id < 8 else 9)}</div>',
            )
        )
    actual = {
        row.page_id: row
        for row in extract_main_text(
            create_local_df(spark, rows, PAGES_SCHEMA)
        ).collect()
    }
    assert all(
        actual[page_id].text == article and actual[page_id].by_consensus
        for page_id, (_, article) in site_pages.items()
    )
    assert actual[130].path == "body>div.item-#.k1"
    assert actual[1130].path == "body>div.k2" and not actual[1130].by_consensus
    assert all(
        actual[page_id].text == generate_text(page_id, 9) for page_id in range(8, 12)
    )


def test_consensus_on_multi_template_hosts_matches_brute_force(spark):
    rng, rows = random.Random(0), []
    for page_id in range(150):
        template, notice = rng.choice("aaaabbbcd"), generate_text(0, 60)
        parts = [
            generate_text(page_id, rng.randint(5, 200)),
            generate_text(1000 + page_id, rng.randint(5, 110)),
            notice,
        ]
        page = "".join(
            f'<div class="{template}{part_idx}"><p>{text}</div>'
            for part_idx, text in enumerate(parts)
        )
        rows.append((page_id, f"//{rng.choice('xxxxxyyyz')}.example", page))
    scored = {page_id: ScoredPage(page) for page_id, _, page in rows}
    texts, votes = defaultdict(set), defaultdict(set)
    for page_id, url, _ in rows:
        for container in scored[page_id].candidates:
            texts[url, container.path].add(scored[page_id].text_of(container))
        votes[url, scored[page_id].best().path].add(
            scored[page_id].text_of(scored[page_id].best())
        )

    def expected_row(page_id, url):
        def rank_key(container):
            n_votes = len(votes[url, container.path])
            return n_votes / len(texts[url, container.path]), n_votes, container.path

        eligible = [
            candidate
            for candidate in scored[page_id].candidates
            if rank_key(candidate)[0] > 0.5 and rank_key(candidate)[1] >= 3
        ]
        return (
            page_id,
            scored[page_id].text_of(
                max(eligible, key=rank_key, default=scored[page_id].best())
            ),
            bool(eligible),
        )

    actual = (
        extract_main_text(create_local_df(spark, rows, PAGES_SCHEMA))
        .select("page_id", "text", "by_consensus")
        .collect()
    )
    assert sorted(actual) == [expected_row(page_id, url) for page_id, url, _ in rows]
    assert sum(row.text != own_text(rows[row.page_id][2]) for row in actual) > 10


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    lines = generate_text(5, 200_000).split("\n")
    long_page = "<article><p>" + "<p>".join(lines)
    tied_page = '<div class="a">one</div><div class="b">two</div>'
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no host", "<nav>Menu</nav>"),
        (None, None, "bare"),
        (5, "//h", long_page),
    ]
    rows += [(6, "//t", tied_page), (6, "//t", tied_page)]
    actual = extract_main_text(
        with_conflicting_columns(
            create_local_df(spark, rows, PAGES_SCHEMA), "text", "paths", "_paths"
        )
    ).collect()
    expected = {1: "", 2: "", 3: "", None: "bare", 5: "\n".join(lines), 6: "one"}
    assert len(actual) == len(rows) and all(
        row.text == expected[row.page_id] and row.paths == "mine" for row in actual
    )
    assert_conflicting_columns_preserved(actual)
    assert extract_main_text(create_local_df(spark, [], PAGES_SCHEMA)).isEmpty()


def test_query_returns_article_text_for_every_page(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", page, re.DOTALL)[1].replace(
                "<b>", ""
            ),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in load_test_rows("pages", "sf0.01")
    }
    actual = queries.main_texts(spark, data_dir("sf0.01")).collect()
    assert {row.page_id: row.text for row in actual} == expected and all(
        row.n_chars == len(row.text) for row in actual
    )
