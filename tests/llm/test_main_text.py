"""Tests for main-text extraction: minimum cut against brute force, and page layouts not seen in training."""

import html
import random
import re
from dataclasses import replace
from itertools import combinations, product

import pytest

from roadtally.llm import jobs
from roadtally.llm.html_blocks import parse_page_blocks
from roadtally.llm.main_text import BlockModel, extract_main_text, fit_block_model
from roadtally.llm.min_cut import minimum_cut
from roadtally.llm.tables import read_table
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tests.llm.corpus import prose, with_conflicting_columns

MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World news", "About us")
)
LAYOUTS = {
    "landmarks": """<header><h1>Site</h1><p>{aside}</p></header><nav><ul>{menu}</ul></nav><main><article>
        <header><h1>{title}</h1></header>{first}<aside>{aside}</aside>{rest}<footer>{aside}</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{long}</p></article></section></main>""",
    "named_divs": """<body class="has-sidebar"><div class="cookieNotice">{aside}</div>
        <div id="top-menu"><ul>{menu}</ul></div>
        <div class="layout-with-sidebar"><div class="post tag-social"><h2>{title}</h2>{first}
        <div class="ad-slot">{aside}</div>{rest}</div><div class="sidebar"><p>{long}</p></div>
        </div><div class="comment-list"><p>{long}</p></div>""",
    "bare_divs": """<div><ul>{menu}</ul></div><div><div><h1>{title}</h1>{first}{rest}</div>
        <div><h3>More</h3><ul>{menu}</ul><div>{aside}</div></div></div><div>© 2025 Site. All rights reserved.</div>""",
    "headline_apart": """<div><ul>{menu}</ul></div><div><h1>{title}</h1><div>{first}{rest}</div></div><p>{aside}</p>""",
    "table": """<table><tr><td colspan=2><a href="/">Home</a> | <a href="/x">Archive</a><tr><td><ul>{menu}</ul>
        <td><h2>{title}</h2>{first}{rest}<tr><td>Privacy policy</table>""",
    "all_in_a_form": """<form><ul>{menu}</ul><div><h2>{title}</h2>{first}{rest}</div><div class="newsletter">
        <label>{aside}</label><button>Send</button></div></form>""",
    "unnamed_comments": """<main><article><h1>{title}</h1>{first}<form><p>{aside}</p></form>{rest}</article>
        <section><h2>3 thoughts</h2><div><b>Bade</b><p>{aside}</p></div>
        <div><b>Figo</b><p>{long}</p></div></section></main>""",
    "meaningless_names": """<div class="x1">{aside}</div><div class="x2"><h1>Site</h1><ul>{menu}</ul></div>
        <div class="x3"><div class="x4"><h1>{title}</h1>{first}{rest}</div>
        <div class="x5"><div class="x6"><p>Bade</p><p>{long}</p></div>
        <div class="x6"><p>Figo</p><p>{long}</p></div></div></div><div class="x7"><p>{aside}</p><p>{aside}</p></div>""",
    "flat": """<ul>{menu}</ul><h1>{title}</h1>{first}{rest}<h2>Comments (2)</h2><p>{aside}</p><p>{long}</p>""",
    "sections": """<div><ul>{menu}</ul></div><div><section><h1>{title}</h1>{first}</section>
        <section>{rest}</section></div>""",
}
# Article placeholders: {T} is a title, {S} a sentence, {P} a paragraph and {W} a word. Everything else is boilerplate.
STRUCTURES = {
    "lists_and_tables": """<div id="nav"><ul>{menu}</ul></div><div id="content"><h1>{T}</h1><p>{P}<h2>{T}</h2>
        <ul><li>{T}<li>{T}</ul><table><tr><th>{W}<th>{W}<tr><td>{W}<td>{W}</table><pre>{T}</pre></div>""",
    "mostly_a_table": """<nav>{menu}</nav><div><h1>{T}</h1><p>{S}</p>
        <table><tr><td>{W}<td>{P}<tr><td>{W}<td>{P}</table></div>""",
    "split_by_an_advert": """<ul>{menu}</ul><div><h1>{T}</h1><div><p>{P}<p>{P}</div><div class="advert">{aside}</div>
        <div><p>{P}<p>{P}</div></div><div>{aside}</div>""",
    "lead_and_text": """<main><h1>{T}</h1><div class="lead"><p>{P}<p>{P}</div><div class="text"><p>{P}<p>{P}</div>
        <div><b>Bade</b><p>{aside}</div><div><b>Figo</b><p>{aside}</div></main>""",
    "nested_sections": """<nav>{menu}</nav><main><h1>{T}</h1><p>{P}<section><h2>{T}</h2><p>{P}
        <section><h3>{T}</h3><p>{P}<p>{P}<p>{P}</section></section><section><h2>{T}</h2><p>{P}</section></main>""",
    "parts_with_ids": """<div><div class="part" id="one"><h1>{T}</h1><p>{P}</div>
        <div class="part" id="two"><h2>{T}</h2><p>{P}<p>{P}</div></div>""",
    "header_in_main": """<header><h1>Site</h1></header><main><header><h1>{T}</h1></header><p>{P}<p>{P}</main>""",
    "head_and_body": """<nav>{menu}</nav><div><div><h1>{T}</h1><p>{S}</div><div><p>{P}<p>{P}</div></div>""",
    "site_name_as_h1": """<div><div><h1>Site</h1><ul>{menu}</ul></div><div><h2>{T}</h2><p>{P}<p>{P}</div>
        <div><h3>About</h3><p>{aside}</div></div><footer>{aside}</footer>""",
    "related_links": """<article><h1>{T}</h1><p>{P}<div><h3>More stories</h3><ul>{menu}</ul></div><p>{P}
        <h3>See also</h3><ul>{menu}</ul></article>""",
    "comments_as_articles": """<article><h1>{T}</h1><p>{P}<p>{P}</p><section><article><footer>Bade</footer><p>{long}
        </article><article><footer>Figo</footer><p>{aside}</article></section></article>""",
    "thoughts": """<div><h1>{T}</h1><p>{P}<p>{P}<h2>2 thoughts on “Bade”</h2><p>{aside}<p>{long}</div>""",
    "adverts_in_the_text": """<article><h1>{T}</h1><p>{P}<span class="ad">{aside}</span></p><div>Advertisement</div>
        <p>{P}</p><div aria-label="Advertisement">{aside}</div><p aria-hidden="true">{aside}<p>{P}</article>""",
    "headings_as_anchors": """<article><h1><a href="/own">{T}</a></h1><p>{P}<h2 id="social-life">{T}</h2><p>{P}
        <h2><a href="#own">{T}</a></h2><p>{P}<h2><span id="Social_work">{T}</span></h2><p>{P}</article>""",
    "longer_teasers": """<main><article><h1>{T}</h1><p>{P}</article><article><h2>{aside}</h2><p>{long}</article>
        <article><h1><a href="/other">Other</a></h1><p>{long}</article></main>""",
    "compound_names": """<div id="mainmenu">{menu}</div><div id="maincontent"><h1>{T}</h1><p>{P}
        <div class="adbox">{aside}</div><p>{P}<div class="sharebar">{aside}</div><div data-ad-slot="1">{aside}</div>
        <div id="usercomments"><p>{long}</div></div><div id="pagefooter">{aside}</div>""",
    "german_names": """<ul>{menu}</ul><div class="inhalt"><h1>{T}</h1><p>{P}<div class="werbung">{aside}</div><p>{P}
        <div class="kommentare"><p>{long}</div></div>""",
    "comments_with_reply_links": """<article><h1>{T}</h1><p>{P}<p>{P}<section><h3>Readers say</h3>
        <div><b>Bade</b><p>{aside}</p><a href="#">Reply</a></div>
        <div><b>Figo</b><p>{long}</p><a href="#">Reply</a></div></section><a href="#">Reply</a></article>""",
    "open_for_comments": """<div class="post comments-open"><h1>{T}</h1><p>{P}<p>{P}
        <div class="comments"><p>{long}</div></div>""",
    "misnamed_wrapper": """<div class="content-sidebar-wrap"><main><h1>{T}</h1><p>{P}</main><aside>{long}</aside></div>
        <footer><p>{long}<p>{long}</footer>""",
    "short_text_in_a_form": """<form><ul>{menu}</ul><div id="content"><h1>{T}</h1><p>{S}</div></form><footer>{long}""",
    "unclosed_header": """<header><ul>{menu}</ul><article><h1>{T}</h1><p>{P}<p>{P}</article><footer>{aside}</footer>""",
    "headers_of_the_text": """<nav>{menu}</nav><div><div class="page-header"><h1>{T}</h1></div><p>{P}
        <h2 class="section-header">{T}</h2><table><tr class="header"><th>{W}<th>{W}<tr><td>{W}<td>{W}</table>
        <p>{P}</div>""",
    "custom_elements": """<site-header>{aside}</site-header><app-root><h1>{T}</h1><p>{P}</p><amp-ad><p>{aside}</p>
        </amp-ad><p>{P}</p></app-root><site-footer>{aside}</site-footer>""",
    "controls_without_a_form": """<article><h1>{T}</h1><p>{P}<div><label>Name</label><input></div><p>{P}</article>""",
    "no_article": """<header><h1>Site</h1><p>{aside}</header><main></main>
        <aside><article><h1><a href="/other">Other</a></h1><p>{aside}</article></aside>""",
}
TEXT_BLOCK_CASES = {
    "<p>a <b>b</b>c\n\t d<p>e": ["a bc d", "e"],
    "<p>&lt;b&gt; &amp;amp; &#233;&#x1F6A6;&nbsp;&copy</p>": [
        "<b> &amp; é\U0001f6a6 ©"
    ],
    "a<br>b<br> <br/>c<hr>d": ["a b", "c", "d"],
    '<title>t</title><style>p{}</style><script>x="</p><p>y"</script><!-- <p>z -->a': [
        "a"
    ],
    '<p>a<span hidden>x</span><span style="DISPLAY: none">y</span><noscript><p>z</p></noscript> b': [
        "a b"
    ],
    "<div>a<div>b</div>c</div></span></div>d": ["a", "b", "c", "d"],
    '<P TITLE="a>b">1 < 2 <![if x]><![odd]>': ["1 < 2"],
    "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>": list("abcde"),
}


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return fit_block_model(read_table(spark, sample_dir, "pages"))


def test_minimum_cut_matches_brute_force():
    def cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(scores, labels, strict=True)
            if label != (score > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    rng = random.Random(1)
    for n_nodes in [*range(9)] * 30:
        scores = [rng.randint(-9, 9) for _ in range(n_nodes)]
        edges = [
            (a, b, rng.randrange(7))
            for a, b in combinations(range(n_nodes), 2)
            if rng.random() < 0.4
        ]
        assert tuple(minimum_cut(scores, edges)) == min(
            product([False, True], repeat=n_nodes), key=cost
        )


@pytest.mark.parametrize("markup", TEXT_BLOCK_CASES)
def test_blocks_contain_visible_text(markup):
    assert [block.text for block in parse_page_blocks(markup)[1]] == TEXT_BLOCK_CASES[
        markup
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(fitted, layout):
    rng = random.Random(layout)
    for _ in range(20):
        lines = [
            prose(rng, 1)[:-1],
            prose(rng, 5),
            "Ja.",
            *(prose(rng, rng.randint(2, 6)) for _ in range(3)),
        ]
        first, *rest = (f"<p>{line}</p>" for line in lines[1:])
        first = re.sub(r" (\w+ \w+) ", r' <a href="/">\1</a> ', first, count=1)
        parts = {
            "menu": MENU_HTML,
            "aside": prose(rng, 1),
            "long": prose(rng, 40),
            "first": first,
            "rest": "".join(rest),
        }
        page = LAYOUTS[layout].format(title=lines[0], **parts)
        assert (
            fitted.main_text(page) == BlockModel().main_text(page) == "\n".join(lines)
        )
    assert fitted != BlockModel()


@pytest.mark.parametrize("structure", STRUCTURES)
def test_extracts_full_multipart_article_without_boilerplate(fitted, structure):
    def fill_placeholder(match):
        sentences = prose(rng, rng.randint(2, 6) if match[1] == "P" else 1)
        lines.append(
            {"T": sentences[:-1], "W": sentences.split()[0]}.get(match[1], sentences)
        )
        return lines[-1]

    rng, lines = random.Random(structure), []
    for _ in range(20):
        lines.clear()
        page = re.sub(r"\{([TSPW])\}", fill_placeholder, STRUCTURES[structure])
        page = page.format(menu=MENU_HTML, aside=prose(rng, 1), long=prose(rng, 40))
        assert (
            fitted.main_text(page) == BlockModel().main_text(page) == "\n".join(lines)
        )


def test_section_with_id_matching_its_heading_is_not_boilerplate():
    sections = '<section id="search-methods"><h2>Search methods</h2><p>Go.</section><section id="search"><h2>Search'
    assert (
        BlockModel().main_text(f"<article><p>Bade fi.{sections}")
        == "Bade fi.\nSearch methods\nGo."
    )
    div_sections = sections.replace("<section", '<div class="section"').replace(
        "</section", "</div"
    )
    assert (
        BlockModel().main_text(f"<article><p>Bade fi.{div_sections}")
        == "Bade fi.\nSearch methods\nGo."
    )


def test_smoothing_keeps_low_scoring_block_between_content_blocks():
    rng = random.Random(2)
    page = f"<div><p>{prose(rng, 5)}</p><p>Ja <a href=/>gohu baja</a></p><p>{prose(rng, 5)}</p></div>"
    assert "\nJa gohu baja\n" in BlockModel().main_text(page)
    assert "\nJa gohu baja\n" not in replace(BlockModel(), smoothness=0).main_text(page)


def test_handles_malformed_deeply_nested_and_long_pages():
    rng = random.Random(3)
    page = "".join(LAYOUTS.values())
    for _ in range(300):
        start, end = sorted(rng.sample(range(len(page)), 2))
        BlockModel().main_text(
            page[:start] + "".join(rng.choices("<>/!&#;[-\"'\x00", k=4)) + page[end:]
        )
    assert BlockModel().main_text("<article>" + "<div><b>Go on." * 20_000) == "\n".join(
        ["Go on."] * 20_000
    )
    assert BlockModel().main_text(f"<article>&#{'9' * 5000};") == "\ufffd"
    assert (
        BlockModel().main_text(
            f"<nav>{MENU_HTML}</nav><footer>{prose(rng, 9)}</footer>"
        )
        == ""
    )


def test_extraction_preserves_rows_and_other_columns(spark):
    rows = [(None, "old"), ("", "old"), *[("\ufeff<article>Bade.", "old")] * 2]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "html STRING, text STRING")
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == [*pages_df.columns[2:], "text"]
    assert_rows_equal(extracted_df.select("text"), zip(["", "", "Bade.", "Bade."]))


def test_extracts_sample_articles_exactly(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_rows(
        run_sql("SELECT page_id, url, html FROM pages", sample_dir)
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(jobs.page_texts(spark, sample_dir), expected)
