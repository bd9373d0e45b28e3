"""Test that articles are extracted exactly from synthetic pages with various layouts."""

from __future__ import annotations

import math
import time
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from booktally.frames import create_local_dataframe
from booktally.llm.dom import parse_html
from booktally.llm.html_extraction import (
    TextDensities,
    extract_main_text,
    extract_article,
)
from tests.comparing import rows
from tests.llm.corpora import random_text, with_conflicting_columns

LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{menu}</header><nav>{menu}</nav><main><article><header>
        {title}</header>{body}<form><p>{note}</p><input></form><footer>{note}</footer></article>
        <section id="comments"><article><p>{long}</p></article></section></main>
        <aside><p>{long}</p></aside><footer>{note}</footer>""",
    "named": """<div class="page has-sidebar"><div id="siteHeader">{note}</div><div class="post">
        {title}<div class="entry">{first}<div class="ad-slot">{note}</div>{rest}</div></div>
        <div class="sidebar">{long}</div><div class="commentList">{comments}</div></div>
        <div class="cookie-notice">{long}</div><p style="display: none">{note}</p>""",
    "misleading": """<div class="main-header">{note}</div><div class="post">
        <div class="post-header">{title}</div><div class="entry share-enabled">{body}</div>
        <div class="post-comments">{comments}</div></div>""",
    "unnamed": """<div>{menu}</div><div class="a"><div class="b">{title}{body}</div>
        <div class="c"><h3>More</h3>{menu}<p>{note}</p></div><div class="d">{comments}</div></div>
        <div>{note} <a href="/">Legal</a></div>""",
    "sections": """<div>{menu}</div><div class="x">{title}<section>{first}</section>
        <section>{rest}</section></div><div class="y">{note}</div>""",
    "split": """<div>{menu}</div><div class="text">{title}{first}</div><div class="z">{menu}</div>
        <div class="text">{rest}</div><div class="y">{note}</div>""",
    "table": """<form><table><tr><td>{menu}<td>{title}{body}<tr><td>{note}</table></form>""",
    "bare": "{menu}{title}{body}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    for seed in range(40):
        rng = Random(seed)
        sizes = [
            rng.randint(40, 300),
            *rng.choices([1, 5, 30, 90], k=rng.randint(2, 9)),
        ]
        title, *blocks = (random_text(rng, size) for size in [4, *sizes])
        wrappers = ["<p>{}</p>", "<p><b>{}<br>", "<ul><li>{}</ul>", "<h2>{}</h2>"]
        first, *rest = (rng.choice(wrappers).format(block) for block in blocks)
        links = [f'<a href="/{n}">{random_text(rng, 2)}</a>' for n in range(6)]
        page = LAYOUTS[layout].format(
            title=f"<h1>{title}</h1>",
            body=first + "".join(rest),
            first=first,
            rest="".join(rest),
            menu=f"<ul><li>{'<li>'.join(links)}</ul>",
            note=random_text(rng, 8),
            long=random_text(rng, 60),
            comments="".join(
                f"<div>{link}<p>{random_text(rng, 12)}</p></div>" for link in links[:3]
            ),
        )
        assert extract_article(f"<html><title>t</title><body>{page}") == "\n\n".join(
            [title, *blocks]
        )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;lt; &#x41;&eacute;\n\tb<br>c </p>", "a &lt; Aé b c"),
        ("<p>one</p><p>un<i>broken</i>", "one\n\nunbroken"),
        ('<script>x = "</p>"</script><style>p {}</style><!-- <p>no --><p>yes', "yes"),
        ("just text, 1 < 2", "just text, 1 < 2"),
        (
            "<article>see <a href=x>this</a>.<p>in</p>after</article>",
            "see this.\n\nin\n\nafter",
        ),
        ("</div></p><![odd]><p>stray</span></p>", "stray"),
        ("<ul><li><a href=a>only</a><li><a href=b>links</a></ul>", ""),
        ("<nav>menu</nav><footer>legal</footer>", ""),
    ],
)
def test_parses_markup_like_a_browser(html, text):
    assert extract_article(html) == text


TEXT = random_text(Random(1), 50)
OTHER = random_text(Random(2), 30)
MENU = "<ul><li><a href=a>Home</a><li><a href=b>News</a></ul>"


@pytest.mark.parametrize(
    ("inside", "kept"),
    [
        (f'<section id="related-work"><p>{OTHER}</section>', [OTHER]),
        (
            f'<section id="social-impact"><h2>Impact</h2><p>{OTHER}</section>',
            ["Impact", OTHER],
        ),
        ('<h2 id="Advertising">Advertising</h2>', ["Advertising"]),
        ('<pre>x = 1 <span class="token comment"># one</span></pre>', ["x = 1 # one"]),
        (f"<article><p>{OTHER}</article><article><p>{OTHER} {TEXT}</article>", []),
        (f'<div class="related-posts"><p>{OTHER}</div><div>{MENU}</div>', []),
    ],
)
def test_keeps_content_with_boilerplate_like_class_or_id(inside, kept):
    article = f"<article><h2>Title</h2><p>{TEXT}</p>{inside}</article>"
    page = f'{MENU}<div class="layout with-sidebar">{article}<div>{MENU}</div></div>'
    assert extract_article(page) == "\n\n".join(["Title", TEXT, *kept])


def test_text_density_determines_main_content(monkeypatch):
    article = f"<article><h1>Title</h1><p>{TEXT}</article>"
    semantic_page = (
        f'<nav>{MENU}</nav><div class="ad">Buy</div>{article}<footer>Legal</footer>'
    )
    teaser_page = (
        f"<article><p>Next<p>week<p>more</article><div><h1>Title</h1><p>{TEXT}</div>"
    )
    assert (
        extract_article(semantic_page)
        == extract_article(teaser_page)
        == f"Title\n\n{TEXT}"
    )
    monkeypatch.setattr(TextDensities, "_density", lambda *_: 1.0)
    assert "Legal" in extract_article(semantic_page) and TEXT not in extract_article(
        teaser_page
    )


def reference_density(element, link_ratio: float) -> float:
    """Compute an element's text density directly from the formula, without cached counts."""
    descendants = element.descendants()
    links = [node for node in descendants if node.tag == "a"]
    num_chars = len("".join(element.blocks()))
    num_tags = max(len(descendants) - 1, 1)
    num_link_chars = sum(len(link.content[0]) for link in links)
    link_weight = (
        num_chars / max(num_chars - num_link_chars, 1) * num_link_chars
        + link_ratio * num_chars
    )
    text_to_link_ratio = (
        num_chars / max(num_link_chars, 1) * num_tags / max(len(links), 1)
    )
    return (
        num_chars
        / num_tags
        * math.log(max(text_to_link_ratio, 1), math.log(max(link_weight, 1) + math.e))
    )


def test_content_root_and_threshold_match_brute_force():
    def random_subtree(rng: Random, depth: int) -> str:
        leaves = ["<p>{}</p>", "<p>{}<a href=x>link</a></p>", "<a href=x>{}</a>"]
        children = [
            (
                random_subtree(rng, depth - 1)
                if depth
                else leaf.format("x" * rng.randint(1, 900))
            )
            for leaf in rng.choices(leaves, k=rng.randint(1, 4))
        ]
        return f"<div>{''.join(children)}{'' if depth else '<p>end</p>'}</div>"

    for seed in range(100):
        body = parse_html(random_subtree(Random(seed), 2))
        density = {
            element: reference_density(element, 0.2) for element in body.descendants()
        }
        containers = {element.parent for element in density if element.tag == "p"}
        content_root = max(
            containers,
            key=lambda container: sum(map(density.get, container.children())),
        )
        threshold = pytest.approx(min(map(density.get, content_root.ancestors())))
        assert TextDensities(body, 0.2).heart_and_threshold() == (
            content_root,
            threshold,
        )


def test_unmatched_end_tags_parse_in_linear_time():
    start = time.process_time()
    assert (
        extract_article("<b><div>" + "<i>" * 30_000 + "</b>" * 30_000 + "end") == "end"
    )
    assert time.process_time() - start < 10


def test_density_matches_formula():
    body = parse_html(f"<div><p>{'x' * 90}</p><a href=y>{'y' * 10}</a></div>")
    [block] = body.children()
    densities = TextDensities(body, 0.1)
    log_base = math.log(100 / 90 * 10 + 0.1 * 100 + math.e)
    assert densities.density[block] == pytest.approx(
        100 / 2 * math.log(100 / 10 * 2 / 1, log_base)
    )
    assert densities.density[block.children()[1]] == 0
    assert densities.density_sum[block] == densities.density[block.children()[0]]


MARKUP = "<div> </div> <p> </p> <a> <li> <td> <table> <svg> <article> <h1> </h2>"
MARKUP += " <!-- <![ < > &# & x"


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*MARKUP.split(), "<a href>", "<i class>", " "])).map(
        "".join
    )
)
def test_handles_malformed_markup(html):
    text = extract_article(html)
    assert text == text.strip()


def test_preserves_edge_case_pages_and_extra_columns(spark):
    long_article = [f"paragraph {n}" for n in range(20_000)]
    pages = {
        None: "",
        "": "",
        "<div>" * 5000 + "deep": "deep",
        "<p>".join(long_article): "\n\n".join(long_article),
    }
    duplicated_rows = [(None, html, "old") for html in pages] * 2
    input_df = create_local_dataframe(
        spark, duplicated_rows, "page_id long, html string, text string"
    )
    extracted_df = extract_main_text(with_conflicting_columns(input_df))
    assert (
        rows(extracted_df, "html", "text", "row")
        == [(*page, "mine") for page in pages.items()] * 2
    )
    assert extract_main_text(input_df.limit(0)).collect() == []
