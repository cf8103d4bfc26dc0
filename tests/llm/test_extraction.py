"""Tests for HTML parsing and main-text extraction, using synthetic pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from estatehub.llm import dom, jobs, layouts
from estatehub.llm.extraction import ExtractionModel
from tests.llm.support import prose, to_string_array
from tests.llm.test_jobs import write_tables
from tests.support import values

PROSE_SAMPLES = [prose(n, 5 + n % 90) for n in range(400)]
A, B, C, OTHER = (prose(seed, 45) for seed in "abco")
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/a">About us</a></ul>'
HTML_FRAGMENTS = [*"<>\"'=/& x", "<p", "</p>", "<a href>", "<!--", "<td>", "<svg>"]
PAGES = {
    "html5 tags": f"""<header><h1><a href="/">Site</a></h1><nav>{MENU_HTML}</nav></header><main>
        <article><h1>Title</h1><p>{A}</p><aside>{OTHER}</aside><h2>Part</h2><p>{B}<p>{C}</article>
        <section id="comments"><article><p>{OTHER}</p></article><article><p>{OTHER}</p></article>
        </section></main><footer><p>{OTHER}</p></footer>""",
    "named boxes": f"""<div id="cookie-bar">We use cookies. <button>OK</button></div>
        <div class="topMenu">{MENU_HTML}</div><div class="layout has-sidebar"><div class="post">
        <h1>Title</h1><p>{A}</p><div class="advert">{OTHER}</div><h2>Part</h2><p>{B}</p><p>{C}</p>
        <form>Your address <input></form></div><div class="sidebar"><p>{OTHER}</p></div></div>
        <div class="comments"><div><p>{OTHER} {OTHER} {OTHER} {OTHER}</p></div></div>""",
    "unnamed boxes": f"""<div>{MENU_HTML}</div><div><div><h1>Title</h1><p>{A}</p><h2>Part</h2><p>{B}</p>
        <p>{C}</p></div><div><h3>More</h3>{MENU_HTML}</div></div><div><div><b>kim</b><p>{OTHER}</p></div>
        <div><b>lee</b><p>{OTHER}</p></div></div><div>&copy; Site</div>""",
    "layout table": f"""<table><tr><td>{MENU_HTML}<td><h1>Title</h1><p>{A}<h2>Part</h2><p>{B}<p>{C}
        <tr><td colspan=2>All rights reserved</table>""",
    "all in a form": f"""<form id="page"><div class="menu">{MENU_HTML}</div><div id="content">
        <h1>Title</h1><p>{A}</p><h2>Part</h2><p>{B}</p><p>{C}</p></div>
        <div class="footer">Site</div></form>""",
    "state in a class": f"""<nav>{MENU_HTML}</nav><article class="post has-comments"><h2>Title</h2>
        <p>{A}</p><h3>Part</h3><p>{B}</p><p>{C}</p></article><footer>Site</footer>""",
    "state around a small title": f"""<nav>{MENU_HTML}</nav><div class="layout has-sidebar"><article>
        <h2>Title</h2><p>{A}</p><h2>Part</h2><p>{B}</p><p>{C}</p></article>
        <aside><p>{OTHER}</p></aside></div>""",
    "state around a linked title": f"""<header><h1><a href="/">Site</a></h1></header>
        <div class="layout has-sidebar"><article><h1><a href="/p">Title</a></h1><p>{A}</p>
        <h2 id="related-work">Part</h2><p>{B}</p><p>{C}</p></article>
        <div class="sidebar">{MENU_HTML}</div></div>""",
    "topics as ids": f"""<nav>{MENU_HTML}</nav><article><h1>Title</h1><p>{A}</p>
        <section id="side-effects"><h2>Part</h2><p>{B}</p></section>
        <section id="social-history"><p>{C}</p></section></article><footer>Site</footer>""",
    "topics in boxes": f"""<div id="navTop">{MENU_HTML}</div><div class="entry modal-on"><h1>Title</h1>
        <p>{A}</p><div id="share-prices"><h2>Part</h2><p>{B}</p></div><p class="cookie-recipe">{C}
        </p><div class="ad-leaderboard">{prose("ad", 9)}</div></div><div id="footer2">Site</div>""",
}


@pytest.fixture(scope="module")
def model():
    pages = layouts.compose(PROSE_SAMPLES, 800).to_pydict()
    return ExtractionModel.from_examples(pages["html"], pages["main_text"])


def extract_main_texts(model, pages) -> list[str]:
    return model.extract_array(to_string_array(pages)).field("text").to_pylist()


@pytest.mark.parametrize(
    ("page", "runs"),
    [
        ("<p> a\n <b>b</b>c &amp;lt; &#x1F600;&nbsp;</p>", ["a bc &lt; 😀"]),
        ("a<br>b<div>c</div>d", ["a", "b", "c", "d"]),
        ('<title>t</title><script>x="</p><p>y"</script><STYLE>p{}</STYLE >a', ["a"]),
        ("<!DOCTYPE html>a<!-- <p>b</p> -->c<!-- never closed <p>d", ["ac"]),
        ('<p title="1 > 0">a < b</p><p', ["a < b"]),
        (
            '<div hidden><div>a</div>b</div>c<i style="display: none">d</i><svg/>e',
            ["ce"],
        ),
        pytest.param(
            f"<body hidden>&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="long"
        ),
        ("<select><option>a</select></b></div>b<script>c", ["b"]),
    ],
)
def test_parse_splits_visible_text_at_block_boundaries(page, runs):
    assert [node.text for node in dom.parse(page) if node.text] == runs


def test_unclosed_paragraphs_and_list_items_are_siblings():
    nodes = dom.parse("<ul><li><p><b>a<li>b</ul><p>c<p>d")
    assert [node.depth for node in nodes if node.tag in ("li", "p")] == [2, 3, 2, 1, 1]


@pytest.mark.parametrize("page", PAGES.values(), ids=PAGES)
def test_extracts_article_from_handwritten_layouts(model, page):
    assert extract_main_texts(model, [page]) == [f"Title\n{A}\nPart\n{B}\n{C}"]


def test_precision_and_recall_are_high_on_unseen_layouts(model):
    pages = layouts.compose(PROSE_SAMPLES, 300, seed=10_000).to_pydict()
    matched_chars = actual_chars = expected_chars = 0
    for actual, expected in zip(
        extract_main_texts(model, pages["html"]), pages["main_text"], strict=True
    ):
        actual = set(actual.split("\n"))
        expected = set(expected.split("\n"))
        matched_chars += sum(map(len, actual & expected))
        actual_chars = actual_chars + sum(map(len, actual))
        expected_chars = expected_chars + sum(map(len, expected))
    assert matched_chars / actual_chars > 0.97 and matched_chars / expected_chars > 0.97


def test_extracts_long_nested_and_empty_pages_without_truncation(model):
    paragraphs = [prose(n, 20) for n in range(3000)]
    long_page = f"<nav>{MENU_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    nested_page = f"{'<div>' * 3000}<article><h1>Title</h1><p>{A}</p></article>"
    expected = ["\n".join(paragraphs), f"Title\n{A}", "", "", A]
    assert (
        extract_main_texts(
            model, [long_page, nested_page, "", f"<nav>{MENU_HTML}</nav>", A]
        )
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_markup_does_not_raise(model, fragments):
    assert len(extract_main_texts(model, ["".join(fragments)])) == 1


def test_model_without_training_examples_returns_empty_text():
    assert extract_main_texts(
        ExtractionModel.from_examples([], []), [f"<p>{A}</p>"]
    ) == [""]


@pytest.mark.parametrize("kind", ["very long", "all linked"])
def test_trains_model_when_crawl_has_only_atypical_pages(spark, tmp_path, kind):
    blocks = [prose(n, 40) for n in range(4000 if kind == "very long" else 1)]
    body = "".join(f'<p>{block} <a href="/">more</a></p>' for block in blocks)
    input_dir = write_tables(
        spark, tmp_path, pages=[(1, "u", f"<article>{body}</article>")]
    )
    assert values(jobs.main_texts(spark, input_dir), "text") == [
        " more\n".join(blocks) + " more"
    ]
