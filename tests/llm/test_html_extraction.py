"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import itertools

import numpy as np
import pytest

from tests.llm.corpus import TextGenerator, with_clashing_columns
from tests.support import create_df
from tierhouse.llm.html_cues import CueSource, Cue, detect_cue
from tierhouse.llm.html_extraction import (
    ContentModel,
    Trees,
    extract_main_text,
    fit_content_model,
)
from tierhouse.llm.html_tree import DomForest

LAYOUTS = [
    "<nav>{menu}</nav><article>{article}</article><aside>{other}</aside><footer>{note}</footer>",
    '<div id="menu">{menu}</div><div class="cookie-notice">{note}</div><div class="page">'
    '<div class="post">{article}<div class="ad">{note}</div></div>'
    '<div class="comments">{other}</div></div>',
    "<table><tr><td>{menu}<td>{article}</table><div>{note}</div>",
]


def page(number: int, paragraphs: int | None = None) -> dict:
    generator = TextGenerator(number)
    sizes = generator.choices([1, 5, 30, 60], k=paragraphs or generator.randint(2, 8))
    blocks = [generator.sentence(size) for size in (5, 40, *sizes)]
    html = LAYOUTS[number % len(LAYOUTS)].format(
        menu="".join(f'<li><a href="/">{word}</a>' for word in generator.words(5)),
        article=f"<h1>{blocks[0]}</h1>"
        + "".join(f"<p>{block}</p>" for block in blocks[1:]),
        other="".join(
            f"<div><p>{generator.sentence(70)}</div>"
            for _ in range(generator.randint(1, 6))
        ),
        note=generator.sentence(),
    )
    return {"html": html, "text": "\n".join(blocks)}


def make_pages_df(spark, rows):
    return create_df(spark, list(rows), "html string, text string").coalesce(3)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        {"html": None, "text": "a"},
        {"html": "a"},
        {"html": "", "text": ""},
        page(0),
    ]
    return fit_content_model(
        with_clashing_columns(
            make_pages_df(spark, [*map(page, range(150)), *edge_cases])
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c <p>d<br>e</p>f", ["a bc", "d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x20AC;&nbsp;1 < 2<p>&nbsp;",
            ["<p> &amp; é€\xa01 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script><STYLE>p{}</STYLE>a<!-- <p> -->b',
            ["ab"],
        ),
        ('<div title="a>b">c</div><div hidden><div>x</div>y</div>d', ["c", "d"]),
        (
            'a<span style="display: none"><span>x</span>y</span>b<button>z</button>',
            ["ab"],
        ),
        (
            "<ul><li>a<li>b</ul></div></table>c<svg/>d<!-- never closed",
            ["a", "b", "cd"],
        ),
        (f"a&#{'9' * 5000};<a href='", ["a�"]),
    ],
    ids=range(7),
)
def test_text_blocks_match_browser_rendering(html, blocks):
    assert list(filter(None, DomForest([html]).texts)) == blocks


@pytest.mark.parametrize(
    ("tag", "attributes", "cue", "basis"),
    [
        ("nav", {"id": "menu"}, Cue.MENU, CueSource.TAG_OR_CLASS),
        ("div", {"id": "cookiebar"}, Cue.NOTICE, CueSource.ID),
        ("div", {"class": "xyCommentList"}, Cue.COMMENTS, CueSource.PART_OF_CLASS),
        ("section", {"id": "related-work"}, Cue.SIDEBAR, CueSource.PART_OF_ID),
        (
            "div",
            {"class": "story-body paywall"},
            Cue.NOTICE,
            CueSource.BESIDE_CONTENT_CLASS,
        ),
        (
            "article",
            {"class": "tag-ads comments-open has-menu"},
            Cue.CONTENT,
            CueSource.TAG_OR_CLASS,
        ),
        ("div", {"class": "address download 42"}, Cue.OTHER, CueSource.TAG_OR_CLASS),
    ],
)
def test_detects_cues_only_for_page_section_names(tag, attributes, cue, basis):
    assert detect_cue(tag, attributes) == (cue, basis)


def test_visible_control_marks_nearest_element_with_text():
    forest = DomForest(
        ["<p>a<input type=hidden></p><div>b<form><div><input></div><button>c</div>"]
    )
    assert [forest.texts[node + 1] for node in forest.controls] == ["b"]


def test_belief_propagation_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    parent = np.array([-1, 0, 1, 1, 0, -1, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    trees = Trees(parent, depth, rng.integers(0, 2, 7), rng.integers(0, 5, (7, 2)))
    model = ContentModel(rng.normal(size=(3, 5)), rng.normal(size=(2, 3, 3)))

    totals = np.zeros((7, 3))
    for states in map(np.array, itertools.product(range(3), repeat=7)):
        edge_scores = model.edge_weights[trees.kind, states[parent], states][
            parent >= 0
        ]
        node_scores = model.node_weights[states[:, None], trees.features]
        totals[range(7), states] += np.exp(node_scores.sum() + edge_scores.sum())
    marginals, _, log_partition = model.marginals(trees)
    assert np.allclose(marginals, totals / totals[0].sum())
    assert log_partition == pytest.approx(np.log(totals[0].sum()))


def test_removes_boilerplate_and_keeps_short_paragraphs_on_held_out_pages(spark, model):
    expected = [*map(page, range(1000, 1090)), page(3, paragraphs=8000)]
    actual = [
        row.text
        for row in extract_main_text(make_pages_df(spark, expected), model).collect()
    ]
    assert np.mean([text == row["text"] for text, row in zip(actual, expected)]) > 0.97
    assert actual[-1] == expected[-1]["text"]


def test_handles_empty_duplicate_and_deeply_nested_pages(spark, model):
    nested_page = {**page(0), "html": "<div>" * 3000 + page(0)["html"]}
    pages_df = with_clashing_columns(
        make_pages_df(
            spark, [{}, {"html": ""}, {"html": "<p> "}, nested_page, nested_page]
        )
    )
    actual = extract_main_text(pages_df, model).collect()
    assert [(row.text, row.certainty) for row in actual[:3]] == 3 * [("", 1)]
    assert actual[3].text == actual[4].text == nested_page["text"]
    assert extract_main_text(pages_df.limit(0), model).collect() == []
    untrained_model = fit_content_model(pages_df.limit(0))
    assert {
        row.text for row in extract_main_text(pages_df, untrained_model).collect()
    } == {""}
