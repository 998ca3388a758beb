"""Tests for HTML text extraction on synthetic pages that are not in the model's training data."""

import itertools

import numpy as np
import pytest

from tests.llm.corpus import create_df
from tests.support import assert_rows
from tieweave.llm.html.boosting import BoostedTrees
from tieweave.llm.html.dom import Forest
from tieweave.llm.html.extraction import (
    decode,
    default_extractor,
    extract_text,
    extract_main_texts,
    train_extractor,
)
from tieweave.llm.html.features import compute_node_features
from tieweave.llm.html.layouts import generate_annotated_pages

TITLE = "The ferry returns to the lower river"
PARAGRAPHS = [
    "After two winters in dry dock, the old ferry crossed the river again on Monday, carrying eleven passengers, "
    "three bicycles and a crate of hens. The crossing took nine minutes, as it always has.",
    "Nobody cheered.",
    "The council had first planned to replace it with a footbridge, but the banks proved too soft, and the money "
    "went to the school roof instead. Repairs were paid for by a raffle, a bake sale and one anonymous cheque.",
    "Boats leave every half hour until dusk, and the fare is unchanged.",
]
ARTICLE = "\n\n".join([TITLE, *PARAGRAPHS])

HEADING = f"<h1>{TITLE}</h1>"
OPENING, ENDING = (
    "".join(f"<p>{text}</p>" for text in half)
    for half in (PARAGRAPHS[:2], PARAGRAPHS[2:])
)
ARTICLE_HTML = HEADING + OPENING + ENDING
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "Local news", "Sport", "Contact us")
)
COOKIE_NOTICE = "We use cookies to count visits and to remember your settings. By staying here, you agree to that."
ABOUT = "<h3>About us</h3><p>We are a weekly paper, written by volunteers and printed on Thursdays.</p>"
READER_COMMENT = (
    "I took this ferry to school for six years, and I never thought that I would miss it, but I did. "
    * 2
)
COPYRIGHT_NOTICE = "Copyright by the Riverside Weekly. All rights reserved."

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>x</title></head><body><header><h1>Riverside Weekly</h1>
        <nav><ul>{NAV_LINKS}</ul></nav></header><main><article>{HEADING}{OPENING}<aside>Read our guide to boats.</aside>
        {ENDING}</article><section id="comments"><h2>Comments</h2>{f"<article><p>{READER_COMMENT}</p></article>" * 5}</section>
        </main><aside>{ABOUT}</aside><form><p>{COOKIE_NOTICE}</p><button>Send</button></form><footer>{COPYRIGHT_NOTICE}</footer>""",
    "named boxes": f"""<body><div class="page has-sidebar"><div id="cookieBar"><p>{COOKIE_NOTICE}</p></div>
        <div class="site-menu"><ul>{NAV_LINKS}</ul></div><div class="post">{HEADING}<div class="entry-content">{OPENING}
        <div class="ad-slot"><p>Buy two paddles, and get a third one free. Offer ends soon.</p></div>{ENDING}</div>
        <div class="share"><a href="#">Share</a> <a href="#">Print</a></div></div>
        <div class="comments">{f'<div class="comment"><b>Ann</b><p>{READER_COMMENT}</p></div>' * 6}</div>
        <div class="sidebar">{ABOUT}</div><div class="footer"><p>{COPYRIGHT_NOTICE}</p></div></div></body>""",
    "meaningless names": f"""<html><body><div class="k1"><ul>{NAV_LINKS}</ul></div>
        <div class="k2">{COOKIE_NOTICE} <button>Agree</button></div><div class="k3"><div class="k4">{ARTICLE_HTML}</div>
        <div class="k5"><h3>3 readers wrote</h3>{f'<div class="k6"><a href="#">Ann</a><p>{READER_COMMENT}</p></div>' * 3}</div>
        </div><div class="k7">{ABOUT}<ul>{NAV_LINKS}</ul></div><div class="k8">{COPYRIGHT_NOTICE}</div></body></html>""",
    "table": f"""<HTML><BODY><TABLE><TR><TD><UL>{NAV_LINKS}</UL><TD>{ARTICLE_HTML}<TR><TD COLSPAN=2>{COPYRIGHT_NOTICE}</TABLE>""",
    "inside a form": f"<body><form id=f><nav><ul>{NAV_LINKS}</ul></nav><div id=content>{ARTICLE_HTML}</div></form></body>",
    "joined and idle names": f"""<body><div class="topnav"><ul>{NAV_LINKS}</ul></div><div class="layout with-sidebar">
        <article class="post has-comments">{HEADING}{OPENING}<div class="adbox">{COOKIE_NOTICE}</div>{ENDING}</article></div>
        <div class="commentsection">{f"<p>{READER_COMMENT}</p>" * 6}</div><div class="sitefooter">{COPYRIGHT_NOTICE}</div></body>""",
    "line breaks": f"<body><ul>{NAV_LINKS}</ul><div>{HEADING}{'<br><BR />'.join(PARAGRAPHS)}</div></body>",
    "nothing else": f"<html><body>{ARTICLE_HTML}</body></html>",
}

MARKUP_CASES = [
    (
        "<p>a &amp;lt; b &eacute;&#233;&#xE9; &unknown; 1 < 2</p>",
        "a &lt; b ééé &unknown; 1 < 2",
    ),
    ("<p> one\n\ttwo&nbsp; three<br>four </p><p> </p>", "one two three four"),
    ("<p>un<b>bro</b><i>ken</i> <a href='>'>link</a> text</p>", "unbroken link text"),
    ("<p><a href='#'>The new timetable</a></p>", "The new timetable"),
    ("<p><b>left open<p>next</b></i> one</span>", "left open\n\nnext one"),
    (
        '<p>be<script>var t="</p><p>x";</script>fore<!-- <p>x</p> --><style>p{}</style></p>',
        "before",
    ),
    (
        "<p>seen <span hidden>unseen</span> again</p><p style='display: none'>unseen</p>",
        "seen again",
    ),
    (
        "<h2>Fares</h2><ul><li>Adults pay<li>Hens ride free</ul>",
        "Fares\n\nAdults pay\n\nHens ride free",
    ),
    (f"<p>number &#{'9' * 5000};</p>", "number \N{REPLACEMENT CHARACTER}"),
]


def extracted(page):
    return extract_main_texts([page], default_extractor())[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_the_article(layout):
    assert extracted(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("markup, text", MARKUP_CASES, ids=range(len(MARKUP_CASES)))
def test_converts_markup_to_plain_text_blocks(markup, text):
    page = f"<body><article>{HEADING}{OPENING}{markup}{ENDING}</article><footer>{COPYRIGHT_NOTICE}</footer>"
    assert extracted(page) == "\n\n".join(
        [TITLE, *PARAGRAPHS[:2], text, *PARAGRAPHS[2:]]
    )


@pytest.mark.parametrize("clutter", ["aside", "footer", 'div class="comments"'])
def test_drops_boilerplate_even_when_it_dominates_the_page(clutter):
    assert (
        extracted(
            f"<body><main><p>Closed.</p></main><{clutter}><p>{READER_COMMENT * 5}</p>"
        )
        == "Closed."
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    blocks = extracted(f"<article>{HEADING}{OPENING * 10_000}</article>").split("\n\n")
    assert blocks == [TITLE, *PARAGRAPHS[:2] * 10_000]
    assert (
        extracted(
            f"<nav><ul>{NAV_LINKS}</ul></nav>{'<div>' * 5000}<article>{ARTICLE_HTML}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "opening", ["<", "<a ", '<a b="', "<!--", "<script>", "<script ", "</", "<b>"]
)
def test_unterminated_markup_parses_in_linear_time(opening):
    assert extracted(
        f"<article>{ARTICLE_HTML}</article><footer>{opening * 100_000}"
    ).startswith(ARTICLE)


def test_character_weighted_accuracy_is_high_on_unseen_layouts():
    forest = Forest.parse(generate_annotated_pages(300, seed=1))
    keep_mask = decode(
        forest, default_extractor().logits(compute_node_features(forest))
    )
    assert np.average(keep_mask == forest.label, weights=forest.chars) > 0.98


def test_decode_finds_highest_scoring_consistent_labelling():
    forest = Forest.parse(["<div><p>a</p><div><p>b</p>c</div></div><p>d</p>"])
    all_masks = np.array(
        list(itertools.product([False, True], repeat=len(forest.parent)))
    )
    consistent_masks = all_masks[(all_masks <= all_masks[:, forest.parent]).all(axis=1)]
    for logits in np.random.default_rng(0).normal(size=(50, len(forest.parent))):
        assert (
            decode(forest, logits)
            == consistent_masks[(consistent_masks @ logits).argmax()]
        ).all()


def test_boosted_trees_learn_a_feature_interaction():
    features = np.random.default_rng(0).integers(10, size=(4, 3000)).astype(np.float32)
    labels = (features[0] > 3) ^ (features[1] > 6)
    assert (
        (BoostedTrees.fit(features[:, :2000], labels[:2000]).logits(features) > 0)
        == labels
    ).mean() > 0.99


def test_extractor_learns_site_specific_rules_from_annotations(spark):
    page = f'<body><article>{ARTICLE_HTML}</article><aside data-extract="keep">{ABOUT}</aside></body>'
    model = train_extractor(
        create_df(spark, "html string", [(page + " " * i,) for i in range(200)])
    )
    assert extract_main_texts([page.replace(' data-extract="keep"', "")], model)[
        0
    ].startswith("About us")


def test_handles_edge_case_pages_and_conflicting_columns(spark):
    empty_pages = [
        None,
        "",
        " ",
        "<html><body></body></html>",
        f"<nav><ul>{NAV_LINKS}</ul></nav><footer>{COPYRIGHT_NOTICE}</footer>",
    ]
    rows = [
        *((page_id, page, "old") for page_id, page in enumerate(empty_pages)),
        *[(None, LAYOUTS["semantic"], None)] * 2,
    ]
    pages_df = create_df(spark, "page_id int64, html string, text string", rows)
    assert_rows(
        extract_text(pages_df).drop("html"),
        [*((page_id, "") for page_id in range(5)), *[(None, ARTICLE)] * 2],
    )
    assert extract_text(pages_df.limit(0)).collect() == []
