"""Tests for main-text extraction, using synthetic HTML pages."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from plantspark.llm import html_extraction, queries
from plantspark.llm.dom import parse
from plantspark.llm.page_examples import example_pages
from plantspark.llm.tree_model import (
    BOILERPLATE,
    NodeFeatures,
    Forest,
    TreeModel,
    sum_product,
)
from tests.llm import unseen_pages
from tests.llm.corpus import collect_ordered_by_id, generate_text
from tests.tables import table

BLOCKS = [
    "Ka lo mi",
    generate_text(1, 60),
    "Ne.",
    generate_text(2, 45),
    generate_text(3, 25),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LAST_TWO_BLOCKS_HTML = "".join(f"<p>{block}</p>" for block in BLOCKS[3:])
LINK_LIST_HTML = "<ul>" + "<li><a href='/'>Sa ti vo</a></li>" * 6 + "</ul>"
BOILERPLATE_HTML = f"<p>{generate_text(4, 24)}</p>"
COMMENT_THREAD_HTML = "".join(
    f"<div><b>Ru</b><p>{generate_text(n, 70)}</p></div>" for n in range(40)
)

LAYOUTS = [
    f"<header>{BOILERPLATE_HTML}</header><article>{TITLE}{BODY}</article><section class='comments'>{COMMENT_THREAD_HTML}</section>",
    f"<main>{TITLE}{BODY}<div id='reader-comments'>{COMMENT_THREAD_HTML}</div></main><aside>{BOILERPLATE_HTML * 9}</aside>",
    f"<div id='cookieNotice'>{BOILERPLATE_HTML}</div><div class='story'>{TITLE}<div class='story-body'>{BODY}</div></div>",
    f"<form id='page'><div class='top-menu'>{LINK_LIST_HTML}</div><div class='post'>{TITLE}{BODY}</div></form>",
    f"<div>{LINK_LIST_HTML}</div><div><div>{TITLE}{BODY}</div><div>{LINK_LIST_HTML}{BOILERPLATE_HTML}</div></div><div>{BOILERPLATE_HTML}</div>",
    f"<div class='a1'>{TITLE}{BODY}</div><div class='b2'>{COMMENT_THREAD_HTML}</div>",
    f"<table><tr><td>{LINK_LIST_HTML}<td>{TITLE}{BODY}<td>{BOILERPLATE_HTML}<tr><td>&copy; Ze bu</table>",
    f"<article>{TITLE}<div class='advert'>{BOILERPLATE_HTML}</div>{BODY}<form>{BOILERPLATE_HTML}</form>{LINK_LIST_HTML}</article><div>{BOILERPLATE_HTML}</div>",
    f"<nav>{LINK_LIST_HTML}</nav>{TITLE}{BODY}<footer>{BOILERPLATE_HTML}</footer>",
    f"<div id='content'><article><header>{TITLE}</header><section>{BODY}</section></article><div>{BOILERPLATE_HTML}</div></div>",
    f"<main>{TITLE}<article>{BODY}</article></main>",
    f"<article>{TITLE}{'<div class=ad>Da fe</div>' * 500}{BODY}</article>",
    f"<div><header><a href='/'>Go hi</a></header>{TITLE}<div class='content'>{BODY}</div></div>",
    f"<div>{LINK_LIST_HTML}</div><div>{TITLE}<div>{BODY}</div></div><div>&copy; Ze bu</div>",
    f"<article>{TITLE}{BODY.replace('<p>', '<div><div><div>').replace('</p>', '</div></div></div>')}</article>",
    f"<article>{TITLE}<ul>{BODY.replace('p>', 'li>')}</ul></article>",
    f"<div class='fixed-header'><nav>{LINK_LIST_HTML}</nav><div>{TITLE}{BODY}</div></div>",
    f"<div>{LINK_LIST_HTML}</div><div><h2>{BLOCKS[0]}</h2><ol>{BODY.replace('p>', 'li>')}</ol></div>",
    TITLE
    + f"<aside>{BOILERPLATE_HTML}</aside>".join(
        f"<div class='story-part'><p>{block}</p></div>" for block in BLOCKS[1:]
    ),
    f"<nav>{LINK_LIST_HTML}</nav><article class='post tag-social category-legal'><h2>{BLOCKS[0]}</h2>{BODY}</article>",
    f"<article>{TITLE}<div class='entry-content has-ads'>{BODY}</div><div class='tag-menu'>{BOILERPLATE_HTML}</div></article>",
    f"{TITLE}<div class='layout withSidebar'><div class='content'>{BODY}</div><aside>{BOILERPLATE_HTML}</aside></div>",
    f"<article>{TITLE}<div class='article-body paywall'>{BODY}</div><div class='paywall'>{BOILERPLATE_HTML}</div></article>",
    f"<article>{TITLE}{BODY.replace('<p>Ne.</p>', '<h2 id=binary-search>Ne.</h2>')}</article>",
    f"<article>{TITLE}{BODY}</article>".replace(
        "<p>Ne.</p>", "<h2><a href='#ne'>Ne.</a></h2>"
    ),
    *(
        f"<nav>{LINK_LIST_HTML}</nav><article>{TITLE}<p>{BLOCKS[1]}</p>"
        f"<section id='{section_id}'><h2>Ne.</h2>{LAST_TWO_BLOCKS_HTML}</section></article>"
        for section_id in "related-work discussion side-effects market-share social-life binary-search legal-history".split()
    ),
    f"<article>{TITLE}<p>{BLOCKS[1]}</p><p>Ne.</p><section id='related-work'>{LAST_TWO_BLOCKS_HTML}</section></article>",
    f"<nav>{LINK_LIST_HTML}</nav><div class='page sidebar-left'><article><h2>{BLOCKS[0]}</h2>{BODY}</article></div>",
    f"<div class='page sidebar-left'><article><h2>{BLOCKS[0]}</h2>{BODY}</article><div>{LINK_LIST_HTML}</div></div>",
    f"<form id='aspnetForm'><div id='content'><h2>{BLOCKS[0]}</h2>{BODY}</div></form>",
    f"<nav>{LINK_LIST_HTML}</nav><form id='aspnetForm'><div id='content'><h2>{BLOCKS[0]}</h2>{BODY}</div></form>"
    f"<footer>{BOILERPLATE_HTML}</footer>",
    f"<h1>Site</h1><article class='post comments-open'><h2>{BLOCKS[0]}</h2>{BODY}</article>",
    f"<article>{TITLE}{BODY}<h2>3 Comments</h2>{BOILERPLATE_HTML * 3}</article>",
    f"<article>{TITLE}{BODY}<section><h2>3 Comments</h2><div><b>Ru</b>{BOILERPLATE_HTML}</div></section></article>",
    f"<article>{TITLE}{BODY}<div class='kommentare'>{BOILERPLATE_HTML}</div></article>",
]


@pytest.fixture(scope="module")
def extractor(spark):
    return html_extraction.fit(example_pages(spark))


@pytest.fixture(scope="module")
def extract(spark, extractor):
    return lambda pages: collect_ordered_by_id(
        html_extraction.extract(
            table(spark, "doc_id bigint, html string", enumerate(pages)), extractor
        ),
        "text",
    )


def test_sum_product_marginals_match_full_enumeration():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    rng = np.random.default_rng(3)
    children = np.flatnonzero(depths)
    unary = rng.normal(size=(7, 3))
    pairwise = rng.normal(size=(7, 3, 3))
    states = np.array(list(product(range(3), repeat=7)))
    edge_scores = pairwise[children, states[:, parents[children]], states[:, children]]
    weights = np.exp(unary[np.arange(7), states].sum(axis=1) + edge_scores.sum(axis=1))
    marginals, joint = sum_product(Forest(parents, depths), unary, pairwise)
    assert marginals == pytest.approx(
        np.tensordot(weights / weights.sum(), np.eye(3)[states], 1)
    )
    assert joint[3].ravel() == pytest.approx(
        np.bincount(3 * states[:, 1] + states[:, 3], weights / weights.sum())
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    forest = Forest(np.array([-1, 0, 1]), np.arange(3))
    tokens = np.array([0, 1, 1])
    offsets = np.array([0, 2, 2, 3])
    features = NodeFeatures(
        forest, rng.normal(size=(3, 2)), rng.random(3), tokens, offsets
    )
    model = TreeModel(
        *(rng.normal(size=shape) / 2 for shape in ((2, 5), (2, 5), (5,), (5, 12)))
    )
    direction = [rng.normal(size=weights.shape) for weights in model]

    def loss(step):
        # A boilerplate root determines every label in the tree, so its marginal is the likelihood.
        perturbed_model = TreeModel(
            *(weights + step * delta for weights, delta in zip(model, direction))
        )
        return -np.log(perturbed_model.marginals(features)[0, BOILERPLATE])

    directional_derivative = sum(
        map(np.vdot, model.gradient(features, np.full(3, BOILERPLATE)), direction)
    )
    assert directional_derivative == pytest.approx((loss(1e-6) - loss(-1e-6)) / 2e-6)


def test_fit_learns_markup_from_labels_and_ignores_duplicate_rows(spark):
    def make_labelled_page(n):
        parts = [
            f"<article>{generate_text(-n, 20)}</article>",
            f"<aside class='ad'>{generate_text(n, 20)}</aside>",
        ]
        return "".join(parts[:: 1 if n % 2 else -1]), generate_text(n, 20)

    rows = [*map(make_labelled_page, range(1, 30)), (None, "x"), ("x", None)]
    schema = "html string, main_text string"
    baseline, with_duplicates = (
        html_extraction.fit(table(spark, schema, rows * n_copies), steps=60)
        for n_copies in (1, 2)
    )
    assert [
        text
        for text, probability in baseline.blocks([make_labelled_page(99)[0]])[0]
        if probability > 0.5
    ] == [make_labelled_page(99)[1]]
    assert all(map(np.array_equal, baseline.model, with_duplicates.model))
    with pytest.raises(ValueError, match="no labelled pages"):
        html_extraction.fit(table(spark, schema, rows[-2:]))


def test_block_probability_threshold_is_inclusive(extractor):
    ((_, probability),), pages = extractor.blocks([BOILERPLATE_HTML])[0], pa.array(
        [BOILERPLATE_HTML]
    )
    actual = [
        html_extraction._extract_main_texts(pages, extractor, threshold)[0]
        for threshold in (probability, np.nextafter(probability, 2))
    ]
    assert actual == [[generate_text(4, 24)], [""]]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p> a &amp;\n b&#x21; &lt;i&gt;<p>c<b>d<br>e<br> <br>f",
            ["a & b! <i>", "cd e", "f"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><!-- c --><style>p{}</style>a",
            ["a"],
        ),
        (
            "<p>a<span hidden>b</span> c<div style='DISPLAY: none'><p>d</div>e",
            ["a c", "e"],
        ),
        (
            "</div></b><ul><li>a<li>b</ul><![odd]><select><option>c</select>d",
            ["a", "b", "d"],
        ),
        ("<b><p>a</b> b</p><p>c<button><div>d</div></button>", ["a b", "c"]),
    ],
)
def test_parses_visible_blocks_from_malformed_html(markup, blocks):
    assert [node.text for node in parse(markup) if node.text] == blocks


def test_extracts_full_article_without_boilerplate_from_complex_layouts(extract):
    extracted_texts = extract(LAYOUTS)
    assert [
        i for i, text in enumerate(extracted_texts) if text != "\n".join(BLOCKS)
    ] == []


def test_block_precision_and_recall_on_unseen_layouts(extract):
    pages, expected_blocks = zip(
        *map(unseen_pages.labelled, unseen_pages.LAYOUTS.values())
    )
    extracted_blocks = [text.splitlines() for text in extract(pages)]
    true_positives = sum(
        len(set(actual) & set(expected))
        for actual, expected in zip(extracted_blocks, expected_blocks)
    )
    assert (
        true_positives / sum(map(len, extracted_blocks)) > 0.85
        and true_positives / sum(map(len, expected_blocks)) > 0.95
    )


def test_handles_empty_deeply_nested_and_very_long_pages(extract):
    pages = [
        None,
        "",
        f"<nav>{LINK_LIST_HTML}</nav>",
        f"{'<div>' * 3000}<article>{BODY}",
        f"<article>{BODY * 3000}</article>",
    ]
    assert extract(pages) == [
        "",
        "",
        "",
        "\n".join(BLOCKS[1:]),
        "\n".join(BLOCKS[1:] * 3000),
    ]


def test_main_texts_returns_full_article_for_each_sample_page(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    for page in (
        queries.main_texts(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "pages"), "page_id")
        .collect()
    ):
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]+>", "", part)).split())
            for part in parts
        )
        assert (page.text, page.n_chars) == (
            text := "\n".join(filter(None, blocks)),
            len(text),
        )
