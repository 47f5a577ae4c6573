"""Test HTML block parsing, the LSTM labeller and main text extraction on unseen layouts. All pages are synthetic."""

import html
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.llm.adam import Adam
from meterlake.llm.html_blocks import build_flag_mask, parse_blocks
from meterlake.llm.lstm import BidirectionalLstm
from meterlake.llm.main_text import (
    extract_main_text,
    fit_block_labeller,
    extract_main_text_batch,
)
from meterlake.llm.queries import page_main_text
from tests.builders import collect_multiset
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_DDL = "page_id bigint, html string"

MAIN_TEXT_BLOCKS = [
    "Harbour bridge reopens",
    generate_text(60, 1),
    "Yes.",
    "What comes next",
    generate_text(45, 2),
    generate_text(8, 3),
    generate_text(70, 4),
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}</li></ul><p>{}</p>".format(
    *MAIN_TEXT_BLOCKS
)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "World", "Sport", "About")
    )
    + "</ul>"
)
BOILERPLATE_TEXT = generate_text(40, 5)
ADVERT_HTML = f'<div class="ad-slot"><p>{BOILERPLATE_TEXT}</p></div>'

LAYOUTS = {
    "named by tags": f"""<header><h1>The Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h3>2 comments</h3><article><p>{BOILERPLATE_TEXT}</p></article></section></main>
        <aside><p>{BOILERPLATE_TEXT}</p></aside><form><p>{BOILERPLATE_TEXT}</p><input></form><footer><p>{BOILERPLATE_TEXT}</p></footer>""",
    "named by classes": f"""<body class="has-sidebar"><div class="cookieNotice">{BOILERPLATE_TEXT}</div>
        <div id="top-menu">{NAV_LINKS_HTML}</div><div class="post tag-social">{ARTICLE_HTML}</div>
        <div class="comment-list"><div class="content"><p>{BOILERPLATE_TEXT}</p></div></div>
        <div class="sidebar"><h3>More</h3><p>{BOILERPLATE_TEXT}</p></div><div id="footer">{BOILERPLATE_TEXT}</div>""",
    "not named": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div><div>All rights reserved</div>",
    "in a table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>{NAV_LINKS_HTML}</table>",
    "advert inside": f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML.replace('<h2>', ADVERT_HTML + '<h2>')}</article>",
    "inline advert": f'<article>{ARTICLE_HTML}<ins class="adsbygoogle">{BOILERPLATE_TEXT}</ins></article>',
    "custom elements": f'<main>{ARTICLE_HTML}<talk-box class="comments"><p>{BOILERPLATE_TEXT}</p></talk-box></main>',
    "inside a form": f"<form><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{BOILERPLATE_TEXT}</footer></form>",
    "inside a wrapper": f'<div class="content-sidebar-wrap"><main>{ARTICLE_HTML}</main><aside>{BOILERPLATE_TEXT}</aside></div>',
    "nothing else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_block_labeller(spark.read.parquet(f"{sample_dir}/pages.parquet"))


class TestBlocks:
    @pytest.mark.parametrize(
        ("markup", "texts"),
        [
            ("<p> a\n\t<b>b</b>c<br>d </p>e", ["a bc d", "e"]),
            (
                "<p>&lt;b&gt; &amp;amp; &#233;&#xE9; &amp &unknown; 1 < 2",
                ["<b> &amp; éé & &unknown; 1 < 2"],
            ),
            (
                '<title>t</title><script>x = "</p>"</script><style>p {}</style><!-- <p>c --><p>a',
                ["a"],
            ),
            (
                '<p><b>a<p>b</i></div><P hidden>c</P><div style="DISPLAY: none"><p>d</div>e',
                ["a", "b", "e"],
            ),
            ("<p>a<button>b</button><svg><text>c</text></svg>d<![if x]>", ["ad"]),
            ('<p title="1 > 0">a&#' + "9" * 5000 + ";", ["a\ufffd"]),
            ("<div>" * 50_000 + "deep", ["deep"]),
        ],
        ids=[
            "white space",
            "references",
            "unseen",
            "unclosed and hidden",
            "controls",
            "overlong",
            "deep",
        ],
    )
    def test_extracts_only_visible_text(self, markup, texts):
        assert [block.text for block in parse_blocks(markup)] == texts

    @pytest.mark.parametrize(
        ("markup", "texts"),
        [
            ("<p>a<![>b<![odd]>c<![ endif ]>d", ["abcd"]),
            ("<p>a<!-->b<!--->c<!-- x --!>d", ["abcd"]),
            ("<p>a<!-- never <b>closed", ["a"]),
            ('<p>a &amp<a href="/cut', ["a &"]),
            ("<p>a" + "<b " * 200_000, ["a"]),
            ("<b><p>a</b>b</p><span hidden><span>c</span>d</span>e", ["ab", "e"]),
            ("<div>a</br>b</p>c</div>", ["a b", "c"]),
        ],
        ids=[
            "sections",
            "odd comments",
            "cut in a comment",
            "cut in a tag",
            "endless tag",
            "crossed",
            "stray ends",
        ],
    )
    def test_parses_malformed_markup_like_a_browser(self, markup, texts):
        assert [block.text for block in parse_blocks(markup)] == texts

    def test_fuzzed_markup_does_not_raise_or_drop_preceding_text(self):
        rng = random.Random(0)
        fragments = [
            " ",
            "\0",
            *'< > ![ ! -- if ] CDATA[ &# x ; p / ? " = script <p> </p> <td> <svg> </b>'.split(),
        ]
        for _ in range(20_000):
            fuzzed_markup = "".join(rng.choices(fragments, k=rng.randint(1, 12)))
            assert parse_blocks(f"<p>kept</p>{fuzzed_markup}")[0].text == "kept"

    def test_computes_dom_path_and_link_density(self):
        first, second, third = parse_blocks(
            '<div id="mainNav"><ul><li>a<li><a href="/">bb</a>cc</ul></div><p>d'
        )
        assert (
            first.path
            == second.path
            == build_flag_mask("div", ".content", ".menu", "ul", "li")
        )
        assert (second.depth, second.link_share, third.path, third.climbed) == (
            3,
            0.5,
            build_flag_mask("p"),
            3,
        )


class TestLstm:
    def test_gradients_match_finite_differences(self):
        rng = np.random.default_rng(0)
        lstm = BidirectionalLstm(3, rng, embedding=4, hidden=2)
        lengths = np.array([3, 0, 5, 1])
        lstm.weights = {
            name: rng.normal(0, 0.7, values.shape)
            for name, values in lstm.weights.items()
        }
        features = rng.normal(size=(9, 3))
        labels = rng.integers(2, size=9)

        def compute_loss():
            return -np.log(
                np.abs(1 - labels - lstm.probabilities(features, lengths))
            ).mean()

        for name, gradient in lstm.gradients(features, lengths, labels).items():
            for index in range(gradient.size):
                base_loss = compute_loss()
                lstm.weights[name].flat[index] += 1e-8
                assert (compute_loss() - base_loss) / 1e-8 == pytest.approx(
                    gradient.flat[index], abs=1e-5
                )

    def test_learns_long_range_dependencies_in_both_directions(self):
        rng = np.random.default_rng(0)
        lengths = np.full(64, 12)
        lstm = BidirectionalLstm(1, rng, embedding=8, hidden=8)
        optimiser = Adam(lstm.weights, rate=0.03)
        for _ in range(150):
            features = (rng.random((64, 12)) < 0.06).astype(np.float32)
            labels = np.repeat(features.max(axis=1), 12)
            optimiser.step(lstm.gradients(features.reshape(-1, 1), lengths, labels))
        assert (
            (lstm.probabilities(features.reshape(-1, 1), lengths) > 0.5) == labels
        ).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert (
        extract_main_text_batch(pa.array([LAYOUTS[layout]]), labeller)[0].split("\n")
        == MAIN_TEXT_BLOCKS
    )


def test_handles_edge_case_pages(spark, labeller):
    long_text = "\n".join(generate_text(i % 30 + 1, i) for i in range(5000))
    long_page = (
        "<article><p>"
        + long_text.replace("\n", "<p>")
        + f"</article><footer>{BOILERPLATE_TEXT}</footer>"
    )
    short_page = "<article><p>🚕 &eacute;</p></article>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, long_page),
        (None, short_page),
        (None, short_page),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_DDL)), labeller
    )
    assert collect_multiset(extracted_df, "text", "n_chars") == {
        ("", 0): 3,
        (long_text, len(long_text)): 1,
        ("🚕 é", 3): 2,
    }


def test_fit_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], PAGES_DDL)
    assert extract_main_text(
        empty_df, fit_block_labeller(empty_df, layouts=40, epochs=1)
    ).isEmpty()


def test_extracts_article_blocks_from_every_sample_page(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        expected[page["page_id"]] = "\n".join(filter(None, texts))
    assert (
        dict(page_main_text(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )
