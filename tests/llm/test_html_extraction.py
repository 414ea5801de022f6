"""Tests for main text extraction across page layouts, and for the minimum cut against brute force."""

import html
import random
import re
from itertools import product

import pytest

from shelfledger.llm import queries
from shelfledger.llm.html_blocks import parse_blocks
from shelfledger.llm.html_extraction import (
    BlockClassifier,
    extract_main_text,
    train_block_classifier,
)
from shelfledger.llm.min_cut import solve_min_cut
from shelfledger.llm.tables import PAGES
from tests.llm.corpus import collect_sorted_by_id, generate_prose

ONE, TWO, OTHER = (generate_prose(seed, 40, per_line=40) for seed in range(3))
MENU = "<ul><li><a href='/'>Home</a><li><a href=/news>News</a></ul>"
# Synthetic test pages, mapped to their expected main text.
LAYOUTS = {
    f"""<header><h1>Site</h1></header><nav>{MENU}</nav><div class=cookieNotice><p>{OTHER}</div><main><article>
    <header><h1>Title</h1></header><p>{ONE}<div class="ad-slot">Buy it now.</div><p>No.<p><a href=x>A link</a><p>{TWO}
    <ul><li>salt<li>pepper</ul><form><label>Mail</label><button>Go</button></form></article><section id=comments>
    <article><p>{OTHER * 3}</article></section></main><aside><p>{OTHER}</aside><footer>Us</footer>""": (
        f"Title\n{ONE}\nNo.\nA link\n{TWO}\nsalt\npepper"
    ),
    f"""<div>{MENU}</div><div><div><h2>Title</h2><p>{ONE}</p><p>No.</p><p>{TWO}</p></div><div><h3>More</h3>{MENU}</div>
    </div><div>Made by us.</div>""": f"Title\n{ONE}\nNo.\n{TWO}",
    f"<form><div class='page has-sidebar'>{MENU}<div><h1>Title</h1><p>{ONE}</div></div></form>": f"Title\n{ONE}",
    f"<table><tr><td>{MENU}<td>{ONE}<p>{TWO}<tr><td><a href=/>Imprint</a></table>": f"{ONE}\n{TWO}",
    f"<nav>{MENU}</nav><footer>{OTHER}</footer>": "",
    ONE: ONE,
}


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).selectExpr("*", "1 text", "2 n_chars")


@pytest.mark.parametrize("seed", range(5))
def test_min_cut_finds_lowest_cost_labelling(seed):
    rng = random.Random(seed)
    for _ in range(40):
        odds = [rng.randint(-6, 6) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 5))
            for _ in range(rng.randrange(14))
        ]
        costs = {
            labels: sum(
                abs(value) for value, label in zip(odds, labels) if label != (value > 0)
            )
            + sum(
                capacity for src, dst, capacity in edges if labels[src] != labels[dst]
            )
            for labels in product([False, True], repeat=7)
        }

        assert (
            tuple(solve_min_cut(odds, edges))
            == min((cost, sum(labels), labels) for labels, cost in costs.items())[2]
        )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e<p>&lt;f&gt;&nbsp;&amp;amp; &#x1F600;&#00065;",
            ["a bc d e", "<f> &amp; 😀A"],
        ),
        (
            '<title>t</title><script>s="</p>"</SCRIPT >a<style>b</style><!-- <p>c -->d<script>never closed',
            ["ad"],
        ),
        (
            "<p title='a>b'>1 < 2 <span hidden>no</span><svg><text>no</text></svg>yes</div></p><p",
            ["1 < 2 yes"],
        ),
        (
            'a<div style="display: none"><p>no</div>b<hr>c<!-- never closed',
            ["a", "b", "c"],
        ),
        pytest.param("&#" + "9" * 5000 + ";", ["�"], id="endless reference"),
    ],
)
def test_parses_html_leniently(page, blocks):
    assert [block.text for block in parse_blocks(page)[0]] == blocks


def test_extracts_main_text_from_unseen_layouts(spark, data_root):
    pages_df = make_pages_df(
        spark, [(page_id, "url", page) for page_id, page in enumerate(LAYOUTS)]
    )
    trained_classifier = train_block_classifier(
        PAGES.load(spark, f"{data_root}/sf0.001")
    )

    assert trained_classifier != BlockClassifier()
    for classifier in (trained_classifier, BlockClassifier()):
        assert [
            row.text
            for row in collect_sorted_by_id(extract_main_text(pages_df, classifier))
        ] == list(LAYOUTS.values())


def test_returns_one_row_per_edge_case_page(spark):
    lines = [f"Line {n} 😀." for n in range(20_000)]
    long_page = "<article><p>" + "<p>".join(lines)
    nested_page = "<article>" + "<div>".join(lines)
    pages_df = make_pages_df(
        spark,
        [
            (None, None, None),
            (1, "u", ""),
            (1, "u", ""),
            (2, "v", long_page),
            (3, "w", nested_page),
        ],
    )

    actual = collect_sorted_by_id(
        extract_main_text(pages_df, train_block_classifier(pages_df)).select(
            "page_id", "url", "text", "n_chars"
        )
    )

    text_and_length = ("\n".join(lines), len("\n".join(lines)))
    assert actual == [
        (None, None, "", 0),
        (1, "u", "", 0),
        (1, "u", "", 0),
        (2, "v", *text_and_length),
        (3, "w", *text_and_length),
    ]
    assert extract_main_text(
        pages_df.limit(0), train_block_classifier(pages_df.limit(0))
    ).isEmpty()


def test_main_text_matches_article_element(spark, data_root):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    actual = collect_sorted_by_id(queries.page_main_texts(spark, f"{data_root}/sf0.01"))

    assert [row.text for row in actual] == [
        extract_article_text(row.html)
        for row in collect_sorted_by_id(PAGES.load(spark, f"{data_root}/sf0.01"))
    ]
