"""Tests for HTML main text extraction. All sites and pages are synthetic."""

import html
import re
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.alignment import find_lcs_indices
from starloom.llm.extraction import extract_main_text, extract_page_text
from starloom.llm.queries import page_texts
from starloom.operators.frames import create_literal_df
from tests.llm.prose import add_conflicting_columns, generate_text

SERIES = st.lists(st.integers(0, 4), max_size=25)


def pages(spark, rows):
    return create_literal_df(spark, rows, "page_id bigint, url string, html string")


def collect_extracted_texts(pages_df) -> dict:
    return {row.page_id: row.text for row in extract_main_text(pages_df).collect()}


def make_non_semantic_page(template: str, seed: int, extra: str = "") -> str:
    """Build a page whose markup does not distinguish template boilerplate from article text."""
    lines = [
        f"{template} top",
        generate_text(30, seed),
        f"{template} middle",
        extra,
        generate_text(20, seed + 1000),
    ]
    return f"<title>{seed}</title>" + "".join(
        f"<p>{line}</p>" for line in [*lines, f"{template} end"]
    )


def article(seed: int, extra: str = "") -> str:
    return "\n\n".join(
        filter(None, [generate_text(30, seed), extra, generate_text(20, seed + 1000)])
    )


@settings(max_examples=300, deadline=None, database=None)
@given(SERIES, SERIES)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            lcs_length(i + 1, j + 1) + (left[i] == right[j]),
        )

    indices = find_lcs_indices(np.array(left), np.array(right)).tolist()
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; &eacute;&#x21;&nbsp;\n b</p><p> </p><p>c < d",
            "a &lt; é! b\n\nc < d",
        ),
        (
            "<P><B>un<i>closed<br>line<P>next<br> <br>last",
            "unclosed line\n\nnext\n\nlast",
        ),
        (
            '<script>x="</p>"</script><!-- <p>no</p> --><p title="a>b">yes</p><style>p{}',
            "yes",
        ),
        (
            "<ul><li hidden>no<li>one<li>two</ul><p style='display: none'>no",
            "one\n\ntwo",
        ),
        (
            "<header><h1>Site</h1></header><nav>no</nav>yes<aside>no</aside><footer>no",
            "yes",
        ),
        (
            "<p>yes</p><div class='top-ad'>no</div><div id=userComments><p>no</div><form>no",
            "yes",
        ),
        (
            "<form><div class='sidebar-wrap'><h1>Head</h1><p>yes</p></div></form>",
            "Head\n\nyes",
        ),
        (
            "<p>see <a href=x>this</a> here</p><p><a href=y>Next page</a>",
            "see this here",
        ),
        (
            "<p>no<article><header><h1>Head</h1></header><p>yes</article><p>no",
            "Head\n\nyes",
        ),
        (
            "<h1>Head</h1><div class=a><p>the long story</div><div class=b>reply",
            "Head\n\nthe long story",
        ),
        (
            "<div class='post has-comments'><p>yes</div><div class=comments><p>no</div>",
            "yes",
        ),
        (
            "<div><h1>Head</h1><div>short</div></div><div class=b>a far longer reply",
            "Head\n\nshort",
        ),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_using_markup_only(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize("story", ["<article>{}</article>", "<div>{}</div>"])
@pytest.mark.parametrize(
    "furniture",
    [
        "<div class=cookie-notice><h1>Privacy</h1><p>We use cookies on all of this site</p></div>",
        "<section id=comments><article><h1>Ann says</h1><p>A very nice post</article></section>",
        "<div class=related><article><h1><a href=x>Another</a></h1><p>story</article></div>",
        "<div class=sidebar><h1>Top</h1></div>",
        "<div role='alert'>The site is closed tonight</div>",
        "<ins class=ad>Buy shoes</ins><span class=share>Share <b>this</b></span>",
        "<cookie-banner>We use <p>cookies</p></cookie-banner>",
    ],
    ids=lambda value: value[:20],
)
def test_removes_boilerplate_at_any_position_even_with_heading(story, furniture):
    clean_html = story.format("<h1>Head</h1><p>one</p><p>two</p>")
    html_with_boilerplate = story.format(
        f"<h1>Head</h1><p>one</p>{furniture}<p>two</p>"
    )
    for page in (furniture + clean_html, html_with_boilerplate, clean_html + furniture):
        assert extract_page_text(page) == "Head\n\none\n\ntwo"


@pytest.mark.parametrize(
    "page",
    [
        "<a name=top><h1>Head</h1><p>one<p>two",
        "<h1>Head</h1><a href='#1'/><i class='social' /><p>one<p>two",
        "<article><h1>Head</h1><h2 id=social-security>one</h2><p>two</article>",
        "<h1>Head</h1><table><tr class=header><th>one</table><p>two",
        "<h1>Head</h1><p>one<span class=ad> Buy</span><pre><span class=comment>two</span></pre>",
        "<form><article><h2>Head</h2><p>one<p>two</article></form>",
        "<div class=modal><h1>Head</h1><p>one<p>two</div><div class=notice><h1>No</h1></div>",
        "<div class=post><header><h1>Head</h1></header><p>one<p>two</div>",
        "<body class=post><header>Site</header><div role=main><header>Head</header><p>one<p>two",
    ],
)
def test_preserves_article_with_boilerplate_like_markup(page):
    assert extract_page_text(page) == "Head\n\none\n\ntwo"


def test_page_diffing_removes_templates_without_semantic_markup(spark, as_if_huge):
    sections = ["a.example/news", "a.example/shop", "b.example/news"]
    rows = [
        (
            seed,
            f"https://{sections[seed % 3]}/{seed}#top",
            make_non_semantic_page(sections[seed % 3], seed),
        )
        for seed in range(90)
    ]
    assert "top" in extract_page_text(rows[0][2])
    assert collect_extracted_texts(pages(spark, rows)) == {
        seed: article(seed) for seed in range(90)
    }


def test_preserves_line_shared_with_only_one_of_two_neighbours(spark):
    extras = ["", "a saying", "a saying", ""]
    rows = [
        (n, f"http://a.example/{n}", make_non_semantic_page("a", n, extra))
        for n, extra in enumerate(extras)
    ]
    assert collect_extracted_texts(pages(spark, rows)) == {
        n: article(n, extra) for n, extra in enumerate(extras)
    }


def test_only_plain_article_paragraphs_are_exempt_from_template_removal(spark):
    page = "<article><h1>{}</h1><p>a saying</p><div>Print this</div><p class=x>Follow us</article>"
    rows = [
        (page_id, f"http://a.example/{page_id}", page.format(page_id))
        for page_id in range(2)
    ]
    assert collect_extracted_texts(pages(spark, rows)) == {
        0: "0\n\na saying",
        1: "1\n\na saying",
    }


def test_duplicate_page_content_is_not_treated_as_boilerplate(spark):
    rows = [
        (1, "http://a.example/1", make_non_semantic_page("a", 1)),
        (2, "https://A.example:443/1?ref=x", make_non_semantic_page("a", 1)),
        (3, "http://a.example/1?ref=y", make_non_semantic_page("a", 1, "updated")),
        (4, "http://a.example/0", make_non_semantic_page("a", 4)),
        (5, "http://a.example/2", make_non_semantic_page("a", 5)),
    ]
    expected = {
        1: article(1),
        2: article(1),
        3: article(1, "updated"),
        4: article(4),
        5: article(5),
    }
    assert collect_extracted_texts(pages(spark, rows)) == expected


def test_handles_edge_case_rows(spark):
    lines = [f"line {number} 😀" for number in range(50_000)]
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, None, "<p>same<p>three", "same\n\nthree"),
        (4, None, "<p>same<p>four", "same\n\nfour"),
        (5, "http://a.example/", "<p>same<p>five", "five"),
        (5, "http://a.example/", "<p>same<p>five", "five"),
        (None, "http://a.example/", "<p>".join(["same", *lines]), "\n\n".join(lines)),
    ]
    actual = extract_main_text(
        add_conflicting_columns(pages(spark, [row[:3] for row in cases]))
    ).collect()
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert sorted(actual, key=lambda row: row.page_id or 9) == expected
    assert collect_extracted_texts(pages(spark, [])) == {}


def test_report_contains_all_article_blocks(spark, medium_data):
    def extract_article_text(page: str) -> str:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = [
            re.sub("<[^>]*>", "", part)
            for part in re.split("</?(?:p|h1)>", article_html)
        ]
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    input_rows = pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    actual = {row.page_id: row.text for row in page_texts(spark, medium_data).collect()}
    assert actual == {
        row["page_id"]: extract_article_text(row["html"]) for row in input_rows
    }


def test_decodes_character_references_with_thousands_of_digits():
    assert extract_page_text(f"<p>&#{'1' * 5000}; &#{'0' * 5000}65;</p>") == "� A"
