"""Test main-text extraction on synthetic sites and against the article elements of the sample pages."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfkin.llm import queries
from shelfkin.llm.alignment import find_lcs_indices
from shelfkin.llm.html_lines import extract_page_lines
from shelfkin.llm.page_diff import extract_main_text
from tests.llm.corpus import (
    collect_multiset,
    generate_text,
    sample,
    with_conflicting_columns,
)
from tests.support import data_folder


def collect_extracted_text(spark, rows, *columns):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(3)
    return collect_multiset(
        extract_main_text(with_conflicting_columns(pages_df)),
        "page_id",
        "text",
        *columns,
    )


def make_non_semantic_page(site, title, *paragraphs):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    lines = [
        f"Welcome to {site}",
        "Home",
        "We use cookies",
        *paragraphs,
        "Home",
        f"Made by {site}",
    ]
    return f"<title>{title}</title>" + "".join(f"<div>{line}</div>" for line in lines)


@given(
    st.lists(st.sampled_from("abcde"), max_size=25),
    st.lists(st.sampled_from("abcdf"), max_size=25),
)
def test_alignment_is_longest_common_subsequence(left_lines, right_lines):
    lcs_lengths = [[0] * (len(right_lines) + 1) for _ in range(len(left_lines) + 1)]
    for row, left in enumerate(left_lines):
        for column, right in enumerate(right_lines):
            diagonal = lcs_lengths[row][column] + (left == right)
            lcs_lengths[row + 1][column + 1] = max(
                diagonal, lcs_lengths[row][column + 1], lcs_lengths[row + 1][column]
            )
    indices = find_lcs_indices(left_lines, right_lines)
    remaining = iter(right_lines)
    assert indices == sorted(set(indices)) and len(indices) == lcs_lengths[-1][-1]
    assert all(left_lines[index] in remaining for index in indices)


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            "<p> a\n b<B>c</b> &amp;lt; &#233;&copy;<br>d<p>e",
            ["a bc &lt; é©", "d", "e"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style>a<!-- <p>no -->b<img alt="x > y">c',
            ["abc"],
        ),
        (
            "1 < 2 <3 </div></div> ok<div hidden>no</div><svg><text>no</text></svg>",
            ["1 < 2 <3", "ok"],
        ),
        ("<table><tr><td>a<td>b</table><p>cut <a href=", ["a", "b", "cut"]),
        ("a<script>never closed", ["a"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=["inline", "invisible", "stray", "unclosed", "raw", "deep"],
)
def test_extracts_lines_from_arbitrary_markup(page, lines):
    assert extract_page_lines(page)[1] == lines


def test_diffing_alone_removes_each_section_template(spark):
    rows, expected = [], Counter()
    for page_id in range(120):
        host = f"site{page_id % 2}.example.com"
        section = ["blog", "shop", "wiki"][page_id % 3]
        url = f"{'HTTP' if page_id % 5 else 'https'}://{host.upper() if page_id % 7 else host}:80/{section}/{page_id}#top"
        body = [generate_text(page_id, 12), generate_text(1000 + page_id, 3)]
        rows.append(
            (
                page_id,
                url,
                make_non_semantic_page(f"{host} {section}", "Same title", *body),
            )
        )
        expected[page_id, "\n".join(body), 5, 0] = 1
    assert (
        collect_extracted_text(spark, rows, "n_shared_lines", "n_marked_lines")
        == expected
    )


def test_near_duplicate_article_is_not_used_as_diff_partner(spark):
    article = [generate_text(1, 200), generate_text(2, 200)]
    bodies = [["First"], article, [*article, "An update."], ["Last"]]
    titles = ["First", "Story", "Story", "Last"]
    rows = [
        (n, f"//example.com/{n}", make_non_semantic_page("us", titles[n], *body))
        for n, body in enumerate(bodies)
    ]
    assert collect_extracted_text(spark, rows) == Counter(
        enumerate(map("\n".join, bodies))
    )


@pytest.mark.parametrize("n_copies", [3, 150])
def test_diffs_all_consecutive_duplicates_and_revisions(spark, no_broadcast, n_copies):
    article = [generate_text(1, 200), generate_text(2, 200)]
    bodies = [
        ["First"],
        *[article] * n_copies,
        *[[*article, f"Update {n}."] for n in range(n_copies)],
        ["Last"],
    ]
    titles = ["First", *["Story"] * 2 * n_copies, "Last"]
    paths = ["a", *[f"story?utm={n:03}" for n in range(2 * n_copies)], "z"]
    rows = [
        (n, f"//example.com/{paths[n]}", make_non_semantic_page("us", titles[n], *body))
        for n, body in enumerate(bodies)
    ]
    expected = Counter(enumerate(map("\n".join, bodies))) + Counter(
        [(2, "\n".join(article))]
    )
    assert collect_extracted_text(spark, [*rows, rows[2]]) == expected


def test_duplicates_share_diff_partner_from_same_section(spark):
    rows = [
        (
            n,
            f"//example.com/news/story#{n}",
            make_non_semantic_page("news", "Story", "The story"),
        )
        for n in range(3)
    ]
    rows += [
        (3, "//example.com/blog/post", make_non_semantic_page("blog", "Post", "A post"))
    ]
    rows += [
        (
            4,
            "//example.com/news/weather",
            make_non_semantic_page("news", "Weather", "Rain"),
        )
    ]
    assert collect_extracted_text(spark, rows, "partner_url") >= Counter(
        (n, "The story", rows[4][1]) for n in range(3)
    )


def test_partner_search_skips_unusable_pages_and_stays_within_host(spark):
    article_page = make_non_semantic_page("us", "Story", "The story")
    pages = [article_page if n % 2 else f"Note {n}" for n in range(24)] + [
        make_non_semantic_page("us", "Last", "Last")
    ]
    texts = ["The story" if n % 2 else f"Note {n}" for n in range(24)] + ["Last"]
    rows = [(n, f"//a.example.com/{n:02}", page) for n, page in enumerate(pages)]
    rows += [(n, f"//b.example.com/{n}", article_page) for n in (25, 26, 27)]
    assert collect_extracted_text(spark, rows) == Counter(
        enumerate(texts + ["\n".join(extract_page_lines(article_page)[1])] * 3)
    )


def test_removes_template_when_first_duplicate_has_no_boilerplate(spark):
    article = generate_text(1, 200)
    pages = [
        make_non_semantic_page("us", "First", "First"),
        f"<title>Story</title>{article}",
    ]
    pages += [make_non_semantic_page("us", "Story", article)] * 3
    rows = [(n, f"//example.com/{n}", page) for n, page in enumerate(pages)]
    assert collect_extracted_text(spark, rows) == Counter(
        enumerate(["First", *[article] * 4])
    )


def test_semantic_markup_keeps_shared_content_and_removes_page_specific_boilerplate(
    spark,
):
    def make_page(page_id):
        return f"""<body class="has-sidebar"><header>Site</header><div class="with-sidebar"><article>
            <header><h1>Title {page_id}</h1></header><p>A line that both articles have.<p>Text {page_id}
            <div><a href="/more">Read more</a></div><div class="ad-slot">Buy {page_id}</div></article>
            <section id="comments"><article>Comment {page_id}</article></section><div>Teaser {page_id}</div>
            <form>Reply to {page_id}</form></div>"""

    rows = [
        (page_id, f"https://example.com/{page_id}", make_page(page_id))
        for page_id in (1, 2)
    ]
    assert collect_extracted_text(spark, rows) == {
        (n, f"Title {n}\nA line that both articles have.\nText {n}"): 1 for n in (1, 2)
    }


def test_returns_one_row_per_edge_case_row(spark):
    long_body = [f"line {i}" for i in range(20_000)]
    rows = [
        (None, None, None),
        (1, "https://a.example.com/", ""),
        (2, None, "<nav>Menu</nav><p>No address"),
        *[(3, "https://b.example.com/x", "<p>Twice<footer>End</footer>")] * 2,
        (3, "not a url", "plain text"),
        (
            4,
            "https://a.example.com/long",
            make_non_semantic_page("a", "Long", *long_body),
        ),
        (
            5,
            "https://a.example.com/longer",
            make_non_semantic_page("a", "Short", "short"),
        ),
    ]
    texts = [
        "",
        "",
        "No address",
        "Twice",
        "Twice",
        "plain text",
        "\n".join(long_body),
        "short",
    ]
    assert collect_extracted_text(spark, rows) == Counter(
        zip([row[0] for row in rows], texts)
    )
    assert not collect_extracted_text(spark, [])


def test_query_returns_exact_article_text(spark):
    expected = Counter()
    for page_id, url, page in sample("pages", "page_id", "url", "html"):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, [" ".join(html.unescape(block).split()) for block in blocks])
        )
        expected[page_id, url, text, len(text)] += 1
    assert (
        collect_multiset(
            queries.html_extraction(spark, data_folder("sf0.01")),
            "page_id",
            "url",
            "text",
            "n_chars",
        )
        == expected
    )
