"""Extract the main text of web pages by diffing each page against the nearest URL on the same host.

Pages from one site share a template. Pages are therefore sorted by host and path, each is aligned line by line with its
nearest non-duplicate page (its *partner*), and the shared lines are removed. Markup handles the two cases that diffing
gets wrong: it preserves sentences that appear in both articles, and it removes boilerplate that varies between pages,
such as reader comments. Pages are parsed twice, once to find partners and once to produce the text, so that the lines
are never materialized and are shuffled only once. Large hosts are split across many tasks.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkin.llm.batches import map_columns
from shelfkin.llm.documents import text_bytes, text_or_empty
from shelfkin.llm.html_lines import LineRole, extract_page_lines
from shelfkin.llm.page_partners import (
    OUTLINE_SCHEMA,
    PAGE_KEY_COLUMNS,
    find_partners,
    build_outline,
)
from shelfkin.plans.workspace import materialize_result

# Captures the host and the path with its query string, excluding the scheme, credentials, port and fragment.
URL_PATTERN = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)(?::[0-9]*)?([^#]*)"
_LINES_SCHEMA = "lines array<string>, roles array<byte>"
_RESULT_SCHEMA = "text string, n_shared_lines long, n_marked_lines long"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Transform `(page_id, url, html)` into `(page_id, url, text, partner_url, n_shared_lines, n_marked_lines)`.

    `text` has one line per block. `n_shared_lines` counts the lines removed because the partner shares them, and
    `n_marked_lines` counts those then removed based on markup. Null or empty HTML produces empty text. Duplicates of a
    page, such as repeated rows, are never chosen as its partner, and the search skips any number of them. A page with a
    null URL or no partner on its host is cleaned using markup only. Each input row produces one output row regardless
    of its id, and empty input returns an empty DataFrame.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), URL_PATTERN, group) for group in (1, 2)
    )
    hashed_pages = pages.select(
        "page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("tag")
    )
    pages_with_host = hashed_pages.withColumns(
        {"host": F.lower(host), "path": path}
    ).filter("host != ''")
    sort_key = F.concat_ws(
        "\x01", "host", "path", F.col("page_id").cast("string"), F.hex("tag")
    ).alias("key")
    outlines = map_columns(
        pages_with_host,
        [*PAGE_KEY_COLUMNS, "host", "path", sort_key],
        [text_bytes("html")],
        OUTLINE_SCHEMA,
        _extract_outlines,
    )
    partners = materialize_result(pages.sparkSession, lambda: find_partners(outlines))

    pages_with_partner = map_columns(
        hashed_pages,
        ["page_id", *PAGE_KEY_COLUMNS],
        [text_bytes("html")],
        _LINES_SCHEMA,
        _extract_lines,
    ).join(partners, PAGE_KEY_COLUMNS, "left")
    passthrough_columns = ["page_id", "url", "partner_url"]
    input_columns = ["lines", "roles", "shared"]
    texts = map_columns(
        pages_with_partner,
        passthrough_columns,
        input_columns,
        _RESULT_SCHEMA,
        partial(map, _remove_boilerplate),
    )
    return texts.select(
        "page_id", "url", "text", "partner_url", "n_shared_lines", "n_marked_lines"
    )


def _extract_outlines(pages: list[bytes]) -> Iterator[tuple]:
    return (build_outline(*page) for page in _parse_pages(pages))


def _extract_lines(pages: list[bytes]) -> Iterator[tuple]:
    return ((lines, roles) for _, lines, roles in _parse_pages(pages))


def _parse_pages(pages: list[bytes]) -> Iterator[tuple]:
    return (extract_page_lines(html.decode(errors="replace")) for html in pages)


def _remove_boilerplate(
    lines: list[str], role_bits: list[int], shared_places: list[int] | None
) -> tuple[str, int, int]:
    roles = [LineRole(bits) for bits in role_bits]
    shared_indices = set(shared_places or ())
    non_template_indices = [
        i
        for i in range(len(lines))
        if i not in shared_indices or _is_article_prose(roles[i])
    ]

    body_indices = [
        i for i in non_template_indices if LineRole.FURNITURE not in roles[i]
    ]
    for container in (LineRole.ARTICLE, LineRole.MAIN):
        if any(container in roles[i] for i in body_indices):
            body_indices = [
                i
                for i in body_indices
                if container in roles[i] or LineRole.HEADLINE in roles[i]
            ]
            break
    return (
        "\n".join(lines[i] for i in body_indices),
        len(lines) - len(non_template_indices),
        len(non_template_indices) - len(body_indices),
    )


def _is_article_prose(role: LineRole) -> bool:
    return (
        LineRole.ARTICLE in role
        and LineRole.FURNITURE not in role
        and LineRole.LINK not in role
    )
