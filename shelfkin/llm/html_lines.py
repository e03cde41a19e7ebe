"""Extract the visible lines of text from an HTML page, each labelled with roles inferred from the enclosing markup."""

import re
from collections import Counter
from enum import IntFlag
from functools import lru_cache
from html import unescape


class LineRole(IntFlag):
    FURNITURE = 1
    ARTICLE = 2
    MAIN = 4
    HEADLINE = 8
    LINK = 16


# Standard HTML elements, grouped by how they affect text extraction.
RAW_TAGS = set("iframe noembed noframes noscript script style textarea title".split())
HIDDEN_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Keywords in class, id and role attributes that mark the boilerplate around an article.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo "
    "related replies share sidebar social sponsor sponsored subscribe".split()
)
# Modifier classes such as `has-sidebar` or `tag-social` do not mean that the element itself is boilerplate.
MODIFIER_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TAGS
}
_TAG_ROLES = {
    "article": LineRole.ARTICLE,
    "main": LineRole.MAIN,
    "h1": LineRole.HEADLINE,
    "a": LineRole.LINK,
}
_HIDDEN_FLAG = 32


def extract_page_lines(html: str) -> tuple[str, list[str], list[int]]:
    """Return the page title, the visible lines, and the `LineRole` flags of each line.

    HTML entities are decoded and whitespace is collapsed. Any input is accepted, including malformed HTML: unclosed
    elements are closed with their parent, and unmatched end tags are ignored.
    """
    parser, title, position = _PageParser(), "", 0
    while markup_match := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : markup_match.start()])
        position, (closing_slash, tag, attributes) = (
            markup_match.end(),
            markup_match.groups(""),
        )
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag in RAW_TAGS and not attributes.endswith("/"):
            end_match = _RAW_END_PATTERNS[tag].search(html, position)
            if tag == "title" and not title:
                title = " ".join(unescape(html[position : end_match.start()]).split())
            position = end_match.end()
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    parser.end_line()
    return title, parser.lines, parser.roles


class _PageParser:
    def __init__(self):
        self.lines: list[str] = []
        self.roles: list[int] = []
        self._open = [("", 0)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._shared_roles = -1

    def add_text(self, text: str) -> None:
        roles = self._open[-1][1]
        if text and not roles & _HIDDEN_FLAG:
            self._pieces.append(unescape(text))
            if not text.isspace():
                self._shared_roles &= roles

    def end_line(self) -> None:
        if line := " ".join("".join(self._pieces).split()):
            self.lines.append(line)
            self.roles.append(self._shared_roles)
        self._pieces, self._shared_roles = [], -1

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.close("p")
        if tag == self._open[-1][0] and tag in (
            "a",
            "dd",
            "dt",
            "li",
            "td",
            "th",
            "tr",
        ):
            self.close(tag)
        if tag not in VOID_TAGS and not attributes.endswith("/"):
            parent_roles = self._open[-1][1]
            self._open.append(
                (
                    tag,
                    parent_roles
                    | _get_element_roles(
                        tag, attributes if tag != "a" else "", parent_roles
                    ),
                )
            )
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        depth = self._n_open[tag]
        while depth and self._n_open[tag] == depth:
            self._n_open[self._open.pop()[0]] -= 1


@lru_cache(maxsize=1024)
def _get_element_roles(tag: str, attributes: str, outer: int) -> int:
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if (
        tag in HIDDEN_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    ):
        return _HIDDEN_FLAG
    roles = _TAG_ROLES.get(tag) or _TAG_ROLES.get(attrs.get("role"), 0)
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    words = {
        word
        for name in names
        if not name.startswith(MODIFIER_CLASS_PREFIXES)
        for word in re.split("[-_]", name)
    }
    has_keyword = (
        tag in BLOCK_TAGS
        and tag not in ("html", "body", "main")
        and not words.isdisjoint(BOILERPLATE_KEYWORDS)
    )
    is_content_header = tag == "header" and outer & (LineRole.ARTICLE | LineRole.MAIN)
    return int(
        roles | LineRole.FURNITURE
        if has_keyword or (tag in BOILERPLATE_TAGS and not is_content_header)
        else roles
    )
