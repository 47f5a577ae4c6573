"""Parse an HTML page into blocks of visible text, each with its ancestor tag path."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by how they are rendered.
BLOCK_TAGS = """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td
    th tr ul""".split()
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that a start tag implicitly closes, innermost first. Any block-level tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class, id and role attributes that identify the role of a page section.
ROLE_KEYWORDS = {
    ".content": "article content entry main post story",
    ".menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar topnav",
    ".header": "banner header masthead topbar",
    ".footer": "colophon contentinfo copyright foot footer legal",
    ".sidebar": "aside complementary popular rail recommended related share sharing side sidebar social widget",
    ".notice": "alert consent cookie cookies gdpr login modal newsletter notice popup signup subscribe",
    ".advert": "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored",
    ".comments": "comment commentlist comments discussion replies reply respond responses",
}

MARKUP_FLAGS = [*BLOCK_TAGS, *ROLE_KEYWORDS]
"""The tag and role flags an element can have. A set of flags is stored as a bitmask."""

_FLAG_BITS = {flag: 1 << index for index, flag in enumerate(MARKUP_FLAGS)}
_ROLE_BITS = {
    word: _FLAG_BITS[role]
    for role, words in ROLE_KEYWORDS.items()
    for word in words.split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_IGNORED_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_COMMENT_PATTERN = re.compile(r"<!--(?:-?>|.*?--!?\s*>)", re.DOTALL)
_UNCLOSED_MARKUP_PATTERN = re.compile(r"<!--|<[a-zA-Z!/?][^>]*\Z")


def build_flag_mask(*names: str) -> int:
    return sum(_FLAG_BITS[name] for name in names)


class Block(NamedTuple):
    text: str
    path: int
    """Combined flags of all enclosing elements."""
    leaf: int
    """Flags of the innermost enclosing block element."""
    depth: int
    climbed: int
    """Number of the previous block's enclosing elements that closed before this block."""
    link_share: float


class _Element(NamedTuple):
    tag: str
    path: int
    leaf: int
    depth: int
    is_block: bool
    is_unseen: bool
    is_link: bool


def parse_blocks(html: str) -> list[Block]:
    """Extract visible text blocks, decoding character references and collapsing whitespace and line breaks.

    Scripts, styles, form controls and hidden elements are skipped. Unclosed, unmatched and misnested tags are
    tolerated. If the page is truncated inside a tag or comment, the incomplete markup is dropped, as in a browser.
    """
    parser = BlockParser()
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    return parser.blocks


class BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, 0, 0, False, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._last_depth = self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        flags = _get_block_flags(tag, attributes)
        if tag in _FLAG_BITS and not self._open_tags["p"]:
            self._end_implied(tag)
        elif tag in _FLAG_BITS and not any(
            self._open_tags[non_text_tag] for non_text_tag in _NON_TEXT_TAGS
        ):
            self.handle_endtag("p")
            self._end_implied(tag)
        parent = self._open[-1]
        if flags and not parent.is_unseen:
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
        is_hidden = tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        is_link = "href" in attributes
        # Formatting-only tags are not tracked, so a misnested end tag cannot close a block element.
        if tag in _VOID_TAGS or not (
            flags or is_hidden or is_link or self._open_tags[tag]
        ):
            return
        position = parent.path | flags, flags or parent.leaf, parent.depth + bool(flags)
        self._open.append(
            _Element(
                tag,
                *position,
                bool(flags),
                parent.is_unseen or is_hidden,
                parent.is_link or is_link,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag == "p" and not self._open_tags["p"] and not self._open[-1].is_unseen:
            self._end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].is_block and not self._open[-1].is_unseen:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
        self._shallowest = min(self._shallowest, self._open[-1].depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data) * self._open[-1].is_link

    def parse_comment(self, start: int, report: bool = True) -> int:
        comment = _COMMENT_PATTERN.match(self.rawdata, start)
        return comment.end() if comment else -1

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat `<![` as a comment up to the next `>`, as HTML does. The base class raises on most keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if not _UNCLOSED_MARKUP_PATTERN.match(self.rawdata):
            super().close()
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        for end_tag in _IMPLIED_END_TAGS.get(tag, ()):
            if self._open[-1].leaf & _FLAG_BITS[end_tag]:
                self.handle_endtag(end_tag)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            _, path, leaf, depth, *_ = self._open[-1]
            levels_closed = self._last_depth - self._shallowest
            link_density = min(1.0, self._link_chars / len(text))
            self.blocks.append(
                Block(text, path, leaf, depth, levels_closed, link_density)
            )
            self._last_depth = self._shallowest = depth
        self._pieces, self._link_chars = [], 0


def _get_block_flags(tag: str, attributes: dict[str, str | None]) -> int:
    """The marks of an element; none if it is inline. Adverts, and custom elements with a role, count as a `div`."""
    role_flags = 0 if tag in ("html", "body") else _get_role_flags(attributes)
    if tag in _FLAG_BITS:
        return _FLAG_BITS[tag] | role_flags
    treat_as_block = (
        role_flags
        and tag not in _VOID_TAGS
        and ("-" in tag or role_flags & _FLAG_BITS[".advert"])
    )
    return _FLAG_BITS["div"] | role_flags if treat_as_block else 0


def _get_role_flags(attributes: dict[str, str | None]) -> int:
    if not attributes:
        return 0
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    words = _NAME_TOKEN_PATTERN.findall(_IGNORED_CLASS_PATTERN.sub("", names))
    return sum({_ROLE_BITS.get(word.lower(), 0) for word in words})


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        attributes.get("style") and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
