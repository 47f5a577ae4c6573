"""Generate training examples for the block classifier without manual labelling.

Pages that wrap their content in <article> or <main> are labelled from their markup. To cover pages that do not,
sampled text is also inserted into synthetic layouts whose sections are identified by tag, by class, or not at all.
"""

from __future__ import annotations

import html
import random
from collections.abc import Sequence

from meterlake.llm.html_blocks import ROLE_KEYWORDS, Block, BlockParser, build_flag_mask

Example = tuple[list[Block], list[bool]]
"""A page's blocks and their labels (True for main content)."""

_LabelledFragment = tuple[str, bool]

_HEADER_MASK = build_flag_mask("header", ".header")
_HEADING_MASK = build_flag_mask("h1", "h2", "h3")
_BOILERPLATE_MASK = build_flag_mask(
    "aside",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
    *set(ROLE_KEYWORDS) - {".content"},
)

# Semantic tags that identify a section's role without any attributes.
_SEMANTIC_TAGS_BY_ROLE = {
    ".content": ("article", "main"),
    ".menu": ("nav", "nav", "menu"),
    ".header": ("header",),
    ".footer": ("footer",),
    ".sidebar": ("aside",),
    ".notice": ("form", "dialog"),
}
# Full-page wrappers whose tag or class suggests a single section.
_MISLEADING_WRAPPERS = ("form", 'div class="content-sidebar-wrap"')


def label_from_markup(blocks: list[Block]) -> Example | None:
    """Label blocks from the page's semantic markup. Return None if it identifies no main content."""

    def is_boilerplate(block: Block) -> bool:
        return bool(
            block.path
            & _BOILERPLATE_MASK
            & ~(_HEADER_MASK if block.leaf & _HEADING_MASK else 0)
        )

    for container_mask in (build_flag_mask("article"), build_flag_mask("main")):
        labels = [
            bool(block.path & container_mask) and not is_boilerplate(block)
            for block in blocks
        ]
        if any(labels):
            return blocks, labels
    return None


class SyntheticPageGenerator:
    """Generate random labelled pages filled with spans sampled from `words`."""

    def __init__(self, words: Sequence[str], seed: int = 0) -> None:
        self._words = words or ["text"] * 200
        self._random = random.Random(seed)
        self._tag_share = self._class_share = 0.0

    def example(self) -> Example:
        self._tag_share, self._class_share = self._random.choice(
            [(1, 1), (0.5, 1), (0, 1), (0.5, 0.5), (0, 0)]
        )
        parser, labels = BlockParser(), []
        for markup, is_main in self._page():
            parser.feed(markup)
            labels += [is_main] * (len(parser.blocks) - len(labels))
        return parser.blocks, labels

    def _page(self) -> list[_LabelledFragment]:
        column = self._article() if self._chance(0.97) else []
        column = (
            self._some(".menu", ".advert", share=0.15)
            + column
            + self._some(".comments", ".advert", ".notice")
        )
        middle = (
            self._some(".sidebar", share=0.25)
            + self._maybe_wrapped(column)
            + self._some(".sidebar")
        )
        header = self._some(".notice", ".advert") + self._some(
            ".header", ".menu", share=0.75
        )
        self._random.shuffle(header)
        footer = (
            [(self._furniture(".footer"), False)]
            if self._chance(0.85) or not column
            else []
        )
        page = (
            header
            + self._maybe_wrapped(middle)
            + footer
            + self._some(".notice", share=0.15)
        )
        if self._tag_share == 1:
            page = self._maybe_wrapped(page, _MISLEADING_WRAPPERS, share=0.3)
        if self._chance(0.06):
            page = self._article()
        return [
            ("<body>" if self._chance(0.9) else "", False),
            *self._maybe_wrapped(page, ["div"]),
        ]

    def _article(self) -> list[_LabelledFragment]:
        start_tag, end_tag, has_role_hint = self._container(".content")
        if not has_role_hint and self._chance(0.2):
            start_tag = end_tag = ""
        paragraph_tag = self._pick("p", "p", "p", "p", "div")
        num_paragraphs = round(self._random.lognormvariate(1.7, 0.9)) + 1
        body = [
            (self._passage(paragraph_tag), True) for _ in range(min(num_paragraphs, 80))
        ]
        for role in (".advert", ".sidebar", ".notice", ".menu"):
            if self._chance(0.12):
                body.insert(
                    self._random.randint(0, len(body)),
                    (self._furniture(role, named=True), False),
                )
        heading_tag = self._pick("h1", "h1", "h1", "h2")
        headline = (
            [(self._element(heading_tag, self._text(2, 12)), True)]
            if self._chance(0.85)
            else []
        )
        if has_role_hint and self._chance(0.2):
            headline = self._maybe_wrapped(
                headline, ["header", 'div class="entry-header"'], share=1
            )
        body = self._maybe_wrapped(
            body, ["div", "section", 'div class="content"' if has_role_hint else "div"]
        )
        tail = [
            (self._furniture(role, named=True), False)
            for role in (".footer", ".comments")
            if self._chance(0.15)
        ]
        return [(start_tag, False), *headline, *body, *tail, (end_tag, False)]

    def _passage(self, paragraph_tag: str) -> str:
        if self._chance(0.78):
            link = self._link(1, 4) if self._chance(0.2) else ""
            return self._element(
                paragraph_tag, f"{self._text(1, self._pick(6, 40, 120, 120))} {link}"
            )
        outer_tags, inner_tag, max_items = self._pick(
            (
                [],
                self._pick(
                    "h2",
                    "h3",
                    "h4",
                    "h5",
                    "h6",
                    "pre",
                    "blockquote",
                    "address",
                    "center",
                ),
                1,
            ),
            ([], self._pick("h2", "h3"), 1),
            ([self._pick("ul", "ol")], "li", 6),
            (["table", "tr"], self._pick("td", "td", "th", "caption"), 6),
            self._pick(
                (["dl"], self._pick("dt", "dd"), 4),
                (["details"], self._pick("summary", "p"), 1),
            ),
            self._pick(
                (["blockquote"], "p", 2),
                (["section"], "p", 3),
                (["figure"], "figcaption", 1),
            ),
        )
        markup = "".join(
            self._element(inner_tag, self._text(1, 20))
            for _ in range(self._random.randint(1, max_items))
        )
        for tag in reversed(outer_tags):
            markup = self._element(tag, markup)
        return markup

    def _furniture(self, role: str, named: bool = False) -> str:
        start_tag, end_tag, has_role_hint = self._container(role, named)
        heading = (
            self._element(self._pick("h2", "h3", "h4"), self._text(1, 4))
            if self._chance(0.4)
            else ""
        )
        if has_role_hint and self._chance(0.3):
            inner_html = heading + "".join(
                self._passage("p") for _ in range(self._random.randint(1, 3))
            )
        elif role == ".comments":
            inner_html = heading + "".join(
                self._comment(has_role_hint) for _ in range(self._random.randint(1, 6))
            )
        elif role == ".header":
            site_name = self._pick(self._link(1, 4), self._text(1, 6))
            inner_html = self._element(
                self._pick("h1", "h1", "div", "p"), site_name
            ) + self._links(2) * self._chance(0.5)
        elif role in (".menu", ".sidebar") or self._chance(0.2):
            inner_html = self._links(3) if role == ".menu" else heading + self._links(9)
        else:
            line = f"{self._text(2, 25)} {self._link(1, 3) * self._chance(0.4)}"
            inner_html = (
                self._element(self._pick("p", "p", "fieldset"), line)
                if self._chance(0.4)
                else line
            )
        if role == ".sidebar" and has_role_hint and self._chance(0.2):
            inner_html = self._element("article", inner_html)
        return start_tag + inner_html + end_tag

    def _comment(self, has_role_hint: bool) -> str:
        author = self._element("div", self._pick(self._link(1, 2), self._text(1, 4)))
        body = self._element("p", self._text(3, 80))
        if not has_role_hint:
            return self._element("div", author + body)
        wrapper_tag = self._pick(
            "div", "li", "article", 'div class="comment"', 'div class="comment-content"'
        )
        return self._element(wrapper_tag, author * self._chance(0.5) + body)

    def _container(self, role: str, named: bool = False) -> tuple[str, str, bool]:
        """Return the start and end tags for a section with `role`, and whether they identify that role."""
        if role in _SEMANTIC_TAGS_BY_ROLE and self._chance(self._tag_share):
            tag = self._pick(*_SEMANTIC_TAGS_BY_ROLE[role])
            return f"<{tag}>", f"</{tag}>", True
        tag = self._pick("div", "div", "div", "section")
        if named or self._chance(self._class_share):
            return (
                f'<{tag} class="{self._pick(*ROLE_KEYWORDS[role].split())}">',
                f"</{tag}>",
                True,
            )
        if self._chance(0.15):
            return "<table><tr><td>", "</td></tr></table>", False
        return f"<{tag}>", f"</{tag}>", False

    def _some(self, *roles: str, share: float = 0.4) -> list[_LabelledFragment]:
        return [(self._furniture(role), False) for role in roles if self._chance(share)]

    def _maybe_wrapped(
        self,
        fragments: list[_LabelledFragment],
        tags: Sequence[str] = (),
        share: float = 0.35,
    ) -> list[_LabelledFragment]:
        if not self._chance(share):
            return fragments
        content_tags = ["main"] * self._chance(self._tag_share) + [
            'div id="content"'
        ] * self._chance(self._class_share)
        tag = self._pick(*(tags or ["div", *content_tags]))
        return [(f"<{tag}>", False), *fragments, (f"</{tag.split()[0]}>", False)]

    def _links(self, max_words: int) -> str:
        links = [self._link(1, max_words) for _ in range(self._random.randint(2, 8))]
        if self._chance(0.3):
            return self._element(self._pick("div", "p"), " | ".join(links))
        return self._element("ul", "".join(self._element("li", link) for link in links))

    def _link(self, min_words: int, max_words: int) -> str:
        return self._element('a href="/"', self._text(min_words, max_words))

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(max(1, len(self._words) - max_words))
        return html.escape(
            " ".join(
                self._words[start : start + self._random.randint(min_words, max_words)]
            )
        )

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _chance(self, share: float) -> bool:
        return self._random.random() < share

    @staticmethod
    def _element(tag: str, inner_html: str) -> str:
        return f"<{tag}>{inner_html}</{tag.split()[0]}>"
