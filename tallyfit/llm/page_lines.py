"""Parse a web page into lines of visible text using the standard library's event-driven HTML parser.

A line is the text between two block boundaries, so the result does not depend on line breaks in the HTML source.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Inline elements, which do not start a new line.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the extracted text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}
# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright discussion foot footer "
    "gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup recommended "
    "related replies reply share sharing side sidebar signup social subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S+")
# HTMLParser fails on decimal character references with thousands of digits, which are invalid anyway.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Block:
    """A block-level element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive).

    ``is_surrounding`` marks definite boilerplate, based on the tag or role. ``seems_surrounding`` marks likely
    boilerplate, such as a form or a block flagged only by its class or id.
    """

    tag: str
    parent: "Block | None"
    first: int
    end: int = 0
    names: str = ""
    article: "Block | None" = None
    is_surrounding: bool = False
    seems_surrounding: bool = False
    seems_content: bool = False


@dataclass
class Line:
    """A line of text with its link character count, tag count and enclosing block.

    A headline is an ``h1``, or any heading whose text appears in the page title.
    """

    text: str
    n_linked: int
    n_tags: int
    block: Block
    is_headline: bool


def parse_page(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's lines and blocks in document order. Unclosed and unmatched tags are tolerated."""
    parser = _PageParser()
    parser.feed(_OVERLONG_REFERENCE.sub("&#xfffd", html))
    parser.close()
    return parser.lines, parser.blocks


@dataclass
class _OpenElement:
    tag: str
    block: Block
    is_block: bool
    is_unseen: bool = False
    is_link: bool = False


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Block("", None, 0)]
        self._open = [_OpenElement("", self.blocks[0], is_block=True)]
        self._n_open = Counter()
        self._title = ""
        self._pieces = []
        self._n_linked = 0
        self._n_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_ignored = (
            self._open[-1].is_unseen
            or tag in _IGNORED_TAGS
            or (tag in _INLINE_TAGS and _is_hidden_or_advert(attributes))
        )
        if not is_ignored and tag not in _INLINE_TAGS:
            self._start_block(tag, attributes)
        elif tag not in _VOID_TAGS and (is_ignored or tag == "a"):
            if tag == "a" == self._open[-1].tag:
                self._close_innermost()
            self._push(
                _OpenElement(
                    tag, self._open[-1].block, False, is_ignored, "href" in attributes
                )
            )
        self._n_tags += 1

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._n_open[tag] and tag not in ("body", "html"):
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title" and not self._title:
            self._title = " ".join(data.split())
        elif not element.is_unseen:
            self._pieces.append(data)
            if element.is_link:
                self._n_linked += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Browsers parse "<![" as the start of a comment; the base class fails on most such sections.
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()

    def _start_block(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_line()
        if tag in _VOID_TAGS:
            return
        while self._open[-1].block.tag == "p" or self._open[
            -1
        ].block.tag in _CLOSED_BY.get(tag, ()):
            self._close_innermost()
        parent = self._open[-1]
        self.blocks.append(_build_block(tag, attributes, parent.block, len(self.lines)))
        self._push(
            _OpenElement(tag, self.blocks[-1], is_block=True, is_link=parent.is_link)
        )

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._n_open[element.tag] += 1

    def _close_innermost(self) -> str:
        element = self._open[-1]
        if element.is_block:
            self._end_line()
            element.block.end = len(self.lines)
        self._n_open[self._open.pop().tag] -= 1
        return element.tag

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = self._open[-1].block
                is_headline = block.tag == "h1" or (
                    block.tag in HEADINGS and text in self._title
                )
                self.lines.append(
                    Line(text, self._n_linked, self._n_tags, block, is_headline)
                )
                self._n_tags = 0
            self._pieces, self._n_linked = [], 0


def _name_words(attributes: dict[str, str]) -> set[str]:
    class_and_id = _STATE_CLASS.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return {word.lower() for word in _NAME_WORD.findall(class_and_id)}


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _is_hidden_or_advert(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        _is_hidden(attributes) or not _ADVERT_WORDS.isdisjoint(_name_words(attributes))
    )


def _build_block(
    tag: str, attributes: dict[str, str], parent: Block, first_line: int
) -> Block:
    block = Block(
        tag,
        parent,
        first_line,
        names=attributes.get("class", ""),
        article=parent.article,
    )
    words = (
        _name_words(attributes)
        if attributes and tag not in {*HEADINGS, "html", "body", "main"}
        else set()
    )
    block.seems_content = tag == "main" or not _ARTICLE_WORDS.isdisjoint(words)
    is_outside_article = not (
        parent.article or parent.seems_content or block.seems_content
    )
    block.is_surrounding = (
        tag in _BOILERPLATE_TAGS
        or (tag == "header" and is_outside_article)
        or (
            bool(attributes)
            and (attributes.get("role") in _BOILERPLATE_ROLES or _is_hidden(attributes))
        )
    )
    block.seems_surrounding = (
        tag == "form"
        or (tag == "article" and parent.article is not None)
        or ("header" in words and is_outside_article)
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    if parent.article is None and (
        tag == "article" or attributes.get("itemprop") == "articleBody"
    ):
        block.article = block
    return block
