"""Parse an HTML page into text lines with tag counts, using the standard library's event-based parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# HTML elements grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote figcaption caption".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
CONTAINER_TAGS = frozenset(
    "html body main article section div center address details summary fieldset figure hgroup "
    "ul ol dl table thead tbody tfoot tr td th".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
SKIPPED_TAGS = frozenset(
    "title script style template noscript iframe object svg canvas audio video button select textarea".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Words in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination toolbar search "
    "header masthead banner footer contentinfo copyright sidebar complementary widget related recommended "
    "notice alert cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo share sharing social "
    "comment comments reply replies responses discussion disqus".split()
)
# Heading and section ids are often generated from the title, where these words name a topic, not boilerplate.
TOPIC_WORDS = frozenset(
    "search related recommended social share sharing discussion responses copyright advertising".split()
)
# Classes such as "has-sidebar" and "tag-social" describe a layout or a topic, not the element itself.
DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
ARTICLE_CLASS = re.compile(r"\b(?:article|entry|post|story)")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
MARKUP_START = re.compile("<[A-Za-z/!?]")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# As in browsers, the text of more deeply nested blocks is attached at this depth.
MAX_DEPTH = 256


@dataclass(eq=False)
class Block:
    """A block-level element. The last three fields propagate to descendants once the whole page is parsed."""

    tag: str
    classes: str | None
    parent: "Block | None"
    first_line: int
    depth: int = 0
    end_line: int = 0
    holds_heading: bool = False
    holds_headline: bool = False
    holds_main: bool = False
    furniture: bool = False
    article: "Block | None" = None
    in_main: bool = False


@dataclass(frozen=True)
class Line:
    """The text between two block boundaries, and the number of tags since the previous line."""

    text: str
    link_chars: int
    n_tags: int
    block: Block

    @property
    def is_links(self) -> bool:
        return 2 * self.link_chars > len(self.text)


def extract_visible_lines(html: str) -> list[Line]:
    """Return the visible lines in document order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    """An HTML parser that tolerates unclosed and unmatched tags and takes constant time per event."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._block = Block("html", None, None, 0)
        self._blocks = [self._block]
        # Stack of open elements: the tag, and the _unread and _in_link values to restore when it closes.
        self._open: list[tuple[str, bool, bool]] = []
        self._n_open: Counter[str] = Counter()
        self._unread = self._in_link = False
        self._texts: list[str] = []
        self._link_chars = self._n_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_line()
            while tag in IMPLICITLY_CLOSED_BY.get(self._block.tag, ()):
                self._close_up_to(self._block.tag)
        self._n_tags += 1
        if tag in VOID_TAGS or (tag in BLOCK_TAGS and self._block.depth >= MAX_DEPTH):
            return
        attributes = dict(attrs)
        is_boilerplate = self._is_marked_as_furniture(tag, attributes)
        self._open.append((tag, self._unread, self._in_link))
        self._n_open[tag] += 1
        self._unread |= (
            tag in SKIPPED_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and tag not in BLOCK_TAGS)
        )
        self._in_link |= tag == "a" and "href" in attributes
        if tag in BLOCK_TAGS:
            is_main = tag == "main" or attributes.get("role") == "main"
            parent = self._block
            self._block = Block(
                tag, attributes.get("class"), parent, len(self.lines), parent.depth + 1
            )
            self._block.furniture = is_boilerplate or tag in BOILERPLATE_TAGS
            self._block.holds_heading, self._block.holds_headline = (
                tag in HEADING_TAGS,
                tag == "h1",
            )
            self._block.holds_main = self._block.in_main = is_main
            self._blocks.append(self._block)

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._n_open[tag]:
            self._close_up_to(tag)

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._texts.append(data)
            self._link_chars += len(" ".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse any ``<![...>`` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Drop an unterminated tag or comment, as browsers do. The base class would rescan it for every "<".
        if MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        while self._open:
            self._close_up_to(self._open[-1][0])
        self._block.end_line = len(self.lines)
        prose_prefix_sums = [
            0,
            *accumulate(
                len(line.text) * (line.block.tag == "p") for line in self.lines
            ),
        ]
        for block in self._blocks[1:]:
            prose_chars = (
                prose_prefix_sums[block.end_line] - prose_prefix_sums[block.first_line]
            )
            _inherit_block_flags(
                block, holds_most_prose=2 * prose_chars > prose_prefix_sums[-1]
            )

    def _is_marked_as_furniture(
        self, tag: str, attributes: dict[str, str | None]
    ) -> bool:
        """Return whether the element's class, id or role marks it as boilerplate.

        Inline elements in source code are exempt, as classes such as "comment" are only syntax highlighting.
        """
        classes, html_id, role = map(attributes.get, ("class", "id", "role"))
        is_code = tag not in BLOCK_TAGS and (
            self._n_open["pre"] or self._n_open["code"]
        )
        if not (classes or html_id or role) or tag in ("html", "body") or is_code:
            return False
        is_heading = (tag if tag in BLOCK_TAGS else self._block.tag) in HEADING_TAGS
        words = (
            _tokenize_names(html_id) - TOPIC_WORDS
            if is_heading or tag == "section"
            else _tokenize_names(html_id)
        )
        words |= _tokenize_names(classes) | _tokenize_names(role)
        return not BOILERPLATE_WORDS.isdisjoint(
            words - {"header"} if is_heading else words
        )

    def _close_up_to(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][0] in BLOCK_TAGS:
                self._end_line()
                block, self._block = self._block, self._block.parent
                block.end_line = len(self.lines)
                block.holds_main |= block.tag == "article" and block.holds_headline
                self._block.holds_heading |= block.holds_heading
                self._block.holds_headline |= block.holds_headline
                self._block.holds_main |= block.holds_main
            closed_tag, self._unread, self._in_link = self._open.pop()
            self._n_open[closed_tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.lines.append(Line(text, self._link_chars, self._n_tags, self._block))
            self._n_tags = 0
        self._texts, self._link_chars = [], 0


def _inherit_block_flags(block: Block, holds_most_prose: bool) -> None:
    """Resolve a block's ``furniture`` (boilerplate), ``article`` and ``in_main`` fields using its parent's.

    Wrappers of the main content are not boilerplate, and a header within an article keeps its headings.
    """
    parent = block.parent
    may_wrap = block.tag == "form" or (
        holds_most_prose and block.tag not in BOILERPLATE_TAGS
    )
    wraps_content = block.holds_main or (may_wrap and block.holds_headline)
    is_comment = block.tag == "article" and parent.article is not None
    is_title = block.holds_headline and bool(
        parent.article or ARTICLE_CLASS.search(block.classes or "")
    )
    is_title |= (
        block.tag == "header" and block.holds_heading and parent.article is not None
    )
    is_header_metadata = parent.tag == "header" and not block.holds_heading
    is_boilerplate = (block.furniture or is_comment or is_header_metadata) and not (
        wraps_content or is_title
    )
    block.furniture = parent.furniture or is_boilerplate
    block.article = block if block.tag == "article" else parent.article
    block.in_main |= parent.in_main


def _tokenize_names(names: str | None) -> set[str]:
    return (
        set(map(str.lower, NAME_WORD.findall(DESCRIPTIVE_CLASS.sub("", names))))
        if names
        else set()
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and HIDDEN_STYLE.search(style))
