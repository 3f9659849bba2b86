"""Parse an HTML page into blocks of visible text with metadata derived from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by how they are rendered.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_LAYOUT_TAGS = {"", "article", "body", "div", "main", "section"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class/id/role tokens that identify page sections as boilerplate or content.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promoted recommended related replies "
    "reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
_HEADER_WORDS = {"header"}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# int() rejects strings with thousands of digits; eight digits already exceed any code point.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")

UNCLAIMED, NAMED_CONTENT, MAIN, ARTICLE = range(4)


@dataclass(slots=True)
class Element:
    """A block-level element. `claim` ranks how strongly its markup indicates main content."""

    tag: str
    parent: int
    claim: int = UNCLAIMED
    furniture: bool = False
    classes: str | None = None


@dataclass(slots=True)
class Block:
    """A text block with the index of its containing element and its link density."""

    text: str
    element: int
    link_share: float


def split_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return blocks in document order and elements with parents first. Element 0 is the root."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    # Drop an unterminated tag or comment, as browsers do. HTMLParser.close() would emit it as text
    # and take quadratic time.
    if not _MARKUP_START_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks, parser.elements


@dataclass(slots=True)
class _OpenElement:
    tag: str
    element: int
    unseen: bool
    is_block: bool = False


def _extract_name_tokens(tag: str, attributes: dict) -> set[str]:
    """Tokenize an element's class, id and role, plus the tag name for custom elements."""
    names = [attributes.get("class"), attributes.get("id"), attributes.get("role")]
    if "-" in tag:
        names.append(tag)
    if not any(names) or tag in ("html", "body"):
        return set()
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(" ".join(filter(None, names)))
    }


class _BlockParser(HTMLParser):
    """Text block parser with browser-like handling of unclosed and unmatched tags."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("", 0)]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", 0, False)]
        self._open_count: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._after_break = self._has_text = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        elif tag == "a":
            self.handle_endtag(tag)
        parent = self._open[-1]
        if not parent.unseen and (
            tag in _BLOCK_TAGS or tag == "br" and self._after_break
        ):
            self.end_block()
        elif not parent.unseen and tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return

        attributes = dict(attrs)
        element_idx = parent.element
        is_block = tag in _BLOCK_TAGS or self._is_loose_furniture(tag, attributes)
        if is_block:
            element_idx = len(self.elements)
            self.elements.append(self._describe(tag, attributes, parent.element))
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_ignored = parent.unseen or tag in _IGNORED_TAGS or bool(is_hidden)
        self._open.append(_OpenElement(tag, element_idx, is_ignored, is_block))
        self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_count.get(tag):
            return
        while True:
            if self._open[-1].is_block and not self._open[-1].unseen:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_count[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1].unseen:
            return
        self._parts.append(data)
        self._has_text = self._has_text or not data.isspace()
        self._after_break = self._after_break and data.isspace()
        if self._open_count.get("a"):
            self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            link_density = min(1.0, self._linked / len(text))
            self.blocks.append(Block(text, self._open[-1].element, link_density))
        self._parts, self._linked = [], 0
        self._after_break = self._has_text = False

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while not (self._open[-1].unseen and self._open[-1].tag not in _BLOCK_TAGS):
            current_tag = self.elements[self._open[-1].element].tag
            if current_tag != "p" and current_tag not in tags_to_close:
                return
            self.handle_endtag(current_tag)

    def _is_loose_furniture(self, tag: str, attributes: dict) -> bool:
        """Whether an inline or custom element between blocks is named as an advert or the like.

        In running text and in code, such names only style words.
        """
        return (
            not self._has_text
            and self.elements[self._open[-1].element].tag in _LAYOUT_TAGS
            and not _BOILERPLATE_WORDS.isdisjoint(_extract_name_tokens(tag, attributes))
            and not (self._open_count.get("pre") or self._open_count.get("code"))
        )

    def _describe(self, tag: str, attributes: dict, parent_idx: int) -> Element:
        tokens = _extract_name_tokens(tag, attributes)
        boilerplate_markers = tokens & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
        if self._open_count.get("article") or tokens & _CONTENT_WORDS - {"main"}:
            # An article's header contains its title, so it is not boilerplate.
            boilerplate_markers -= _HEADER_WORDS

        if tag == "article" or attributes.get("itemprop") == "articleBody":
            content_rank = ARTICLE
        elif tag == "main" or attributes.get("role") == "main":
            content_rank = MAIN
        else:
            content_rank = NAMED_CONTENT if tokens & _CONTENT_WORDS else UNCLAIMED
        return Element(
            tag,
            parent_idx,
            content_rank,
            bool(boilerplate_markers),
            attributes.get("class"),
        )
