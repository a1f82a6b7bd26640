"""Parse HTML into text blocks with features that distinguish main content from boilerplate."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# A block's page region, inferred from its enclosing elements. FURNITURE means boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = -1, 0, 1, 2

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements with optional end tags: tag -> (siblings it implicitly closes, containers that scope it).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, roles and class/id tokens that commonly identify page regions.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion foot "
    "footer form header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply share sharing side sidebar signup "
    "social sponsor sponsored subscribe teaser toolbar topbar widget".split()
)
_ARTICLE_NAMES = set("article entry post story".split())
_MAIN_NAMES = set("content main".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own region.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:tag-|category-|layout-|content-sidebar)\S*|(?<![^\s-])(?:has|with|no)-\S*"
)
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MIN_ARTICLE_PROSE_RATIO = 0.4


class Block(NamedTuple):
    """The text between block-level tags. ``heading`` is the heading level (1-6), or 0 if none."""

    text: str
    words: int
    link_words: int
    heading: int
    region: int


class _Element(NamedTuple):
    tag: str
    region: int = UNMARKED
    # Some sites wrap the whole page in a form, so a marked article inside one is not boilerplate.
    is_in_form: bool = False
    heading: int = 0
    is_link: bool = False
    is_hidden: bool = False
    first_block: int = 0


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return _with_implied_article(parser.blocks, parser.extents)


def _with_implied_article(blocks: list[Block], extents: list[range]) -> list[Block]:
    """Mark the smallest article-like element as the article if the page has no explicit one.

    An element qualifies if it contains an ``h1``, enough of the page's non-link words and at most
    half of its link words.
    """
    if any(block.region == ARTICLE for block in blocks):
        return blocks
    content_blocks = [
        block if block.region != FURNITURE else Block("", 0, 0, 0, 0)
        for block in blocks
    ]
    cum_headlines = [0, *accumulate(block.heading == 1 for block in content_blocks)]
    cum_prose = [
        0,
        *accumulate(block.words - block.link_words for block in content_blocks),
    ]
    cum_links = [0, *accumulate(block.link_words for block in blocks)]

    def looks_like_article(extent: range) -> bool:
        return (
            1 < len(extent) < len(blocks)
            and cum_headlines[extent.stop] > cum_headlines[extent.start]
            and cum_prose[extent.stop] - cum_prose[extent.start]
            >= _MIN_ARTICLE_PROSE_RATIO * cum_prose[-1]
            and cum_links[extent.stop] - cum_links[extent.start] <= cum_links[-1] / 2
        )

    article_extent = min(filter(looks_like_article, extents), key=len, default=())
    return [
        (
            block._replace(region=ARTICLE)
            if i in article_extent and block.region != FURNITURE
            else block
        )
        for i, block in enumerate(blocks)
    ]


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        # The range of block indices spanned by each closed element.
        self.extents: list[range] = []
        self._open = [_Element("")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_words = 0
        self._first: _Element | None = None
        self._follows_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close_implied(tag)
        elif tag == "br":
            if self._follows_break:
                self.end_block()
            self._pieces.append(" ")
            self._follows_break = True
        elif tag == "a":
            self._close("a")
        if tag not in _VOID_TAGS:
            self._open.append(
                _create_element(self._open[-1], tag, dict(attrs), len(self.blocks))
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_hidden:
            return
        self._pieces.append(data)
        if data.strip():
            self._first = self._first or element
            self._link_words += len(data.split()) if element.is_link else 0
            self._follows_break = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do; the base class rejects unknown section types."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._first:
            words = "".join(self._pieces).split()
            counts = len(words), min(self._link_words, len(words))
            markup_features = self._first.heading, self._first.region
            self.blocks.append(Block(" ".join(words), *counts, *markup_features))
        self._pieces, self._link_words, self._first = [], 0, None

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            self.extents.append(range(element.first_block, len(self.blocks)))

    def _close_implied(self, tag: str) -> None:
        if not self._open[-1].is_hidden or self._open[-1].tag == "p":
            self._close("p")
        siblings, containers = _IMPLIED_END_TAGS.get(tag, (set(), set()))
        if any(self._open_tags[sibling] for sibling in siblings):
            tags = (element.tag for element in reversed(self._open))
            nearest = next(
                name for name in tags if name in siblings or name in containers
            )
            if nearest in siblings:
                self._close(nearest)


def _create_element(
    parent: _Element, tag: str, attrs: dict[str, str | None], block_index: int
) -> _Element:
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style") or "")
    )
    return _Element(
        tag,
        *_classify_region(parent, tag, attrs),
        heading=(
            int(tag[1]) if tag in _BLOCK_TAGS and tag[1:].isdigit() else parent.heading
        ),
        is_link=parent.is_link or (tag == "a" and "href" in attrs),
        is_hidden=parent.is_hidden or bool(is_hidden),
        first_block=block_index,
    )


def _classify_region(
    parent: _Element, tag: str, attrs: dict[str, str | None]
) -> tuple[int, bool]:
    """Return ``(region, is_in_form)`` for a new element."""
    inherited = parent.region, parent.is_in_form
    if tag not in _BLOCK_TAGS or tag in ("html", "body"):
        return inherited
    if tag == "main" or attrs.get("role") == "main":
        return max(parent.region, MAIN), False
    if parent.region == FURNITURE and not parent.is_in_form:
        return inherited
    if tag == "form":
        return FURNITURE, True

    # Ignore heading ids, which usually just repeat the heading text.
    attr_names = ("class", "role") if tag[1:].isdigit() else ("class", "role", "id")
    attr_text = _DESCRIPTIVE_CLASS.sub(
        "", " ".join(attrs.get(name) or "" for name in attr_names)
    )
    tokens = {tag, *map(str.lower, _NAME_TOKEN.findall(attr_text))}
    is_article = parent.region == ARTICLE or not tokens.isdisjoint(_ARTICLE_NAMES)
    # An article's header contains its headline, so it is not boilerplate.
    if (tokens - {"header"} if is_article else tokens) & _BOILERPLATE_NAMES:
        return FURNITURE, False
    if is_article:
        return ARTICLE, False
    return (MAIN, False) if tokens & _MAIN_NAMES else inherited
