"""Extract blocks of visible text from an HTML page."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Region labels inferred from the page's markup. FURNITURE marks boilerplate.
UNMARKED = "unmarked"
ARTICLE = "article"
FURNITURE = "furniture"

_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# Maps a start tag to the open elements that it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords matched against class names, ids and roles.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
# Article keywords count as false positives (e.g. "main-logo") above this ratio of unmarked words to article words.
_UNMARKED_PER_NAMED_WORD = 10
# A class name containing one of these describes a state or topic rather than the element, e.g. "has-sidebar".
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Unterminated markup matches to the end of the page, so malformed HTML is never scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*+>|\Z)
      | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,}+;?")


class Block(NamedTuple):
    """A text block. `container_words` counts the non-link words of all blocks in the same div, section or cell."""

    text: str
    words: int
    link_words: int
    container_words: int
    heading: bool
    region: str


class _ElementContext(NamedTuple):
    """Parser state for an open element, including properties inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    container: int = 0
    region: str = UNMARKED
    marked_by: str = ""
    heading: bool = False
    linked: bool = False
    hidden: bool = False


def extract_text_blocks(html: str | None) -> list[Block]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    html, position = html or "", 0
    for markup in _MARKUP_PATTERN.finditer(html):
        parser.text(html[position : markup.start()])
        position = markup.end()
        if tag := (markup["tag"] or "").lower():
            if not markup["end"]:
                attribute_matches = _ATTRIBUTE_PATTERN.findall(markup["attributes"])
                parser.start(
                    tag,
                    {
                        name.lower(): "".join(value)
                        for name, *value in attribute_matches
                    },
                )
            if markup["end"] or markup["attributes"].endswith("/") and tag != "a":
                parser.end(tag)
    parser.text(html[position:])
    return parser.blocks()


class _BlockParser:
    """Tracks the stack of open elements and buffers the text between block boundaries."""

    def __init__(self):
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._text = []
        self._link_text = []
        self._found = []
        self._container_words = [0]
        self._after_break = self._has_article_tag = False

    def blocks(self) -> list[Block]:
        self._end_block()
        text_blocks, non_link_counts = [], Counter()
        for text, word_count, link_word_count, context in self._found:
            container_word_count = self._container_words[context.container]
            text_blocks.append(
                Block(
                    text,
                    word_count,
                    link_word_count,
                    container_word_count,
                    context.heading,
                    context.region,
                )
            )
            non_link_counts[context.region] += word_count - link_word_count
        if (
            self._has_article_tag
            or non_link_counts[ARTICLE] * _UNMARKED_PER_NAMED_WORD
            >= non_link_counts[UNMARKED]
        ):
            return text_blocks
        return [
            block._replace(region=UNMARKED) if block.region == ARTICLE else block
            for block in text_blocks
        ]

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br" and not self._after_break:
            self.text(" ")
            self._after_break = True
        elif (
            tag not in _INLINE_TAGS
            and tag not in _NON_RENDERED_TAGS
            and not self._open[-1].hidden
        ):
            self._end_block()
            if self._open[-1].block == "p" and tag not in _VOID_TAGS:
                self.end("p")
        if self._open[-1].block in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self.end(self._open[-1].block)
        if tag not in _VOID_TAGS:
            self._open.append(self._enter(tag, attributes))
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.tag == element.block and not element.hidden:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def text(self, data: str) -> None:
        if data and not self._open[-1].hidden:
            data = unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", data)
            )
            self._text.append(data)
            self._after_break &= data.isspace()
            if self._open[-1].linked:
                self._link_text.append(data)

    def _enter(self, tag: str, attributes: dict[str, str]) -> _ElementContext:
        parent = self._open[-1]
        name_tokens = _extract_name_tokens(attributes)
        is_hidden = parent.hidden or tag in _NON_RENDERED_TAGS or "hidden" in attributes
        is_hidden = (
            is_hidden
            or "style" in attributes
            and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
        )
        if tag in _INLINE_TAGS or is_hidden:
            in_link = parent.linked or tag == "a" and "href" in attributes
            return parent._replace(
                tag=tag,
                block=parent.block if tag in _INLINE_TAGS else tag,
                linked=in_link,
                hidden=is_hidden,
            )
        container = parent.container
        region = _classify_region(tag, name_tokens, parent)
        self._has_article_tag |= region == ARTICLE and tag in ("article", "main")
        if tag in _CONTAINER_TAGS:
            container = len(self._container_words)
            self._container_words.append(0)
        is_heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        marked_by = tag if region else parent.marked_by
        return _ElementContext(
            tag,
            tag,
            container,
            region or parent.region,
            marked_by,
            is_heading,
            parent.linked,
        )

    def _end_block(self) -> None:
        if words := "".join(self._text).split():
            link_word_count = min(len(" ".join(self._link_text).split()), len(words))
            self._container_words[self._open[-1].container] += (
                len(words) - link_word_count
            )
            self._found.append(
                (" ".join(words), len(words), link_word_count, self._open[-1])
            )
        self._text, self._link_text, self._after_break = [], [], False


def _extract_name_tokens(attributes: dict[str, str]) -> set[str]:
    tokens = set()
    for attribute in ("class", "id", "role", "itemprop"):
        for name in attributes.get(attribute, "").split():
            words = {word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)}
            if words.isdisjoint(_MODIFIER_KEYWORDS):
                tokens |= words
    return tokens


def _classify_region(
    tag: str, name_tokens: set[str], parent: _ElementContext
) -> str | None:
    """Return the region that an element starts, or None. A header inside an article is part of the article.

    Article markup inside boilerplate is ignored, since comments and teasers often use it. Forms are the
    exception, because some sites wrap the whole page in one.
    """
    if tag in ("html", "body"):
        return None
    if tag == "main":
        return ARTICLE
    boilerplate_markers = ({tag} & _BOILERPLATE_TAGS) | (
        name_tokens & _BOILERPLATE_KEYWORDS
    )
    if boilerplate_markers - ({"header"} if parent.region == ARTICLE else set()):
        return FURNITURE
    if (tag == "article" or name_tokens & _ARTICLE_KEYWORDS) and (
        parent.region != FURNITURE or parent.marked_by == "form"
    ):
        return ARTICLE
    return None
