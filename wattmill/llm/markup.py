"""Tokenization of possibly malformed HTML into block elements and the text between them."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

# Key of the root token, which is the first token of every page.
ROOT = 0

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</?\Z"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Elements whose content is not rendered as text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE)
    for name in "script style title textarea noscript iframe template svg select".split()
}

# Paragraph-level elements, followed by the containers that group other blocks.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption caption address".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "body main article section div center nav header footer aside form fieldset menu dialog "
    "details summary table thead tbody tfoot tr td th hr hgroup".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog button".split())
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer "
    "contentinfo sidebar side aside complementary widget related recommended share social cookie "
    "cookies consent notice alert popup modal dialog newsletter subscribe signup login search ad "
    "ads advert adverts advertisement sponsor sponsored promo comment comments reply replies "
    "discussion".split()
)

# Modifier classes such as "has-sidebar" or "tag-search" describe content, not the element's role.
_MODIFIER_PREFIX = re.compile(
    r"(?:is|tag|category|(?:.*[-_])?(?:has|with|without|no))[-_]"
)


class Token(NamedTuple):
    """A block element, or a text segment if ``tag`` is empty.

    ``key`` hashes the full path from the root, so the same tag or text gets different keys under
    different paths. ``parent`` is the index of the enclosing element in the page's token list.
    ``is_furniture`` flags boilerplate.
    """

    key: int
    parent: int
    tag: str
    is_furniture: bool
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: int
    is_furniture: bool


def tokenize_html(html: str | None) -> list[Token]:
    """Return a page's tokens in document order, starting with a root element at index 0."""
    html = html or ""
    state = _TokenizerState()
    pos = 0
    while match := _TAG.search(html, pos):
        state.add_text(html[pos : match.start()])
        is_end_tag, tag, attributes = match.groups("")
        tag, pos = tag.lower(), match.end()
        if is_end_tag:
            state.close(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            state.open(tag, attributes)
        elif not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
    state.add_text(html[pos:])
    state.end_text()
    return state.tokens


class _TokenizerState:
    """Tracks emitted tokens, open elements and the text buffered since the last block boundary."""

    def __init__(self) -> None:
        self.tokens = [Token(ROOT, 0, "html", False)]
        self._stack = [_OpenElement("", 0, False)]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        current = self._stack[-1]
        if raw_text and current.is_furniture == self.tokens[current.block].is_furniture:
            self._texts.append(unescape(raw_text))
            self._link_chars += len(self._texts[-1].strip()) if self._open["a"] else 0

    def end_text(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            block_index = self._stack[-1].block
            block = self.tokens[block_index]
            link_chars = min(self._link_chars, len(text))
            self.tokens.append(
                Token(
                    _path_hash(block, text),
                    block_index,
                    "",
                    block.is_furniture,
                    text,
                    link_chars,
                )
            )
        self._texts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        if tag in _BLOCK_TAGS:
            self.end_text()
            while (
                open_tag := self._block().tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
        if not tag or tag in _VOID_TAGS:
            return
        names, markers = _parse_attributes(tag, attributes)
        # A header inside an article contains the headline, so it is not boilerplate.
        markers -= {"header"} if self._open["article"] else set()
        is_boilerplate = bool(markers) or self._stack[-1].is_furniture and tag != "main"
        block_index = self._stack[-1].block
        if tag in _BLOCK_TAGS:
            key = _path_hash(self._block(), f"\n{tag} {names}")
            self.tokens.append(Token(key, block_index, tag, is_boilerplate))
            block_index = len(self.tokens) - 1
        self._stack.append(_OpenElement(tag, block_index, is_boilerplate))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_text()
        elif tag == "br":
            self.add_text(" ")
        # An inline end tag cannot close elements outside its enclosing block.
        while self._open[tag] and (
            tag in _BLOCK_TAGS or self._stack[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _block(self) -> Token:
        return self.tokens[self._stack[-1].block]


def _path_hash(parent: Token, content: str) -> int:
    return xxhash.xxh3_64_intdigest(content, parent.key) >> 1


@lru_cache(maxsize=4096)
def _parse_attributes(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """Return id, class and role names (except those with serial numbers) and boilerplate markers."""
    if tag in ("html", "body", "main"):
        return "", frozenset()
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("id", "class", "role")).split()
    names = [name for name in names if not _MODIFIER_PREFIX.match(name)]
    words = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", " ".join(names))
    }
    markers = _BOILERPLATE_WORDS & words | _BOILERPLATE_TAGS & {tag}
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        markers |= {"hidden"}
    return " ".join(name for name in names if not re.search(r"\d\d", name)), markers
