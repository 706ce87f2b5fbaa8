"""A single-pass HTML tokeniser that emits tag and text tokens and tolerates malformed markup."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Token kinds for text, and for the placeholders that replace boilerplate elements.
WORDS, LINK_WORDS = "#words", "#link-words"
FURNITURE, INSET = "#furniture", "#inset"

# HTML elements grouped by role. All others are treated as inline.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote figure figcaption hgroup header hr".split()
)
LIST_AND_TABLE_TAGS = frozenset(
    "ul ol li dl dt dd table caption thead tbody tfoot tr td th".split()
)
SECTION_TAGS = frozenset(
    "html head body main article section div center details summary address fieldset".split()
)
_BOILERPLATE_BLOCK_TAGS = frozenset("nav aside footer form menu dialog search".split())
_CONTROL_TAGS = frozenset(
    "button select label svg canvas object video audio template".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd tr td th".split())
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | LIST_AND_TABLE_TAGS
    | SECTION_TAGS
    | _BOILERPLATE_BLOCK_TAGS
    | {FURNITURE, INSET}
)

# Keywords in a class, id or role that indicate boilerplate. Header hints only apply outside an article.
_BOILERPLATE_HINTS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar search searchbox
    footer foot contentinfo copyright sidebar side aside complementary widget widgets related recommended trending
    cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay newsletter subscribe signup login
    ad ads adv adbox adslot adsbygoogle advert adverts advertisement advertising sponsor sponsored promo
    share sharing social comment comments commentlist reply replies respond discussion disqus byline""".split()
)
_HEADER_HINTS = frozenset({"header", "masthead", "banner"})

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)
    | <[!?][^>]*+>?
    | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes such as "has-sidebar" or "tag-cookies" describe an element's context or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
# Eight digits already exceed the Unicode range, and Python raises when parsing integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)
_HINT_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Token(NamedTuple):
    """A tag, whose `kind` is the element name, or a decoded text segment with its word count."""

    kind: str
    count: int = 1
    text: str = ""


class _Element(NamedTuple):
    name: str
    start: int
    is_furniture: bool
    block: int


@lru_cache(maxsize=4096)
def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in _BOILERPLATE_BLOCK_TAGS or name in _CONTROL_TAGS:
        return True
    if name in ("html", "body", "main"):
        return False
    values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    ):
        return True
    if name not in BLOCK_TAGS and name != "ins":
        return False
    # Ignore ids on paragraph-level tags, since a heading's id is usually derived from its text.
    hint_text = " ".join(
        values.get(key, "")
        for key in ("class", "role", "id")
        if key != "id" or name not in PARAGRAPH_TAGS
    )
    hints = {
        name,
        *map(
            str.lower,
            _HINT_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", hint_text)),
        ),
    }
    return bool(
        hints & _BOILERPLATE_HINTS or (hints & _HEADER_HINTS and not in_article)
    )


def _count_words(text: str) -> int:
    """Count words, estimating one per twelve bytes for scripts written without spaces."""
    words = text.split()
    return (
        len(words)
        if text.isascii()
        else max(len(words), len("".join(words).encode()) // 12)
    )


class _PageState:
    """Parser state: the tokens so far, the stack of open elements, and a start-to-end map of boilerplate spans."""

    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self.furniture: dict[int, int] = {}
        self._open = [_Element("", 0, False, 0)]
        self._open_names: Counter[str] = Counter()

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            is_link = self._open_names["a"] and not self._in_prose()
            self.tokens.append(
                Token(LINK_WORDS if is_link else WORDS, _count_words(text), text)
            )

    def _in_prose(self) -> bool:
        """Return whether the parser is in an article paragraph, where links are treated as ordinary inline elements."""
        return bool(
            self._open_names["p"]
            and (self._open_names["article"] or self._open_names["main"])
        )

    def _add_tag(self, name: str) -> None:
        self.tokens.append(
            Token(
                "span" if name == "a" and self._in_prose() else name,
                text=" " * (name == "br"),
            )
        )

    def start(self, name: str, attributes: str) -> None:
        enclosing = self._open[self._open[-1].block]
        if name in BLOCK_TAGS and enclosing.name == "p":
            self.close_from(enclosing.block)
            enclosing = self._open[self._open[-1].block]
        if name in _IMPLICITLY_CLOSED_TAGS and enclosing.name == name:
            self.close_from(enclosing.block)
        if (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            in_article = bool(self._open_names["article"] or self._open_names["main"])
            block_depth = (
                len(self._open) if name in BLOCK_TAGS else self._open[-1].block
            )
            self._open.append(
                _Element(
                    name,
                    len(self.tokens),
                    _is_boilerplate(name, attributes, in_article),
                    block_depth,
                )
            )
            self._open_names[name] += 1
        self._add_tag(name)

    def end(self, name: str) -> None:
        depth = len(self._open)
        if self._open_names[name]:
            depth = next(
                depth
                for depth in reversed(range(depth))
                if self._open[depth].name == name
            )
        self.close_from(depth + 1)
        self._add_tag(name)
        self.close_from(depth)

    def close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if element.is_furniture:
                self.furniture[element.start] = len(self.tokens)


def _find_content_wrappers(page: _PageState) -> set[int]:
    """Return the start indices of boilerplate spans that wrap the article, e.g. a page-wide form or unclosed menu."""
    prefix_sums = {
        kind: [
            0,
            *accumulate(
                token.count if token.kind == kind else 0 for token in page.tokens
            ),
        ]
        for kind in ("main", "h1", "p", WORDS)
    }

    def contains_article(start: int, end: int) -> bool:
        main_count, h1_count, p_count, word_count = (
            counts[end] - counts[start] for counts in prefix_sums.values()
        )
        return bool(
            main_count
            or (h1_count and p_count and 2 * word_count > prefix_sums[WORDS][-1])
        )

    return {
        start for start, end in page.furniture.items() if contains_article(start, end)
    }


def _collapse_boilerplate(page: _PageState) -> list[Token]:
    wrappers = _find_content_wrappers(page)
    tokens, index, prev_kind = [], 0, ""
    while index < len(page.tokens):
        token, end = page.tokens[index], index + 1
        if index in page.furniture and index not in wrappers:
            follows_prose = (
                prev_kind in PARAGRAPH_TAGS
                or prev_kind in LIST_AND_TABLE_TAGS
                or prev_kind in (WORDS, INSET)
            )
            token = Token(
                "span"
                if token.kind not in BLOCK_TAGS
                else INSET if follows_prose else FURNITURE
            )
            end = page.furniture[index]
        tokens.append(token)
        index = end
        prev_kind = token.kind if token.count else prev_kind
    return tokens


def tokenise(html: str) -> list[Token]:
    """Split a page into tag and text tokens, dropping scripts, styles and comments.

    An element that is hidden, or whose name, class, id or role marks it as boilerplate, collapses to a single token:
    `INSET` if it interrupts prose, otherwise `FURNITURE`.
    """
    page, position = _PageState(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        page.add_text(html[position : match.start()])
        position = match.end()
        _, slash, name, attributes = match.groups()
        if slash:
            page.end(name.lower())
        elif name:
            page.start(name.lower(), attributes)
    page.add_text(html[position:])
    page.close_from(1)
    return _collapse_boilerplate(page)


def to_text(tokens: list[Token]) -> str:
    """Render tokens as plain text, normalising whitespace within each block and separating blocks with blank lines."""
    blocks: list[list[str]] = [[]]
    for token in tokens:
        if token.kind in BLOCK_TAGS:
            blocks.append([])
        else:
            blocks[-1].append(token.text)
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks if block))
    )
