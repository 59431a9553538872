"""Parse possibly malformed HTML into a sequence of leaf text blocks in a single linear pass."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

CONTENT, FURNITURE = "content", "furniture"

# Tags grouped by parsing behaviour: not rendered as text, inline, void, and implicitly closed by a sibling.
_RAW_TEXT_TAGS = "script|style|title|textarea|template|noscript|iframe|svg"
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd link mark meta nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_EMPTY_TAGS = set("area base body col embed head hr html param track".split())
_SIBLING_TAGS = {
    "li": {"li"},
    "option": {"option"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class, id and role attributes that indicate an element's purpose.
_CONTENT_WORDS = set("article content entry main post story".split())
_BOILERPLATE_WORDS = set(
    """ad ads adv advert adverts advertisement advertising adsbygoogle alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo rail
    recommended related replies reply respond search share sharing side sidebar signup skip social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# Classes with these prefixes describe a layout or topic rather than a role, e.g. "has-sidebar" or "tag-cookies".
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_][\w-]*")

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({_RAW_TEXT_TAGS})(?![^\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    r"""|(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Paths are truncated to their outermost and innermost elements to bound the cost of deep nesting.
_PATH_END_LENGTH = 16


class Element(NamedTuple):
    """A tag and the ``role`` inferred from its attributes: ``CONTENT``, ``FURNITURE`` (boilerplate) or empty."""

    tag: str
    role: str = ""


class Block(NamedTuple):
    """A run of text between two block boundaries.

    ``linked`` is the link density: the fraction of the text inside links. ``closed`` and ``opened`` count
    the elements closed and opened since the previous block.
    """

    text: str
    path: tuple[Element, ...]
    linked: float
    closed: int
    opened: int


def leaf_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parts = _MARKUP_PATTERN.split(page)
    parser = _BlockParser()
    for text, raw_tag, attributes in zip(parts[0::4], parts[2::4], parts[3::4]):
        if text:
            parser.add(text)
        if raw_tag:
            parser.meet(raw_tag.lower(), attributes)
    parser.add(parts[-1])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._paths: list[tuple[Element, ...]] = [(Element("body"),)]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._in_link, self._linked = False, 0
        self._last_depth = self._least_depth = 1

    def add(self, text: str) -> None:
        self._texts.append(_unescape(text) if "&" in text else text)
        self._linked += self._in_link and len(text)

    def meet(self, raw_tag: str, attributes: str) -> None:
        tag = raw_tag.lstrip("/")
        if tag == "br":
            self._texts.append(" ")
        elif tag in _EMPTY_TAGS:
            self.end_block()
        elif tag == raw_tag:
            self._start(tag, attributes)
        elif self._open[tag]:
            self.end_block()
            while self._pop() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self.end_block()
        if tag == "a":
            self._in_link = tag == raw_tag

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            depth = len(self._paths)
            link_density = min(self._linked / len(text), 1)
            num_closed = self._last_depth - self._least_depth
            num_opened = depth - self._least_depth
            self.blocks.append(
                Block(text, self._paths[-1], link_density, num_closed, num_opened)
            )
            self._last_depth = self._least_depth = depth
        self._texts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        role = _infer_role(attributes) if attributes else ""
        # Inline boilerplate such as an ad or button gets its own block, but a comment in a code listing does not.
        if tag in _INLINE_TAGS and (
            role != FURNITURE or self._open["pre"] or tag not in ("a", "span")
        ):
            return
        self.end_block()
        while (
            (top := self._paths[-1][-1].tag) in _SIBLING_TAGS.get(tag, ())
            or top == "p"
            and tag not in _INLINE_TAGS
        ):
            self._pop()
        if not attributes.endswith(('"/', "'/", " /")):
            path = self._paths[-1]
            self._paths.append(
                (
                    *path[:_PATH_END_LENGTH],
                    *path[_PATH_END_LENGTH:][1 - _PATH_END_LENGTH :],
                    Element(tag, role),
                )
            )
            self._open[tag] += 1

    def _pop(self) -> str:
        tag = self._paths.pop()[-1].tag
        self._open[tag] -= 1
        self._least_depth = min(self._least_depth, len(self._paths))
        return tag


@lru_cache(maxsize=4096)
def _infer_role(attributes: str) -> str:
    attr_values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role_hints = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = {
        word.lower()
        for word in _WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", role_hints))
    }
    if words & _CONTENT_WORDS:
        # An "entry-header" contains the article's headline, so it is not boilerplate.
        words.discard("header" if "main" not in words else "")
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    if is_hidden or words & _BOILERPLATE_WORDS:
        return FURNITURE
    return CONTENT if words & _CONTENT_WORDS else ""


def _unescape(text: str) -> str:
    # Very long numeric references are not valid code points and can exceed Python's digit limit for int().
    return html.unescape(re.sub(r"&#\d{100,};?", "�", text) if "&#" in text else text)
