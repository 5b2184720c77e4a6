"""Tokenize HTML, including malformed HTML, into a well-nested stream of block tags and text.

Inline markup is merged into the surrounding text, and scripts, styles and comments are skipped, so
pages built from the same template produce the same tags.
"""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Standard HTML elements, grouped by how they are parsed.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_WIDGET_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# As in browsers, elements nested deeper than this are flattened; their text is preserved.
_MAX_DEPTH = 60

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >?""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numbers this large are not valid code points, and Python refuses to parse very long integers.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{99,};?")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS | _WIDGET_TAGS
}

OPEN, CLOSE, TEXT = "open", "close", "text"


class Token(NamedTuple):
    """A start tag with its label, an end tag, or a text block with the length of its link text.

    A label is the tag name followed by the words in its class, id and role attributes.
    """

    kind: str
    value: str = ""
    linked: int = 0


_END_TAG_TOKEN = Token(CLOSE)


def tokenize_html(page: str) -> Iterator[Token]:
    """Yield a page's tokens, closing every start tag and dropping unmatched end tags."""
    stack = []
    text_parts = []
    link_chars = 0
    link_depth = None
    for text, tag, is_end_tag, attributes in _iter_tags(page):
        if text:
            text_parts.append(_unescape_text(text))
            link_chars += 0 if link_depth is None else len(text_parts[-1].strip())
        if tag == "a":
            link_depth = len(stack) if "href" in attributes.lower() else None
        elif tag == "br":
            text_parts.append(" ")
        elif tag in _BLOCK_TAGS or tag in ("hr", None):
            if text_parts and (block := _collapse_whitespace("".join(text_parts))):
                yield Token(TEXT, block, min(link_chars, len(block)))
            text_parts, link_chars = [], 0
            depth = _depth_after(stack, tag, is_end_tag)
            while len(stack) > depth:
                if len(stack) <= _MAX_DEPTH:
                    yield _END_TAG_TOKEN
                stack.pop()
            if link_depth is not None and depth < link_depth:
                link_depth = None
            if tag in _BLOCK_TAGS and not is_end_tag:
                stack.append(tag)
                if len(stack) <= _MAX_DEPTH:
                    yield Token(OPEN, _build_label(tag, attributes))


def _unescape_text(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


def _collapse_whitespace(text: str) -> str:
    """Trim the text and collapse whitespace runs to one space. Most text only needs trimming."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _iter_tags(page: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield each tag with the text preceding it. A tag of None marks the end of the page."""
    pos, unclosed_tags = 0, set()
    while match := _MARKUP_PATTERN.search(page, pos):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield page[pos : match.start()], tag, bool(slash), attributes
        pos = match.end()
        if tag in _END_TAG_PATTERNS and not (
            slash or attributes.endswith("/") or tag in unclosed_tags
        ):
            if end_match := _END_TAG_PATTERNS[tag].search(page, pos):
                pos = end_match.end()
            elif tag in _RAW_TEXT_TAGS:
                pos = len(page)
            else:
                unclosed_tags.add(tag)
    yield page[pos:], None, True, ""


def _depth_after(stack: list[str], tag: str | None, is_end_tag: bool) -> int:
    """Return how many elements on the stack remain open after this tag."""
    depth = len(stack)
    if tag is None:
        return 0
    if is_end_tag:
        innermost = stack[: -_MAX_DEPTH - 1 : -1]
        return depth - innermost.index(tag) - 1 if tag in innermost else depth
    while depth and (
        stack[depth - 1] == "p" or stack[depth - 1] in _IMPLIED_END_TAGS.get(tag, ())
    ):
        depth -= 1
    return depth


def _build_label(tag: str, attributes: str) -> str:
    if not attributes:
        return tag
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        names += " hidden"
    return " ".join(
        [tag, *sorted({part.lower() for part in _NAME_PART_PATTERN.findall(names)})]
    )
