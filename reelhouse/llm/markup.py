"""Parse possibly malformed HTML into a tree of block elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Comments, declarations and raw-text elements. If unclosed, they extend to the end of the page.
NON_RENDERED_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){ATTRIBUTES}>?.*?(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})>?")
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,}+)")

# HTML inline elements and void elements.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
# These tags are optional in HTML, so they are excluded from the page structure.
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
_WITHIN_PARAGRAPH = frozenset(
    {"button", "select", "svg", "math", "object", "video", "audio", "canvas"}
)
# Inside these tags, custom elements such as <user-name> are treated as inline.
_SINGLE_BLOCK = frozenset("h1 h2 h3 h4 h5 h6 p".split())


class Block(NamedTuple):
    """The text between two block tags and the number of its characters inside links."""

    text: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """A block element. ``label`` combines the tag with class, id and role words; integer children are block indices."""

    tag: str
    label: str
    children: list[Element | int] = field(default_factory=list)


def parse_page(html: str) -> tuple[Element, list[Block]]:
    """Return the page's element tree and text blocks, with character references decoded and whitespace collapsed."""
    tokens = _TAG.split(NON_RENDERED_MARKUP.sub("", html))
    root = Element("", "")
    blocks = []
    open_tags = Counter()
    open_elements = [root]
    texts = [decode_references(tokens[0])]
    link_chars = 0
    in_link = False
    tags = zip(
        [*tokens[1::4], "/"],
        [*map(str.lower, tokens[2::4]), "html"],
        [*tokens[3::4], ""],
        [*tokens[4::4], ""],
    )
    for closing, tag, attribute_text, tail_text in tags:
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            texts.append(" ")
        elif tag not in INLINE_TAGS and not (
            "-" in tag and open_elements[-1].tag in _SINGLE_BLOCK
        ):
            if texts and (text := " ".join("".join(texts).split())):
                open_elements[-1].children.append(len(blocks))
                blocks.append(Block(text, min(link_chars, len(text))))
            texts, link_chars = [], 0
            if closing:
                in_link = False
                _close_element(open_elements, open_tags, tag)
            elif (
                tag not in _VOID_TAGS
                and tag not in _DOCUMENT_TAGS
                and not _is_self_closing(attribute_text)
            ):
                _open_element(
                    open_elements,
                    open_tags,
                    Element(
                        tag,
                        _build_label(tag, attribute_text) if attribute_text else tag,
                    ),
                )
        if tail_text:
            texts.append(decode_references(tail_text))
            link_chars += in_link * len(tail_text)
    return root, blocks


def parse_attributes(attribute_text: str) -> dict[str, str]:
    """Return a start tag's decoded attribute values, keyed by lowercase name."""
    matches = reversed(_ATTRIBUTE.findall(attribute_text))
    return {
        name.lower(): decode_references("".join(values)) for name, *values in matches
    }


def decode_references(text: str) -> str:
    """Decode HTML character references. Numbers beyond the Unicode range become U+FFFD, regardless of length."""
    if "&" not in text:
        return text
    # Truncate to stay within Python's integer parsing limit; eight significant digits are already out of range.
    return unescape(
        _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _is_self_closing(attribute_text: str) -> bool:
    """Check for a trailing slash that is not part of an unquoted value such as ``action=/search/``."""
    return attribute_text.endswith("/") and _ATTRIBUTE.sub(
        " ", attribute_text
    ).endswith("/")


@lru_cache(maxsize=1024)
def _build_label(tag: str, attribute_text: str) -> str:
    attributes = parse_attributes(attribute_text)
    identifiers = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = {
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", identifiers)
    }
    if "hidden" in attributes or re.search(
        r"display\s*:\s*none", attributes.get("style", "")
    ):
        words.add("unshown")
    return " ".join([tag, *sorted(words)])


def _open_element(
    open_elements: list[Element], open_tags: Counter[str], element: Element
) -> None:
    tags_to_close = _IMPLIED_END_TAGS.get(element.tag, ())
    while (
        (tag := open_elements[-1].tag) in tags_to_close
        or tag == "p"
        and element.tag not in _WITHIN_PARAGRAPH
    ):
        open_tags[open_elements.pop().tag] -= 1
    open_elements[-1].children.append(element)
    open_elements.append(element)
    open_tags[element.tag] += 1


def _close_element(
    open_elements: list[Element], open_tags: Counter[str], tag: str
) -> None:
    """Close the innermost open element with this tag. The counts avoid a stack scan for unmatched end tags."""
    count = open_tags[tag]
    while count and open_tags[tag] == count:
        open_tags[open_elements.pop().tag] -= 1
