"""Parse possibly malformed HTML into leaf blocks: runs of text between block-level tags."""

import html
import re
import zlib
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

BLOCK_TAGS = """address article aside blockquote body br button caption center dd details dialog div
    dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr label legend li main
    menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul""".split()
# The number of hash buckets for words in an element's class, id or role.
NAME_BUCKETS = 2048
PATH_FEATURES = len(BLOCK_TAGS) + NAME_BUCKETS

_TAG_BITS = {tag: 1 << index for index, tag in enumerate(BLOCK_TAGS)}
_VOID_TAGS = {"br", "hr"}
# Elements with optional end tags, mapped to the start tags that close them; any block closes a <p>.
_IMPLICITLY_CLOSED_BY = {
    "p": set(BLOCK_TAGS) - {"button", "label", "select"},
    "li": {"li"},
    "option": {"option"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
}
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (?P<unseen>script|style|title|textarea|noscript|template|iframe|svg(?![^<>]*/>))
             (?=[\s/>]) .*? (?:</(?P=unseen)\s*>|\Z)
           | (?P<closing>/?) (?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
        )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?i)(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    # Bitmasks of tag and name features, for the path from the root and for the parent alone.
    path: int
    parent: int
    link_share: float
    # The number of elements closed and opened since the previous block.
    closed: int
    opened: int


def tag_bit(tag: str) -> int:
    return _TAG_BITS.get(tag, _TAG_BITS["div"])


def name_bit(name: str) -> int:
    return 1 << len(BLOCK_TAGS) + zlib.crc32(name.lower().encode()) % NAME_BUCKETS


def parse_blocks(page: str, name_bit: Callable[[str], int] = name_bit) -> list[Block]:
    """Return blocks with visible text, decoding character references and collapsing whitespace."""
    blocks, parts, stack, open_tags = [], [], [("", 0, 0)], Counter()
    link_chars = in_link = position = previous_depth = min_depth = 0

    def close_element() -> str:
        nonlocal min_depth
        tag = stack.pop()[0]
        open_tags[tag] -= 1
        min_depth = min(min_depth, len(stack) - 1)
        return tag

    def flush_block() -> None:
        nonlocal link_chars, previous_depth, min_depth
        raw_text, depth = "".join(parts), len(stack) - 1
        if text := " ".join(raw_text.split()):
            depth_changes = (
                (previous_depth - min_depth, depth - min_depth) if blocks else (0, 0)
            )
            blocks.append(
                Block(text, *stack[-1][1:], link_chars / len(raw_text), *depth_changes)
            )
            previous_depth = min_depth = depth
        parts.clear()
        link_chars = 0

    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            parts.append(_unescape_html(page[position : markup.start()]))
            link_chars += in_link and len(parts[-1])
        position, tag = markup.end(), (markup["tag"] or "").lower()
        if tag == "a":
            in_link = not markup["closing"]
        if tag not in _TAG_BITS and "-" not in tag:
            continue
        if parts:
            flush_block()
        if markup["closing"]:
            while open_tags[tag] and close_element() != tag:
                in_link = False
        elif tag not in _VOID_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1][0], ()):
                close_element()
            element_bits = tag_bit(tag)
            for name in _NAME_WORD_PATTERN.findall(
                " ".join(_NAME_ATTRIBUTE_PATTERN.findall(markup["attributes"]))
            ):
                element_bits |= name_bit(name)
            stack.append((tag, stack[-1][1] | element_bits, element_bits))
            open_tags[tag] += 1
    parts.append(_unescape_html(page[position:]))
    flush_block()
    return blocks


def _unescape_html(text: str) -> str:
    # Very long numeric references are invalid and can exceed Python's int conversion digit limit.
    return (
        html.unescape(re.sub("&#[0-9]{100,};?", "\ufffd", text))
        if "&" in text
        else text
    )
