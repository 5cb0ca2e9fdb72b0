"""Parse possibly malformed HTML into blocks of text nodes annotated with their tag paths."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Block-level elements, void elements, and elements that render no body text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Maps a start tag to the open blocks it implicitly closes. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Every alternative also terminates at end of input, so unclosed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?i)\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""(?i)(?:^|["'])\s+hidden(?![^\s=/])|display:\s*none"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Leaf(NamedTuple):
    """A text node. ``path`` holds its ancestors' tags and dot-prefixed class/id/role tokens."""

    path: frozenset[str]
    text: str


class Block(NamedTuple):
    """The text between two block-level tags, with entities decoded and whitespace collapsed.

    ``up`` and ``down`` count the block elements exited and entered on the path from the prior block.
    """

    text: str
    leaves: list[Leaf]
    up: int
    down: int


class _Element(NamedTuple):
    tag: str
    path: frozenset[str]
    block: str
    depth: int


def parse_blocks(html: str) -> list[Block]:
    """Return a page's non-empty text blocks in document order. ``<br>`` counts as whitespace."""
    blocks: list[Block] = []
    leaves: list[Leaf] = []
    stack, open_tag_counts = [_Element("", frozenset({"html"}), "", 0)], Counter()
    prev_depth = common_depth = 0

    def add_text(text: str) -> None:
        if _NON_TEXT_TAGS.isdisjoint(path := stack[-1].path):
            leaves.append(Leaf(path, _decode_entities(text)))

    def flush_block() -> None:
        nonlocal prev_depth, common_depth
        if text := " ".join("".join([leaf.text for leaf in leaves]).split()):
            depth_deltas = prev_depth - common_depth, stack[-1].depth - common_depth
            blocks.append(
                Block(
                    text, [leaf for leaf in leaves if leaf.text.strip()], *depth_deltas
                )
            )
            prev_depth = common_depth = stack[-1].depth
        leaves.clear()

    def close_element(tag: str) -> None:
        nonlocal common_depth
        closed_tag = None
        while closed_tag != tag:
            closed_tag = stack.pop().tag
            open_tag_counts[closed_tag] -= 1
        common_depth = min(common_depth, stack[-1].depth)

    position = 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        is_block = tag in _BLOCK_TAGS
        if is_block and leaves:
            flush_block()
        if tag == "br":
            add_text(" ")
        elif is_end_tag:
            if open_tag_counts[tag]:
                close_element(tag)
        else:
            while is_block and stack[-1].block in _IMPLIED_END_TAGS.get(tag, ("p",)):
                close_element(stack[-1].block)
            if _has_content(tag, attributes):
                stack.append(_create_child_element(stack[-1], tag, attributes))
                open_tag_counts[tag] += 1
    add_text(html[position:])
    flush_block()
    return blocks


def _has_content(tag: str, attributes: str) -> bool:
    """Return whether a start tag opens an element to track on the stack.

    ``html``, ``head`` and ``body`` are skipped: they wrap the whole page, so their attributes say
    nothing about an individual text node.
    """
    is_self_closing = attributes == "/" or attributes.endswith((" /", '"/', "'/"))
    return not (tag in _VOID_TAGS or tag in ("html", "head", "body") or is_self_closing)


def _create_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    # Treat hidden elements as <template>, since neither is rendered.
    path_tokens = {"template" if _HIDDEN_ATTRIBUTE_PATTERN.search(attributes) else tag}
    for attr_value in _NAME_ATTRIBUTE_PATTERN.findall(attributes):
        path_tokens.update(
            f".{token.lower()}" for token in _NAME_TOKEN_PATTERN.findall(attr_value)
        )
    path = parent.path if path_tokens <= parent.path else parent.path | path_tokens
    if tag in _BLOCK_TAGS:
        return _Element(tag, path, tag, parent.depth + 1)
    return _Element(tag, path, parent.block, parent.depth)


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python's int parsing rejects entities with thousands of digits, which are invalid anyway.
        return unescape(re.sub(r"&#[0-9]{100,};?", "�", text))
