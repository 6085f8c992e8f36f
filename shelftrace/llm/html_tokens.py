"""Tokenize HTML into a well-nested stream of block tags and text blocks. Inline markup is flattened to its text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

OPEN, CLOSE, TEXT = range(3)

# A token is (OPEN, signature, 0), (CLOSE, "", 0) or (TEXT, text, number of characters inside links).
Token = tuple[int, str, int]

# Signature suffixes for elements that the markup identifies as boilerplate or main content, respectively.
FURNITURE, MAIN = "!", "*"

# Tag categories for prose and page layout elements.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LIST_TAGS = frozenset("ul ol li dl dt dd".split())
PROSE_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | set("p pre blockquote figure figcaption caption address summary hgroup".split())
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog search".split())
_LAYOUT_TAGS = frozenset(
    "div section article main center details fieldset table thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_BREAK_TAGS = frozenset(("br", "hr", "body"))
_CONTROL_TAGS = frozenset(("button", "select", "object", "video", "audio", "canvas"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog foot footer header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply search share side sidebar social sponsor sponsored subscribe
    toolbar widget""".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?/][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PAGE_MODIFIER_RE = re.compile(r"(?:has|no|with|tag|category)[-_]")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE_RE.findall(text)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )


def _element_signature(tag: str, attribute_text: str) -> str:
    """Return ``tag.name``, with a suffix if the element is boilerplate or main content.

    The name is the first class, falling back to the id except on headings. Digits are stripped because they tend to be
    page-specific.
    """
    if not attribute_text and tag in PROSE_TAGS:
        return tag
    attributes = _parse_attributes(attribute_text)
    names = attributes.get("class", "").split() + (
        [] if tag in HEADING_TAGS else attributes.get("id", "").split()
    )
    hints = [
        name
        for name in (*names, attributes.get("role", ""))
        if not _PAGE_MODIFIER_RE.match(name)
    ]
    words = {word.lower() for name in hints for word in _NAME_WORD_RE.findall(name)}
    name = "-".join(_NAME_WORD_RE.findall(names[0])) if names else ""
    signature = f"{tag}.{name}" if name else tag
    if (
        tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_KEYWORDS
        or _is_hidden(attributes)
    ):
        return signature + FURNITURE
    is_declared_main = (
        attributes.get("role") == "main" or attributes.get("itemprop") == "articleBody"
    )
    return (
        signature + MAIN
        if is_declared_main or tag in ("article", "main")
        else signature
    )


def tokens(html: str) -> Iterator[Token]:
    """Yield the tokens of an HTML page. Missing end tags are inserted and unmatched ones are ignored.

    Scripts, styles, comments and controls are dropped. In text blocks, character references are decoded and whitespace
    is collapsed and trimmed.
    """
    parts = _MARKUP_RE.split(html)
    open_tags = []
    open_counts = Counter()
    text_buffer = []
    link_chars, in_link, skipped_tag = 0, False, None
    markup = zip(
        parts[0::5], [*parts[2::5], ""], [*parts[3::5], "br"], [*parts[4::5], ""]
    )
    for text, closing, tag, attribute_text in markup:
        if text and not skipped_tag:
            text_buffer.append(unescape(text))
            link_chars += len(text_buffer[-1].strip()) if in_link else 0
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS:
            if tag == "a":
                in_link = not closing
            if closing:
                skipped_tag = None if tag == skipped_tag else skipped_tag
            elif not skipped_tag and tag not in _VOID_TAGS:
                maybe_hidden = "hidden" in attribute_text or "none" in attribute_text
                skipped_tag = (
                    tag
                    if tag in _CONTROL_TAGS
                    or (maybe_hidden and _is_hidden(_parse_attributes(attribute_text)))
                    else None
                )
            continue

        if text_buffer and (block := " ".join("".join(text_buffer).split())):
            yield TEXT, block, min(link_chars, len(block))
        text_buffer, link_chars, skipped_tag = [], 0, None
        if tag in _BREAK_TAGS or (closing and not open_counts[tag]):
            continue
        implied_ends = _IMPLIED_END_TAGS.get(tag, ())
        while open_tags and (
            closing
            or open_tags[-1] == "p"
            or open_tags[-1] in HEADING_TAGS
            or open_tags[-1] in implied_ends
        ):
            closed_tag = open_tags.pop()
            open_counts[closed_tag] -= 1
            in_link = False
            yield CLOSE, "", 0
            if closing and closed_tag == tag:
                break
        if not closing:
            yield OPEN, _element_signature(tag, attribute_text), 0
            open_tags.append(tag)
            open_counts[tag] += 1
    yield from [(CLOSE, "", 0)] * len(open_tags)
