"""Wrapper induction: union-free regular expressions over a host's page tokens (Crescenzi et al., VLDB 2001).

Each page starts as its own template, and two templates are generalised into one by aligning them. Mismatched text
becomes a slot. For mismatched tags, the extra node joins a repeated group if its key occurs elsewhere among its
siblings, and becomes optional otherwise. Every node also tracks how much text it has matched.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from xxhash import xxh3_64_intdigest

from shelftrace.llm.html_tokens import CLOSE, FURNITURE, MAIN, OPEN, PROSE_TAGS, Token

TEXT_SLOT = "#text"

# A trampolined task on a node: a generator that yields subtasks, each of which must finish before it resumes.
Steps = Iterator["Steps"]

# Unnamed layout elements are only merged into a repeated group once this many siblings share a key.
_MIN_UNNAMED_REPEATS = 4

_SERIALIZED_FIELDS = (
    "signature",
    "key",
    "optional",
    "repeated",
    "tied",
    "pages",
    "occurrences",
    "chars",
    "link_chars",
    "constant",
)


@dataclass(eq=False)
class TemplateNode:
    """A template tree node: either an element with child nodes or a text node.

    A ``repeated`` node belongs to a repeated group, shared with its previous sibling if it is ``tied``. ``constant`` is
    the hash of text that is identical in every occurrence. In a single-page template, ``blocks`` holds the
    (token index, text) pairs.
    """

    signature: str
    key: str
    optional: bool = False
    repeated: bool = False
    tied: bool = False
    pages: int = 1
    occurrences: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    children: list[TemplateNode] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.signature.rstrip(FURNITURE + MAIN).partition(".")[0]

    def walk(self) -> Iterator[TemplateNode]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def shape(self) -> int:
        """Return a hash of the template structure, ignoring text content and repeat counts."""
        return (
            xxh3_64_intdigest(
                repr([(node.key, len(node.children)) for node in self.walk()]).encode()
            )
            >> 1
        )

    def expression(self) -> str:
        """Render the child nodes in regular expression notation, with ``#text`` for a slot and ``#fixed`` for
        constant text.
        """
        groups: list[list[TemplateNode]] = []
        for node in self.children:
            if node.tied and groups:
                groups[-1].append(node)
            else:
                groups.append([node])

        def render_node(node: TemplateNode) -> str:
            placeholder = "#text" if node.constant is None else "#fixed"
            rendered = (
                placeholder
                if node.signature == TEXT_SLOT
                else f"<{node.signature}>{node.expression()}</{node.tag}>"
            )
            return f"({rendered})?" if node.optional else rendered

        return "".join(
            ("({})+" if group[0].repeated else "{}").format(
                "".join(map(render_node, group))
            )
            for group in groups
        )

    def to_json(self) -> str:
        """Serialize the tree as a flat JSON list of nodes in document order, each with its child count."""
        return json.dumps(
            [
                [
                    *(getattr(node, name) for name in _SERIALIZED_FIELDS),
                    len(node.children),
                ]
                for node in self.walk()
            ]
        )

    @classmethod
    def from_json(cls, text: str) -> TemplateNode:
        stack: list[TemplateNode] = []
        for *values, num_children in reversed(json.loads(text)):
            stack.append(cls(*values, [stack.pop() for _ in range(num_children)]))
        return stack[0]


def align_siblings(
    left: Sequence[TemplateNode], right: Sequence[TemplateNode], match_on: str = "key"
) -> Iterator[tuple[TemplateNode | None, TemplateNode | None]]:
    """Yield aligned pairs from two sibling sequences, with None where one side has no matching node.

    Nodes are matched by key first, then by signature.
    """
    left_keys = [getattr(node, match_on) for node in left]
    right_keys = [getattr(node, match_on) for node in right]
    if left_keys == right_keys:
        yield from zip(left, right)
        return
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, left_keys, right_keys, False
    ).get_opcodes():
        left_slice, right_slice = (
            left[left_start:left_end],
            right[right_start:right_end],
        )
        if opcode == "equal":
            yield from zip(left_slice, right_slice)
        elif opcode == "replace" and match_on == "key":
            yield from align_siblings(left_slice, right_slice, "signature")
        else:
            yield from [
                *((node, None) for node in left_slice),
                *((None, node) for node in right_slice),
            ]


def _run_trampoline(steps: Steps) -> None:
    """Run nested generators iteratively, since page nesting can exceed the recursion limit."""
    stack = [steps]
    while stack:
        if subtask := next(stack[-1], None):
            stack.append(subtask)
        else:
            stack.pop()


def _merge_repeats(parent: TemplateNode, same_page: bool) -> Steps:
    """Merge each child into an earlier sibling with the same key. The span between them becomes a repeated group."""
    key_counts = Counter(node.key for node in parent.children)
    index_by_key = {}
    merged = []
    for node in parent.children:
        if node.key not in index_by_key or (
            node.key != node.signature and key_counts[node.key] < _MIN_UNNAMED_REPEATS
        ):
            index_by_key[node.key] = len(merged)
            merged.append(node)
            continue
        first, *intervening = merged[index_by_key[node.key] :]
        yield _generalise_wrapper(first, node, same_page)
        first.repeated, first.optional = True, first.optional or bool(intervening)
        for sibling in intervening:
            sibling.repeated = sibling.tied = sibling.optional = True
    parent.children = merged


def _generalise_wrapper(
    wrapper: TemplateNode, sample: TemplateNode, same_page: bool
) -> Steps:
    wrapper.pages += 0 if same_page else sample.pages
    wrapper.occurrences += sample.occurrences
    wrapper.chars += sample.chars
    wrapper.link_chars += sample.link_chars
    wrapper.blocks += sample.blocks
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper.tied |= sample.tied
    if wrapper.constant != sample.constant:
        wrapper.constant = None
    if wrapper.children or sample.children:
        merged = []
        for wrapper_child, sample_child in align_siblings(
            wrapper.children, sample.children
        ):
            if wrapper_child and sample_child:
                yield _generalise_wrapper(wrapper_child, sample_child, same_page)
            merged.append(wrapper_child or sample_child)
            merged[-1].optional |= not (wrapper_child and sample_child)
        if len(merged) > len(wrapper.children):
            wrapper.children = merged
            yield _merge_repeats(wrapper, same_page)


def generalise(
    wrapper: TemplateNode, sample: TemplateNode, same_page: bool = False
) -> TemplateNode:
    """Update ``wrapper`` in place to also match everything ``sample`` matches, and return it."""
    _run_trampoline(_generalise_wrapper(wrapper, sample, same_page))
    return wrapper


def build_page_template(tokens: Iterable[Token]) -> TemplateNode:
    """Build the template for a single page, retaining its text blocks."""
    stack = [TemplateNode("body", "body")]
    for index, (kind, text, link_chars) in enumerate(tokens):
        if kind == OPEN:
            stack.append(TemplateNode(text, text))
            continue
        if kind == CLOSE:
            node = stack.pop()
            if len(node.children) > 1:
                _run_trampoline(_merge_repeats(node, same_page=True))
            if node.signature not in PROSE_TAGS and node.signature.isalnum():
                # Distinguish an unnamed layout element from its siblings by its first child and link density.
                first_child_signature = (
                    node.children[0].signature if node.children else ""
                )
                node.key += f">{first_child_signature}{'#links' if 2 * node.link_chars > node.chars else ''}"
        else:
            digest = xxh3_64_intdigest(text.encode())
            node = TemplateNode(
                TEXT_SLOT,
                TEXT_SLOT,
                chars=len(text),
                link_chars=link_chars,
                constant=digest,
                blocks=[(index, text)],
            )
        stack[-1].children.append(node)
        stack[-1].chars += node.chars
        stack[-1].link_chars += node.link_chars
    _run_trampoline(_merge_repeats(stack[0], same_page=True))
    return stack[0]
