"""Find the template slots that hold a page's article, using slot statistics from all pages of the same host."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

from shelftrace.llm.html_tokens import FURNITURE, MAIN, PROSE_TAGS
from shelftrace.llm.wrappers import TEXT_SLOT, TemplateNode, align_siblings

Block = tuple[int, str]

# A slot counts as template text if it appears on at least this many pages and its text never varies.
_MIN_TEMPLATE_PAGES = 3

# An element with a headline and at least this many characters per page is content, even if marked up as boilerplate.
_MIN_ARTICLE_CHARS = 250

# Score multipliers for elements that contain main-content markup or a headline.
_MAIN_FACTOR = 50
_HEADLINE_FACTOR = 5


class TermProfile:
    """Content and boilerplate features derived from a template node's statistics."""

    def __init__(
        self,
        node: TemplateNode,
        profiles: dict[TemplateNode, TermProfile] | None = None,
    ):
        # Build profiles bottom-up, because page nesting can exceed the recursion limit.
        if profiles is None:
            profiles = {}
            for descendant in reversed(list(node.walk())[1:]):
                profiles[descendant] = TermProfile(descendant, profiles)
        self.term, self.tag = node, node.tag
        self.children = {child: profiles[child] for child in node.children}
        self.content = [
            child for child in self.children.values() if not child.is_furniture
        ]
        self.is_template = self._is_template()
        self.opens_with_template = self._opens_with_template()
        self.has_headline = self._has_headline()
        self.has_main = node.signature.endswith(MAIN) or any(
            child.has_main for child in self.content
        )
        self.has_main_tag = self.tag == "main" or any(
            child.has_main_tag for child in self.children.values()
        )
        self.own_chars = self._own_chars()
        self.is_furniture = self._is_furniture()

    @cached_property
    def is_prose(self) -> bool:
        return self.tag in PROSE_TAGS or self.tag == TEXT_SLOT

    def _is_template(self) -> bool:
        """Return whether all text in this subtree is constant across pages."""
        if self.tag == TEXT_SLOT:
            return (
                self.term.constant is not None
                and self.term.pages >= _MIN_TEMPLATE_PAGES
            )
        return all(child.is_template for child in self.children.values())

    def _opens_with_template(self) -> bool:
        """Return whether the first text is a static label, such as the heading above comments or related links."""
        first = next(
            (child for child in self.children.values() if child.term.chars), None
        )
        return first.opens_with_template if first else self.is_template

    @cached_property
    def is_links(self) -> bool:
        return 2 * self.term.link_chars > self.term.chars

    def _has_headline(self) -> bool:
        if self.tag == "h1":
            return not self.is_template and not self.is_links
        return any(child.has_headline for child in self.children.values())

    def _is_furniture(self) -> bool:
        if not self.term.signature.endswith(FURNITURE):
            return False
        wraps_article = self.has_headline and (
            self.has_main or self.weight >= _MIN_ARTICLE_CHARS
        )
        return not (wraps_article or self.has_main_tag)

    def _own_chars(self) -> float:
        """Count characters across all pages, excluding links and boilerplate. Constant text is counted once."""
        if self.tag != TEXT_SLOT:
            return sum(child.own_chars for child in self.content)
        return (self.term.chars - self.term.link_chars) / (
            1 if self.term.constant is None else self.term.occurrences
        )

    @cached_property
    def weight(self) -> float:
        return self.own_chars / self.term.pages

    @cached_property
    def promise(self) -> float:
        """Article score based on ``weight``. A list of multi-field records, such as comments, counts as one record."""
        repeated_chars = sum(
            child.own_chars * (1 - self.term.occurrences / child.term.occurrences)
            for child in self.content
            if self.repeats(child)
            and child.tag != "section"
            and len(child.children) > 1
        )
        factor = _MAIN_FACTOR**self.has_main * _HEADLINE_FACTOR**self.has_headline
        return ((self.own_chars - repeated_chars) / self.term.pages + 1) * factor

    def repeats(self, child: TermProfile) -> bool:
        return child.term.occurrences > 1.5 * self.term.occurrences

    @cached_property
    def places(self) -> dict[str, list[int]]:
        indices_by_signature: dict[str, list[int]] = {}
        for idx, child in enumerate(self.term.children):
            indices_by_signature.setdefault(child.signature, []).append(idx)
        return indices_by_signature

    def candidates(self, node: TemplateNode) -> list[TemplateNode]:
        """Return the template children that could match those of ``node``, each with its next sibling as a gap placeholder.

        The alignment is the same as with all children, but its cost does not grow with the host's other layouts.
        """
        children = self.term.children
        if len(children) <= 2 * len(node.children):
            return children
        signatures = {child.signature for child in node.children}
        match_indices = {
            idx for signature in signatures for idx in self.places.get(signature, ())
        }
        return [
            children[idx]
            for idx in sorted(match_indices | {idx + 1 for idx in match_indices})
            if idx < len(children)
        ]

    def match(self, node: TemplateNode) -> list[tuple[TemplateNode, TermProfile]]:
        """Pair each child of a page node with its profile.

        A child that is missing from the host's template is profiled from this page alone.
        """
        matched, candidates = [], self.candidates(node)
        for template_child, child in align_siblings(candidates, node.children):
            if child:
                template_child = template_child or next(
                    (
                        candidate
                        for candidate in candidates
                        if candidate.key == child.key
                    ),
                    None,
                )
                matched.append(
                    (
                        child,
                        (
                            self.children[template_child]
                            if template_child
                            else TermProfile(child)
                        ),
                    )
                )
        return matched


def _find_headlines(node: TemplateNode, profile: TermProfile) -> Iterator[Block]:
    stack = [(node, profile)]
    while stack:
        node, profile = stack.pop()
        if profile.tag == "h1":
            yield from (
                block for descendant in node.walk() for block in descendant.blocks
            )
        else:
            stack += [
                (child, child_profile)
                for child, child_profile in profile.match(node)
                if child_profile.has_headline
            ]


def _iter_content_blocks(
    node: TemplateNode, profile: TermProfile, varies: bool
) -> Iterator[Block]:
    """Yield an article's text blocks, skipping embedded boilerplate containers.

    Leading template text marks a container as boilerplate only if the article ``varies`` across pages.
    """
    stack = [(node, profile)]
    while stack:
        node, profile = stack.pop()
        yield from node.blocks
        for child, child_profile in profile.match(node):
            is_container = child_profile.tag in ("div", "section") or (
                child_profile.is_prose
                and "." in child_profile.term.signature
                and child_profile.tag != "h1"
            )
            is_minor = 2 * child_profile.own_chars < profile.own_chars
            if child_profile.is_furniture:
                yield from _find_headlines(child, child_profile)
            elif not (
                is_container
                and is_minor
                and (
                    child_profile.is_links
                    or (varies and child_profile.opens_with_template)
                )
            ):
                stack.append((child, child_profile))


def extract_article_text(node: TemplateNode, profile: TermProfile) -> str:
    """Descend to the article element and join its text blocks, plus any headlines found on the way, in document order."""
    blocks: list[Block] = []
    while profile.tag != "article":
        children = [
            (child, child_profile)
            for child, child_profile in profile.match(node)
            if not child_profile.is_furniture
        ]
        if not children:
            break
        best_child, best_profile = max(children, key=lambda pair: pair[1].promise)
        has_article_markup = best_profile.has_main or (
            best_profile.has_headline and len(best_profile.children) > 1
        )
        is_dispersed = 2 * best_profile.weight < sum(
            child_profile.weight for _, child_profile in children
        )
        is_fragmented = profile.repeats(best_profile) and all(
            child.is_prose for child in best_profile.content
        )
        # Elements with missing end tags are parsed as nested, so the text starts in the outermost one.
        is_nested = best_child.key == node.key and any(
            child.key == node.key for child in best_child.children
        )
        is_unclosed_prose = is_nested and any(
            p.is_prose and not p.is_template and not p.is_links for _, p in children
        )
        if best_profile.is_prose or (
            not has_article_markup
            and (is_dispersed or is_fragmented or is_unclosed_prose)
        ):
            break
        if not best_profile.has_headline:
            has_sibling_headline = any(
                p.tag == "h1" and p.has_headline for _, p in children
            )
            for child, child_profile in children:
                if (
                    has_sibling_headline
                    and child_profile.is_prose
                    and not child_profile.is_template
                    and not child_profile.is_links
                ):
                    blocks += _iter_content_blocks(child, child_profile, varies=True)
                elif child_profile.has_headline:
                    blocks += _find_headlines(child, child_profile)
        node, profile = best_child, best_profile
    blocks += _iter_content_blocks(
        node, profile, varies=profile.has_headline or not profile.opens_with_template
    )
    return "\n".join(text for _, text in sorted(blocks))
