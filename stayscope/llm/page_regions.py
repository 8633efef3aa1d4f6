"""Extract a page's main content using the wrappers learned for its layouts.

The wrapper removes template text. Adverts, teasers and comments vary between pages just as the
article does, so the article is then identified as the region containing most of the host's
non-template prose.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from stayscope.llm.dom import PARAGRAPH_TAGS, TextBlock, Element, parse_html
from stayscope.llm.tree_matching import (
    assign_slots,
    encode_shape,
    fold_repeats,
    stable_hash,
)

BODY_TEXT_TAGS = PARAGRAPH_TAGS | {"ul", "ol", "dl", "figure"}
CONTAINER_TAGS = {"div", "section", "ul", "ol", "table"}
# Score multiplier, applied once if a region has a headline and again if it has article markup.
MARK_FACTOR = 3
# Share of the prose an element needs to be selected over siblings with the same markup.
LEADING_SHARE = 0.6
# A region's sibling paragraphs are part of the article if they exceed this share of its prose.
LOOSE_SHARE = 0.1
LINK_LIST_SHARE = 0.7
# Above this share of constant prose, an article is a near-duplicate of others on its host.
COPIED_SHARE = 0.8


class Wrapper(NamedTuple):
    """A host's exemplar DOM shape, with mean prose length and constant-text hashes per slot."""

    exemplar: str | None
    mean_prose: dict[int, float]
    constants: dict[int, frozenset[int]]

    def is_constant(self, slot: int, block: TextBlock) -> bool:
        return (
            slot in self.constants and stable_hash(block.text) in self.constants[slot]
        )


class Page:
    """A parsed page. ``furniture`` holds the elements that its markup identifies as boilerplate."""

    def __init__(self, html: bytes):
        self.root = parse_html(html.decode(errors="replace"))
        self.shape = encode_shape(fold_repeats(self.root))
        self.elements = list(self.root.walk())
        self.furniture: set[Element] = set()
        self.furniture = self._find_furniture()
        self.prose = self._totals(
            lambda element: sum(block.prose for block in element.blocks)
        )

    def _totals(self, metric: Callable[[Element], float]) -> dict[Element, float]:
        """Sum ``metric`` over each element's subtree, excluding boilerplate."""
        totals = dict.fromkeys(self.furniture, 0)
        for element in reversed(self.elements):
            if element not in totals:
                totals[element] = metric(element) + sum(
                    map(totals.get, element.children)
                )
        return totals

    def _find_furniture(self) -> set[Element]:
        """Find elements marked as boilerplate, except page-wide ones such as an unclosed menu."""
        prose = self._totals(
            lambda element: sum(block.prose for block in element.blocks)
        )
        marker_counts = self._totals(
            lambda element: element.markup.tag in ("h1", "main")
            and not element.markup.is_furniture
        )
        boilerplate: set[Element] = set()
        for element in self.elements:
            if element.markup.is_furniture and element not in boilerplate:
                has_all_markers = 0 < marker_counts[element] == marker_counts[self.root]
                has_most_prose = 2 * prose[element] > prose[self.root]
                is_page_form = (
                    element.markup.tag == "form" and prose[element] == prose[self.root]
                )
                if not (
                    has_all_markers
                    and has_most_prose
                    or is_page_form
                    and element.children
                ):
                    boilerplate.update(element.walk())
        return boilerplate

    def identity(self) -> int:
        """Return a content hash that matches for duplicate pages regardless of boilerplate."""
        content = (
            element for element in self.elements if element not in self.furniture
        )
        return stable_hash(
            "\n".join(block.text for element in content for block in element.blocks)
        )

    def _without_template(
        self, wrapper: Wrapper, slots: dict[Element, int]
    ) -> dict[Element, list[TextBlock]]:
        """Return the non-template blocks of each non-boilerplate element.

        If most of a host's pages are near-duplicates, their article is constant too. It is kept if
        it has article markup and its headline or nearly all its prose is constant, or if the
        constant prose next to a constant headline exceeds all varying prose on the host's pages.
        """
        varying = {
            element: [
                block
                for block in element.blocks
                if not wrapper.is_constant(slot, block)
            ]
            for element, slot in slots.items()
            if element not in self.furniture
        }
        if not wrapper.constants:
            return varying
        varying_prose = self._totals(
            lambda element: sum(block.prose for block in varying[element])
        )
        constant_prose = {e: self.prose[e] - varying_prose[e] for e in varying}
        mean_prose = {
            e: wrapper.mean_prose.get(slots[e], self.prose[e]) for e in varying
        }

        def is_constant_headline(element: Element) -> bool:
            return element.markup.tag == "h1" and slots[element] in wrapper.constants

        def is_duplicate_article(element: Element) -> bool:
            if element.markup.tag == "article":
                has_headline = any(
                    is_constant_headline(e) for e in element.walk() if e in varying
                )
                return (
                    has_headline
                    or constant_prose[element] > COPIED_SHARE * mean_prose[element]
                )
            dominates = (
                constant_prose[element]
                > mean_prose[self.root] - constant_prose[self.root]
            )
            return dominates and any(map(is_constant_headline, element.children))

        for article in list(filter(is_duplicate_article, varying)):
            varying |= {e: e.blocks for e in article.walk() if e in varying}
        return varying

    def main_text(self, wrapper: Wrapper, *other_wrappers: Wrapper) -> str:
        """Extract the article text without any wrapper's template. Wrappers must share slot IDs."""
        slots = dict(
            zip(self.elements, assign_slots(self.shape, wrapper.exemplar or self.shape))
        )
        varying = self._without_template(wrapper, slots)
        for other_wrapper in other_wrappers:
            for element, blocks in self._without_template(other_wrapper, slots).items():
                varying[element] = sorted(set(blocks).intersection(varying[element]))
        chars = self._totals(
            lambda element: sum(len(block.text) for block in varying[element])
        )
        prose = self._totals(
            lambda element: sum(block.prose for block in varying[element])
        )
        weights = {}
        for element, slot in slots.items():
            # Give equal weight to the slot's host-wide mean and its prose on this page.
            mean_prose = wrapper.mean_prose.get(slot, self.prose[element])
            constant_prose = self.prose[element] - prose[element]
            weights[element] = prose[element] + max(mean_prose - constant_prose, 0)
        headlines = {
            e for e, blocks in varying.items() if blocks and e.markup.tag == "h1"
        }
        region = self._main_region(weights, headlines)

        def is_noise(container: Element) -> bool:
            """Check for a link list or a minor section with a template label, such as comments."""
            if prose[container] < (1 - LINK_LIST_SHARE) * chars[container]:
                return True
            text_elements = [e for e in container.walk() if e.blocks and e in varying]
            first_element = min(text_elements, key=lambda e: e.blocks[0])
            has_template_label = first_element.blocks[:1] != varying[first_element][:1]
            is_minor = 2 * weights[container] < weights[
                region
            ] and headlines.isdisjoint(text_elements)
            return has_template_label and is_minor

        def iter_content_blocks(element: Element) -> Iterator[TextBlock]:
            yield from varying[element]
            for child in element.children:
                if chars[child] and not (
                    child.markup.tag in CONTAINER_TAGS and is_noise(child)
                ):
                    yield from iter_content_blocks(child)

        blocks = sorted(iter_content_blocks(region))
        titles = [block for element in headlines for block in varying[element]]
        if blocks and set(titles).isdisjoint(blocks):
            blocks[:0] = sorted(title for title in titles if title < blocks[0])[-1:]
        return "\n".join(block.text for block in blocks)

    def _main_region(
        self, weights: dict[Element, float], headlines: set[Element]
    ) -> Element:
        """Descend into the highest-scoring child until doing so would drop article content."""
        has_headline = self._totals(headlines.__contains__)
        has_article = self._totals(lambda element: element.markup.is_article)

        def score(element: Element) -> float:
            num_markers = bool(has_headline[element]) + bool(has_article[element])
            return weights[element] * MARK_FACTOR**num_markers

        region = self.root
        while region.markup.tag != "article":
            children = [
                child for child in region.children if child not in self.furniture
            ]
            best = max(children, key=score, default=None)
            if best is None or best.markup.tag in BODY_TEXT_TAGS:
                break
            if not has_article[best]:
                peer_scores = [
                    score(child) for child in children if child.markup == best.markup
                ]
                is_multi_section = best.markup.tag == "section" and len(peer_scores) > 1
                sibling_prose = sum(block.prose for block in region.blocks) + sum(
                    weights[child] for child in children if child.markup.tag == "p"
                )
                if is_multi_section or score(best) <= LEADING_SHARE * sum(peer_scores):
                    break
                if sibling_prose > LOOSE_SHARE * score(best):
                    break
            region = best
        return region
