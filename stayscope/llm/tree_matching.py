"""Align the DOM trees of two pages using simple tree matching (Yang, 1991).

A page's shape is its DOM tree without the text. Aligning it with a layout's exemplar shape assigns
each element a slot: an id shared by the corresponding elements of all pages with that layout.
"""

import json
from functools import cache, lru_cache
from itertools import groupby

from xxhash import xxh3_64_intdigest

from stayscope.llm.dom import PARAGRAPH_TAGS, Element, Markup

MIN_RUN = 5
_PLAIN_PARAGRAPH = Markup("p")
_LANDMARK_TAGS = {"h1", "article", "main"}
_BODY_TEXT_TAGS = PARAGRAPH_TAGS | {"ul", "ol", "dl", "figure"}

Shape = tuple[str, str, tuple["Shape", ...]]


def stable_hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _merge_subtree(element: Element, duplicate: Element) -> None:
    element.blocks += duplicate.blocks
    for child, duplicate_child in zip(element.children, duplicate.children):
        _merge_subtree(child, duplicate_child)


def fold_repeats(element: Element) -> Shape:
    """Collapse each run of paragraphs, and each long run of same-shaped siblings, into one element.

    Modifies the tree in place and returns its shape, which is then independent of the length of
    the page's articles and lists.
    """
    markup = element.markup
    if not element.children:
        if markup.tag in PARAGRAPH_TAGS and markup.tag != "h1" and not markup.names:
            markup = element.markup = _PLAIN_PARAGRAPH
        return markup.tag, markup.names, ()
    children, shapes = [], []
    for shape, (first, *rest) in groupby(element.children, fold_repeats):
        if first.markup is _PLAIN_PARAGRAPH or 1 + len(rest) >= MIN_RUN:
            for duplicate in rest:
                _merge_subtree(first, duplicate)
            rest = []
        children += [first, *rest]
        shapes += [shape] * (1 + len(rest))
    element.children = children
    return markup.tag, markup.names, tuple(shapes)


@lru_cache(maxsize=256)
def encode_shape(shape: Shape) -> str:
    return json.dumps(shape, separators=(",", ":"))


@lru_cache(maxsize=256)
def layouts_of(shape: str) -> list[int]:
    """Return the hierarchical layout keys of an encoded shape, from coarsest to finest.

    The first key groups all pages, the second those with the same paths to headlines and articles,
    and the third those with the same paths to all containers. Plain body text and the number of
    times a path occurs do not affect the keys.
    """
    landmarks = set()
    containers = set()
    stack = [(0, json.loads(shape))]
    while stack:
        parent_path, (tag, names, children) = stack.pop()
        path = stable_hash(f"{parent_path} {tag} {names}")
        if tag in _LANDMARK_TAGS:
            landmarks.add(path)
        elif names or tag not in _BODY_TEXT_TAGS:
            containers.add(path)
        stack += [(path, child) for child in children]
    signatures = [sorted(landmarks), sorted(containers)]
    return [
        stable_hash(str(signatures[:level])) for level in range(len(signatures) + 1)
    ]


class _Matcher:
    """Tree matcher that interns identical subtrees so each distinct pair is scored only once."""

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.nodes: list[tuple[str, str, tuple[int, ...]]] = []
        self.score = cache(self._score)

    def add(self, shape: list) -> int:
        tag, names, children = shape
        node = (tag, names, tuple(map(self.add, children)))
        if node not in self.numbers:
            self.numbers[node] = len(self.nodes)
            self.nodes.append(node)
        return self.numbers[node]

    def _score(self, left_id: int, right_id: int) -> int:
        """Score the best matching: 1 per pair of equal tags, or 3 if the names also match."""
        (tag, names, children), (right_tag, right_names, _) = (
            self.nodes[left_id],
            self.nodes[right_id],
        )
        if tag != right_tag:
            return 0
        if left_id == right_id:
            return 3 + sum(self.score(child, child) for child in children)
        return 1 + 2 * (names == right_names) + self._table(left_id, right_id)[0][0]

    def _table(self, left_id: int, right_id: int) -> list[list[int]]:
        """Build the DP table of best scores for aligning children ``left[i:]`` and ``right[j:]``."""
        left = self.nodes[left_id][2]
        right = self.nodes[right_id][2]
        table = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i in reversed(range(len(left))):
            row, next_row = table[i], table[i + 1]
            for j in reversed(range(len(right))):
                row[j] = max(
                    next_row[j],
                    row[j + 1],
                    next_row[j + 1] + self.score(left[i], right[j]),
                )
        return table

    def partners(self, left_id: int, right_id: int) -> dict[int, int]:
        """Map left child indices to right child indices for the pairs in the best matching."""
        left = self.nodes[left_id][2]
        right = self.nodes[right_id][2]
        if left_id == right_id:
            return {idx: idx for idx in range(len(left))}
        table = self._table(left_id, right_id)
        matches = {}
        i = 0
        j = 0
        while i < len(left) and j < len(right):
            score = self.score(left[i], right[j])
            if score and table[i][j] == table[i + 1][j + 1] + score:
                matches[i] = j
                i, j = i + 1, j + 1
            elif table[i][j] == table[i + 1][j]:
                i += 1
            else:
                j += 1
        return matches


@lru_cache(maxsize=256)
def assign_slots(shape: str, exemplar: str) -> list[int]:
    """Return the slot of each element of an encoded shape, in pre-order. The root is slot 0.

    An unmatched element's slot is derived from its parent's slot and its own tag and names, so
    optional elements missing from the exemplar still align across the other pages.
    """
    matcher, slots = _Matcher(), []

    def visit(node_id: int, exemplar_id: int | None, slot: int) -> None:
        slots.append(slot)
        matches = {} if exemplar_id is None else matcher.partners(node_id, exemplar_id)
        for idx, child in enumerate(matcher.nodes[node_id][2]):
            if idx in matches:
                exemplar_child = matcher.nodes[exemplar_id][2][matches[idx]]
                visit(child, exemplar_child, stable_hash(f"{slot} {matches[idx]}"))
            else:
                visit(child, None, stable_hash(f"{slot} {matcher.nodes[child][:2]}"))

    visit(matcher.add(json.loads(shape)), matcher.add(json.loads(exemplar)), 0)
    return slots
