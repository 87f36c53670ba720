"""Wrapper induction: infer a site's template from its pages and extract their main content.

The pages' DOM trees are merged by simple tree matching (Yang, 1991). Text that appears in the same
slot on nearly every page is template text. Among variable slots, menus and rotating ads are
detected by link density, by name, and by lying outside the region with most of the variable text.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from plumbline.llm.dom import PROSE_TAGS, TextBlock, NodeLabel, Node

# Text belongs to the template if it appears in its slot on this fraction of the slot's pages.
CONSTANT_SHARE = 0.8
# Minimum pages for template text. Plain paragraphs need more, as articles may share one by chance.
MIN_PAGES, MIN_PAGES_FOR_PROSE = 2, 4
# A slot whose link density exceeds this is treated as a menu.
MAX_LINKED_SHARE = 0.7
# Elements that may wrap the main content even if their name marks them as boilerplate.
FRAME_TAGS = frozenset({"article", "div", "form", "main", "section"})

# Above this many pairs, child lists are aligned without a full DP table. The result is still optimal.
_TABLE_PAIRS = 1_024
# Score multiplier for the container with the title, so it outranks e.g. long unmarked comments.
_TITLE_FACTOR = 4


@dataclass(slots=True)
class Slot:
    """A node of the merged template tree, with a page count for each text seen in it."""

    label: NodeLabel
    children: list["Slot"] = field(default_factory=list)
    texts: Counter = field(default_factory=Counter)
    # Duplicate pages count once, since they are no evidence that a text is constant.
    pages: set[int] = field(default_factory=set)
    size: int = 0
    linked: int = 0
    constant: set[str] = field(default_factory=set)
    # Mean characters of variable text per page, for this slot alone and for its whole subtree.
    own_weight: float = 0.0
    weight: float = 0.0
    # Content landmarks in this slot's subtree: article, main, or an h1 with variable text.
    landmarks: frozenset[str] = frozenset()

    @property
    def n_pages(self) -> int:
        """The number of distinct pages that contain this slot."""
        return len(self.pages)


class Wrapper:
    """A template induced from pages of one site, with a mapping from their nodes to its slots.

    ``known_constants`` lists (node, text) pairs identified as template from the site's other pages.
    """

    def __init__(
        self, pages: Sequence[Node], known_constants: Iterable[tuple[Node, str]] = ()
    ):
        self._root, self._slots = Slot(NodeLabel()), {}
        for page in pages:
            self._merge(self._root, page, {})
            self._count(page, identity=hash(tuple(_plain_texts(page)) or id(page)))
        for node, text in known_constants:
            self._slots[id(node)].constant.add(text)
        _classify_slot(self._root, in_article=False)

    def main_text(self, page: Node) -> str:
        """Return the main content of one of the input pages, in document order."""
        blocks = sorted(self._content(self._main_region(page)))
        return " ".join(block.text for block in blocks)

    def _merge(self, slot: Slot, node: Node, match_cache: dict) -> None:
        """Map each node to its matching slot, inserting new slots for unmatched nodes."""
        self._slots[id(node)] = slot
        alignment = _match_trees(slot, node, match_cache)[1]
        children = []
        n_consumed = 0
        for index, child in enumerate(node.children):
            if index in alignment:
                children += slot.children[n_consumed : alignment[index] + 1]
                n_consumed = alignment[index] + 1
            else:
                children.append(Slot(child.label))
            self._merge(children[-1], child, match_cache)
        slot.children[:n_consumed] = children

    def _count(self, node: Node, identity: int) -> None:
        slot = self._slots[id(node)]
        if node.blocks and (identity not in slot.pages or not slot.size):
            slot.texts.update({block.text for block in node.blocks})
            slot.size += sum(len(block.text) for block in node.blocks)
            slot.linked += sum(block.linked for block in node.blocks)
        slot.pages.add(identity)
        for child in node.children:
            self._count(child, identity)

    def _parts(self, node: Node) -> list[tuple[Node, Slot]]:
        """Return (child, slot) pairs, skipping boilerplate unless it wraps most of the page."""
        pairs = [(child, self._slots[id(child)]) for child in node.children]
        return [
            (child, slot)
            for child, slot in pairs
            if not child.label.is_furniture
            or (_may_wrap_content(slot) and 2 * slot.weight > self._root.weight)
        ]

    def _main_region(self, node: Node) -> Node:
        """Descend to the article element, or the deepest container with most of the variable text."""
        while node.tag != "article":
            parent = self._slots[id(node)]
            candidates = [
                (child, slot) for child, slot in self._parts(node) if slot.weight
            ]
            with_landmark = [
                pair for pair in candidates if pair[1].landmarks & {"article", "main"}
            ]
            if not candidates:
                break
            best, slot = max(
                with_landmark or candidates, key=lambda pair: _content_score(pair[1])
            )
            dominates = 2 * _content_score(slot) > parent.own_weight + sum(
                _content_score(s) for _, s in candidates
            )
            has_prose = any(child.tag in PROSE_TAGS for child, _ in candidates)
            if len(with_landmark) != 1 and (
                not dominates or has_prose or _is_repeated_section(slot, parent)
            ):
                break
            node = best
        return node

    def _content(self, node: Node) -> Iterator[TextBlock]:
        slot = self._slots[id(node)]
        if slot.own_weight:
            yield from (
                block for block in node.blocks if block.text not in slot.constant
            )
        for child, _ in self._parts(node):
            yield from self._content(child)


def min_template_pages(label: NodeLabel) -> int:
    """Return the minimum page count needed to classify text under this label as template."""
    return (
        MIN_PAGES_FOR_PROSE
        if label.tag in PROSE_TAGS and not label.classes
        else MIN_PAGES
    )


def _match_trees(
    slot: Slot, node: Node, match_cache: dict
) -> tuple[int, dict[int, int]]:
    """Find the largest matching of same-label nodes that preserves order and ancestry.

    Returns the size of this simple tree matching and a map from node child to slot child index.
    """
    if slot.label != node.label:
        return 0, {}
    if not slot.children or not node.children:
        return 1, {}
    if (key := (id(slot), id(node))) not in match_cache:
        slots, nodes = slot.children, node.children
        if len(slots) * len(nodes) > _TABLE_PAIRS:
            pairs = _match_long_lists(slots, nodes)
        else:
            scores = [
                [
                    _match_trees(child_slot, child, match_cache)[0]
                    for child_slot in slots
                ]
                for child in nodes
            ]
            pairs = [
                (row, column, scores[row][column])
                for row, column in _best_alignment(scores)
            ]
        alignment = {row: column for row, column, _ in pairs}
        match_cache[key] = 1 + sum(score for *_, score in pairs), alignment
    return match_cache[key]


def _match_long_lists(
    slots: list[Slot], nodes: list[Node]
) -> list[tuple[int, int, int]]:
    """Return (node index, slot index, score) for each pair in an optimal alignment.

    Subtrees with the same shape are compared only once. The lists are split where an optimal
    alignment crosses the middle (Hirschberg, 1975), so only one DP row is held at a time.
    """
    shape_ids, slots_by_label = {}, {}
    rows, columns = (
        np.array([_get_shape_id(tree, shape_ids) for tree in trees])
        for trees in (nodes, slots)
    )
    for shape, slot in zip(columns, slots):
        slots_by_label.setdefault(slot.label, {})[shape] = slot
    matches = {}
    for shape, node in dict(zip(rows, nodes)).items():
        same_label = slots_by_label.get(node.label, {})
        match_sizes = [_match_trees(slot, node, {})[0] for slot in same_label.values()]
        matches[shape] = np.array([list(same_label), match_sizes], np.int32)
    score_buffer = np.zeros(len(shape_ids), np.int32)

    def lookup_scores(row: int, columns: np.ndarray) -> np.ndarray:
        slot_shapes, match_sizes = matches[row]
        score_buffer[slot_shapes] = match_sizes
        scores, score_buffer[slot_shapes] = score_buffer[columns], 0
        return scores

    def compute_last_row(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        dp = np.zeros(len(columns) + 1, np.int32)
        for row in rows:
            dp[1:] = np.maximum.accumulate(
                np.maximum(dp[1:], dp[:-1] + lookup_scores(row, columns))
            )
        return dp

    def align(
        top: int, bottom: int, left: int, right: int
    ) -> Iterator[tuple[int, int, int]]:
        # Match the common prefix greedily, since pairing identical shapes is always optimal.
        while top < bottom and left < right and rows[top] == columns[left]:
            yield top, left, int(lookup_scores(rows[top], columns[left]))
            top, left = top + 1, left + 1
        if top == bottom or left == right:
            return
        middle = (top + bottom) // 2
        column_slice = columns[left:right]
        if middle == top:
            if (scores := lookup_scores(rows[top], column_slice)).any():
                yield top, left + int(scores.argmax()), int(scores.max())
            return
        suffix_scores = compute_last_row(rows[middle:bottom][::-1], column_slice[::-1])[
            ::-1
        ]
        split = left + int(
            np.argmax(compute_last_row(rows[top:middle], column_slice) + suffix_scores)
        )
        yield from align(top, middle, left, split)
        yield from align(middle, bottom, split, right)

    return list(align(0, len(nodes), 0, len(slots)))


def _get_shape_id(tree: Slot | Node, shape_ids: dict) -> int:
    """Return an id shared by all trees with the same structure and labels."""
    key = tree.label, *(_get_shape_id(child, shape_ids) for child in tree.children)
    return shape_ids.setdefault(key, len(shape_ids))


def _best_alignment(scores: list[list[int]]) -> list[tuple[int, int]]:
    """Return the increasing (row, column) pairs that maximize the total score."""
    n_rows, n_columns = len(scores), len(scores[0])
    dp = [[0] * (n_columns + 1) for _ in range(n_rows + 1)]
    for row in reversed(range(n_rows)):
        dp_row = dp[row]
        dp_next = dp[row + 1]
        score = scores[row]
        for column in reversed(range(n_columns)):
            dp_row[column] = max(
                dp_row[column + 1], dp_next[column], dp_next[column + 1] + score[column]
            )
    pairs, row, column = [], 0, 0
    while dp[row][column]:
        score = scores[row][column]
        if score and dp[row][column] == dp[row + 1][column + 1] + score:
            pairs.append((row, column))
            row, column = row + 1, column + 1
        elif dp[row][column] == dp[row][column + 1]:
            column += 1
        else:
            row += 1
    return pairs


def _classify_slot(slot: Slot, in_article: bool) -> None:
    """Mark the template text in a slot's subtree and compute weights from the remaining text."""
    tag = slot.label.tag
    min_count = max(min_template_pages(slot.label), CONSTANT_SHARE * slot.n_pages)
    constant = {text: count for text, count in slot.texts.items() if count >= min_count}
    constant_size = sum(len(text) * count for text, count in constant.items())
    # Articles that share a title or most paragraphs are near-duplicates, so that text is content.
    is_near_duplicate = tag == "h1" or slot.size < 2 * constant_size < 2 * slot.size
    if not (in_article and tag in PROSE_TAGS and is_near_duplicate):
        slot.constant.update(constant)
    constant_size = sum(len(text) * slot.texts[text] for text in slot.constant)
    if slot.size and slot.linked <= MAX_LINKED_SHARE * slot.size:
        slot.own_weight = slot.weight = (slot.size - constant_size) / slot.n_pages

    if tag in ("article", "main") or (tag == "h1" and slot.own_weight):
        slot.landmarks = frozenset({tag})
    for child in slot.children:
        _classify_slot(child, in_article or tag == "article")
        if not child.label.is_furniture or _may_wrap_content(child):
            slot.weight += child.weight * child.n_pages / max(slot.n_pages, 1)
            slot.landmarks |= child.landmarks


def _may_wrap_content(slot: Slot) -> bool:
    """Return whether an element labelled as boilerplate, such as a form, may wrap the content."""
    return slot.label.tag in FRAME_TAGS and bool(slot.landmarks & {"main", "h1"})


def _content_score(slot: Slot) -> float:
    """Score a container by its amount of variable text, boosted if it contains the title."""
    return slot.weight * (_TITLE_FACTOR if "h1" in slot.landmarks else 1)


def _is_repeated_section(slot: Slot, parent: Slot) -> bool:
    """Return whether a container is one of several sibling sections of the same text.

    Such siblings share a name or, if unnamed, share a shape and vary in number between pages.
    """
    same_label = [
        sibling
        for sibling in parent.children
        if sibling.weight and sibling.label == slot.label
    ]
    if slot.label.classes or slot.label.tag == "section":
        return len(same_label) > 1
    shape = {child.label for child in slot.children}
    same_shape = [
        sibling
        for sibling in same_label
        if {child.label for child in sibling.children} == shape
    ]
    return len({sibling.n_pages for sibling in same_shape}) > 1


def _plain_texts(node: Node) -> Iterator[str]:
    yield from (block.text for block in node.blocks)
    for child in node.children:
        if not child.label.is_furniture:
            yield from _plain_texts(child)
