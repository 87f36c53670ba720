"""Synthetic text for the corpus tests."""

import random

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta vö we xi yo zu".split()

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "score kept component_id bucket words count id host block position label".split()
)


def words(seed, count):
    """Generate random words; different seeds are unlikely to share a long n-gram."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed, count=80):
    """Generate ``count`` random words grouped into sentences."""
    rng = random.Random(seed)
    remaining = words(seed, count)
    sentences = []
    while remaining:
        sentence = [
            remaining.pop() for _ in range(min(rng.randint(4, 16), len(remaining)))
        ]
        sentences.append(" ".join(sentence).capitalize() + ".")
    return " ".join(sentences)


def replace_words(original, positions, prefix="other"):
    """Return a copy of ``original`` with the words at ``positions`` replaced by placeholders."""
    return [
        f"{prefix}{i}" if i in positions else word for i, word in enumerate(original)
    ]


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
