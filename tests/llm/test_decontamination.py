import random
from itertools import combinations

import pytest

from plumbline.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpus import replace_words, words
from tests.support.results import as_multiset, column


@pytest.fixture
def benchmark_of(cluttered):
    return lambda items: cluttered("item_id long, text string", items)


def overlaps(doc_words, item_words):
    """Check by brute force whether any pair of 13-grams matches in at least 11 positions."""
    return any(
        sum(a == b for a, b in zip(doc_words[i : i + 13], item_words[j : j + 13])) >= 11
        for i in range(len(doc_words) - 12)
        for j in range(len(item_words) - 12)
    )


@pytest.mark.usefixtures("many_partitions")
def test_find_overlaps_matches_brute_force(documents, benchmark_of):
    rng = random.Random(1)
    items = [words(1, 13), words(2, 30), words(3, 150)]
    passages = [
        replace_words(items[0], positions) for positions in combinations(range(13), 2)
    ]
    for item in rng.choices(items, k=60):
        excerpt = item[rng.randrange(len(item) - 12) :][:24]
        passages.append(
            replace_words(excerpt, rng.sample(range(len(excerpt)), rng.randint(2, 8)))
        )
    texts = [
        words(n + 9, n % 70) + passage + words(n + 500, n % 3)
        for n, passage in enumerate(passages)
    ]

    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if overlaps(text, item)
    }
    assert 78 < len(expected) < len(texts)
    benchmark_df = benchmark_of(enumerate(map(" ".join, items)))
    overlaps_df = find_overlaps(documents(map(" ".join, texts)), benchmark_df)
    assert set(overlaps_df.select("doc_id", "item_id").collect()) == expected


def test_long_passage_at_end_of_long_document_yields_single_overlap(
    documents, benchmark_of
):
    item = words(1, 300)
    text = (
        " ".join(words(2, 250_000))
        + "\n“"
        + ", ".join(replace_words(item, {99, 200})).upper()
        + "”"
    )
    overlaps_df = find_overlaps(documents([text]), benchmark_of([(7, " ".join(item))]))
    assert overlaps_df.collect() == [(0, 7, 250_000, 0, 300)]


def test_handles_short_items_and_edge_case_rows(documents, benchmark_of):
    item_words = words(1, 9)
    item_text = " ".join(words(1, 9))
    items = [
        (0, item_text),
        (0, item_text),
        (1, "the end"),
        (2, None),
        (3, ""),
        (None, "a b c d e f g"),
    ]
    texts = [
        f"so {item_text}",
        " ".join(replace_words(item_words, {8})),
        "the end",
        None,
        "",
        "a b c d e f g",
    ]
    texts += [" ".join(item_words[:5]), " ".join(item_words[5:])]
    docs_df = documents(texts, [(0, texts[0]), (None, item_text)])
    benchmark_df = benchmark_of(items)

    contaminated = [(doc_id, True, 1, 9) for doc_id in (0, 0, 1)]
    clean = [(doc_id, False, 0, 0) for doc_id in range(2, 8)]
    assert as_multiset(flag_contaminated(docs_df, benchmark_df)) == as_multiset(
        contaminated + clean
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, sorted(column(clean_df, "doc_id"))) == (
        docs_df.columns,
        [*range(2, 8)],
    )


def test_short_items_match_with_at_most_one_substitution(documents, benchmark_of):
    items = {size: words(size, size) for size in range(7, 13)}
    cases = [
        (size, positions)
        for size in items
        for n in range(3)
        for positions in combinations(range(size), n)
    ]
    texts = [
        words(n + 99, n % 70)
        + replace_words(items[size], positions)
        + words(n + 999, n % 3)
        for n, (size, positions) in enumerate(cases)
    ]
    benchmark_df = benchmark_of((size, " ".join(item)) for size, item in items.items())
    assert as_multiset(
        find_overlaps(documents(map(" ".join, texts)), benchmark_df)
    ) == as_multiset(
        (n, size, n % 70, 0, size)
        for n, (size, positions) in enumerate(cases)
        if len(positions) < 2
    )


def test_handles_empty_tables(documents, benchmark_of):
    text = " ".join(words(1, 20))
    assert flag_contaminated(documents(), benchmark_of([(0, text)])).isEmpty()
    assert flag_contaminated(documents([text]), benchmark_of([])).collect() == [
        (0, False, 0, 0)
    ]


@pytest.mark.parametrize("masks", [("1111111",), ("0111",), ("1x1",), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError):
        SpacedSeeds(masks=masks)
