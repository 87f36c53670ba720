import re

import pytest

from plumbline.llm import licenses
from plumbline.llm.license_templates import NOTICES, TEMPLATES, Template
from plumbline.llm.licenses import find_licenses
from tests.llm.corpus import replace_words, prose, words
from tests.support.results import as_multiset, get_physical_plan


def test_each_template_matches_itself_without_python_udfs_or_sort_merge_join(documents):
    matches = find_licenses(
        documents(f"Note:\n{template.text.upper()}" for template in TEMPLATES)
    )
    assert not re.search(
        "Python|Arrow|Pandas|SortMergeJoin", get_physical_plan(matches)
    )
    self_matches = matches.where("doc_id = template").select(
        "label", "first_word", "similarity"
    )
    assert as_multiset(self_matches) == as_multiset(
        (template.label, 1, 1.0) for template in TEMPLATES
    )


def test_edited_notices_are_merged_across_diagonals_and_scored_by_edit_distance(
    documents,
):
    notice = [f"word{i}" for i in range(40)]
    variants = [
        replace_words(notice, {10, 25}),
        notice[:10] + ["three", "more", "words"] + notice[10:30] + notice[32:],
        replace_words(notice, set(range(3, 40, 4))),
        notice[:20],
        notice[20:] + notice[:20],
        replace_words(notice, {5}) + words(1, 50) + replace_words(notice, {6}),
    ]
    docs = documents(
        " ".join([*words(2, 7), *variant, *words(3, 7)]) for variant in variants
    )
    matches = find_licenses(
        docs, [Template("own", " ".join(notice), min_similarity=0.8)]
    )
    assert as_multiset(
        matches.select("doc_id", "first_word", "n_words", "similarity")
    ) == as_multiset(
        [(0, 7, 40, 0.95), (1, 7, 41, 0.875), (5, 7, 40, 0.975), (5, 97, 40, 0.975)]
    )


def test_contiguous_edits_match_up_to_similarity_threshold(documents):
    notice = [f"word{i}" for i in range(40)]
    variants = [
        notice[:15] + notice[23:],
        notice[:15] + words(1, 8) + notice[15:],
        replace_words(notice, set(range(6, 30, 3))),
        replace_words(notice, {10, 20}) + words(1, 4) + notice[-3:],
        notice[:15] + notice[24:],
        notice[:15] + words(1, 9) + notice[15:],
    ]
    mit = next(template for template in NOTICES if template.label == "mit")
    shortened = mit.text.replace(
        'and associated documentation files (the "Software")', ""
    )
    docs = documents([*map(" ".join, variants), shortened])
    matches = find_licenses(
        docs, [Template("own", " ".join(notice), min_similarity=0.8), mit]
    )
    assert as_multiset(
        matches.select("doc_id", "n_words", "similarity")
    ) == as_multiset(
        [(0, 32, 0.8), (1, 48, 0.8), (2, 40, 0.8), (3, 40, 0.95), (6, 43, 1 - 6 / 49)]
    )


def test_phrases_match_every_occurrence_on_word_boundaries(documents):
    texts = [
        "cc by nc CC_BY_NC",
        "under the mit, the mit license",
        "under the MİT license",
    ]
    matches = find_licenses(
        documents([*texts, "Apache License Version 20", "cc by ncé"])
    )
    assert as_multiset(matches.select("doc_id", "first_word")) == as_multiset(
        [(0, 0), (0, 3)]
    )


def test_handles_edge_cases_and_very_long_texts(documents):
    long_text = f"{prose(1, 100)} " * 2_000 + NOTICES[1].text
    docs = documents(
        [None, "", "cc by", long_text, "cc by sa"],
        [(4, "cc by sa"), (None, "cc by sa")],
    )
    matches = find_licenses(docs).select("doc_id", "label", "first_word")
    assert as_multiset(matches) == as_multiset(
        [(3, "bsd", 200_000), (4, "cc-by-sa", 0)]
    )
    assert find_licenses(documents()).isEmpty()
    assert find_licenses(docs, [Template("short", "cc by")]).isEmpty()


def test_rejects_templates_exceeding_broadcast_limit(documents, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_CHARACTERS", 100)
    with pytest.raises(ValueError):
        find_licenses(documents())
