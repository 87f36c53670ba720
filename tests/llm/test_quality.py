import pytest

from plumbline.llm.quality import drop_low_quality, fit_quality, profile_documents
from plumbline.llm.sampling import sample_by_hash
from tests.llm.corpus import prose, words
from tests.support.results import column

# Generators of synthetic low-quality text.
JUNK_GENERATORS = [
    lambda seed: " | ".join(words(seed, 60)),
    lambda seed: "!! ".join(words(seed, 60)).upper(),
    lambda seed: " ".join(words(seed, 3) * 30),
    lambda seed: " ".join(str(seed * i) for i in range(60)),
]


def junk(seed):
    return JUNK_GENERATORS[seed % len(JUNK_GENERATORS)](seed)


def fit_model(documents, frame, n_good, n_junk, **options):
    texts = [prose(seed, 40 + seed % 90) for seed in range(n_good)] + [
        *map(junk, range(n_junk))
    ]
    trusted_ids = frame("doc_id long", [*range(200), 0, None, -5])
    return fit_quality(
        profile_documents(documents([*texts, None, ""])), trusted_ids, **options
    )


@pytest.mark.parametrize("n_good, n_junk", [(900, 100), (400, 600)])
def test_estimates_prior_and_detects_junk_without_negative_labels(
    documents, frame, n_good, n_junk
):
    model = fit_model(documents, frame, n_good, n_junk, max_rows=800)
    assert model.prior == pytest.approx(n_good / 1_000, abs=0.04)

    held_out_seeds = range(5_000, 5_200)
    docs = documents([*map(prose, held_out_seeds), *map(junk, held_out_seeds)])
    scores = column(docs, model.score())
    assert sum(score >= 0.3 for score in scores[:200]) >= 198
    assert sum(score >= 0.3 for score in scores[200:]) <= 2
    profile_scores = column(
        profile_documents(docs).sort("doc_id"), model.score_profile()
    )
    assert profile_scores == pytest.approx(scores)


def test_junk_missing_from_sample_is_learned_from_full_corpus(documents, frame):
    sampled_ids = set(
        column(sample_by_hash(frame("doc_id long", range(1_000)), 300), "doc_id")
    )
    junk_ids = set(
        [doc_id for doc_id in range(200, 1_000) if doc_id not in sampled_ids][:150]
    )
    texts = [
        JUNK_GENERATORS[1](seed) if seed in junk_ids else prose(seed)
        for seed in range(1_000)
    ]
    trusted_ids = frame("doc_id long", range(200))
    model = fit_quality(profile_documents(documents(texts)), trusted_ids, max_rows=300)
    good_score, junk_score = column(
        documents([prose(5_000), JUNK_GENERATORS[1](5_000)]), model.score()
    )
    assert good_score >= 0.3 > junk_score


def test_scores_edge_cases_and_very_long_texts_without_truncation(documents, frame):
    model = fit_model(documents, frame, 400, 100)
    junk_with_clean_prefix = prose(1, 2_000) + f" {junk(0)}" * 3_000
    docs = documents(
        [None, "", " \n", junk_with_clean_prefix, prose(2, 200_000)],
        [(None, prose(3))] * 2,
    )
    assert column(docs, model.score())[:3] == [0, 0, 0]

    filtered = drop_low_quality(docs, model)
    assert filtered.columns == docs.columns
    assert column(filtered, "doc_id") == [4, None, None]
    assert drop_low_quality(documents(), model).isEmpty()


def test_clean_corpus_is_fully_retained(documents, frame):
    model = fit_model(documents, frame, 500, 0)
    assert drop_low_quality(documents(map(prose, range(500))), model).count() == 500


@pytest.mark.parametrize("texts", [[], ["one text", "another"]])
def test_score_is_neutral_without_trusted_documents(documents, frame, texts):
    model = fit_quality(profile_documents(documents(texts)), frame("doc_id long"))
    assert column(documents(["some words", None]), model.score()) == [0.5, 0]
