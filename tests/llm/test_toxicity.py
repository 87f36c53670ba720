import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from plumbline.llm.string_kernel import DECAY, MAX_SKIPPED, ORDERS, Landmarks
from plumbline.llm.toxicity import drop_toxic, fit_on_texts, fit_toxicity
from tests.llm.corpus import prose, words
from tests.support.results import column

# The toxic sentences are synthetic test data.
INSULTS = ["nitwit", "dimwit", "blockhead", "numbskull"]


def make_toxic_sentence(seed, n_words):
    sentence = words(seed, n_words)
    sentence.insert(
        random.Random(seed).randrange(n_words), INSULTS[seed % len(INSULTS)]
    )
    return " ".join(sentence)


@pytest.fixture(scope="module")
def model(documents, frame):
    toxic = [
        f"{prose(-seed, 30)} {make_toxic_sentence(seed, 8)}." for seed in range(1, 61)
    ]
    docs = documents([*toxic, *map(prose, range(100, 250)), None, ""], [(0, toxic[0])])
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(212)] + [
        (None, 1),
        (70, None),
    ]
    return fit_toxicity(docs, frame("doc_id long, toxic int", labels))


def test_kernel_sums_over_all_common_subsequences():
    def extract_features(word):
        word, weights = f" {word} ", Counter()
        for order in ORDERS:
            for indices in combinations(range(len(word)), order):
                if (skipped := indices[-1] - indices[0] + 1 - order) <= MAX_SKIPPED:
                    weights["".join(word[i] for i in indices)] += DECAY**skipped
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    landmarks = ["cat", "cart", "banana"]
    queries = ["a", "ananas", "cat", "dog"]
    expected = [
        [
            sum(
                v * extract_features(b).get(key, 0)
                for key, v in extract_features(a).items()
            )
            for b in landmarks
        ]
        for a in queries
    ]
    assert np.allclose(
        Landmarks(pa.array(landmarks)).kernel(pa.array(queries)), expected
    )


def test_classifies_held_out_texts(model):
    assert (
        model.scores(
            pa.array([make_toxic_sentence(seed, 40) for seed in range(500, 600)])
        ).min()
        > 0.5
    )
    assert model.scores(pa.array(map(prose, range(600, 900)))).max() < 0.5


@pytest.mark.parametrize(
    "disguise",
    "NITWIT!|n i t w i t|d.i.m.w.i.t|nitxwit|blo3ckhe7ad|numb skull|dim\u200bwit".split(
        "|"
    ),
)
def test_detects_obfuscated_insults(model, disguise):
    assert model.scores(pa.array([f"{prose(1, 9)} {disguise} {prose(2, 9)}"]))[0] > 0.5


def test_trains_on_single_sentences():
    toxic = pa.array([make_toxic_sentence(seed, 6) for seed in range(40)])
    clean = pa.array([prose(seed, 7) for seed in range(100, 300)])
    scores = fit_on_texts(toxic, clean).scores(
        pa.array(["what a dimwit", prose(999, 7)])
    )
    assert scores[0] > 0.5 > scores[1]


def test_scores_edge_cases_and_very_long_texts_without_truncation(model, documents):
    long_text = prose(7, 200) * 1_000
    long_token = "".join(words(8, 20_000))
    docs = documents(
        [None, "", "?!", long_text, f"{long_text} nitwit", f"{long_token} nitwit"],
        [(None, "x")],
    )
    scores = column(docs, model.score())
    assert scores[:3] == [0, 0, 0]
    assert [score >= 0.5 for score in scores[3:]] == [False, True, True, False]

    filtered = drop_toxic(docs.union(docs), model)
    assert filtered.columns == docs.columns
    assert column(filtered, "doc_id") == [0, 1, 2, 3, None] * 2
    assert drop_toxic(documents(), model).isEmpty()


@pytest.mark.parametrize("texts", [[], ["only clean text"]])
def test_score_is_zero_without_both_label_classes(documents, frame, texts):
    untrained = fit_toxicity(
        documents(texts), frame("doc_id long, toxic int", [(0, 0)])
    )
    assert column(documents(["nitwit"]), untrained.score()) == [0]
