"""A toxicity classifier that is robust to insults obfuscated by spacing, splitting or padding.

Texts are split into fragments: single words, and rejoined sequences such as ``f o o l`` or
``fo*ol``. An SVM with a subsequence kernel scores each fragment. Training uses multiple-instance
learning, representing each labelled sentence by its most toxic fragment (Andrews et al., 2002).
A text's positive margins are summed, so no amount of harmless fragments can dilute them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from plumbline.functions.columns import ColumnOrName
from plumbline.llm.arrays import hash_windows, sigmoid
from plumbline.llm.batches import apply_to_texts, map_rows
from plumbline.llm.fragments import FRAGMENT_BYTES, Fragments
from plumbline.llm.sampling import sample_texts
from plumbline.llm.string_kernel import KernelMachine, Landmarks
from plumbline.llm.words import hash_spans

TOXICITY_THRESHOLD = 0.5

# A word above this margin may be part of an insult, so it is also scored joined to each neighbour.
_SUSPICIOUS_MARGIN = -0.7
# Margin penalty for joined word pairs, since two harmless words may spell an insult by chance.
_GAP_PENALTY = 0.5
# Maps margins of -1 and 1 to scores of 0.02 and 0.98.
_SIGMOID_SCALE = 4
# Each unit of allowance must fix errors on this fraction of the training texts, plus one text.
_ALLOWANCE_COST = 0.002
# A text with this many fragments gets half the allowance; a single sentence gets almost none.
_HALF_ALLOWANCE_FRAGMENTS = 150
_FRAGMENT_CACHE_SIZE = 2**20
# Later training rounds rescore only this many top-scoring fragments, plus the toxic candidates.
_MAX_TRACKED_FRAGMENTS = 30_000
# Prefix lengths used as stems, so that inflected forms count as one word.
_STEM_BYTES = (4, 5, 6, 7, 9, FRAGMENT_BYTES)
_SENTENCE_END = r"\n|[.!?]+\s+"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sample size limits and training hyperparameters.

    At most ``max_texts`` clean texts totalling ``max_bytes`` are sampled, and half as much toxic
    text. Each of the ``rounds`` adds the top ``hard_fragments`` clean fragments as hard negatives.
    The ``disguised_insults`` most frequent insults are augmented by inserting a character.
    """

    max_texts: int = 3_000
    max_bytes: int = 6 * 2**20
    landmarks: int = 768
    rounds: int = 3
    hard_fragments: int = 1_500
    disguised_insults: int = 100
    cost: float = 10.0


class ToxicityModel:
    """Classifies a text as toxic if its pooled margin exceeds the length-scaled ``allowance``.

    The allowance is 0 unless some insults are also harmless words, which long texts contain by
    chance. If ``machine`` is None, every text scores 0.
    """

    def __init__(self, machine: KernelMachine | None, allowance: float = 0.0):
        self.machine = machine
        self.allowance = allowance
        self._memo = None

    def score(self, text: ColumnOrName = "text") -> Column:
        """Score each text from 0 to 1, without truncation. Nulls and texts with no words get 0."""
        return apply_to_texts(
            lambda texts: pa.array(self.scores(texts)), text, "double"
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each text in a batch."""
        if self.machine is None:
            return np.zeros(len(texts))
        fragments = Fragments.of(texts)
        margins = self._margins(fragments)

        borderline_words = fragments.word[
            (margins > _SUSPICIOUS_MARGIN) & (margins < 0)
        ]
        pair_starts = np.union1d(
            borderline_words[borderline_words > 0] - 1, borderline_words
        )
        pair_starts = pair_starts[fragments.words.remaining()[pair_starts] > 1]
        pairs = Fragments.between(fragments.words, pair_starts, pair_starts + 1)
        margins = np.append(margins, self._margins(pairs) - _GAP_PENALTY)
        pooled, length_factors = _pool_margins(
            margins, np.append(fragments.text, pairs.text), len(texts)
        )
        return sigmoid(_SIGMOID_SCALE * (pooled - length_factors * self.allowance))

    def _margins(self, fragments: Fragments) -> np.ndarray:
        """Return fragment margins, using a fixed-size per-task cache since most fragments recur."""
        if self._memo is None:
            self._memo = np.zeros(_FRAGMENT_CACHE_SIZE, np.uint64), np.zeros(
                _FRAGMENT_CACHE_SIZE
            )
        cached_hashes, cached_margins = self._memo
        hashes = fragments.hashes()
        slots = hashes.view(np.int64) & (_FRAGMENT_CACHE_SIZE - 1)
        margins = cached_margins[slots]
        misses = np.flatnonzero(cached_hashes[slots] != hashes)
        _, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        margins[misses] = self.machine.margins(fragments.strings(misses[first_idx]))[
            inverse
        ]
        cached_hashes[slots[misses]], cached_margins[slots[misses]] = (
            hashes[misses],
            margins[misses],
        )
        return margins


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of the ``docs`` found in ``labels`` (``doc_id``, ``toxic``).

    A labelled text may have one or more sentences. All sentences of a clean text are negatives. In
    a toxic text, the positives are the sentences with a word stem typical of toxic texts, falling
    back to the likeliest one. Null labels and ids are ignored, and texts are deduplicated. Unless
    both classes have a text with words, the model scores everything 0.
    """

    def fit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        texts_by_label = [], []
        for is_toxic, text in rows:
            texts_by_label[is_toxic].append(text)
        clean, toxic = (pa.array(texts, pa.string()) for texts in texts_by_label)
        model = fit_on_texts(toxic, clean, training)
        if svm := model.machine:
            yield svm.codes.tolist(), svm.weights.tolist(), svm.bias, model.allowance

    def sample_class(label: int, divisor: int) -> DataFrame:
        ids_df = labels.filter(col("toxic").cast("int") == label)
        texts_df = sample_texts(
            docs, ids_df, training.max_texts // divisor, training.max_bytes // divisor
        )
        return texts_df.withColumn("toxic", lit(label))

    # Fit in a task rather than on the driver: training needs many times the sample's size in memory.
    sample_df = (
        sample_class(1, divisor=2).union(sample_class(0, divisor=1)).repartition(1)
    )
    sorted_df = sample_df.sortWithinPartitions("doc_id", "text").select("toxic", "text")
    schema = "codes array<long>, weights array<float>, bias double, allowance double"
    model_rows = map_rows(sorted_df, fit_partition, schema).collect()
    if not model_rows:
        return ToxicityModel(None)
    ((codes, weights, bias, allowance),) = model_rows
    return ToxicityModel(KernelMachine(codes, weights, bias), allowance)


def fit_on_texts(
    toxic: pa.Array,
    clean: pa.Array,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on an in-memory sample. See ``fit_toxicity`` for details."""
    toxic, clean = toxic.unique(), clean.unique()
    sentences = pc.split_pattern_regex(pa.concat_arrays([toxic, clean]), _SENTENCE_END)
    fragments = Fragments.of(sentences.flatten())
    sentence_ids = fragments.text
    text_ids = sentences.value_parent_indices().to_numpy()[sentence_ids]
    in_toxic = text_ids < len(toxic)
    if in_toxic.all() or not in_toxic.any():
        return ToxicityModel(None)

    _, first_idx, vocab_ids = np.unique(
        fragments.hashes(), return_index=True, return_inverse=True
    )
    llr = _stem_log_likelihood_ratios(
        fragments, first_idx, vocab_ids, text_ids, in_toxic
    )
    max_llr = np.zeros(len(toxic))
    np.maximum.at(max_llr, text_ids[in_toxic], llr[vocab_ids[in_toxic]])
    # At this vocabulary size, no fragment is likely to reach this log-likelihood ratio by chance.
    significant_llr = np.log(len(first_idx))
    thresholds = np.clip(
        max_llr, min(np.median(max_llr), significant_llr) / 2, significant_llr
    )
    candidates = np.flatnonzero(in_toxic)[
        llr[vocab_ids[in_toxic]] >= thresholds[text_ids[in_toxic]]
    ]
    if not len(candidates):
        return ToxicityModel(None)

    clean_counts = np.bincount(vocab_ids[~in_toxic], minlength=len(first_idx))
    svm, margins = _train(
        fragments.strings(first_idx),
        sentence_ids[candidates],
        vocab_ids[candidates],
        llr,
        clean_counts,
        training,
    )
    pooled, length_factors = _pool_margins(
        margins[vocab_ids], text_ids, len(toxic) + len(clean)
    )
    thresholds = pooled / np.maximum(length_factors, 1e-9)
    return ToxicityModel(
        svm, _fit_allowance(thresholds[: len(toxic)], thresholds[len(toxic) :])
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_score: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``max_score``. Scoring is per row, with no shuffle."""
    return docs.filter(model.score() < max_score)


def _stem_log_likelihood_ratios(
    fragments: Fragments,
    first_idx: np.ndarray,
    vocab_ids: np.ndarray,
    text_ids: np.ndarray,
    in_toxic: np.ndarray,
) -> np.ndarray:
    """Return each vocabulary entry's highest toxicity log-likelihood ratio across its stems.

    Occurrences are deduplicated per text and per context (the neighbours on either side), so a
    passage copied across many toxic texts is no stronger evidence than one that appears once.
    """
    contexts = np.roll(hash_windows(fragments.hashes(), (0, 1, 2)), 1)
    deduped_idx = np.unique(contexts ^ in_toxic, return_index=True)[1]
    n_texts = text_ids.max() + 1
    n_toxic = text_ids[in_toxic].max() + 1
    toxic_prior = in_toxic[deduped_idx].mean()
    # Compare a stem that is 100 times as frequent in toxic text against a neutral stem.
    toxic_posterior = 100 * toxic_prior / (99 * toxic_prior + 1)
    llr_by_label = np.log(
        [(1 - toxic_posterior) / (1 - toxic_prior), toxic_posterior / toxic_prior]
    )

    pair_keys = np.sort(vocab_ids[deduped_idx] * n_texts + text_ids[deduped_idx])
    pair_vocab_ids, pair_text_ids = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], n_texts
    )
    vocab_llr = np.bincount(
        pair_vocab_ids,
        llr_by_label[(pair_text_ids < n_toxic).astype(int)],
        len(first_idx),
    )

    max_llr = np.full(len(first_idx), -np.inf)
    for stem_length in _STEM_BYTES:
        lengths = np.minimum(fragments.lengths[first_idx], stem_length)
        stem_hashes = hash_spans(
            fragments.words.data, fragments.starts[first_idx], lengths
        )
        stem_ids = np.unique(stem_hashes, return_inverse=True)[1]
        max_llr = np.maximum(max_llr, np.bincount(stem_ids, vocab_llr)[stem_ids])
    return max_llr


def _train(
    vocabulary: pa.Array,
    sentence_ids: np.ndarray,
    vocab_ids: np.ndarray,
    margins: np.ndarray,
    clean_counts: np.ndarray,
    training: ToxicityTrainingConfig,
) -> tuple[KernelMachine, np.ndarray]:
    """Alternate between selecting each sentence's most toxic fragment and refitting the SVM.

    ``sentence_ids`` and ``vocab_ids`` list the candidate fragments of toxic sentences. For each
    vocabulary entry, ``margins`` is an initial estimate and ``clean_counts`` its count in clean text.
    """
    clean_ids = np.flatnonzero(clean_counts)
    tracked_ids = np.arange(len(margins))
    margins = margins.copy()
    negatives = clean_ids[
        np.argsort(-clean_counts[clean_ids], kind="stable")[: training.hard_fragments]
    ]
    for _ in range(training.rounds):
        order = np.lexsort([-margins[vocab_ids], sentence_ids])
        top_per_sentence = vocab_ids[
            order[np.diff(sentence_ids[order], prepend=-1) > 0]
        ]
        positives, n_sentences = np.unique(top_per_sentence, return_counts=True)
        hard_negatives = clean_ids[
            np.argsort(-margins[clean_ids], kind="stable")[: training.hard_fragments]
        ]
        negatives = np.union1d(negatives, hard_negatives)

        top_positives = positives[
            np.argsort(-n_sentences, kind="stable")[: 2 * training.landmarks // 3]
        ]
        landmarks = np.union1d(
            top_positives, hard_negatives[: training.landmarks - len(top_positives)]
        )
        variants = _obfuscate_insults(
            vocabulary.take(top_positives[: training.disguised_insults])
        )
        svm = Landmarks(vocabulary.take(landmarks)).fit(
            pa.concat_arrays(
                [variants, vocabulary.take(np.append(positives, negatives))]
            ),
            signs=np.repeat([1, -1], [len(variants) + len(positives), len(negatives)]),
            costs=training.cost
            * np.sqrt([*[0.1] * len(variants), *n_sentences, *clean_counts[negatives]]),
        )
        margins[tracked_ids] = svm.margins(vocabulary.take(tracked_ids))
        tracked_ids = np.union1d(
            vocab_ids, np.argsort(-margins)[:_MAX_TRACKED_FRAGMENTS]
        )
    return svm, margins


def _pool_margins(
    margins: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sum of positive margins (max margin if none) and allowance fraction."""
    max_margins = np.full(n_texts, -np.inf)
    n_fragments = np.bincount(text_ids, minlength=n_texts)
    np.maximum.at(max_margins, text_ids, margins)
    pooled = np.minimum(max_margins, 0) + np.bincount(
        text_ids, np.maximum(margins, 0), n_texts
    )
    return pooled, n_fragments / (n_fragments + _HALF_ALLOWANCE_FRAGMENTS)


def _fit_allowance(toxic: np.ndarray, clean: np.ndarray) -> float:
    """Return the allowance minimizing penalized errors, given the one each text needs to pass."""
    candidates = np.append(0, 1.001 * clean[clean > 0])
    errors = (toxic < candidates[:, None]).sum(axis=1) + (
        clean >= candidates[:, None]
    ).sum(axis=1)
    penalty = _ALLOWANCE_COST * (len(toxic) + len(clean)) + 1
    return float(candidates[np.argmin(errors + penalty * candidates)])


def _obfuscate_insults(insults: pa.Array) -> pa.Array:
    """Return one variant per interior position of each insult, with a non-word byte inserted."""
    variants = [
        insult[:position] + b"\x01" + insult[position:]
        for insult in insults.to_pylist()
        for position in range(1, len(insult))
    ]
    return pa.array(variants, insults.type)
