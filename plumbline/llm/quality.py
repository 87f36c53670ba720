"""A positive-unlabelled (PU) quality classifier trained on trusted and unlabelled documents.

The class prior, the fraction of good text in the corpus, comes from best-bin estimation (Garg
et al., 2021). Given the prior, the negative-class risk can be estimated without negative examples,
and the model minimises the non-negative PU risk (Kiryo et al., 2017). Texts are scored by how far
their surface statistics deviate from those of trusted text, in any space-delimited language.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from plumbline.functions.columns import ColumnOrName, as_column
from plumbline.llm.arrays import (
    flatten_text_bytes,
    hash_windows,
    matrix_to_list_array,
    unique_per_row,
    row_sums,
    sigmoid,
)
from plumbline.llm.batches import apply_to_texts, select_texts_with_id, map_texts
from plumbline.llm.sampling import sample_by_hash
from plumbline.llm.words import split_at_spaces
from plumbline.sources.scratch import as_table

MIN_SCORE = 0.3
N_STATISTICS = 16

# Character classes counted per byte. All other bytes are treated as lowercase or non-ASCII letters.
_CHAR_CLASSES = {
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "pause": ".,;:",
    "outcry": "!?",
    "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
    "joiner": "\"'()-",
    "line_end": "\n",
    "space": " \t\r\v\f",
}
_LETTER = len(_CHAR_CLASSES)
_CAPITAL = list(_CHAR_CLASSES).index("capital")
_PAUSE = list(_CHAR_CLASSES).index("pause")
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                index
                for index, chars in enumerate(_CHAR_CLASSES.values())
                if chr(byte) in chars
            ),
            _LETTER,
        )
        for byte in range(256)
    ],
    np.uint8,
)

_MIN_SPREAD = 0.02
_STEPS = 400
_STEP_SIZE = 0.05
_WEIGHT_DECAY = 2e-4
# Number of gradient steps over all profiles, run after the steps on the sample.
_CORPUS_STEPS = 10


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each statistic's deviation above and below its trusted ``centre``."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: ColumnOrName = "text") -> Column:
        """Score the full text from 0 (low quality) to 1 (high). Null or blank texts score 0."""
        return apply_to_texts(
            lambda texts: self._scores(_compute_text_statistics(texts)), text, "double"
        )

    def score_profile(self, statistics: ColumnOrName = "statistics") -> Column:
        """Compute the same score from ``profile_documents`` output, without rereading the text."""

        def score(batch: pa.Array) -> pa.Array:
            return self._scores(_to_feature_matrix(batch))

        return arrow_udf(score, "double")(as_column(statistics))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Build an intercept and log-scaled deviations beyond one ``spread`` in each direction."""
        deviation = (statistics - self.centre) / self.spread
        clipped = np.maximum(np.hstack([deviation, -deviation]), 1)
        return np.column_stack([np.ones(len(statistics)), np.log(clipped)])

    def _scores(self, statistics: np.ndarray) -> pa.Array:
        has_words = statistics[:, 0] > 0
        return pa.array(has_words * sigmoid(self.features(statistics) @ self.weights))


def profile_documents(docs: DataFrame) -> DataFrame:
    """Materialize a narrow table of ``doc_id`` and ``statistics`` for rows with a non-null id."""
    profiles = map_texts(
        select_texts_with_id(docs),
        lambda ids, texts: [ids, matrix_to_list_array(_compute_text_statistics(texts))],
        "doc_id long, statistics array<float>",
    )
    return as_table(profiles)


def fit_quality(
    profiles: DataFrame, trusted: DataFrame, max_rows: int = 20_000
) -> QualityModel:
    """Fit a quality model on ``profiles``, using the ``doc_id`` values in ``trusted`` as positives.

    Training samples at most ``max_rows`` trusted and ``max_rows`` unlabelled documents. The final
    steps sum the unlabelled loss and gradient over all ``profiles``, which are also used to
    estimate the prior. Blank documents are excluded, and duplicate or unknown trusted ids have no
    effect. With fewer than two trusted documents, every non-blank text scores 0.5.
    """
    profiles = profiles.filter(col("statistics")[0] > 0)
    positive, unlabelled = (
        _to_feature_matrix(
            sample_by_hash(df, max_rows).toArrow()["statistics"].combine_chunks()
        )
        for df in (
            profiles.join(trusted.select("doc_id"), "doc_id", "left_semi"),
            profiles,
        )
    )
    zeros = np.zeros(N_STATISTICS)
    model = QualityModel(zeros, zeros + 1, np.zeros(2 * N_STATISTICS + 1), prior=0.5)
    if len(positive) < 2:
        return model

    spread = np.maximum(positive.std(axis=0), _MIN_SPREAD)
    model = replace(model, centre=np.median(positive, axis=0), spread=spread)
    # With a prior of 0.5, the risk reduces to positive-versus-unlabelled classification.
    ranker = _minimise_nnpu_risk(model, positive[::2], unlabelled, profiles)
    model = replace(model, prior=_estimate_prior(ranker, positive[1::2], profiles))
    return _minimise_nnpu_risk(model, positive, unlabelled, profiles)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score``, row by row and without a shuffle."""
    return docs.filter(model.score() >= min_score)


def _minimise_nnpu_risk(
    model: QualityModel,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    profiles: DataFrame,
) -> QualityModel:
    """Minimise the non-negative PU risk of the sigmoid loss with Adam."""
    positive = model.features(positive)
    unlabelled = model.features(unlabelled)
    weights, first_moment, second_moment = np.zeros((3, positive.shape[1]))

    def to_means(sums: np.ndarray) -> tuple[float, np.ndarray]:
        return sums[1] / sums[0], sums[2:] / sums[0]

    for step in range(1, _STEPS + _CORPUS_STEPS + 1):
        pos_score, pos_grad = to_means(_score_and_gradient_sums(positive, weights))
        unl_score, unl_grad = to_means(
            _score_and_gradient_sums(unlabelled, weights)
            if step <= _STEPS
            else _corpus_score_and_gradient_sums(
                replace(model, weights=weights), profiles
            )
        )
        neg_risk = unl_score - model.prior * pos_score
        neg_grad = unl_grad - model.prior * pos_grad
        # A negative-class risk below zero indicates overfitting, so take an ascent step on it.
        grad = neg_grad - model.prior * pos_grad if neg_risk >= 0 else -neg_grad
        grad[1:] += _WEIGHT_DECAY * weights[1:]
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9
        weights -= _STEP_SIZE * first_moment / (1 - 0.9**step) / scale
    return replace(model, weights=weights)


def _score_and_gradient_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the row count, the sum of scores and that sum's gradient in one array."""
    scores = sigmoid(features @ weights)
    return np.append([len(scores), scores.sum()], (scores * (1 - scores)) @ features)


def _corpus_score_and_gradient_sums(
    model: QualityModel, profiles: DataFrame
) -> np.ndarray:
    """Aggregate ``_score_and_gradient_sums`` over all ``profiles``, collecting one row per task."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(model.weights) + 2)
        for batch in batches:
            sums += _score_and_gradient_sums(
                model.features(_to_feature_matrix(batch["statistics"])), model.weights
            )
        yield pa.record_batch({"sums": [sums]})

    partials = (
        profiles.select("statistics")
        .mapInArrow(sum_partition, "sums array<double>")
        .collect()
    )
    return np.sum([row.sums for row in partials], axis=0)


def _estimate_prior(
    ranker: QualityModel, held_out: np.ndarray, profiles: DataFrame
) -> float:
    """Estimate the fraction of good documents in ``profiles`` by best-bin estimation.

    At a threshold that no negative reaches, the prior is the corpus pass rate over the positive
    pass rate. The threshold is chosen to minimise the upper confidence bound of this ratio.
    """
    pos_scores = sigmoid(ranker.features(held_out) @ ranker.weights)
    thresholds = np.unique(
        [0, *np.quantile(pos_scores, np.linspace(0, 0.9, 181), method="lower")]
    )

    def assign_score_bins(batch: pa.Array) -> pa.Array:
        scores = sigmoid(ranker.features(_to_feature_matrix(batch)) @ ranker.weights)
        return pa.array(np.searchsorted(thresholds, scores, side="right") - 1)

    score_bin = arrow_udf(assign_score_bins, "long")("statistics")
    counts = dict(profiles.groupBy(score_bin).count().collect())
    n_above = np.cumsum(
        [counts.get(index, 0) for index in reversed(range(len(thresholds)))]
    )[::-1]
    corpus_rate = n_above / n_above[0]
    pos_rate = (pos_scores >= thresholds[:, None]).mean(axis=1)
    error_margin = np.sqrt(np.log(40) / 2) * (
        n_above[0] ** -0.5 + len(pos_scores) ** -0.5
    )
    best_bin = np.argmin((corpus_rate + error_margin) / pos_rate)
    return float(corpus_rate[best_bin] / pos_rate[best_bin])


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute each text's log word count and character-class, word-type and repetition ratios."""
    data, offsets = flatten_text_bytes(texts)
    char_classes = _BYTE_TO_CHAR_CLASS[data]
    byte_counts = np.array(
        [
            np.bincount(part, minlength=_LETTER + 1)
            for part in np.split(char_classes, offsets[1:-1])
        ]
    )

    words = split_at_spaces(texts)
    hashes = words.hashes()
    has_next = words.remaining() > 1
    first_class = _BYTE_TO_CHAR_CLASS[words.data[words.starts]]
    last_class = _BYTE_TO_CHAR_CLASS[words.data[words.starts + words.lengths - 1]]
    word_masks = [
        first_class == _CAPITAL,
        (first_class != _LETTER) & (first_class != _CAPITAL),
        (last_class != _LETTER) & (last_class != _PAUSE),
        words.lengths <= 3,
        words.lengths > 20,
        has_next & (hashes == np.roll(hashes, -1)),
    ]
    word_counts = [row_sums(mask, words.offsets) for mask in word_masks]
    _, unique_bigram_offsets = unique_per_row(
        hash_windows(hashes, (0, 1)) * has_next, words.offsets
    )
    word_counts.append(words.counts - np.diff(unique_bigram_offsets))

    columns = [
        np.log1p(words.counts),
        byte_counts[:, :_LETTER] / np.maximum(np.diff(offsets), 1)[:, None],
        np.column_stack(word_counts) / np.maximum(words.counts, 1)[:, None],
    ]
    return np.column_stack(columns).astype(np.float32)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, N_STATISTICS)
