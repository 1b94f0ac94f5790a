"""Quality rules: two fixed thresholds, followed by logistic regression on hashed n-grams.

The features of a text are the relative frequencies of its word unigrams, word bigrams and
character n-grams, hashed into a fixed-size feature space. The margin is therefore an average over
the whole text, so long and short texts with similar content get similar scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from claimloom.llm.ragged import Ragged
from claimloom.llm.statistics import COUNTS_SCHEMA, to_struct_array, compute_text_counts
from claimloom.llm.texts import (
    ngram_hashes,
    iter_text_blocks,
    make_text_udf,
    word_hashes,
)
from claimloom.llm.training import Calibration, collect_labelled_sample, sigmoid

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5

_FEATURE_BITS = 17
_WORD_GRAMS = (1, 2)
_CHARACTER_GRAMS = (2, 3)
_L2_PENALTY = 1e-4
_DESCENT_STEPS = 60
# Every Nth text is held out from training and used for calibration.
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class QualityRules:
    """Rejects documents that are too short, too repetitive, or predicted to be low quality.

    A null or empty text has zero counts and is rejected as too short. The verdict depends only on
    the full text, so duplicate rows get the same result. A text exactly at a threshold is kept.
    """

    weights: np.ndarray
    calibration: Calibration

    def verdict(self, text: Column | str) -> Column:
        """Return a struct column of the text counts, `base_failed`, `probability` and `kept`."""
        schema = (
            f"{COUNTS_SCHEMA}, base_failed boolean, probability double, kept boolean"
        )
        return make_text_udf(self._judge, schema)(text)

    def report(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the flattened `verdict` fields for each row."""
        verdicts = docs.select("doc_id", self.verdict("text").alias("verdict"))
        return verdicts.select("doc_id", "verdict.*")

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that pass the quality rules."""
        return docs.filter(self.verdict(col("text"))["kept"])

    def _judge(self, texts: Ragged) -> pa.Array:
        counts = compute_text_counts(texts)
        n_words = counts["n_words"]
        n_repeated = counts["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        )
        probability = self.calibration.probabilities(
            _compute_margins(texts, self.weights)
        )
        passed = ~failed & (probability >= MIN_PROBABILITY)
        return to_struct_array(
            counts | {"base_failed": failed, "probability": probability, "kept": passed}
        )


def train_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_bytes: int = 8 * 2**20
) -> QualityRules:
    """Train on a bounded sample from `collect_labelled_sample`; label 1 means high quality.

    If either class has fewer than two texts, training is skipped and only the fixed thresholds
    reject documents.
    """
    sample = collect_labelled_sample(docs, labels, max_rows, max_bytes).sort_by("label")
    is_positive = sample["label"].to_numpy() == 1
    sample_weights = sample["weight"].to_numpy()
    if min(is_positive.sum(), (~is_positive).sum()) < 2:
        return QualityRules(
            np.zeros(2**_FEATURE_BITS, np.float32), Calibration(np.zeros(1), 0.0)
        )
    rank_in_class = np.where(
        is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)
    )
    held_out = rank_in_class % _CALIBRATION_STRIDE == 1
    texts = sample["text"].combine_chunks()
    weights = _fit_ridge_logistic(texts.filter(~held_out), is_positive[~held_out])
    margins = [
        _compute_margins(block, weights)
        for _, block in iter_text_blocks(texts.filter(held_out))
    ]
    return QualityRules(
        weights,
        Calibration.fit(
            np.vstack(margins), is_positive[held_out], sample_weights[held_out]
        ),
    )


def _extract_features(texts: Ragged) -> Iterator[Ragged]:
    """Yield the hashed feature indices of each text, one n-gram type at a time."""
    words = word_hashes(texts)
    for n in _WORD_GRAMS:
        ngrams = ngram_hashes(words, n)
        yield ngrams.with_values(
            (ngrams.values >> (64 - _FEATURE_BITS)).astype(np.int32)
        )
    strings = [
        texts[row].tobytes().decode(errors="replace") for row in range(len(texts))
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    characters = Ragged.from_sizes(
        code_points, np.array([len(string) for string in strings], int)
    )
    for n in _CHARACTER_GRAMS:
        yield characters.with_values(
            _hash_char_ngrams(characters, n) >> (32 - _FEATURE_BITS)
        )


def _hash_char_ngrams(characters: Ragged, n: int) -> np.ndarray:
    """Return a 32-bit hash of each character and up to `n - 1` preceding ones in the same text."""
    text_starts = characters.offsets[:-1][characters.sizes > 0]
    hashes = np.zeros(len(characters.values), np.uint32)
    for _ in range(n):
        hashes = np.roll(hashes ^ (hashes >> 15), 1)
        hashes[text_starts] = n
        hashes = (hashes + characters.values) * np.uint32(0x9E3779B1)
    return hashes


def _compute_margins(texts: Ragged, weights: np.ndarray) -> np.ndarray:
    means = (
        ngrams.sums(weights[ngrams.values].astype(float)) / np.maximum(ngrams.sizes, 1)
        for ngrams in _extract_features(texts)
    )
    return sum(means)[:, None]


def _build_feature_matrix(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return a sparse feature matrix as per-text feature indices and their values."""
    indices, values = [], []
    for _, block in iter_text_blocks(texts):
        feature_groups = list(_extract_features(block))
        keys = np.concatenate([group.cells() for group in feature_groups])
        frequencies = np.concatenate(
            [group.spread(1 / np.maximum(group.sizes, 1)) for group in feature_groups]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        sizes = np.bincount(keys >> 32, minlength=len(block))
        indices.append(Ragged.from_sizes(keys.astype(np.int32), sizes))
        values.append(np.bincount(inverse, frequencies).astype(np.float32))
    return Ragged.concat(indices), np.concatenate(values)


def _fit_ridge_logistic(texts: pa.Array, is_positive: np.ndarray) -> np.ndarray:
    """Fit a class-balanced ridge logistic regression using accelerated gradient descent.

    A diagonal bound on the Hessian scales each weight's step size and penalty, as standardizing
    the features would. The frequencies of each n-gram type sum to 1, so no intercept is needed.
    """
    features, values = _build_feature_matrix(texts)
    sample_weights = np.where(
        is_positive, 0.5 / is_positive.sum(), 0.5 / (~is_positive).sum()
    )

    def sum_by_feature(per_text: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.values, values * features.spread(per_text), 2**_FEATURE_BITS
        )

    curvature = sum_by_feature(sample_weights * features.sums(values)) / 4 + _L2_PENALTY
    weights = lookahead = np.zeros(2**_FEATURE_BITS)
    for step in range(_DESCENT_STEPS):
        probabilities = sigmoid(
            features.sums(values * lookahead.astype(np.float32)[features.values])
        )
        gradient = (
            sum_by_feature(sample_weights * (probabilities - is_positive))
            + _L2_PENALTY * curvature * lookahead
        )
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights.astype(np.float32)
