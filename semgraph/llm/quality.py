"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over transformed length, character, word and line statistics. Its
covariance is shrunk towards the pooled covariance and a spherical one (Friedman, "Regularized
Discriminant Analysis", 1989), and factored once. Fitting is one aggregation over all labelled rows.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from semgraph.llm import arrays
from semgraph.llm.corpus import map_chunks, select_texts, clean_labels
from semgraph.llm.words import Words, ngram_hashes
from semgraph.runtime import spill

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": string.whitespace,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "words",
    "word_length",
    "line_length",
    *_BYTE_CLASSES,
    "repeated_words",
    "commonest_word",
    "stuttered_words",
    "repeated_trigrams",
    "punctuation_led_words",
    "repeated_lines",
    "unfinished_lines",
)


def score_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, sphering: float = 0.05
) -> DataFrame:
    """Fit on (``doc_id``, ``label``); return ``doc_id`` and ``score``, the probability of label 1.

    Null and conflicting labels are ignored. A null text is scored as an empty one, whose statistics
    are still finite. With labels of only one class, or none, every score is the smoothed fraction
    of label 1. Duplicate labels count once, but a label applies to every row with its id, including
    duplicate rows. Texts are never truncated, and other columns are ignored.
    """
    features = spill(compute_text_statistics(docs))
    model = Discriminant.fit(
        features.join(clean_labels(labels), "doc_id"), pooling, sphering
    )
    return model.score(features)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and its ``STATISTICS``: log-scaled sizes and arcsine square root ratios."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        values = _compute_statistics(texts).ravel()
        return [arrays.as_lists(values, len(STATISTICS) * np.arange(len(texts) + 1))]

    return map_chunks(select_texts(docs), compute, "statistics array<double>")


@dataclass(frozen=True)
class Gaussian:
    """A normal distribution, stored as its mean and the Cholesky factor of its covariance."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return -(squared Mahalanobis distance + log determinant) / 2, omitting the constant."""
        whitened = (points - self.mean).T.copy()
        for axis, row in enumerate(self.factor):
            whitened[axis] = (whitened[axis] - row[:axis] @ whitened[:axis]) / row[axis]
        return -0.5 * (whitened**2).sum(axis=0) - np.log(np.diag(self.factor)).sum()


@dataclass(frozen=True)
class Discriminant:
    """A QDA model: the prior log odds of label 1 and, if both labels were seen, their Gaussians."""

    prior: float
    classes: tuple[Gaussian, ...]

    @classmethod
    def fit(
        cls, examples: DataFrame, pooling: float, sphering: float
    ) -> "Discriminant":
        """Fit the model on rows of ``statistics`` and ``label``.

        ``pooling`` shrinks each class covariance towards the pooled covariance. ``sphering`` then
        shrinks it towards a diagonal matrix of the overall variances, which keeps it invertible.
        """
        if not (0 <= pooling <= 1 and 0 < sphering <= 1):
            raise ValueError("pooling must lie in [0, 1] and sphering in (0, 1]")
        moments = _compute_moments(examples)
        counts = moments[:, 0, 0]
        prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(prior, ())
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled = np.average(covariances, axis=0, weights=counts)
        variances = np.maximum(
            np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-4
        )
        blended = ((1 - pooling) * cov + pooling * pooled for cov in covariances)
        regularised = (
            (1 - sphering) * cov + sphering * np.diag(variances) for cov in blended
        )
        return cls(
            prior, tuple(map(Gaussian, means, map(np.linalg.cholesky, regularised)))
        )

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(points), self.prior)
        for sign, gaussian in zip((-1, 1), self.classes):
            log_odds += sign * gaussian.log_density(points)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: DataFrame) -> DataFrame:
        """Replace the ``statistics`` column with the predicted ``score``."""

        @arrow_udf("double")
        def probability(statistics: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_feature_matrix(statistics)))

        return features.withColumn("score", probability("statistics")).drop(
            "statistics"
        )


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) for each label."""
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            points = np.insert(_to_feature_matrix(batch["statistics"]), 0, 1.0, axis=1)
            for label in (0, 1):
                class_points = points[batch["label"].to_numpy() == label]
                sums[label] += class_points.T @ class_points
        yield pa.record_batch({"cell": np.arange(sums.size), "sum": sums.ravel()})

    partial_sums = examples.select("statistics", "label").mapInArrow(
        compute_partial_sums, "cell long, sum double"
    )
    totals = np.zeros(shape)
    for cell, value in partial_sums.groupBy("cell").sum("sum").collect():
        totals.flat[cell] = value
    return totals


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return arrays.from_lists(statistics)[0].reshape(-1, len(STATISTICS))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    words = Words.split(texts)
    lines = Words.split(texts, b"\n\r")
    n_words = words.counts
    n_lines = lines.counts
    hashes = words.hashes()
    content, offsets = arrays.from_binary(texts)
    n_bytes = np.diff(offsets)
    word_text_ids = arrays.run_indices(n_words)
    histograms = np.array(
        [np.bincount(t, minlength=256) for t in np.split(content, offsets[1:-1])]
    )

    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(texts))

    def count_duplicates(values: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        return count_per_text(text_ids) - count_per_text(
            text_ids[arrays.distinct_per_run(values, text_ids)[0]]
        )

    first_indices, frequencies = arrays.distinct_per_run(hashes, word_text_ids)
    max_frequency = np.ones(len(texts), np.int64)
    np.maximum.at(max_frequency, word_text_ids[first_indices], frequencies)
    bigrams = words.gram_starts(2)
    trigrams = words.gram_starts(3)
    starts_with_punctuation = _matches_characters(
        words.data, words.starts, string.punctuation
    )
    has_terminal_punctuation = _matches_characters(
        lines.data, lines.ends - 1, ".!?\"')"
    )
    word_counts = [
        n_words - count_per_text(word_text_ids[first_indices]),
        max_frequency - 1,
        count_per_text(word_text_ids[bigrams[hashes[bigrams] == hashes[bigrams + 1]]]),
        count_duplicates(ngram_hashes(hashes, 3)[trigrams], word_text_ids[trigrams]),
        count_per_text(word_text_ids[starts_with_punctuation]),
    ]
    line_counts = [
        count_duplicates(lines.hashes(), arrays.run_indices(n_lines)),
        arrays.run_sums(~has_terminal_punctuation, lines.offsets),
    ]
    sizes = [n_words, n_bytes / (n_words + 1), n_words / (n_lines + 1)]
    ratios = [
        *(
            histograms[:, [*chars.encode()]].sum(1) / (n_bytes + 1)
            for chars in _BYTE_CLASSES.values()
        ),
        *(count / (n_words + 1) for count in word_counts),
        *(count / (n_lines + 1) for count in line_counts),
    ]
    return np.column_stack([*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))])


def _matches_characters(
    data: bytes, positions: np.ndarray, characters: str
) -> np.ndarray:
    return np.isin(np.arange(256), [*characters.encode()])[
        np.frombuffer(data, np.uint8)[positions]
    ]
