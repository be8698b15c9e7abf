"""A linear toxicity classifier over hashed character n-grams, applied to sliding windows of a text.

Inflected or compound insults have many forms, each too rare to learn as a word feature. The forms share a stem, so its
n-grams pool their signal. Scoring per window prevents a long text from diluting a toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, xxhash64

from chainmart.llm.corpus import fold_case, batch_by_bytes, apply_text_udf, text_bytes

MAX_NGRAMS = 10_000
WINDOW_BYTES = 800

_NGRAM_LENGTHS = np.arange(4, 9)[:, None]
# Shifting the multipliers excludes bytes beyond an n-gram's length from its hash.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15) << (64 - 8 * _NGRAM_LENGTHS).astype(
    np.uint64
)
_SEPARATORS_TO_SPACES = bytes.maketrans(
    (punctuation + whitespace).encode(), b" " * len(punctuation + whitespace)
)
_HASH_FILTER_BITS = 18
_CHUNK_BYTES = 1 << 19
_MIN_RATIO = 4
_STANDARD_ERRORS = 2.5
_SHORT_TEXT_BYTES = 3 * WINDOW_BYTES
_TRAINING_STEPS = 1000
_MOMENTUM = 0.98
_L2_PENALTY = 0.5


class ToxicityScorer:
    """A linear model with sorted n-gram hashes (`grams`), their positive `weights`, and a log-odds `bias`."""

    def __init__(self, grams: np.ndarray, weights: np.ndarray, bias: float = 0.0):
        self.grams = grams
        self.weights = weights
        self.bias = bias
        self._sieve = np.zeros(1 << _HASH_FILTER_BITS, bool)
        self._sieve[_bucket_indices(grams)] = True

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_ngrams: int = MAX_NGRAMS
    ) -> ToxicityScorer | None:
        """Train on a bounded sample with ``text`` and ``toxic`` columns. Return None if no n-gram predicts toxicity.

        A toxic text may be only partly abusive, so each text is represented by its window with the most toxic n-grams.
        """
        ngrams = _select_toxic_ngrams(labelled, max_ngrams)
        if not len(ngrams):
            return None
        unweighted = cls(ngrams, np.ones(len(ngrams)))
        features = apply_text_udf(
            lambda text: np.unique(unweighted.worst_window(text), return_counts=True),
            "grams array<long>, counts array<long>",
        )
        rows = labelled.select(
            xxhash64("text", "toxic").alias("order"), "toxic", features.alias("window")
        )
        rows = rows.select("order", "toxic", "window.*").toArrow().sort_by("order")
        entries = (
            pc.list_parent_indices(rows["grams"]),
            pc.list_flatten(rows["grams"]),
            pc.list_flatten(rows["counts"]),
        )
        weights, bias = _fit_logistic(
            *(part.to_numpy() for part in entries),
            rows["toxic"].to_numpy(),
            len(ngrams),
        )
        return (
            cls(ngrams[weights > 0], weights[weights > 0], bias)
            if weights.any()
            else None
        )

    def worst_window(self, text: bytes) -> np.ndarray:
        """Return the index in `grams` of each n-gram in the window with the most matches."""
        word_offsets, ngram_ids = self._occurrences(text)
        if not len(ngram_ids):
            return ngram_ids
        counts = _window_sums(word_offsets, np.ones_like(ngram_ids))
        return ngram_ids[counts.argmax() :][: counts.max()]

    def objects_to(self, text: bytes) -> bool:
        """Return whether any window is more likely toxic than not.

        Requires at least two matching words, or three in a long text, where two can co-occur by chance.
        """
        word_offsets, ngram_ids = self._occurrences(text)
        if not len(ngram_ids):
            return False
        starts, word_ids = np.unique(word_offsets, return_inverse=True)
        threshold = max(-self.bias, 0)
        min_words = 2 if len(text) <= _SHORT_TEXT_BYTES else 3
        scores = np.bincount(word_ids, self.weights[ngram_ids]).clip(
            max=threshold / (min_words - 0.5)
        )
        return bool(_window_sums(starts, scores).max() > threshold)

    def _occurrences(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offset and index in `grams` of each matching n-gram, sorted by word offset."""
        text = b" %b " % _normalize_text(text)
        matches = []
        for start in range(0, len(text), _CHUNK_BYTES):
            hashes = _hash_ngrams(text[start : start + _CHUNK_BYTES + 8])[
                :, :_CHUNK_BYTES
            ]
            candidates = np.flatnonzero(self._sieve.take(_bucket_indices(hashes)))
            ngram_ids = self.grams.searchsorted(
                candidate_hashes := hashes.take(candidates)
            )
            is_match = self.grams.take(ngram_ids, mode="clip") == candidate_hashes
            matches.append(
                (start + candidates[is_match] % hashes.shape[1], ngram_ids[is_match])
            )
        offsets, ngram_ids = map(np.concatenate, zip(*matches))
        if not len(ngram_ids):
            return offsets, ngram_ids
        spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
        word_offsets = spaces[spaces.searchsorted(offsets, "right") - 1]
        order = word_offsets.argsort(kind="stable")
        return word_offsets[order], ngram_ids[order]


def _window_sums(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum `values` over the window of `WINDOW_BYTES` starting at each of their sorted `offsets`."""
    prefix_sums = np.append(0, np.cumsum(values))
    return prefix_sums[offsets.searchsorted(offsets + WINDOW_BYTES)] - prefix_sums[:-1]


def _normalize_text(text: bytes) -> bytes:
    return fold_case(text).translate(_SEPARATORS_TO_SPACES)


def _hash_ngrams(text: bytes) -> np.ndarray:
    """Return n-gram hashes with one row per n-gram length and one column per byte offset."""
    return (
        np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,)).copy()
        * _HASH_MULTIPLIERS
    )


def _bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _HASH_FILTER_BITS)).view(np.int64)


def _count_word_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and counts over a text's distinct words, each padded with a space on both sides."""
    words = b" %b " % b" ".join(set(_normalize_text(text).split()))
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20)
    offsets = np.arange(len(words) - 1)
    max_lengths = spaces[spaces.searchsorted(offsets, "right")] + 1 - offsets
    return np.unique(
        _hash_ngrams(words)[:, :-1][_NGRAM_LENGTHS <= max_lengths], return_counts=True
    )


def _count_ngrams_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's toxic count, non-toxic count and toxic document frequency per sub-batch of texts."""
    for batch in batches:
        for is_toxic in (True, False):
            texts = batch["data"].filter(pc.equal(batch["toxic"], is_toxic))
            for sub_batch in batch_by_bytes(
                (text.as_py() for text in texts), _CHUNK_BYTES
            ):
                hashes, counts = map(
                    np.concatenate, zip(*map(_count_word_ngrams, sub_batch))
                )
                ngrams, inverse, doc_freqs = np.unique(
                    hashes.view(np.int64), return_inverse=True, return_counts=True
                )
                totals = np.bincount(inverse, counts).astype(np.int64)
                columns = [
                    ngrams,
                    totals * is_toxic,
                    totals * (not is_toxic),
                    doc_freqs * is_toxic,
                ]
                yield pa.record_batch(columns, ["gram", "toxic", "others", "holders"])


def _select_toxic_ngrams(labelled: DataFrame, limit: int) -> np.ndarray:
    """Return the sorted hashes of n-grams whose toxic-to-non-toxic rate ratio significantly exceeds `_MIN_RATIO`."""
    sizes = labelled.select(
        "toxic",
        apply_text_udf(
            lambda text: len(set(_normalize_text(text).split())), "long"
        ).alias("words"),
    )
    word_counts = dict(sizes.groupBy("toxic").sum("words").collect())
    if not word_counts.get(True) or not word_counts.get(False):
        return np.empty(0, np.uint64)
    texts = labelled.select("toxic", text_bytes().alias("data"))
    partial_counts = texts.mapInArrow(
        _count_ngrams_by_label, "gram long, toxic long, others long, holders long"
    )
    counts = partial_counts.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
    # The square root of a Poisson count has a standard error of 0.5.
    expected = _MIN_RATIO * (col("others") + 1) * word_counts[True] / word_counts[False]
    z_score = 2 * (sqrt("toxic") - sqrt(expected))
    selected = counts.filter(
        (col("holders") > 1) & (z_score >= _STANDARD_ERRORS)
    ).orderBy(z_score.desc(), "gram")
    return np.sort(
        np.array([row.gram for row in selected.take(limit)], np.int64).view(np.uint64)
    )


def _fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression on a sparse matrix in COO format.

    Weights are non-negative, so padding a toxic text with benign words can't lower its score. Classes are balanced, so
    predictions don't depend on the proportion of toxic texts in the training data.
    """
    sample_weights = len(labels) / 2 / np.where(labels, labels.sum(), (~labels).sum())
    # Model the bias as an extra feature that is 1 in every row.
    rows = np.append(rows, np.arange(len(labels)))
    columns = np.append(columns, np.full(len(labels), n_features))
    values = np.append(values, np.ones(len(labels)))
    penalty = np.append(np.full(n_features, _L2_PENALTY), 0)
    lower_bounds = np.append(np.zeros(n_features), -np.inf)
    curvature = (
        np.bincount(
            columns, values * (sample_weights * np.bincount(rows, values))[rows]
        )
        / 4
        + penalty
    )
    weights = lookahead = np.zeros(n_features + 1)
    for _ in range(_TRAINING_STEPS):
        errors = (
            1 + np.tanh(np.bincount(rows, lookahead[columns] * values) / 2)
        ) / 2 - labels
        gradient = (
            np.bincount(columns, (sample_weights * errors)[rows] * values)
            + penalty * lookahead
        )
        prev_weights = weights
        weights = np.maximum(lookahead - gradient / curvature, lower_bounds)
        lookahead = weights + _MOMENTUM * (weights - prev_weights)
    return weights[:-1], float(weights[-1])
