"""Score document quality with a linear model trained by weak supervision.

Heuristic labelling functions vote on every document. A label model estimates their accuracy from their agreement and
converts the votes into probabilistic labels. These train a logistic regression on hashed words and word shapes, which
generalises to documents where the labelling functions abstain or disagree (Ratner et al. 2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, xxhash64

from chainmart.llm.blocklist import Blocklist
from chainmart.llm.corpus import (
    take_bounded_sample,
    hash_words,
    hash_ngrams,
    apply_text_udf,
)
from chainmart.llm.labellers import (
    JUNK,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    TextMetrics,
)

NUM_FEATURES = 1 << 15
MAX_TRAINING_DOCUMENTS = 5000

_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(0x80, 0x100)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 0x80,
)
_ROW_BATCH_SIZE = 32
_TRAINING_STEPS = 200
_LEARNING_RATE = 1.0
_MOMENTUM = 0.95
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class QualityClassifier:
    """The weights of the hashed features, and the label model whose posteriors they were trained on."""

    weights: np.ndarray
    label_model: LabelModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
    ) -> QualityClassifier:
        """Fit the label model on all of `docs`, and the linear model on a sample of at most `max_documents`.

        The label model needs only the count of each vote pattern, of which there are at most ``3 ** len(labellers)``.
        It fits two classes even on a single-class corpus, so it is used only to resolve conflicts: documents with no
        `JUNK` votes are labelled positive, and those with a majority of `JUNK` votes are labelled negative.
        """

        def apply_labellers(data: bytes) -> list[int]:
            metrics = TextMetrics(data)
            return [labeller.vote(metrics) for labeller in labellers]

        def to_vote_matrix(rows: Sequence[Row]) -> np.ndarray:
            return np.array([row.votes for row in rows], np.int8).reshape(
                -1, len(labellers)
            )

        votes = apply_text_udf(apply_labellers, "array<tinyint>").alias("votes")
        patterns = sorted(
            docs.select(votes).groupBy("votes").count().collect(),
            key=lambda row: row.votes[::-1],
        )
        label_model = LabelModel.fit(
            to_vote_matrix(patterns),
            np.array([row["count"] for row in patterns], np.int64),
        )

        features = apply_text_udf(
            lambda text: tuple(array.tobytes() for array in extract_features(text)),
            "slots binary, shares binary",
        )
        sample = take_bounded_sample(docs.select("doc_id", "text"), max_documents)
        sample = sample.select(
            xxhash64("text").alias("order"), votes, features.alias("hashed")
        )
        rows = sorted(sample.collect(), key=lambda row: row.order)
        vote_matrix = to_vote_matrix(rows)
        junk_fraction = (vote_matrix == JUNK).mean(axis=1)
        labels = np.select(
            [junk_fraction == 0, junk_fraction > 0.5],
            [1, 0],
            label_model.posterior(vote_matrix),
        )
        indices = [row.hashed.slots for row in rows]
        values = [row.hashed.shares for row in rows]
        return cls(_fit_logistic(indices, values, labels), label_model)

    def probability(self, text: bytes) -> float:
        """Return the probability that `text` is high quality. Blank text scores 0."""
        if not text.strip():
            return 0.0
        indices, values = extract_features(text)
        return float(_sigmoid(self.weights[indices] @ values))

    def score(self) -> Column:
        """Return a column that applies `probability` to each row's ``text``."""
        return apply_text_udf(self.probability, "double")


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier | None = None,
    threshold: float = 0.5,
    blocklist: Blocklist = Blocklist(),
) -> DataFrame:
    """Return each row's ``doc_id``, quality ``score``, ``kept`` flag and ``toxic`` flag from `blocklist`.

    A row is kept if it scores at least `threshold` and isn't toxic. If `classifier` is omitted, one is trained on
    `docs`. Null or blank text scores 0. Results depend only on the text, so identical texts get the same result
    regardless of their IDs, including null or duplicate ones.
    """
    classifier = classifier or QualityClassifier.train(docs)
    scored = docs.select(
        "doc_id",
        classifier.score().alias("score"),
        blocklist.objection().alias("toxic"),
    )
    return scored.select(
        "doc_id",
        "score",
        ((col("score") >= threshold) & ~col("toxic")).alias("kept"),
        "toxic",
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: QualityClassifier | None = None,
    threshold: float = 0.5,
    blocklist: Blocklist = Blocklist(),
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` keeps."""
    return docs.filter(
        ((classifier or QualityClassifier.train(docs)).score() >= threshold)
        & ~blocklist.objection()
    )


def extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Convert `text` to a sparse vector by feature hashing, returning its indices and values.

    Features are words, word shapes, shape bigrams and an indicator for repeated word bigrams, with counts normalised
    by the number of words. Two additional features represent the log-scale length bucket and the bias term.
    """
    words = hash_words(text.lower().split())
    shapes = hash_words(text.translate(_WORD_SHAPE_TABLE).split())
    bigrams = np.sort(hash_ngrams(words, 2))
    is_repeated = (bigrams[1:] == bigrams[:-1]).astype(np.uint64)
    doc_features = np.repeat(
        hash_words([b" bias", b" length %d" % len(words).bit_length()]),
        len(words) // 2 + 1,
    )
    tokens = np.concatenate(
        [words, ~shapes, hash_ngrams(shapes, 2), is_repeated, doc_features]
    )
    indices, counts = np.unique(
        (tokens % np.uint64(NUM_FEATURES)).astype(np.int32), return_counts=True
    )
    return indices.astype(np.int16), (counts / (len(words) + 1)).astype(np.float32)


def _fit_logistic(
    indices: Sequence[bytes], values: Sequence[bytes], labels: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on serialised `extract_features` output, with soft labels in [0, 1].

    Rows are deserialised in small batches, so training needs little memory beyond the sample itself.
    """
    weights = np.zeros(NUM_FEATURES)
    velocity = np.zeros(NUM_FEATURES)
    lengths = np.array([len(row) for row in indices]) // np.int16().itemsize
    offsets = np.cumsum(lengths) - lengths
    for _ in range(_TRAINING_STEPS if len(labels) else 0):
        gradient = np.zeros(NUM_FEATURES)
        for start in range(0, len(labels), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            batch_indices = np.frombuffer(b"".join(indices[batch]), np.int16).astype(
                np.intp
            )
            batch_values = np.frombuffer(b"".join(values[batch]), np.float32).astype(
                np.float64
            )
            logits = np.add.reduceat(
                weights.take(batch_indices) * batch_values,
                offsets[batch] - offsets[start],
            )
            np.add.at(
                gradient,
                batch_indices,
                np.repeat(_sigmoid(logits) - labels[batch], lengths[batch])
                * batch_values,
            )
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * (
            gradient / len(labels) + _L2_PENALTY * weights
        )
        weights += velocity
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
