"""A blocklist of toxic words, learned from labelled documents, that overrides the quality classifier.

Toxic text can be perfectly fluent, so structural heuristics don't catch it. A learned list needs no manual
maintenance and covers every language in the labelled data. A character n-gram scorer also catches word forms that are
too rare to be listed, and toxic passages within long texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import punctuation

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, count_if, explode, lit

from chainmart.llm.corpus import take_bounded_sample, apply_text_udf
from chainmart.llm.toxicity import ToxicityScorer
from chainmart.operators.dedupe import deduplicate_by_order
from chainmart.session import materialize

MAX_REVIEWED_DOCUMENTS = 10_000
MAX_WORDS = 10_000

_MIN_TOXIC_DOCUMENTS = 3
_MIN_LIKELIHOOD_RATIO = 40
_NORMALIZATION_TABLE = bytes.maketrans(
    punctuation.encode(), b" " * len(punctuation)
).lower()


@dataclass(frozen=True)
class Blocklist:
    """Flags a text in which `words` occur at least `min_hits` times and make up at least `min_share` of all words.

    It also flags any text that `scorer` flags.
    """

    words: frozenset[bytes] = frozenset()
    min_hits: int = 2
    min_share: float = 0.005
    scorer: ToxicityScorer | None = None

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_REVIEWED_DOCUMENTS,
        max_words: int = MAX_WORDS,
    ) -> Blocklist:
        """Learn up to `max_words` words that are far more likely in toxic documents, ranked by likelihood ratio.

        `labels` has ``doc_id`` and ``toxic`` (0 or 1), and at most `max_documents` of its ids are sampled. Labels with
        a null or no matching document are ignored, and an id with conflicting labels counts as toxic. Documents are
        deduplicated by id, keeping the text that sorts first. The list is empty unless both classes are present. The
        scorer is fitted on the same sample.
        """
        doc_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
        doc_labels = materialize(
            doc_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
        )
        labelled_docs = docs.select("doc_id", "text").join(
            broadcast(take_bounded_sample(doc_labels, max_documents)), "doc_id"
        )
        class_count_exprs = count_if("toxic").alias("toxic"), count_if(
            ~col("toxic")
        ).alias("others")
        toxic_count, non_toxic_count = (
            labelled_docs.select("doc_id", "toxic")
            .distinct()
            .agg(*class_count_exprs)
            .first()
        )
        if not toxic_count or not non_toxic_count:
            return cls()

        distinct_words = apply_text_udf(
            lambda text: list(set(_words(text))), "array<binary>"
        )
        training_docs = materialize(
            deduplicate_by_order(labelled_docs, ["doc_id"], ["text NULLS LAST"])
        )
        doc_frequencies = (
            training_docs.select("toxic", explode(distinct_words).alias("word"))
            .groupBy("word")
            .agg(*class_count_exprs)
        )
        likelihood_ratio = (col("toxic") / toxic_count) / (
            (col("others") + 0.5) / non_toxic_count
        )
        candidates = doc_frequencies.filter(
            (col("toxic") >= _MIN_TOXIC_DOCUMENTS)
            & (likelihood_ratio >= _MIN_LIKELIHOOD_RATIO)
        )
        words = frozenset(
            bytes(row.word)
            for row in candidates.orderBy(likelihood_ratio.desc(), "word").take(
                max_words
            )
        )
        return cls(words, scorer=ToxicityScorer.fit(training_docs))

    def objects_to(self, text: bytes) -> bool:
        if self.scorer and self.scorer.objects_to(text):
            return True
        words = _words(text)
        return sum(map(self.words.__contains__, words)) >= max(
            self.min_hits, self.min_share * len(words)
        )

    def objection(self) -> Column:
        """Return a boolean column that applies `objects_to` to each row's ``text``."""
        return (
            apply_text_udf(self.objects_to, "boolean")
            if self.words or self.scorer
            else lit(False)
        )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()
