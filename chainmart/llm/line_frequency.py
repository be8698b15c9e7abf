"""Quality rules: strip the lines that a host repeats across its documents, and reject documents with too little left.

Boilerplate such as menus, cookie notices and footers is detected by its document frequency within a site. Only line
hashes are shuffled to compute the counts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    least,
    lit,
    split,
    struct,
)
from xxhash import xxh3_64_intdigest

from chainmart.llm.corpus import apply_text_udf, row_key, text_or_empty
from chainmart.operators.lookup import lookup_join
from chainmart.session import materialize

SYMBOLS = b"#*$%&|<>"

_NORMALIZATION_TABLE = bytes.maketrans(b"123456789", b"000000000").lower()
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lines array<struct<line: long, words: long, numbers: array<int>>>"
)


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it appears in more than `max_documents` of its host's documents, or in more than both
    `min_documents` and `max_host_percent` of them. A document is marked ``depleted`` if this removes more than
    `max_removed_percent` of its words. It fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are in repeated trigrams.
    """

    max_documents: int = 1000
    min_documents: int = 5
    max_host_percent: float = 0.5
    max_removed_percent: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


def strip_frequent_lines(
    docs: DataFrame, host: str = "source", limits: LineThresholds = LineThresholds()
) -> DataFrame:
    """Apply the quality rules to each row and remove its boilerplate. `host` names the document source column.

    Returns ``doc_id``; the metrics from `measure`; ``base_failed``; ``depleted``; ``kept``, true if neither flag is
    set; ``n_removed_lines``, ``n_removed_words`` and the remaining ``text``. Lines are treated as equal if they differ
    only in whitespace, digits or ASCII case, and blank lines are never removed. A null text is treated as empty and
    fails the base rules. Null hosts form their own group. Rows with the same id, including null, count as one document
    of their host, but each is evaluated on its own text.
    """
    metrics_col = apply_text_udf(measure, _METRICS_SCHEMA).alias("measures")
    metrics_df = docs.select(
        row_key(host).alias("key"), col(host).alias("host"), metrics_col
    )
    metrics_df = materialize(metrics_df.select("key", "host", "measures.*"))
    removed_lines = lookup_join(
        _explode_lines(metrics_df),
        _find_boilerplate(metrics_df, limits),
        ["host", "line"],
        "inner",
        match_nulls=True,
    )
    removed_by_row = (
        removed_lines.groupBy("key")
        .agg(collect_set(struct("words", "numbers")).alias("gone"))
        .selectExpr(
            "key",
            "flatten(gone.numbers) AS gone",
            "aggregate(gone.words, 0L, (a, b) -> a + b) AS n_removed_words",
        )
    )

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    stats_df = lookup_join(
        metrics_df.drop("host", "lines").distinct(), removed_by_row, ["key"]
    ).fillna(0, "n_removed_words")
    flagged_df = stats_df.withColumns(
        {
            "gone": coalesce("gone", array()),
            "base_failed": (n_words < limits.min_words) | is_repetitive,
            "depleted": 100 * col("n_removed_words")
            > limits.max_removed_percent * n_words,
        }
    )
    lines_df = docs.select(
        row_key(host).alias("key"), split(text_or_empty(), "\n").alias("lines")
    )
    return lookup_join(lines_df, flagged_df, ["key"], "inner").selectExpr(
        "key.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "NOT (base_failed OR depleted) AS kept",
        "depleted",
        "bigint(size(gone)) AS n_removed_lines",
        "n_removed_words",
        "array_join(transform(array_except(sequence(0, size(lines) - 1), gone), n -> lines[n]), '\n') AS text",
    )


def measure(text: bytes) -> tuple:
    """Return a text's base metrics, and the hash, word count and line numbers of each distinct normalised line.

    The metrics are the counts of words, code points in words, `SYMBOLS`, non-blank lines that duplicate an earlier
    line, and words in repeated trigrams.
    """
    words = text.split()
    non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
    occurrences = {}
    for line_number, line in enumerate(
        text.translate(_NORMALIZATION_TABLE).split(b"\n")
    ):
        if tokens := line.split():
            occurrences.setdefault(
                (xxh3_64_intdigest(b" ".join(tokens)) - 2**63, len(tokens)), []
            ).append(line_number)
    return (
        len(words),
        len(text.translate(None, _UNCOUNTED_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(non_blank_lines) - len(set(non_blank_lines)),
        _count_repeated_trigram_words(words),
        [
            (line_hash, n_words * len(line_numbers), line_numbers)
            for (line_hash, n_words), line_numbers in occurrences.items()
        ],
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def _explode_lines(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.select("key", "host", inline("lines"))


def _find_boilerplate(metrics_df: DataFrame, limits: LineThresholds) -> DataFrame:
    """Return the ``host`` and ``line`` pairs whose document frequency exceeds `limits`."""
    doc_count = count_distinct(struct("key.doc_id"))
    line_counts = (
        _explode_lines(metrics_df)
        .groupBy("host", "line")
        .agg(doc_count.alias("documents"))
    )
    host_counts = metrics_df.groupBy("host").agg(doc_count.alias("of"))
    line_counts = lookup_join(
        line_counts.filter(col("documents") > limits.min_documents),
        host_counts,
        ["host"],
        match_nulls=True,
    )
    threshold = least(
        lit(limits.max_documents), col("of") * limits.max_host_percent / 100
    )
    return materialize(
        line_counts.filter(col("documents") > threshold).select("host", "line")
    )
