"""Find licence texts and notices in documents, regardless of line wrapping, comment markers or light rewording.

Winnowing (Schleimer, Wilkerson and Aiken 2003) selects a subset of each template's word n-gram hashes as fingerprints,
so that any shared sequence of six words contains one. An inverted index maps a document's n-grams to candidate
templates and positions, and a banded local alignment around those positions measures template coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from chainmart.llm.corpus import hash_words, hash_ngrams, apply_text_udf
from chainmart.llm.license_templates import TEMPLATES

# Limit the total size of the templates, because the index is sent to every task.
MAX_TEMPLATE_BYTES = 16 << 20

_NGRAM_WORDS = 3
_WINNOW_WINDOW_SIZE = 4
_ALIGNMENT_BAND = 12
_SHORT_WORDS = 15
_SECTION_WORDS = 33
_STRONG_CHAIN_THRESHOLD = 100
_MATCH, _MISMATCH, _GAP = 2, -2, -1
_PREFILTER_SLOTS = np.uint64(1 << 18)
_WORD_BYTES = (ascii_letters + digits).encode()
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0x20 for byte in range(256)
).lower()


class Alignment(NamedTuple):
    """The best local alignment: its score, matched word count and word range ``[first, after)`` in the document."""

    score: int
    matched: int
    first: int
    after: int


class LicenseIndex:
    """An inverted index of template fingerprints, built from (licence, text) pairs.

    A template matches if the aligned words amount to at least `min_coverage` of a section that they overlap; sections
    are separated by blank lines. Templates of 15 words or fewer must match verbatim, since such notices can differ by
    a single word.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_coverage: float = 0.5,
    ):
        if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"The templates exceed {MAX_TEMPLATE_BYTES} bytes. Scan for them in parts."
            )
        self._names = [name for name, _ in templates]
        self._words = [
            text.encode().translate(_NORMALIZATION_TABLE).split()
            for _, text in templates
        ]
        if any(len(words) < _NGRAM_WORDS for words in self._words):
            raise ValueError(f"A template needs at least {_NGRAM_WORDS} words.")
        self._min_coverage = min_coverage
        self._sections = [_find_section_bounds(text) for _, text in templates]
        self._longest = [int(np.diff(bounds).max()) for bounds in self._sections]
        self._postings = defaultdict(list)
        for template_id, words in enumerate(self._words):
            ngram_hashes = hash_ngrams(hash_words(words), _NGRAM_WORDS)
            for template_pos in winnow(ngram_hashes, _WINNOW_WINDOW_SIZE).tolist():
                self._postings[int(ngram_hashes[template_pos])].append(
                    (template_id, template_pos)
                )
        self._sieve = np.zeros(_PREFILTER_SLOTS, bool)
        self._sieve[np.array(list(self._postings), np.uint64) % _PREFILTER_SLOTS] = True

    def scan(self, text: bytes) -> list[tuple[str, float, int, int]]:
        """Return each match's licence, coverage, start and exclusive end, keeping the best of overlapping matches."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        accepted, strong_spans = [], []
        for template_id, chain in sorted(
            self._candidates(words), key=lambda candidate: -len(candidate[1])
        ):
            # Long licences share many phrases. Skip short chains inside a strong match, as they cannot outscore it.
            if any(
                lo <= chain[0][0] and chain[-1][0] < hi and 4 * len(chain) < n
                for lo, hi, n in strong_spans
            ):
                continue
            alignment = self._align_around(template_id, chain, words)
            template_len = len(self._words[template_id])
            is_verbatim = alignment.score == _MATCH * template_len
            if is_verbatim or (
                template_len > _SHORT_WORDS
                and alignment.matched >= self._needed(template_id, chain)
            ):
                accepted.append(
                    (
                        alignment,
                        alignment.matched / template_len,
                        self._names[template_id],
                    )
                )
                if len(chain) >= _STRONG_CHAIN_THRESHOLD:
                    strong_spans.append((alignment.first, alignment.after, len(chain)))
        if not accepted:
            return []

        covered, matches = np.zeros(len(words), bool), []
        word_spans = [word.span() for word in re.finditer(rb"\S+", normalized)]
        char_counts = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        for (_, _, lo, hi), coverage, name in sorted(
            accepted, key=lambda x: (-x[0].score, -x[1], x[2])
        ):
            if 2 * covered[lo:hi].sum() < hi - lo:
                covered[lo:hi] = True
                start = word_spans[lo][0]
                end = word_spans[hi - 1][1]
                matches.append(
                    (
                        name,
                        coverage,
                        int(char_counts[start]) - 1,
                        int(char_counts[end - 1]),
                    )
                )
        return sorted(matches, key=lambda match: match[2])

    def _align_around(
        self, template_id: int, chain: list[tuple[int, int]], words: list[bytes]
    ) -> Alignment:
        """Align the template segment around a chain, widening it while the alignment extends far into the margin."""
        (
            (first_doc_pos, first_template_pos),
            (last_doc_pos, last_template_pos),
            margin,
        ) = (chain[0], chain[-1], self._longest[template_id])
        while True:
            start = max(first_template_pos - margin, 0)
            segment = self._words[template_id][start : last_template_pos + margin]
            diagonals = [
                doc_pos - template_pos + start for doc_pos, template_pos in chain
            ]
            alignment = align(
                segment,
                words,
                min(diagonals) - _ALIGNMENT_BAND,
                max(diagonals) + _ALIGNMENT_BAND,
            )
            extension = max(
                first_doc_pos - alignment.first, alignment.after - last_doc_pos
            )
            if 2 * extension < margin or len(segment) == len(self._words[template_id]):
                return alignment
            margin *= 4

    def _needed(self, template_id: int, chain: list[tuple[int, int]]) -> float:
        """Return the minimum number of words that must align around a chain."""
        bounds = self._sections[template_id]
        if bounds[-1] <= _SHORT_WORDS:
            return bounds[-1]
        spanned_sections = range(
            bisect_right(bounds, chain[0][1]), bisect_right(bounds, chain[-1][1]) + 1
        )
        return self._min_coverage * min(
            bounds[section] - bounds[section - 1] for section in spanned_sections
        )

    def _candidates(
        self, words: list[bytes]
    ) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Yield template ids with each chain of in-order fingerprint hits, as (document, template) positions."""
        ngram_hashes = hash_ngrams(hash_words(words), _NGRAM_WORDS)
        chains = defaultdict(list)
        for doc_pos in np.flatnonzero(
            self._sieve[ngram_hashes % _PREFILTER_SLOTS]
        ).tolist():
            for template_id, template_pos in self._postings.get(
                int(ngram_hashes[doc_pos]), ()
            ):
                _extend_chains(
                    chains[template_id],
                    doc_pos,
                    template_pos,
                    self._longest[template_id],
                )
        for template_id, template_chains in chains.items():
            for chain in template_chains:
                # Fingerprints are at most one window apart. To allow for edits, require only a quarter of those
                # expected in a minimum-length match.
                if 4 * _WINNOW_WINDOW_SIZE * len(chain) >= self._needed(
                    template_id, chain
                ):
                    yield template_id, chain


def find_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``, with ``license``, ``coverage``, ``start`` and exclusive ``end``.

    Coverage is the fraction of the template's words that align, and positions are in code points. Matching is
    case-insensitive and considers only ASCII letters and digits. A null text has no matches, and null or duplicate ids
    do not affect the result. Overlapping matches are resolved by highest score, then highest coverage, then licence
    name. No shuffle is required.
    """
    return_type = (
        "array<struct<license: string, coverage: double, start: long, end: long>>"
    )
    return docs.select(
        "doc_id",
        apply_text_udf((index or LicenseIndex()).scan, return_type).alias("matches"),
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the minimum hash in every `window` consecutive hashes, taking the rightmost on ties."""
    window = min(window, len(hashes))
    reversed_windows = sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(
        np.arange(window - 1, len(hashes)) - reversed_windows.argmin(axis=1)
    )


def align(
    template: Sequence[bytes], words: Sequence[bytes], low: int, high: int
) -> Alignment:
    """Compute a banded Smith-Waterman alignment over the diagonals from `low` to `high`.

    A diagonal pairs document word ``i + diagonal`` with template word ``i``. Ties go to the alignment nearest the
    middle of the band.
    """
    empty_cell = (0, 0, 0)
    best, best_rank = Alignment(0, 0, 0, 0), (0, 0)
    prev_row = [empty_cell] * (high - low + 2)
    for template_pos, expected in enumerate(template):
        row = [empty_cell] * len(prev_row)
        for doc_pos in range(
            max(template_pos + low, 0), min(template_pos + high + 1, len(words))
        ):
            band_idx = doc_pos - template_pos - low
            score, matched, start = prev_row[band_idx]
            if words[doc_pos] == expected:
                row[band_idx] = (
                    score + _MATCH,
                    matched + 1,
                    start if score else doc_pos,
                )
                if (
                    rank := (score + _MATCH, -abs(2 * band_idx - high + low))
                ) > best_rank:
                    best = Alignment(*row[band_idx], doc_pos + 1)
                    best_rank = rank
                continue
            gap_source = max(prev_row[band_idx + 1], row[band_idx - 1])
            cell = max(
                (score + _MISMATCH, matched, start),
                (gap_source[0] + _GAP, *gap_source[1:]),
            )
            row[band_idx] = cell if cell[0] > 0 else empty_cell
        prev_row = row
    return best


def _find_section_bounds(text: str) -> list[int]:
    """Return each section's starting word offset, followed by the total word count. Short paragraphs are merged."""
    ends = np.cumsum(
        [
            len(part.encode().translate(_NORMALIZATION_TABLE).split())
            for part in re.split(r"\n\s*\n", text)
        ]
    ).tolist()
    bounds = [0]
    for end in ends:
        if min(end - bounds[-1], ends[-1] - end) >= _SECTION_WORDS:
            bounds.append(end)
    return [*bounds, ends[-1]]


def _extend_chains(
    chains: list[list[tuple[int, int]]],
    doc_pos: int,
    template_pos: int,
    section_words: int,
) -> None:
    """Append a hit to the compatible chain with the least drift, or to a new one, and move that chain to the end."""
    best_idx = None
    min_drift = max(section_words // 3, 2)
    for i in reversed(range(len(chains))):
        last_doc_pos, last_template_pos = chains[i][-1]
        if doc_pos - last_doc_pos > 2 * section_words:
            break
        drift = abs(doc_pos - last_doc_pos - template_pos + last_template_pos)
        if (
            last_doc_pos < doc_pos
            and last_template_pos < template_pos
            and drift <= min_drift
        ):
            best_idx, min_drift = i, drift
    chains.append([] if best_idx is None else chains.pop(best_idx))
    chains[-1].append((doc_pos, template_pos))
